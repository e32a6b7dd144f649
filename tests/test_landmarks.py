"""Landmark names resolve exactly as a plain substring scan would."""

from __future__ import annotations

from vigilmap.plans.network import resolve_landmarks


def test_resolution_equals_substring_scan(spark):
    # Made-up place names for the test.
    pois = [("x", 1, "Castle Museum Gardens", 1.0, 1.0), ("x", 2, "Castle Museum", 2.0, 2.0),
            ("x", 3, "MÜLLER Hall", 3.0, 3.0), ("x", 4, None, 4.0, 4.0),
            ("x", 5, 'The "Quay", Old Town', 5.0, 5.0), ("y", 6, "Castle Museum", 6.0, 6.0)]
    P = spark.createDataFrame(pois, "city string, poi_ref long, name string, lat double, "
                                    "lon double")
    texts = ["castle museum", "Castle Museum ", "müller", "M", "", '"quay", old', "zzz",
             "Museum", "ll"]
    reqs = [(i, "x", t, "castle") for i, t in enumerate(texts)]
    R = spark.createDataFrame(reqs, "request_id long, city string, start_name string, "
                                    "end_name string")
    got = {(r["request_id"], r["side"]): (r["matches"], r["poi_ref"])
           for r in resolve_landmarks(R, P).collect()}
    for rid, _, text, end in reqs:
        for side, t in (("start", text), ("end", end)):
            hits = sorted(p[1] for p in pois if p[0] == "x" and p[2] is not None
                          and t.lower() in p[2].lower())
            assert got[(rid, side)] == (len(hits), hits[0] if hits else None), (t, got[(rid, side)])

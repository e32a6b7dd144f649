"""The city ranking as it stood at the end of every year."""

from __future__ import annotations

import pytest

from vigilmap.plans import scores


def test_last_year_is_the_published_ranking(spark, tiny_folder):
    rows = scores.ranking_revisions(spark, tiny_folder).collect()
    years = sorted({r.as_of_year for r in rows})
    assert years == list(range(years[0], years[-1] + 1))
    last = {r.city: r for r in rows if r.as_of_year == years[-1]}
    published = {r.city: r for r in scores.city_risk_ranking(spark, tiny_folder).collect()}
    assert {c: r["rank"] for c, r in last.items()} == {c: r["rank"] for c, r in published.items()}
    assert all(last[c].city_level_tvs == pytest.approx(r.city_level_tvs) for c, r in published.items())
    standing = {(r.as_of_year, r.city): r["rank"] for r in rows}
    for r in rows:
        before = standing.get((r.as_of_year - 1, r.city))
        assert r.rank_change == (None if before is None else before - r["rank"])

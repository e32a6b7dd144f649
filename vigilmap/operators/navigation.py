"""Turn-by-turn navigation over whole tables of routes, as window jobs.

Every window is partitioned by the route id and ordered by the step, so the
work of one route stays in one task while all routes run in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigilmap.functions.geo import bearing_deg, compass_point, turn_angle, turn_phrase

WALKING_M_PER_MIN = 5000.0 / 60.0  # 5 km/h
SHORT_RUN_M = 15.0                 # runs shorter than this fold into the previous one


def _w(key: str = "rid", order: str = "seq") -> Window:
    return Window.partitionBy(key).orderBy(order)


def route_segments(steps: DataFrame, labels: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per travelled edge: length and risk (unknown as 0), street label,
    node-to-node bearing and the metres walked before it (start_m)."""
    pos = nodes.select("city", "node_id", F.col("y").alias("lat"), F.col("x").alias("lon"))
    seg = (steps.join(labels, ["city", "src", "dst", "edge_key"], "left")
           .join(pos.select("city", F.col("node_id").alias("src"), F.col("lat").alias("_sl"),
                            F.col("lon").alias("_so")), ["city", "src"], "left")
           .join(pos.select("city", F.col("node_id").alias("dst"), F.col("lat").alias("_dl"),
                            F.col("lon").alias("_do")), ["city", "dst"], "left"))
    length = F.coalesce(F.col("length"), F.lit(0.0))
    before = Window.partitionBy("rid").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return seg.select(
        "rid", "seq", "src", "dst", length.alias("length"),
        F.coalesce(F.col("risk_score"), F.lit(0.0)).alias("risk_score"), "label",
        bearing_deg("_sl", "_so", "_dl", "_do").alias("bearing"),
        F.coalesce(F.sum(length).over(before), F.lit(0.0)).alias("start_m"),
        "_sl", "_so", "_dl", "_do")


def cumulative_distance(segments: DataFrame) -> DataFrame:
    """Metres walked at each node index 0..n of a route and the route total."""
    starts = segments.filter(F.col("seq") == 0).select(
        "rid", F.lit(0).alias("node_index"), F.lit(0.0).alias("walked_m"))
    after = segments.select("rid", (F.col("seq") + 1).alias("node_index"),
                            (F.col("start_m") + F.col("length")).alias("walked_m"))
    total = segments.groupBy("rid").agg(F.sum("length").alias("total_m"))
    return (starts.unionByName(after).join(total, "rid")
            .select("rid", F.col("node_index").cast("int"), "walked_m", "total_m"))


def risk_bands(segments: DataFrame) -> DataFrame:
    """Band each segment against its own route: cuts are the sorted risks at
    0-based positions n div 3 and 2n div 3 (first and last for n < 3); a value
    equal to a cut takes the lower band."""
    by_risk = Window.partitionBy("rid").orderBy("risk_score", "seq")
    whole = Window.partitionBy("rid")
    df = (segments.withColumn("_pos", F.row_number().over(by_risk) - 1)
          .withColumn("_n", F.count(F.lit(1)).over(whole)))
    lo_i = F.when(F.col("_n") >= 3, F.floor(F.col("_n") / 3)).otherwise(F.lit(0))
    hi_i = F.when(F.col("_n") >= 3, F.floor(2 * F.col("_n") / 3)).otherwise(F.col("_n") - 1)
    df = (df.withColumn("_lo", F.max(F.when(F.col("_pos") == lo_i, F.col("risk_score"))).over(whole))
          .withColumn("_hi", F.max(F.when(F.col("_pos") == hi_i, F.col("risk_score"))).over(whole)))
    band = (F.when(F.col("risk_score") <= F.col("_lo"), F.lit("low"))
            .when(F.col("risk_score") <= F.col("_hi"), F.lit("medium")).otherwise(F.lit("high")))
    return df.select("rid", "seq", "risk_score", band.alias("band"))


def risk_stretches(segments: DataFrame, bands: DataFrame) -> DataFrame:
    """Maximal runs of one band as polylines; neighbours share an end point."""
    df = segments.join(bands.select("rid", "seq", "band"), ["rid", "seq"])
    change = F.when(F.lag("band").over(_w()) == F.col("band"), 0).otherwise(1)
    df = df.withColumn("_chg", change).withColumn("stretch", F.sum("_chg").over(_w()) - 1)
    agg = df.groupBy("rid", "stretch").agg(
        F.first("band").alias("band"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"), F.sum("length").alias("length_m"),
        F.min(F.struct("seq", "_sl", "_so")).alias("_first"),
        F.array_sort(F.collect_list(F.struct("seq", "_dl", "_do"))).alias("_pts"))
    first_pt = F.array(F.array(F.col("_first._sl"), F.col("_first._so")))
    rest = F.transform("_pts", lambda p: F.array(p["_dl"], p["_do"]))
    return agg.select("rid", F.col("stretch").cast("int"), "band",
                      F.col("first_seq").cast("int"), F.col("last_seq").cast("int"), "length_m",
                      F.concat(first_pt, rest).alias("points"))


def street_runs(segments: DataFrame) -> DataFrame:
    """Runs of consecutive segments with one label, then short runs (under
    15 m, except the first) folded into the previous kept run.  Runs are not
    merged again after folding."""
    change = F.when(F.lag("label").over(_w()).eqNullSafe(F.col("label")), 0).otherwise(1)
    df = segments.withColumn("_chg", change).withColumn("run", F.sum("_chg").over(_w()))
    runs = df.groupBy("rid", "run").agg(
        F.first("label").alias("label"), F.sum("length").alias("distance_m"),
        F.min(F.struct("seq", "bearing")).alias("_s"), F.max(F.struct("seq", "bearing")).alias("_e"))
    runs = runs.select("rid", "run", "label", "distance_m",
                       F.col("_s.bearing").alias("start_bearing"),
                       F.col("_e.bearing").alias("end_bearing"),
                       (F.col("_e.seq") + 1).alias("end_index"))
    kept = ((F.col("run") == 1) | (F.col("distance_m") >= SHORT_RUN_M)).cast("int")
    runs = runs.withColumn("step", F.sum(kept).over(_w(order="run")))
    folded = runs.groupBy("rid", "step").agg(
        F.min(F.struct("run", "label", "start_bearing")).alias("_k"),
        F.sum("distance_m").alias("distance_m"),
        F.max(F.struct("run", "end_bearing", "end_index")).alias("_l"))
    return folded.select("rid", F.col("step").cast("int"), F.col("_k.label").alias("label"),
                         "distance_m", F.col("_k.start_bearing").alias("start_bearing"),
                         F.col("_l.end_bearing").alias("end_bearing"),
                         F.col("_l.end_index").cast("int").alias("end_index"))


def directions(runs: DataFrame, destinations: DataFrame) -> DataFrame:
    """Numbered instructions: a compass heading first, then turns computed from
    the previous run's end bearing, closed by an arrival step.
    ``destinations`` maps rid to the end point's name."""
    prev_end = F.lag("end_bearing").over(_w(order="step"))
    instr = F.when(F.col("step") == 1,
                   F.concat(F.lit("Head "), compass_point(F.col("start_bearing")),
                            F.lit(" on "), F.col("label"))
                   ).otherwise(F.concat(turn_phrase(turn_angle(prev_end, F.col("start_bearing"))),
                                        F.lit(" onto "), F.col("label")))
    moves = runs.select("rid", "step", instr.alias("instruction"), "distance_m")
    arrive = (runs.groupBy("rid").agg(F.max("step").alias("_last")).join(destinations, "rid")
              .select("rid", (F.col("_last") + 1).cast("int").alias("step"),
                      F.concat(F.lit("Arrive at "), F.coalesce(F.col("destination"), F.lit("")))
                      .alias("instruction"),
                      F.lit(None).cast("double").alias("distance_m")))
    return moves.unionByName(arrive)


def route_progress(cumulative: DataFrame, runs: DataFrame, steps: DataFrame) -> DataFrame:
    """At every node: current and next run instruction, metres and minutes
    left (5 km/h, half-to-even), and whether the walker has arrived.

    The current step (first run whose end index exceeds the node index) is
    found with one ordered window over the union of node and run-end events,
    not with a join of every node against every run."""
    ev_nodes = cumulative.select("rid", F.col("node_index").alias("pos"), F.lit(1).alias("_t"),
                                 "node_index", "walked_m", "total_m")
    ev_runs = runs.select("rid", F.col("end_index").alias("pos"), F.lit(0).alias("_t"),
                          F.lit(None).cast("int").alias("node_index"),
                          F.lit(None).cast("double").alias("walked_m"),
                          F.lit(None).cast("double").alias("total_m"))
    w = Window.partitionBy("rid").orderBy("pos", "_t").rowsBetween(Window.unboundedPreceding, 0)
    n_runs = runs.groupBy("rid").agg(F.max("step").alias("_nr"))
    nodes_last = cumulative.groupBy("rid").agg(F.max("node_index").alias("_ln"))
    ev = (ev_nodes.unionByName(ev_runs)
          .withColumn("_passed", F.sum(F.when(F.col("_t") == 0, 1).otherwise(0)).over(w))
          .filter(F.col("_t") == 1)
          .join(n_runs, "rid").join(nodes_last, "rid"))
    ev = ev.withColumn("current_step", F.least(F.col("_passed") + 1, F.col("_nr")).cast("int"))
    cur = steps.select("rid", F.col("step").alias("current_step"),
                       F.col("instruction").alias("current_instruction"))
    nxt = steps.select("rid", (F.col("step") - 1).alias("current_step"),
                       F.col("instruction").alias("_next"))
    left = F.col("total_m") - F.col("walked_m")
    minutes = F.bround(F.greatest(F.lit(0.0), left / F.lit(WALKING_M_PER_MIN)), 0).cast("long")
    return (ev.join(cur, ["rid", "current_step"], "left").join(nxt, ["rid", "current_step"], "left")
            .select("rid", "node_index", "current_step", "current_instruction",
                    F.when(F.col("current_step") < F.col("_nr"), F.col("_next"))
                    .alias("next_instruction"),
                    left.alias("metres_left"), minutes.alias("minutes_left"),
                    (F.col("node_index") == F.col("_ln")).alias("arrived")))


def risk_ahead(cumulative: DataFrame, bands: DataFrame, segments: DataFrame,
               lookahead_m: float = 100.0) -> DataFrame:
    """At every node: does a high segment start within ``lookahead_m`` ahead?

    A running minimum of high-segment start distances over the route read
    backwards gives the next high start for every node in one pass."""
    hi = (segments.select("rid", "seq", "start_m").join(bands.select("rid", "seq", "band"),
                                                       ["rid", "seq"])
          .withColumn("_hs", F.when(F.col("band") == "high", F.col("start_m"))))
    back = Window.partitionBy("rid").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, 0)
    hi = hi.withColumn("_next_high", F.min("_hs").over(back)).select(
        "rid", F.col("seq").alias("node_index"), "_next_high")
    df = cumulative.join(hi, ["rid", "node_index"], "left")
    alert = F.coalesce((F.col("_next_high") - F.col("walked_m")) <= F.lit(lookahead_m), F.lit(False))
    return df.select("rid", "node_index", alert.alias("alert"))

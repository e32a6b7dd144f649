"""Connected components of a large graph by alternating star contractions.

Every round replaces each node's links by links to the smallest neighbour,
first among its larger neighbours, then among its smaller ones.  The graph
turns into stars around each component's smallest node in a number of rounds
that grows with the logarithm of its size.  All rounds are joins and
aggregations; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmap.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) of comparable node ids -> (node, component) for every
    node with a link to another node; component is the smallest node reachable.

    Self-links and links with a null end are ignored; repeated and reversed
    links count once."""
    work_root(links.sparkSession)
    stars = (links.filter("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.filter("b > a").join(smallest, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        stars = (larger.join(smallest, "a")
                 .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                                           F.struct("a", F.col("low").alias("b")))).alias("s"))
                 .select("s.a", "s.b").filter("a <> b").distinct().checkpoint())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))

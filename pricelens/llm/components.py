"""Connected components of a stored graph, by alternating star contractions.

Every round ties each node's larger neighbours to its smallest one, then each
node's smaller neighbours to the smallest.  Both steps are a grouped minimum
and a join; the number of rounds grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.runtime import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").select("u", "v", F.least("u", "m").alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node each node is connected with: ``node, component``.

    ``edges`` has two bigint columns ``u, v``; loops and repeats are allowed.
    Nodes that are the smallest of their component are not listed.
    """
    edges = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        "u > v").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_least(large)
        small = small.select("v", "m").where("v > m").toDF("u", "v").unionByName(small.select("u", F.col("m").alias("v")))
        edges = materialize(small.distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state

"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``), named for its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours move to its
    smallest neighbour, then its smaller ones do. Both only regroup edges, so a node with
    very many neighbours is spread like any other rows. Each round is written to the
    shared folder. Loops and nulls are ignored."""
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, seen = stored(ordered.where("a > b").distinct(), "components"), None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))))
        edges = stored(small.select("col.a", F.col("col.least").alias("b")).where("a > b").distinct(), "components")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

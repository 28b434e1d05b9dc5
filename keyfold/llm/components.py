"""Connected components, and comparing the members of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.saved import saved


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected to, for every node in an edge (a, b).

    Edges are rewired towards smaller neighbours, alternately for larger and
    smaller ones, until each component is a star around its least node. That
    takes about as many rounds as the logarithm of the longest path. Nothing but
    a count and a checksum reaches the driver.
    """
    edges = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = saved(
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "edges"
        )
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(moved.union(least).distinct(), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def in_blocks(members: DataFrame, n_blocks: str, member: str) -> DataFrame:
    """Spreads groups over blocks, so that every pair of members still meets once.

    Each member gets a block from 0 to ``n_blocks`` - 1 and one row for each
    pairing of its block: columns ``block``, ``low`` and ``high``. The rows of
    one (group, low, high) are to be compared across the two blocks, or all with
    all where low = high.
    """
    blocks = members.withColumn("block", F.pmod(F.xxhash64(F.lit(3), member), F.col(n_blocks)).cast("int"))
    return blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(n_blocks).cast("int") - 1))).select(
        *members.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

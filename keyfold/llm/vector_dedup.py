"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction. Vectors
close to a split go to both sides, so neighbours seldom part, and many trees
catch those that do. Vectors are compared in full only with those in their
leaves. Identical vectors are one node, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.components import connected_components, in_blocks
from keyfold.llm.saved import saved

GROUP = 3000


@dataclass
class Split:
    """Vectors up to ``at`` + ``spill`` along ``direction`` go left, those above ``at`` - ``spill`` right."""

    direction: np.ndarray
    at: float
    spill: float
    left: Split | int
    right: Split | int


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_forest(sample: np.ndarray, share: float, trees: int, leaf_size: int, spill: float, seed: int) -> list[Split | int]:
    """Trees over unit vectors, of which ``sample`` is a ``share``, split down to about ``leaf_size`` vectors."""
    rng, n_leaves = np.random.default_rng(seed), 0

    def grow(rows: np.ndarray) -> Split | int:
        nonlocal n_leaves
        if len(rows) <= max(leaf_size * share, 8):
            n_leaves += 1
            return n_leaves - 1
        direction = rng.normal(size=sample.shape[1])
        direction /= np.linalg.norm(direction)
        along = rows @ direction
        at = float(np.quantile(along, rng.uniform(0.4, 0.6)))
        left, right = rows[along <= at], rows[along > at]
        if not len(left) or not len(right):
            n_leaves += 1
            return n_leaves - 1
        return Split(direction, at, spill, grow(left), grow(right))

    return [grow(sample) for _ in range(trees)]


def leaves_of(tree: Split | int, vectors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, rows in it) for every leaf that any of the vectors reaches."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    along = vectors[rows] @ tree.direction
    yield from leaves_of(tree.left, vectors, rows[along <= tree.at + tree.spill])
    yield from leaves_of(tree.right, vectors, rows[along > tree.at - tree.spill])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _compare(threshold: float):
    """Counts links inside one leaf that no earlier leaf shares, and names each vector's local component."""

    def compared(table: pa.Table) -> pa.Table:
        node, copies = (table[c].to_numpy() for c in ("node", "copies"))
        own = table["leaf"][0].as_py()
        cross = table["low"][0].as_py() != table["high"][0].as_py()
        vectors = unit(_matrix(table["vector"]))
        linked = vectors @ vectors.T >= threshold
        np.fill_diagonal(linked, False)
        if cross:
            block = table["block"].to_numpy()
            linked &= block[:, None] != block
        held = np.flatnonzero(linked.any(axis=1))
        linked, node, copies = linked[np.ix_(held, held)], node[held], copies[held]
        lists = table["leaves"].combine_chunks().take(pa.array(held))
        flat, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
        before = flat < own
        places, earlier = np.unique(flat[before], return_inverse=True)
        member = np.zeros((len(held), len(places)), np.float32)
        member[np.repeat(np.arange(len(held)), sizes)[before], earlier] = 1
        links = (linked & (member @ member.T == 0)) @ copies
        root = node.copy()
        while len(root):
            least = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        return pa.table({"node": node, "links": links.astype(np.int64), "root": root})

    return compared


def near_vectors(
    embeddings: DataFrame, threshold: float = 0.9, trees: int = 8, leaf_size: int = 1000, spill: float = 0.02,
    sample: int = 20_000, seed: int = 11, group: int = GROUP,
) -> DataFrame:
    """One row per vector row: vec_id, n_links, component_id and kept.

    Vectors link if their cosine in double precision is at least ``threshold``.
    component_id is the smallest vec_id reachable by links. Each vector length
    has a forest of its own, as only vectors of one length link; together they
    are fitted on at most about ``sample`` vectors, and all vectors are indexed.
    Leaves that hold more than ``group`` vectors are compared in blocks. Null and
    zero vectors and those with null or non-finite components link with nothing.
    Empty tables give an empty result.
    """
    vector = F.col("embedding")
    marked = embeddings.select(
        "vec_id", F.when(_usable(vector), vector).alias("vector"),
    ).withColumn("hash", F.xxhash64("vector")).withColumn("check", F.xxhash64(F.lit(5), "vector"))
    rows = marked.select("vec_id", F.col("vector").isNotNull().alias("usable"), "hash", "check")
    distinct = marked.where(F.col("vector").isNotNull()).groupBy("hash", "check").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    nodes = saved(distinct.withColumn("node", F.monotonically_increasing_id()), "vector-nodes")
    every = nodes.count() // sample + 1
    chosen = nodes.where(F.pmod(F.xxhash64(F.lit(seed), "hash"), F.lit(every)) == 0).select("vector").toArrow()["vector"]
    lengths = pc.list_value_length(chosen)
    forests = {
        n: fit_forest(unit(_matrix(chosen.filter(pc.equal(lengths, n)))), 1 / every, trees, leaf_size, spill, seed)
        for n in lengths.unique().to_pylist()
    }
    links = saved(_leaf_links(nodes.select("node", "copies", "vector"), forests, threshold, group), "vector-links")
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = saved(nodes.select("node", "first").join(roots, "node"), "linked-vectors")
    components = linked.join(linked.groupBy("root").agg(F.min("first").alias("component")), "root").select("node", "component")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = nodes.drop("vector").join(counts, "node", "left").join(components, "node", "left").select(
        F.col("hash").alias("h"), F.col("check").alias("c"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(found, F.col("usable") & (F.col("hash") == F.col("h")) & (F.col("check") == F.col("c")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"),
    )


def _leaf_links(nodes: DataFrame, forests: dict[int, list[Split | int]], threshold: float, group: int) -> DataFrame:
    """Links within the leaves; vectors of a length without a forest share one leaf."""
    shared = nodes.sparkSession.sparkContext.broadcast(forests)

    def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Scalar]]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            yield from ((batch.filter(pc.equal(lengths, n)), n) for n in lengths.unique())

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, length in by_length(batches):
            vectors = unit(_matrix(batch["vector"]))
            found = [x for tree in shared.value.get(length.as_py(), [0]) for x in leaves_of(tree, vectors, np.arange(len(vectors)))]
            leaf = np.repeat([x for x, _ in found], [len(r) for _, r in found])
            row = np.concatenate([r for _, r in found])
            order = np.lexsort((leaf, row))
            offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(vectors)))])
            leaves = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(leaf[order], pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["copies"], batch["vector"], leaves], ["node", "copies", "vector", "leaves"])

    kind = nodes.schema["vector"].dataType.simpleString()
    indexed = saved(nodes.mapInArrow(placed, f"node long, copies long, vector {kind}, leaves array<int>"), "vector-leaves")
    indexed = indexed.withColumn("length", F.size("vector"))
    sizes = indexed.select("length", F.explode("leaves").alias("leaf")).groupBy("length", "leaf").agg(F.ceil(F.count("*") / group).cast("int").alias("blocks"))
    members = indexed.select("*", F.explode("leaves").alias("leaf")).join(saved(sizes, "leaf-sizes"), ["length", "leaf"])
    spread = in_blocks(members, "blocks", "node")
    return spread.groupBy("length", "leaf", "low", "high").applyInArrow(_compare(threshold), "node long, links long, root long")


def group_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links all embeddings with a cosine of at least 0.9 and keeps one of each group."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

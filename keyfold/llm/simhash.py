"""Near duplicates by SimHash fingerprints within a few bits of each other.

A fingerprint is cut into so few segments that, of two fingerprints within the
distance, one segment differs by at most one bit. Each segment is indexed once
per bit with that bit left out, so such segments share an entry. Fingerprints
that meet under an entry are verified in full. Equal fingerprints are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.components import connected_components, in_blocks
from keyfold.llm.saved import saved

BITS = 64
GROUP = 20_000
EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles; without words 0.

    Words are separated by ASCII white space, with A-Z in lower case. A bit is
    set if more than half of the shingles' XXH64 values (seed 42) have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, last, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 5) -> Column:
    """``fingerprint`` as a column."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return hashed(text)


def segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, end bit) of the segments: one of them differs by at most one bit."""
    n = distance // 2 + 1
    return [(BITS * i // n, BITS * (i + 1) // n) for i in range(n)]


def _entries(value: Column, distance: int, skip: bool) -> Column:
    """One key per segment, or with ``skip`` one per bit, its segment without that bit."""
    keys = []
    for first, end in segments(distance):
        mask = ((1 << (end - first)) - 1) << first
        for bit in range(first, end if skip else first + 1):
            held = mask & ~(1 << bit) if skip else mask
            signed = held - (1 << BITS) if held >> 63 else held
            keys.append(F.struct(F.lit(bit).alias("bit"), value.bitwiseAND(F.lit(signed)).alias("rest")))
    return F.explode(F.array(*keys))


def _group_edges(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all members connected within the group, one per member at most.

    Each member taken from the queue is compared with those not reached yet, so
    a tight cluster costs about one comparison per member. Members of the same
    side of a block pairing have met elsewhere and are compared again at no loss.
    """
    left = values
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = np.bitwise_count(left ^ one) <= distance
            if near.any():
                found = left[near]
                yield np.full(len(found), one), found
                queue.extend(found)
                left = left[~near]


def _link(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints that stand next to each other under the same key."""
    close = 4

    def edges(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, values = rows[:, :-1], rows[:, -1].astype(np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        sizes = np.diff(np.append(starts, len(keys)))
        run = np.repeat(np.arange(len(starts)), sizes)
        small = np.repeat(sizes <= close, sizes)
        pairs = []
        for step in range(1, close):
            a, b = values[:-step], values[step:]
            hit = (run[:-step] == run[step:]) & small[step:] & (np.bitwise_count(a ^ b) <= distance)
            pairs.append((a[hit], b[hit]))
        for at in np.flatnonzero(sizes > close):
            pairs.extend(_group_edges(values[starts[at] : starts[at] + sizes[at]], distance))
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (values[:0], values[:0])
        if len(a):
            unique = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(unique[:, 0]), pa.array(unique[:, 1])], schema=EDGES)

    held: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
        if not len(rows):
            continue
        change = np.flatnonzero((rows[:, :-1] != rows[-1, :-1]).any(axis=1))
        cut = change[-1] + 1 if len(change) else 0
        if held and (cut or (held[-1][-1, :-1] != rows[0, :-1]).any()):
            done = np.concatenate([*held, rows[:cut]])
            yield from edges(done)
            held = [rows[cut:]]
        elif cut:
            yield from edges(rows[:cut])
            held = [rows[cut:]]
        else:
            held.append(rows)
    if held:
        done = np.concatenate(held)
        yield from edges(done)


def link_fingerprints(values: DataFrame, distance: int, group: int = GROUP) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values within ``distance`` bits.

    A key shared by more than ``group`` values is spread over blocks, compared
    pair by pair of blocks, so that no task holds all of it.
    """
    value = F.col("fingerprint")
    crowded = values.select(_entries(value, distance, skip=False).alias("key")).groupBy("key").agg(F.count("*").alias("n"))
    crowded = crowded.where(F.col("n") * 2 > group).select(
        "n", F.explode(F.array(*[F.struct(
            F.lit(bit).alias("bit"), F.col("key.rest").bitwiseAND(F.lit(~(1 << bit) if bit < 63 else (1 << 63) - 1)).alias("rest"), (
                F.col("key.bit") == first).alias("own"))
            for first, end in segments(distance) for bit in range(first, end)])).alias("k"),
    ).where("k.own")
    crowded = saved(
        crowded.groupBy("k.bit", "k.rest").agg(F.ceil(F.sum("n") * 2 / group).cast("int").alias("blocks")), "crowded-keys"
    )
    index = values.select("fingerprint", _entries(value, distance, skip=True).alias("key")).select("key.bit", "key.rest", "fingerprint")
    spread = in_blocks(
        index.join(crowded, ["bit", "rest"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))), "blocks", "fingerprint"
    )
    keys = ["bit", "rest", "low", "high"]
    sorted_index = spread.select(*keys, "fingerprint").repartition(*keys).sortWithinPartitions(*keys)
    return sorted_index.mapInArrow(lambda batches: _link(batches, distance), "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 5, distance: int = 4) -> DataFrame:
    """One row per document row: doc_id, fingerprint (long) and component_id.

    component_id is the smallest doc_id reachable through fingerprints within
    ``distance`` bits. Null and empty texts have fingerprint 0 and link like any
    other; a null doc_id never names a component unless all its members are
    null. An empty table gives an empty result.
    """
    marked = saved(documents.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    values = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(values, distance)).withColumnRenamed("node", "fingerprint")
    linked = saved(values.join(roots, "fingerprint"), "linked-fingerprints")
    firsts = linked.groupBy("root").agg(F.min("first").alias("component"))
    joined = linked.join(firsts, "root").select("fingerprint", "component")
    named = values.join(joined, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = 5, distance: int = 4) -> DataFrame:
    """The documents with one row left of each group of near duplicates: that with the smallest doc_id, null last.

    Rows are told apart by doc_id and text, so different texts stay whether they
    have an id, share one or have none.
    """
    text = F.col("text")
    key = {"__id": F.col("doc_id"), "__hash": F.xxhash64(text), "__check": F.xxhash64(F.lit(5), text)}
    row = F.struct(F.col("doc_id").isNull().alias("__last"), *[c.alias(n) for n, c in key.items()])
    marked = saved(documents.select(row.alias("row"), simhash(text, shingle).alias("fingerprint")), "fingerprints")
    values = saved(marked.groupBy("fingerprint").agg(F.min("row").alias("first")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(values, distance)).withColumnRenamed("node", "fingerprint")
    grouped = values.join(roots, "fingerprint", "left").groupBy(F.coalesce("root", "fingerprint").alias("group"))
    kept = grouped.agg(F.min("first").alias("first")).select("first.*")
    same = [c.eqNullSafe(F.col(n)) for n, c in key.items()]
    return documents.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups the whole corpus into near duplicates by four-word shingles and at most four differing bits."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

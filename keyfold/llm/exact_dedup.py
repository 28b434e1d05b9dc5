"""Exact duplicates through an extendible-hash index on shared files.

Each task first folds the copies among its own rows into one entry and writes
the entries to shared files. A directory over the leading bits of the text
hashes says which bucket an entry belongs to: it doubles as long as a bucket
holds too many keys, and only such buckets split. One task owns each bucket.
It reads the bucket's entries in key order, chains texts that share a hash and
compares their bytes, so a hash collision never joins different texts.

A text that fills a third of the corpus reaches its owner as one entry per
task, whatever its number of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.saved import saved
from keyfold.sources.side_tables import broadcast_if_small

CAPACITY = 16_384
KEY_BITS = 63
# Text that a task holds at most while it looks for copies among its own rows.
HELD_BYTES = 64 << 20
# Directory slots that are sent to every task, 16 bytes each; a larger directory is joined by a shuffle.
SENT_SLOTS = 4_000_000
ENTRIES = pa.schema([
    ("entry", pa.int64()), ("key", pa.int64()), ("text", pa.binary()), ("text_sha256", pa.string()),
    ("first", pa.int64()), ("ids", pa.list_(pa.int64())),
])
GROUPS = pa.schema([("entry", pa.int64()), ("keep_id", pa.int64()), ("keep_entry", pa.int64()), ("group_size", pa.int64())])


def squeezed(text: bytes | None) -> bytes:
    """The text with each run of ASCII white space replaced by one space."""
    if not text:
        return b""
    words = text.split()
    before = b" " if text[:1].isspace() else b""
    return before + b" ".join(words) + (b" " if words and text[-1:].isspace() else b"")


def _fold_copies(batches: Iterator[pa.RecordBatch], key_bits: int) -> Iterator[pa.RecordBatch]:
    """One entry per text among the rows a task holds at a time, with the ids of its rows, nulls last."""
    entry = TaskContext.get().partitionId() << 33
    held: dict[bytes, list[int | None]] = {}

    def entries() -> pa.RecordBatch:
        nonlocal entry
        rows = []
        for text, ids in held.items():
            ids.sort(key=lambda i: (i is None, i))
            key = xxhash.xxh64_intdigest(text) >> (64 - key_bits)
            rows.append((entry, key, text, hashlib.sha256(text).hexdigest(), ids[0], ids))
            entry += 1
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ENTRIES)], schema=ENTRIES)

    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = squeezed(text.as_py())
            if text in held:
                held[text].append(doc_id)
                continue
            if held and size + len(text) > HELD_BYTES:
                yield entries()
                held, size = {}, 0
            held[text] = [doc_id]
            size += len(text)
    if held:
        yield entries()


def build_directory(keys: DataFrame, capacity: int = CAPACITY, key_bits: int = KEY_BITS) -> tuple[int, DataFrame]:
    """Global depth, and the bucket of every ``slot``: the keys' leading bits at that depth.

    ``keys`` has one row per distinct ``key``. It is counted by prefix at the
    depth where buckets are about full; while one holds more than ``capacity``
    keys the directory doubles and such buckets split in two. Buckets that were
    not split are named by several slots.
    """
    def prefix(depth: int) -> Column:
        return F.shiftright("key", key_bits - depth)

    depth = min(max(keys.count() - 1, 0) // capacity, (1 << key_bits) - 1).bit_length()
    counted = keys.groupBy(prefix(depth).alias("bucket")).agg(F.count("*").alias("n"))
    buckets = saved(counted.withColumn("depth", F.lit(depth)), "buckets")
    overfull = (F.col("n") > capacity) & (F.col("depth") == F.lit(depth))
    while depth < key_bits and not buckets.where(overfull).isEmpty():
        split = buckets.where(overfull).select(F.col("bucket").alias("parent"))
        halves = keys.groupBy(prefix(depth + 1).alias("bucket")).agg(F.count("*").alias("n"))
        halves = halves.join(split, F.shiftright("bucket", 1) == F.col("parent"), "left_semi")
        buckets = saved(buckets.where(~overfull).union(halves.withColumn("depth", F.lit(depth + 1))), "buckets")
        depth += 1
        overfull = (F.col("n") > capacity) & (F.col("depth") == F.lit(depth))
    first = F.expr(f"shiftleft(bucket, {depth} - depth)")
    last = F.expr(f"shiftleft(bucket + 1, {depth} - depth) - 1")
    slots = buckets.select(F.explode(F.sequence(first, last)).alias("slot"), F.struct("depth", "bucket").alias("bucket"))
    return depth, saved(slots, "directory")


def _group_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The group of every entry; entries come in key order.

    Only the chain of the current key is held: its different texts, each with
    its first row, its number of rows and its entries.
    """
    current, chain, done = None, [], []

    def finish() -> None:
        for _, (without_id, keep_id, keep_entry), size, entries in chain:
            done.extend((e, None if without_id else keep_id, keep_entry, size) for e in entries)

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), GROUPS)], schema=GROUPS)

    for batch in batches:
        key, text, first, entry, rows = (batch.column(i) for i in range(5))
        for k, t, i, e, n in zip(key.to_pylist(), text, first.to_pylist(), entry.to_pylist(), rows.to_pylist()):
            if k != current:
                finish()
                current, chain = k, []
            t, row = t.as_py(), (i is None, i or 0, e)
            same = next((link for link in chain if link[0] == t), None)
            if same is None:
                chain.append([t, row, n, [e]])
            else:
                same[1] = min(same[1], row)
                same[2] += n
                same[3].append(e)
        if done:
            yield found()
            done = []
    finish()
    if done:
        yield found()


def exact_duplicates(documents: DataFrame, capacity: int = CAPACITY, key_bits: int = KEY_BITS) -> DataFrame:
    """One row per document row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are the same after each run of ASCII white space
    is replaced by one space; a null text counts as empty. Of equal texts the row
    with the smallest doc_id stays, a null doc_id last; where rows repeat that
    doc_id, one of them. ``keep_id`` is null only where no row of the group has
    an id. Other columns are ignored; an empty table gives an empty result.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    schema = "entry long, key long, text binary, text_sha256 string, first long, ids array<long>"
    entries = saved(rows.mapInArrow(lambda b: _fold_copies(b, key_bits), schema), "dedup-entries")
    depth, directory = build_directory(saved(entries.select("key").distinct(), "dedup-keys"), capacity, key_bits)
    placed = entries.withColumn("slot", F.shiftright("key", key_bits - depth)).join(
        broadcast_if_small(directory, SENT_SLOTS), "slot"
    )
    owned = placed.select("bucket", "key", "text", "first", "entry", F.size("ids").cast("long").alias("n"))
    in_order = owned.repartition("bucket").sortWithinPartitions("bucket", "key").drop("bucket")
    groups = saved(
        in_order.mapInArrow(_group_texts, "entry long, keep_id long, keep_entry long, group_size long"), "dedup-groups"
    )
    members = entries.select("entry", "ids", "text_sha256").join(groups, "entry")
    each = members.select("*", F.posexplode("ids").alias("at", "doc_id"))
    kept = (F.col("entry") == F.col("keep_entry")) & (F.col("at") == 0)
    return each.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def dedup_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Finds the exact copies in the whole corpus and names the document that stays of each group."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))

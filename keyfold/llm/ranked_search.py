"""Ranked lexical search: the best documents for each item of a set of queries.

Documents are read once to count the terms that the items ask for. A block of
documents is then searched item by item. The presence of each term sets one bit
in the documents that hold it, which groups them by the set of terms they match.
A group's best possible score is the sum of its terms' best ones. Groups are
scored from the highest bound down, until the rest cannot reach the last place.

Scores are whole numbers, so every order of adding gives the same ranking.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.saved import saved

# Text of the items that are searched for in one pass over the documents.
ITEM_BYTES = 8 << 20
# Documents that are searched at once, and how many term counts they may hold together.
BLOCK_DOCUMENTS = 1 << 16
BLOCK_COUNTS = 1 << 22
# Term separators (ASCII other than letters and digits) become spaces, A-Z lower case.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
COUNTS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
HITS = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(PLAIN).split()


def _count_terms(batches: Iterator[pa.RecordBatch], number: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document its number of terms and how often each numbered one occurs."""
    for batch in batches:
        rows = []
        for text in batch.column(1):
            found = terms(text.as_py())
            counts = Counter(found)
            asked = counts.keys() & number.keys()
            rows.append((len(found), [number[t] for t in asked], [counts[t] for t in asked]))
        columns = [batch.column(0), *[pa.array(c, f.type) for c, f in zip(zip(*rows), list(COUNTS)[1:])]]
        if rows:
            yield pa.RecordBatch.from_arrays(columns, schema=COUNTS)


class Block:
    """A block of documents with the score that each of its terms adds."""

    def __init__(self, batches: list[pa.RecordBatch], weights: np.ndarray, documents: int, terms: int):
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, n, held, counts = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns)
        self.ids = ids
        sizes = np.diff(held.offsets.to_numpy())
        doc = np.repeat(np.arange(len(sizes)), sizes)
        term, tf = held.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)
        length = 10 + 90 * n.to_numpy() * documents // max(terms, 1)
        added = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
        order = np.lexsort((doc, term))
        self.term, self.doc, self.added = term[order], doc[order], added[order]
        self.starts = np.searchsorted(self.term, np.arange(len(weights) + 1))
        self.size = len(sizes)

    def masks(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct sets of asked terms that documents match, as bits by group, and the group of each document."""
        group, kinds = np.zeros(self.size, np.int64), np.zeros((1, 0), np.uint64)
        for at in range(0, len(asked), 64):
            mask = np.zeros(self.size, np.uint64)
            for bit, t in enumerate(asked[at : at + 64]):
                mask[self.doc[self.starts[t] : self.starts[t + 1]]] |= np.uint64(1 << bit)
            values, part = np.unique(mask, return_inverse=True)
            joint, group = np.unique(group * len(values) + part, return_inverse=True)
            kinds = np.column_stack([kinds[joint // len(values)], values[joint % len(values)]])
        return kinds, group

    def bounds(self, asked: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """The highest score that a document of each group could have."""
        best = np.array([self.added[self.starts[t] : self.starts[t + 1]].max(initial=0) for t in asked])
        bounds = np.zeros(len(kinds), np.int64)
        for column in range(kinds.shape[1]):
            parts = np.ascontiguousarray(kinds[:, column]).astype("<u8").view(np.uint8).reshape(-1, 8)
            for byte in range(8):
                eight = best[column * 64 + byte * 8 :][:8]
                bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")[:, : len(eight)]
                bounds += (bits.astype(np.int64) @ eight)[parts[:, byte]]
        return bounds

    def scores(self, asked: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The scores of the given documents."""
        total = np.zeros(len(docs), np.int64)
        for t in asked:
            held, added = self.doc[self.starts[t] : self.starts[t + 1]], self.added[self.starts[t] : self.starts[t + 1]]
            if len(held):
                at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                total += np.where(held[at] == docs, added[at], 0)
        return total

    def search(self, asked: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that hold all of the block's best ``k`` of at least ``floor``, ties included."""
        kinds, group = self.masks(asked)
        bounds = self.bounds(asked, kinds)
        order = np.argsort(-bounds, kind="stable")
        members = np.argsort(group, kind="stable")
        firsts = np.searchsorted(group[members], np.arange(len(kinds) + 1))
        docs, scores, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 4 * k
        while at < len(order) and bounds[order[at]] >= max(floor, 1):
            # Groups are taken in growing steps; those below the last place cannot matter any more.
            taken = order[at : at + step]
            taken = taken[bounds[taken] >= max(floor, 1)]
            found = np.concatenate([members[firsts[g] : firsts[g + 1]] for g in taken])
            docs, scores = np.concatenate([docs, found]), np.concatenate([scores, self.scores(asked, found)])
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            good = scores >= max(floor, 1)
            docs, scores, at, step = docs[good], scores[good], at + step, step * 2
        return docs, scores


def _search(
    batches: Iterator[pa.RecordBatch], items: list[np.ndarray], weights: np.ndarray, documents: int, terms: int, k: int
) -> Iterator[pa.RecordBatch]:
    """The best ``k`` documents of a task for each item."""
    best: list[list[tuple]] = [[] for _ in items]

    def take(held: list[pa.RecordBatch]) -> None:
        block = Block(held, weights, documents, terms)
        for item, asked in enumerate(items):
            last = -best[item][-1][0] if len(best[item]) == k else 0
            docs, scores = block.search(asked, k, last)
            ids = block.ids.take(pa.array(docs)).to_pylist()
            new = [(-s, i is None, i or 0) for s, i in zip(scores.tolist(), ids)]
            best[item] = sorted(best[item] + new)[:k]

    held, rows, counts = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows, counts = rows + len(batch), counts + len(batch.column(2).flatten())
        if rows >= BLOCK_DOCUMENTS or counts >= BLOCK_COUNTS:
            take(held)
            held, rows, counts = [], 0, 0
    if rows:
        take(held)
    found = [(item, None if bare else i, -s) for item, hits in enumerate(best) for s, bare, i in hits]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), HITS)], schema=HITS)


def _rank_block(rows: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents for a block of items that is small enough for every task."""
    spark = rows.sparkSession
    asked = [(r["item_id"], sorted({t for text in r["texts"] for t in terms(text)})) for r in items.collect()]
    number = {t: i for i, t in enumerate(sorted({t for _, found in asked for t in found}))}
    sent = spark.sparkContext.broadcast(number)
    counted = saved(
        rows.mapInArrow(lambda b: _count_terms(b, sent.value), "doc_id long, n long, terms array<int>, counts array<int>"),
        "term-counts",
    )
    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df.get(t, 0) + 1))) for t in range(len(number))]
    query = spark.sparkContext.broadcast(
        (np.array(weights, np.int64), [np.array([number[t] for t in found], np.int64) for _, found in asked])
    )
    hits = counted.mapInArrow(
        lambda b: _search(b, query.value[1], query.value[0], documents, total, k), "item int, doc_id long, score long"
    )
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(asked)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = saved(hits.withColumn("rank", place).where(F.col("rank") <= k), "ranked-documents")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, k: int = 10, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank from 1, doc_id and score.

    A term counts more the fewer documents hold it, and less the longer the
    document. Ties go to the smaller doc_id, null last; repeated rows are ranked
    each for itself. Items that share an item_id, a null one too, are one item
    with the terms of all their texts. Documents without any term of an item are
    not listed, so null and empty texts never are, and an empty table on either
    side gives an empty result. The items are taken in blocks of bounded size,
    each searched for in a pass of its own.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 2 * size // item_bytes + 1
    grouped = items.select("item_id", F.col("text").cast("binary").alias("text")).groupBy("item_id").agg(
        F.collect_set("text").alias("texts")
    )
    of = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    blocks = [_rank_block(rows, grouped.where(of == b), k) for b in range(n_blocks)]
    result = blocks[0]
    for block in blocks[1:]:
        result = result.union(block)
    return result


def rank_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ranks the whole corpus for every benchmark item and returns each item's ten best documents."""
    found = search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(F.col("item_id").cast("string"), "rank", "doc_id", "score")

"""Find passages of benchmark items in documents.

All windows of the normalised items go into one Aho-Corasick automaton, which
reads each normalised document once. Matched words are mapped back to their
place in the original text. The benchmark is a stated query set: it is taken in
blocks of bounded size, so that an automaton fits each executor whatever the
size of the benchmark.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.saved import saved

BLOCK_BYTES = 32 << 20
WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
# Bytes outside words become spaces, A-Z lower case.
PLAIN = bytes(b if chr(b).isdigit() or b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() and b < 0x80 else 0x20 for b in range(256))
FOUND = "struct<n_words:long,hits:array<struct<word:int,start:int,end:int>>,items:array<string>>"
HIT = pa.struct([("word", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
ARROW_FOUND = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(HIT)), ("items", pa.list_(pa.string()))])


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(PLAIN).split()


def _joined(parts: list[bytes]) -> str:
    return b" ".join([b"", *parts, b""]).decode("latin-1")


def build_automaton(items: list[tuple[str | None, str | None]], window: int) -> ahocorasick.Automaton:
    """Matches every run of ``window`` words of an item, or the whole of a shorter item."""
    holders: dict[str, set] = defaultdict(set)
    sizes: dict[str, int] = {}
    for item_id, text in items:
        parts = words(text)
        for i in range(max(len(parts) - window + 1, min(len(parts), 1))):
            key = _joined(parts[i : i + window])
            holders[key].add(item_id)
            sizes[key] = min(window, len(parts))
    automaton = ahocorasick.Automaton()
    for key, ids in holders.items():
        automaton.add_word(key, (len(key), sizes[key], tuple(i for i in ids if i is not None)))
    automaton.make_automaton()
    return automaton


def find_items(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, list[tuple[int, int, int]], list[str]]:
    """Number of words, the hit ones as (word, start, end) in the original, and the items found."""
    parts = words(text)
    found = list(automaton.iter(_joined(parts))) if parts and len(automaton) else []
    if not found:
        return len(parts), [], []
    starts = np.cumsum([0] + [len(w) + 1 for w in parts[:-1]])
    hit = np.zeros(len(parts) + 1, np.int64)
    ends, lengths, counts = np.array([(end, length, n) for end, (length, n, _) in found]).T
    first = np.searchsorted(starts, ends + 1 - lengths)
    np.add.at(hit, first, 1)
    np.add.at(hit, first + counts, -1)
    places = np.flatnonzero(np.cumsum(hit))
    spans = [m.span() for m in WORD.finditer(text)]
    return len(parts), [(int(i), *spans[i]) for i in places], sorted({i for _, (_, _, ids) in found for i in ids})


def _matcher(items: DataFrame, window: int) -> Callable[[Column], Column]:
    """A column function that finds one block of the benchmark in a text."""
    block = items.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])

    @F.arrow_udf(FOUND)
    def matched(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton(block.value, window)
        for batch in texts:
            yield pa.array([find_items(automaton, t.as_py()) for t in batch], ARROW_FOUND)

    return matched.asNondeterministic()


def _merged(lists: Column) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(lists)))


def with_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES, found: str = "found"
) -> DataFrame:
    """The documents with a column ``found``: n_words, ``hits`` and the ``items`` found, sorted.

    ``hits`` has each document word inside a matched window with its start and
    end in the original text. Items without words match nothing; items without
    an id are matched but not listed. Null texts have no words. An empty
    benchmark finds nothing; no documents give an empty result. An own column
    with the name given as ``found`` is replaced. A benchmark of several blocks
    takes a pass over the texts for each, so a task never holds more than one.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    blocks = [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == b) for b in range(n_blocks)]
    text = F.col("text")
    marked = documents.withColumn(found, _matcher(blocks[0], window)(text))
    if n_blocks == 1:
        return marked
    same = [F.xxhash64(text).alias("__of"), F.xxhash64(F.lit(5), text).alias("__check")]
    passes = [
        saved(documents.select(*same, _matcher(block, window)(text).alias("__more")).where(F.size("__more.hits") > 0), "passages")
        for block in blocks[1:]
    ]
    more = reduce(DataFrame.union, passes).groupBy("__of", "__check").agg(
        _merged(F.collect_set("__more.hits")).alias("__hits"), _merged(F.collect_set("__more.items")).alias("__items")
    )
    joined = marked.join(more, (F.xxhash64(text) == F.col("__of")) & (F.xxhash64(F.lit(5), text) == F.col("__check")), "left")
    own = F.col(found)
    every = F.struct(own["n_words"].alias("n_words"), *[
        F.when(F.col(f"__{f}").isNull(), own[f]).otherwise(_merged(F.array(own[f], F.col(f"__{f}")))).alias(f) for f in ("hits", "items")
    ])
    return joined.withColumn(found, every).drop("__of", "__check", "__hits", "__items")


def check_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compares the whole corpus with the whole benchmark and lists what each document contains of it."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_contamination(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id", "found.*")
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )

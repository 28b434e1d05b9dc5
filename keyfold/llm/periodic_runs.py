"""Find passages that repeat the same words over and over, and cut them to one repetition.

Periods are taken by octave, from h to 2h - 1 words. For each octave a document
falls into overlapping tiles around boundaries that stand 2h words apart, so that
every run of such a period crosses a boundary. A tile is solved on its own: two
Z-functions at its boundary say, for each period, how far the words before and
after it keep repeating. A run longer than a tile leaves one fragment in each.
Only fragments are shuffled, by document and period, and stitched to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.saved import saved

# A run has at least so many repetitions and so many words.
REPEATS = 4
SHORTEST = 6
# Words that a tile must see repeated after its boundary before it is solved.
GRAM = 3
FRAGMENTS = pa.schema([(n, pa.int64()) for n in ("doc_id", "version", "period", "first", "last")])


def word_numbers(text: bytes | None) -> np.ndarray:
    """The text's words, separated by ASCII white space, as numbers that are equal for equal words only."""
    words = (text or b"").split()
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words))


def least_stretch(period: int) -> int:
    """How many words in a row must equal the one a period later for a run of that period."""
    return max(REPEATS * period, SHORTEST) - period


def z_function(values: list[int]) -> list[int]:
    """For each place, how many values from there on equal those from the start on."""
    n = len(values)
    z = [n] * min(n, 1) + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and values[k] == values[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


@lru_cache(maxsize=1 << 16)
def shorter_periods(period: int) -> tuple[int, ...]:
    """The period divided by each of its prime factors."""
    found, rest, factor = [], period, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            found.append(period // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return (*found, period // rest) if rest > 1 else tuple(found)


def promising_tiles(ids: np.ndarray, h: int) -> Iterator[tuple[int, list[int]]]:
    """Boundaries, and periods from h to 2h - 1 whose next words repeat there.

    A run covers a whole period before or after each boundary in it, so a few
    words of that period are compared as well. This only saves work: the tile
    decides.
    """
    step = 2 * h
    grams = (ids[:-2] << 42) + (ids[1:-1] << 21) + ids[2:]
    rows = -(-len(grams) // step)
    padded = np.full(rows * step + h, -1)
    padded[: len(grams)] = grams
    at, period = np.nonzero(padded[h:].reshape(rows, step)[:, :h] == padded[: rows * step : step, None])
    if not len(at):
        return
    at, period = at * step, period + h
    after, before = np.ones(len(at), bool), np.ones(len(at), bool)
    for part in (3, 2, 1):
        ahead, behind = at + period * part // 4, at - period * part // 4
        after &= ids[np.minimum(ahead, len(ids) - 1)] == ids[np.minimum(ahead + period, len(ids) - 1)]
        before &= (behind >= 0) & (ids[np.maximum(behind, 0)] == ids[np.minimum(behind + period, len(ids) - 1)])
    pairs = np.column_stack([at, period])[after | before].tolist()
    for boundary, found in groupby(pairs, key=lambda pair: pair[0]):
        yield boundary, [q for _, q in found]


def solve_tile(ids: np.ndarray, boundary: int, periods: list[int], h: int) -> Iterator[tuple[int, int, int]]:
    """(period, first, last) for each of the periods that repeats at the boundary.

    Each word from ``first`` to before ``last`` equals the one a period later.
    The tile reaches back to the boundary before it and a few words past the next
    one. Stretches that end inside the tile and are too short for a run are left
    out, and so are periods that are themselves repetitions of a shorter one.
    """
    step = 2 * h
    reach = step + GRAM - 1
    start, end = max(boundary - step, 0), min(boundary + step, len(ids))
    forward = z_function(ids[boundary : boundary + reach + step].tolist())
    back = ids[start:end][::-1].tolist()
    backward = z_function([*back[end - boundary :], -1, *back])
    for q in periods:
        if q >= len(forward) or not forward[q] or any(forward[p] >= q - p for p in shorter_periods(q) if p < q):
            continue
        left, right = backward[boundary - start + 1 + end - boundary - q], min(forward[q], reach)
        if left + right >= least_stretch(q) or left == step or right == reach:
            yield q, boundary - left, boundary + right


def fragments(ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The fragments of all runs in a document, from the tiles of every octave."""
    h = 1
    while max(REPEATS * h, SHORTEST) <= len(ids):
        for boundary, periods in promising_tiles(ids, h):
            yield from solve_tile(ids, boundary, periods, h)
        h *= 2


def _find_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_id, version, text = batch.columns
        for d, v, t in zip(doc_id.to_pylist(), version.to_pylist(), text):
            rows = [(d, v, *found) for found in fragments(word_numbers(t.as_py()))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=FRAGMENTS)


def stitched(found: DataFrame) -> DataFrame:
    """Whole runs from fragments: doc_id, version, and ``runs`` as (start, period, length) in order."""
    stretch = ["doc_id", "version", "period"]
    in_order = Window.partitionBy(*stretch).orderBy("first")
    gap = F.col("first") > F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parts = found.withColumn("gap", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("part", F.sum("gap").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = parts.groupBy(*stretch, "part").agg(F.min("first").alias("start"), F.max("last").alias("last"))
    length = F.col("last") - F.col("start") + F.col("period")
    least = F.greatest(F.lit(SHORTEST), REPEATS * F.col("period"))
    runs = whole.withColumn("length", length).where(F.col("length") >= least)
    return runs.groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def collapsed(text: Column, runs: Column) -> Column:
    """The text's words joined by single spaces, each run cut to its first repetition."""

    @F.arrow_udf("string")
    def joined(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, r in zip(texts, found):
            words = (t.as_py() or b"").split()
            if r.is_valid and len(r):
                keep = np.ones(len(words), bool)
                for run in r.as_py():
                    keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            out.append(b" ".join(words))
        return pa.array(out, pa.binary()).cast(pa.string())

    return joined(text.cast("binary"), runs)


def without_repetition(documents: DataFrame) -> DataFrame:
    """One row per document row: doc_id, ``runs`` and the ``collapsed`` text.

    A run is a stretch of words with the smallest period that repeats it, of at
    least four repetitions and six words, which no neighbouring word extends. It
    is given by its first word's number, its period and its length in words;
    ``runs`` is empty where there is none. Null and empty texts have no words and
    collapse to an empty text. Rows are told apart by doc_id and text, so ids may
    be null or repeat. Other columns are ignored; an empty table gives an empty
    result.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    read = rows.withColumn("text", F.col("text").cast("binary"))
    found = saved(read.mapInArrow(_find_fragments, "doc_id long, version long, period long, first long, last long"), "run-fragments")
    runs = saved(stitched(found), "runs").select(F.col("doc_id").alias("of"), F.col("version").alias("of_version"), "runs")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    # Always dealt by document, so that a corpus with many runs is joined as one with few.
    whole = rows.join(runs.hint("merge"), same, "left")
    none = F.array().cast(runs.schema["runs"].dataType)
    return whole.select("doc_id", F.coalesce("runs", none).alias("runs"), collapsed(F.col("text"), F.col("runs")).alias("collapsed"))

"""Score texts with a small gated recurrent language model.

Words are counted over the whole training corpus. The most frequent ones are
symbols of the network, in classes of similar frequency; all others share a
symbol with words of like ending, among which the corpus counts decide.
The network is trained by truncated backpropagation: first on a small sample,
then by every partition on all its training texts, and the partitions' weights
are averaged. Its state runs through a whole text, however long.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.byte_bpe import batched, rows
from keyfold.llm.saved import saved

END = b""
ENDINGS = 32
SMALLEST = 16  # words of an output class; later classes grow, as their words are rarer
GROWTH = 10
WINDOW = 32
LIMIT = 80.0  # bound of a state's weighted sum in the output layers: exp(80) fits single precision
START = 2_000_000  # symbols read before the partitions take over; small samples repeat
CHUNK = 4_000_000  # symbols laid out at once, so that few lanes run alone through the longest texts


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end token."""
    return [*(text or "").encode().lower().split(), END]


def ending(word: bytes) -> int:
    """Class of a word outside the network's vocabulary, by its last three bytes."""
    return zlib.crc32(word[-3:]) % ENDINGS


@dataclass
class Vocabulary:
    """The common words by falling count, the first ``frequent`` of them known to the network."""

    places: dict[bytes, int]
    counts: np.ndarray
    frequent: int
    n_tokens: int
    n_words: int
    class_sizes: np.ndarray  # (tokens + distinct words + 1) of each ending class

    def __post_init__(self) -> None:
        self.symbols = np.arange(len(self.places))
        for word, place in self.places.items():
            if place >= self.frequent:
                self.symbols[place] = self.frequent + ending(word)

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The text's symbols, the places of its words (-1: not common), and the words without a place."""
        words = tokens(text)
        get = self.places.get
        places = np.fromiter(map(get, words, repeat(-1)), np.int64, len(words))
        symbols = self.symbols[places]
        missing = np.flatnonzero(places < 0)
        rare = [words[i] for i in missing]
        symbols[missing] = [self.frequent + ending(w) for w in rare]
        return symbols, places, rare


def count_words(documents: DataFrame, held: int = 300_000) -> DataFrame:
    """``word`` (bytes, the end token empty) and its number ``n`` over all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def parts() -> Iterator[pa.RecordBatch]:
            items = iter(counts.items())
            while part := list(islice(items, 50_000)):
                words, n = zip(*part, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n, pa.int64())], ["word", "n"])

        for (text,) in rows(batches):
            counts.update(tokens(text))
            if len(counts) > held:
                yield from parts()
                counts.clear()
        yield from parts()

    parts = documents.select("text").mapInArrow(counted, "word binary, n long")
    return saved(parts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def build_vocabulary(counts: DataFrame, frequent: int, common: int) -> Vocabulary:
    """Takes the ``common`` most frequent words of at most 64 bytes to the driver, and sums of the rest."""
    top = counts.where((F.length("word") <= 64) & (F.length("word") > 0)).orderBy(F.desc("n"), "word").limit(common).toArrow()
    ends = counts.where(F.length("word") == 0).first()
    words = [END, *top["word"].to_pylist()]
    held = np.array([ends["n"] if ends else 0, *top["n"].to_pylist()], np.int64)
    frequent = min(frequent, len(words))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    sizes = np.ones(ENDINGS)
    group = F.pmod(F.crc32(F.substring("word", -3, 3)), F.lit(ENDINGS))
    for place, n, distinct in counts.groupBy(group).agg(F.sum("n"), F.count("*")).collect():
        sizes[place] += n + distinct
    for word, n in zip(words[:frequent], held[:frequent], strict=True):
        sizes[ending(word)] -= n + (n > 0)
    return Vocabulary(dict(zip(words, range(len(words)), strict=True)), held, frequent, totals[0], totals[1], sizes)


def _with_bias(weights: np.ndarray, bias: np.ndarray, greatest: np.ndarray) -> np.ndarray:
    """Weights with the biases as last column, less the ``greatest`` bias among each row's alternatives."""
    return np.concatenate([weights, (bias - greatest)[:, None]], axis=1)


def _choose(weights: np.ndarray, out: np.ndarray, wanted: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Softmax: log probability of each column's ``wanted`` row, and if learning the slopes of ``out`` and ``weights``.

    Weights are bounded (see ``LIMIT``), so exponentials stay in range without a
    shift per column. Sums are divided out on the narrow side of each product.
    """
    odds, every = weights @ out, np.arange(len(wanted))
    picked = odds[wanted, every]
    np.exp(odds, out=odds)
    total = odds.sum(axis=0)
    scores = (picked - np.log(total)).astype(np.float64)
    if not learn:
        return scores, out, weights
    odds[wanted, every] -= total
    return scores, weights[:, :-1].T @ odds / total, odds @ (out / total).T


def class_bounds(frequent: int) -> np.ndarray:
    """First symbol of each output class and the end of the last.

    Frequent words stand in small classes, so that most words cost little. The
    endings are the last class.
    """
    bounds = [0]
    while bounds[-1] < frequent:
        bounds.append(min(bounds[-1] + max(SMALLEST, bounds[-1] // GROWTH), frequent))
    return np.array([*bounds, frequent + ENDINGS])


class GatedModel:
    """Gated recurrent network with an output softmax over classes, then over the symbols of a class."""

    def __init__(self, vocabulary: Vocabulary, hidden: int = 16, seed: int = 1):
        rng, n = np.random.default_rng(seed), vocabulary.frequent + ENDINGS
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        held = np.concatenate([vocabulary.counts[: vocabulary.frequent] + 0.5, np.maximum(vocabulary.class_sizes, 0.5)])
        self.hidden, self.step, self.bounds = hidden, 0, class_bounds(vocabulary.frequent)
        self.kinds = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        self.weights = {
            "embed": draw(n, hidden), "input": draw(hidden, 3 * hidden), "gates": np.zeros(3 * hidden, np.float32),
            "state": draw(hidden, 3 * hidden), "class": draw(len(self.bounds) - 1, hidden),
            "class_bias": np.log(np.add.reduceat(held, self.bounds[:-1])).astype(np.float32),
            "word": draw(n, hidden), "word_bias": np.log(held).astype(np.float32),
        }
        self.moments: dict[str, list[np.ndarray]] = {}

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for name, w in self.weights.items():
            self.weights[name] = flat[at : at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def window(self, x: np.ndarray, y: np.ndarray, keep: np.ndarray, h: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray, dict]:
        """Natural log probabilities of the symbols ``y`` (-1: none), the last state, and slopes if learning.

        ``x`` holds the symbols before them and ``keep`` is 0 where a text starts; rows are steps, columns lanes.
        States ``h`` have one column per lane, so that each step works on long rows.
        """
        w, n = self.weights, self.hidden
        half = np.repeat([0.5, 1], [2 * n, n]).astype(h.dtype)  # a sigmoid is a tanh of half the input
        inputs = np.take((w["embed"] @ w["input"] + w["gates"]) * half, x, axis=0)
        to_fed = np.ascontiguousarray((w["state"] * half).T)
        states, held = np.ones((n + 1, *x.shape), h.dtype), []  # the last row stays 1, to multiply biases
        for t in range(len(x)):
            before = h * keep[t]
            fed, given = to_fed @ before, np.ascontiguousarray(inputs[t].T)
            gates = given[: 2 * n] + fed[: 2 * n]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            reset, update = gates[:n], gates[n:]
            new = np.tanh(given[2 * n :] + reset * fed[2 * n :])
            h = states[:n, t] = new + update * (before - new)
            if learn:
                held.append((before, fed[2 * n :], gates, new))

        wanted = y.ravel()
        kind = np.where(wanted < 0, -1, self.kinds[wanted])
        order = np.argsort(kind.astype(np.int16), kind="stable")[np.count_nonzero(wanted < 0) :]
        # All places are valid; clipping them is the quickest way to take columns.
        wanted, kind, out = wanted[order], kind[order], np.take(states.reshape(n + 1, -1), order, axis=1, mode="clip")
        scores, back, to_class = _choose(_with_bias(w["class"], w["class_bias"], w["class_bias"].max()), out, kind, learn)
        words = _with_bias(w["word"], w["word_bias"], np.maximum.reduceat(w["word_bias"], self.bounds[:-1])[self.kinds])
        to_word = np.zeros((len(w["word"]), n + 1), h.dtype)
        parts = np.searchsorted(kind, np.arange(len(self.bounds)))
        for c in np.flatnonzero(np.diff(parts)):
            at, members = slice(parts[c], parts[c + 1]), slice(self.bounds[c], self.bounds[c + 1])
            inside, more, slope = _choose(words[members], out[:, at], wanted[at] - self.bounds[c], learn)
            scores[at] += inside
            if learn:
                back[:, at] += more
                to_word[members] = slope
        result = np.zeros(y.size)
        result[order] = scores
        if not learn:
            return result.reshape(y.shape), h, {}
        to_state = np.zeros((n, y.size), h.dtype)
        to_state[:, order] = back
        slopes = {
            "class": to_class[:, :n], "class_bias": to_class[:, n], "word": to_word[:, :n], "word_bias": to_word[:, n],
        }
        return result.reshape(y.shape), h, slopes | self._through_time(x, keep, held, to_state.reshape(n, *y.shape))

    def _through_time(self, x: np.ndarray, keep: np.ndarray, held: list, to_state: np.ndarray) -> dict:
        w, n = self.weights, self.hidden
        to_fed, by_place = np.empty((3 * n, *x.shape), to_state.dtype), np.empty((*x.shape, 3 * n), to_state.dtype)
        to_inputs = np.empty((3 * n, x.shape[1]), to_state.dtype)
        carried = np.zeros_like(to_state[:, 0])
        for t in range(len(x) - 1, -1, -1):
            before, fed, gates, new = held[t]
            closed, slope = 1 - gates, to_state[:, t] + carried
            inner = np.multiply(slope, closed[n:], out=to_inputs[2 * n :])
            inner *= 1 - new * new
            np.multiply(inner, fed, out=to_inputs[:n])
            np.multiply(slope, before - new, out=to_inputs[n : 2 * n])
            to_gates = to_inputs[: 2 * n]
            to_gates *= gates
            to_gates *= closed
            by_place[t], to_fed[: 2 * n, t] = to_inputs.T, to_gates
            np.multiply(inner, gates[:n], out=to_fed[2 * n :, t])
            carried = (slope * gates[n:] + w["state"] @ to_fed[:, t]) * keep[t]
        befores = np.stack([b for b, *_ in held], axis=1).reshape(n, -1)
        order = np.argsort(x.ravel().astype(np.uint16), kind="stable")
        symbols, starts = np.unique(x.ravel()[order], return_index=True)
        by_symbol = np.add.reduceat(np.take(by_place.reshape(-1, 3 * n), order, axis=0), starts, axis=0)
        embed = np.zeros_like(w["embed"])
        embed[symbols] = by_symbol @ w["input"].T
        return {
            "input": w["embed"][symbols].T @ by_symbol, "gates": by_symbol.sum(axis=0),
            "state": befores @ to_fed.reshape(3 * n, -1).T, "embed": embed,
        }

    def update(self, slopes: dict[str, np.ndarray], n: int, rate: float) -> None:
        """One Adam step on the mean loss of ``n`` symbols."""
        self.step += 1
        for name, slope in slopes.items():
            slope = np.clip(slope / n, -0.1, 0.1)
            first, second = self.moments.setdefault(name, [np.zeros_like(slope), np.zeros_like(slope)])
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            scale = rate / (1 - 0.9**self.step)
            self.weights[name] = self.weights[name] - scale * first / (np.sqrt(second / (1 - 0.99**self.step)) + 1e-6)
        for name in ("class", "word"):
            np.clip(self.weights[name], -LIMIT / self.hidden, LIMIT / self.hidden, out=self.weights[name])


def windows(texts: list[np.ndarray], n_lanes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Lays texts end to end in lanes of like length and cuts these into windows, rows being steps.

    A window has a column for each lane that still goes on, the longest lane
    first. It holds the symbols (-1 after a lane's end), the symbols before them, 0
    where a text starts and else 1, and each place's text.
    """
    queue = [(0, i) for i in range(min(n_lanes, len(texts)))]
    held: list[list[int]] = [[] for _ in queue]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        length, lane = heapq.heappop(queue)
        held[lane].append(i)
        heapq.heappush(queue, (length + len(texts[i]), lane))
    queue.sort(reverse=True)
    lengths, order = np.array([length for length, _ in queue]), [i for _, lane in queue for i in held[lane]]
    y, sizes = np.concatenate([texts[i] for i in order]), np.array([len(texts[i]) for i in order])
    text, new = np.repeat(np.array(order, np.int32), sizes), np.cumsum(sizes) - sizes
    x, keep = np.concatenate([[0], y[:-1]]).astype(np.int32), np.ones(len(y), np.float32)
    x[new], keep[new] = 0, 0
    starts = np.cumsum(lengths) - lengths
    for at in range(0, lengths[0], WINDOW):
        active = np.count_nonzero(lengths > at)
        step = np.arange(at, min(at + WINDOW, lengths[0]))[:, None]
        inside = step < lengths[:active]
        place = np.where(inside, starts[:active] + step, starts[:active])
        yield np.where(inside, y[place], -1), x[place], np.where(inside, keep[place], np.float32(1)), text[place]


def run(model: GatedModel, texts: list[np.ndarray], n_lanes: int, rate: float = 0.0) -> np.ndarray:
    """Natural log probability of each text's symbols; learns from them if ``rate`` is positive."""
    h, total = np.zeros((model.hidden, min(n_lanes, len(texts))), np.float32), np.zeros(len(texts))
    for y, x, keep, text in windows(texts, n_lanes):
        scores, h, slopes = model.window(x, y, keep, h[:, : y.shape[1]], rate > 0)
        total += np.bincount(text.ravel(), scores.ravel(), len(texts))
        if rate > 0:
            model.update(slopes, int((y >= 0).sum()), rate)
    return total


def _chunks(items: Iterable, size: int = CHUNK) -> Iterator[list]:
    """Lists of (symbols, ...) items with about ``size`` symbols each."""
    held, n = [], 0
    for item in items:
        held.append(item)
        n += len(item[0])
        if n >= size:
            yield held
            held, n = [], 0
    if held:
        yield held


ENCODED = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("taught", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
    ("counted", pa.float64()), ("inside", pa.float64()), ("symbols", pa.binary()), ("words", pa.list_(pa.binary())),
    ("times", pa.list_(pa.int32())),
])


def encode(documents: DataFrame, learning: Column, vocabulary: Vocabulary) -> DataFrame:
    """Each text as the network's symbols, with what its words score by their counts.

    ``counted`` is the sum over common words of log10(count + 1), ``inside``
    that of the words within their ending classes. Words that are not common
    are listed with the text, to be looked up in the table of counts.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, first = shared.value, TaskContext.get().partitionId() << 40
        logs, sizes = np.log10(vocabulary.counts + 1.0), np.log10(vocabulary.class_sizes)

        def texts() -> Iterator[tuple]:
            for row, (doc_id, taught, text) in enumerate(rows(batches), first):
                symbols, places, rare = vocabulary.read(text)
                common = places[places >= 0]
                outside = symbols[symbols >= vocabulary.frequent] - vocabulary.frequent
                inside = logs[common[common >= vocabulary.frequent]].sum() - sizes[outside].sum()
                words, known = Counter(rare), int((vocabulary.counts[common] > 0).sum())
                yield (
                    row, doc_id, taught, len(symbols), known, logs[common].sum(), inside,
                    symbols.astype(np.int32).tobytes(), list(words), list(words.values()),
                )

        return batched(texts(), ENCODED)

    columns = documents.select("doc_id", F.coalesce(learning, F.lit(False)).alias("taught"), "text")
    return saved(columns.mapInArrow(encoded, (
        "row long, doc_id long, taught boolean, n_tokens long, n_known long, counted double, inside double, "
        "symbols binary, words array<binary>, times array<int>"
    )), "encoded-texts")


def _symbols(encoded: bytes) -> np.ndarray:
    return np.frombuffer(encoded, np.int32)


def train(encoded: DataFrame, vocabulary: Vocabulary, sample: int = 2000, hidden: int = 16, seed: int = 1) -> GatedModel:
    """Starts on about ``sample`` texts, then learns from every text and averages the partitions' weights."""
    model = GatedModel(vocabulary, hidden, seed)
    every = int(vocabulary.counts[0]) // sample + 1
    chosen = encoded.where(F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(every)) == 0).select("symbols").toArrow()
    started = [_symbols(t) for t in chosen["symbols"].to_pylist()]
    size = sum(map(len, started))
    for rate in np.linspace(0.01, 0.005, min(max(START // size, 2), 8)) if size else ():
        run(model, started, 64, float(rate))
    model.moments, model.step = {}, 0
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = deepcopy(shared.value), 0
        for part in _chunks((_symbols(text),) for (text,) in rows(batches)):
            run(own, [symbols for (symbols,) in part], 256, 0.003)
            n += sum(len(symbols) for (symbols,) in part)
        if n:
            flat = own.flat().astype(np.float64)
            columns = [pa.array(np.arange(len(flat)), pa.int32()), pa.array(flat * n), pa.array(np.full(len(flat), n))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "value", "n"])

    parts = encoded.select("symbols").mapInArrow(trained, "place int, value double, n long")
    weights = parts.groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value")).toArrow()
    if len(weights):
        model.load(weights["value"].to_numpy()[np.argsort(weights["place"].to_numpy())])
    return model


SCORED = pa.schema([*[ENCODED.field(f) for f in ("row", "doc_id", "n_tokens", "n_known", "counted")], ("modelled", pa.float64())])


def _score_symbols(encoded: DataFrame, model: GatedModel) -> DataFrame:
    """What each text scores without the counts of its uncommon words."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for part in _chunks((_symbols(text), inside, head) for text, inside, *head in rows(batches)):
                sums = run(shared.value, [symbols for symbols, *_ in part], 256) / np.log(10)
                for total, (_, inside, head) in zip(sums, part, strict=True):
                    yield *head, total + inside

        return batched(results(), SCORED)

    columns = encoded.select("symbols", "inside", *SCORED.names[:-1])
    return columns.mapInArrow(scored, "row long, doc_id long, n_tokens long, n_known long, counted double, modelled double")


def score_texts(documents: DataFrame, learning: Column, frequent: int = 4096, common: int = 200_000, hidden: int = 16) -> DataFrame:
    """One row per document row: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Learns from the rows for which ``learning`` holds. Both scores are log10
    probabilities of the whole text with its end: ``base_score`` by smoothed
    word counts, ``score`` by the network. Null texts count as empty. Without
    training texts all words are unknown. An empty table gives an empty result.
    """
    counts = count_words(documents.where(learning))
    vocabulary = build_vocabulary(counts, frequent, common)
    encoded = encode(documents, learning, vocabulary)
    scored = saved(_score_symbols(encoded, train(encoded.where("taught"), vocabulary, hidden=hidden)), "scored-texts")
    listed = encoded.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", "w.words", "w.times")
    rare = (
        listed.join(counts, F.col("words") == F.col("word"))
        .groupBy(F.col("row").alias("of"))
        .agg(F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more"), F.sum("times").alias("known"))
    )
    more = F.coalesce("more", F.lit(0.0))
    size = float(np.log10(vocabulary.n_tokens + vocabulary.n_words + 1))
    return scored.join(rare, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * size).alias("base_score"), (F.col("modelled") + more).alias("score"),
    )


def score_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores the whole corpus, learning from six sevenths of it chosen by a checksum of doc_id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

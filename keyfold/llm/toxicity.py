"""Score texts for toxicity with a factorization machine over hashed terms.

Each term has a weight and a short factor vector; the product of two terms'
factors is the weight of their meeting in one text. So the model learns that an
insult next to the mention of a group weighs more than both do alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.decontamination import words

BUCKETS = 1 << 22


def terms(text: str | None) -> np.ndarray:
    """Distinct hash buckets of the text's lower-cased words."""
    found = set(words(text))
    return np.unique(np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % BUCKETS).astype(np.int32)


class FactorizationMachine:
    """Logistic second-order factorization machine over binary features."""

    def __init__(self, n_features: int, factors: int = 4, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.rng = rng
        self.weights = [np.zeros(1), np.zeros(n_features), rng.normal(0, 0.05, (n_features, factors))]

    def margin(self, x: np.ndarray) -> np.ndarray:
        bias, linear, factor = self.weights
        met = x @ factor
        return bias[0] + x @ linear + 0.5 * (met**2 - x @ factor**2).sum(axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 30, batch: int = 512, rate: float = 0.02, decay: float = 1e-5) -> None:
        """Adam on the logistic loss with weight decay; ``x`` holds 0 and 1."""
        first, second, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(epochs):
            order = self.rng.permutation(len(y))
            for at in range(0, len(y), batch):
                rows = order[at : at + batch]
                part = x[rows].astype(np.float64)
                error = (probability(self.margin(part)) - y[rows]) / len(rows)
                _, linear, factor = self.weights
                pull = part.T @ error
                slopes = [
                    np.array([error.sum()]), pull + decay * linear,
                    part.T @ (error[:, None] * (part @ factor)) - factor * pull[:, None] + decay * factor,
                ]
                step += 1
                for w, g, m, v in zip(self.weights, slopes, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def telling_terms(found: list[np.ndarray], y: np.ndarray, n_terms: int, min_texts: int = 8) -> np.ndarray:
    """Sorted buckets whose share of texts differs most between the labels, in standard errors."""
    if not found:
        return np.zeros(0, np.int32)
    buckets, place = np.unique(np.concatenate(found), return_inverse=True)
    label = np.repeat(y, [len(f) for f in found])
    total = np.bincount(place, minlength=len(buckets))
    toxic = np.bincount(place, label, minlength=len(buckets))
    n_toxic, n = max(y.sum(), 1), len(y)
    share = toxic / n_toxic - (total - toxic) / max(n - n_toxic, 1)
    overall = total / n
    error = np.sqrt(np.maximum(overall * (1 - overall), 1e-9) * (1 / n_toxic + 1 / max(n - n_toxic, 1)))
    strength = np.where(total >= min_texts, np.abs(share) / error, 0)
    best = np.argsort(-strength, kind="stable")[:n_terms]
    return np.sort(buckets[best[strength[best] > 4]])


def _present(found: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    x = np.zeros((len(found), len(chosen)), np.uint8)
    for row, f in zip(x, found, strict=True):
        row[np.isin(chosen, f, assume_unique=True)] = 1
    return x


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, sample: int = 20_000, n_terms: int = 1024, seed: int = 3
) -> tuple[np.ndarray, FactorizationMachine]:
    """Fits on at most ``sample`` labelled texts, drawn by a hash of doc_id.

    Only the ``toxic`` label and the text are used. Texts that repeat count once.
    Without documents or labels the model gives every text the same score.
    """
    drawn = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("of"), "toxic")
    drawn = drawn.orderBy(F.xxhash64(F.lit(seed), "of"), "of").limit(sample)

    @F.arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([terms(t.as_py()) for t in texts], pa.list_(pa.int32()))

    # At most `sample` ids and labels: small enough to broadcast, so texts stay where they are.
    learned = documents.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("of")).select("text", "toxic")
    table = learned.select(F.xxhash64("text").alias("version"), "toxic", hashed("text").alias("terms")).toArrow()
    _, rows = np.unique(table["version"].to_numpy(), return_index=True)
    table = table.take(pa.array(rows))
    found, y = [t.values.to_numpy() for t in table["terms"]], table["toxic"].to_numpy().astype(np.float64)
    chosen = telling_terms(found, y, n_terms)
    machine = FactorizationMachine(len(chosen), seed=seed)
    if len(y):
        machine.fit(_present(found, chosen), y)
    return chosen, machine


def toxicity(text: Column, chosen: np.ndarray, machine: FactorizationMachine, spark: SparkSession) -> Column:
    """Probability from 0 to 1 that the text is toxic; null and empty texts get the model's base rate."""
    model = spark.sparkContext.broadcast((chosen, machine))

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chosen, machine = model.value
        for texts in batches:
            x = _present([terms(t.as_py()) for t in texts], chosen)
            yield pa.array(probability(machine.margin(x.astype(np.float64))), pa.float64())

    return scored.asNondeterministic()(text)


def learning_rows(labels: DataFrame) -> DataFrame:
    """The labels to learn from: a third, chosen by a checksum of doc_id, is held out."""
    return labels.where(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Scores the whole corpus with a model learned from two thirds of its labels."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    chosen, machine = fit_toxicity(documents, learning_rows(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), chosen, machine, spark).alias("score"))
    return scored.select("*", (F.col("score") >= threshold).cast("int").alias("predicted"))

"""The insults and groups in these texts are invented words."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm.toxicity import FactorizationMachine, fit_toxicity, probability, score_documents, toxicity
from tests.llm.rows import documents


def ranked_above(scores, y):
    """Share of (toxic, clean) pairs that the scores put in the right order."""
    toxic, clean = scores[y == 1], scores[y == 0]
    return (toxic[:, None] > clean).mean() + 0.5 * (toxic[:, None] == clean).mean()


def test_held_out_documents_are_ranked(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = score_documents(spark, folder).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    held = [(r["score"], labels[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    scores, y, predicted = map(np.array, zip(*held, strict=True))
    assert ranked_above(scores, y) > 0.9
    assert y[predicted == 1].mean() > 0.8 and predicted[y == 1].mean() > 0.7


def test_pairs_of_terms_are_learned():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 2, (4000, 6)).astype(np.uint8)
    y = (x[:, 0] == x[:, 1]).astype(float)
    machine = FactorizationMachine(6)
    machine.fit(x, y)
    assert ((probability(machine.margin(x.astype(float))) > 0.5) == y).mean() > 0.95


@pytest.mark.parametrize("texts", [["zork day"] * 3 + [None, "", "  "]])
def test_odd_rows(spark, texts):
    bad = [f"zork you grubnik number {i}" for i in range(60)]
    fine = [f"a calm day number {i}" for i in range(60)]
    df = documents(spark, texts + bad + fine)
    labels = spark.createDataFrame(
        [(i, 1 if 6 <= i < 66 else 0) for i in range(6, 126)] + [(0, None), (None, 1), (999, 1)], "doc_id long, toxic int")
    model = fit_toxicity(df, labels)
    scores = [r["s"] for r in df.select("doc_id", toxicity(F.col("text"), *model, spark).alias("s")).orderBy("doc_id").collect()]
    assert min(scores[6:66]) > 0.7 and max(scores[66:]) < 0.3 and all(0 <= s <= 1 for s in scores)
    assert scores[3] == scores[4] == scores[5]
    untaught = fit_toxicity(df, labels.limit(0))
    assert df.select(toxicity(F.col("text"), *untaught, spark).alias("s")).distinct().count() == 1
    assert df.limit(0).select(toxicity(F.col("text"), *model, spark)).count() == 0

import math
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm.recurrent_lm import (
    ENDINGS,
    GatedModel,
    Vocabulary,
    build_vocabulary,
    class_bounds,
    count_words,
    run,
    score_corpus,
    score_texts,
    windows,
)
from tests.llm.rows import documents


def plain_tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def expected_base(texts, learning):
    """(tokens, known, training tokens, base score) by plain counting."""
    counts = Counter(w for i, t in texts if learning(i) for w in plain_tokens(t))
    n, v = sum(counts.values()), len(counts)
    for i, text in texts:
        words = plain_tokens(text)
        score = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        yield i, (len(words), sum(counts[w] > 0 for w in words), n, pytest.approx(score))


@pytest.mark.parametrize("table", ["medium", "odd"])
def test_corpus_scores(spark, request, table):
    folder = request.getfixturevalue(table)
    texts = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    got = {r["doc_id"]: r for r in score_corpus(spark, folder).collect()}
    assert len(got) == len(texts)
    for i, want in expected_base(texts, lambda i: not held(i)):
        r = got[i]
        assert r["held_out"] == held(i)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) == want
    unseen = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in unseen) > 0.95 * sum(r["base_score"] for r in unseen)


def small_vocabulary(n=5):
    words = [b"", *[bytes([97 + i]) for i in range(n - 1)]]
    return Vocabulary(dict(zip(words, range(n))), np.arange(n, 0, -1), n, n * (n + 1) // 2, n, np.ones(ENDINGS))


def test_slopes_equal_differences():
    rng = np.random.default_rng(4)
    model = GatedModel(small_vocabulary(), hidden=3)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    x, y = rng.integers(0, 5, (6, 4)), rng.integers(0, 5, (6, 4))
    y[0, 0], y[3, 2], y[5, 3] = 5 + 2, 5 + 7, -1
    keep, h = (rng.random((6, 4)) > 0.3).astype(float), rng.normal(size=(3, 4))
    _, _, slopes = model.window(x, y, keep, h, True)
    for name, slope in slopes.items():
        w = model.weights[name]
        for place in rng.integers(0, w.size, 6):
            at = np.unravel_index(place, w.shape)
            kept, sides = w[at], []
            for step in (1e-3, -1e-3):
                w[at] = kept + step
                sides.append(-model.window(x, y, keep, h, False)[0].sum())
            w[at] = kept
            assert slope[at] == pytest.approx((sides[0] - sides[1]) / 2e-3, abs=2e-3)


def test_state_is_carried_through_lanes_and_windows():
    rng = np.random.default_rng(5)
    texts = [rng.integers(0, 5, n) for n in (1, 200, 3, 70, 33, 1, 64)]
    model = GatedModel(small_vocabulary())
    alone = [run(model, [t], 1)[0] for t in texts]
    assert run(model, texts, 3) == pytest.approx(alone, rel=1e-4)
    laid = list(windows(texts, 3))
    assert sum((y >= 0).sum() for y, *_ in laid) == sum(map(len, texts)) and sum((keep == 0).sum() for _, _, keep, _ in laid) == len(texts)


def test_classes_grow_and_cover_all_symbols():
    for frequent in (1, 5, 16, 17, 4096):
        sizes = np.diff(class_bounds(frequent))
        assert sizes.sum() == frequent + ENDINGS and sizes[-1] == ENDINGS and (sizes > 0).all()
    assert (np.diff(sizes[:-2]) >= 0).all() and len(sizes) < 64


def test_a_million_words_among_short_texts():
    rng = np.random.default_rng(6)
    texts = [rng.integers(0, 5, n) for n in [1_000_000, *[20] * 255]]
    shapes = [y.shape for y, *_ in windows(texts, 256)]
    assert shapes[0] == (32, 256) and set(shapes[1:]) == {(32, 1)}
    started = time.monotonic()
    scores = run(GatedModel(small_vocabulary()), texts, 256)
    assert np.isfinite(scores).all() and time.monotonic() - started < 120


def test_probabilities_sum_to_one(spark):
    df = documents(spark, ["a b c d e f g", "a b c", "a bb cc dd", "x" * 70])
    counts = count_words(df)
    vocabulary = build_vocabulary(counts, 4, 6)
    model = GatedModel(vocabulary)
    held = {bytes(r["word"]): r["n"] for r in counts.collect()}
    total = 0.0
    for word, n in held.items():
        place = vocabulary.places.get(word, -1)
        symbol = place if 0 <= place < 4 else vocabulary.read(word.decode())[0][0]
        p = np.exp(run(model, [np.array([symbol])], 1)[0])
        total += p if symbol < 4 else p * (n + 1) / vocabulary.class_sizes[symbol - vocabulary.frequent]
    unseen = [np.exp(run(model, [np.array([vocabulary.frequent + e])], 1)[0]) / vocabulary.class_sizes[e] for e in range(ENDINGS)]
    assert total + sum(unseen) == pytest.approx(1, abs=1e-3)


def test_order_is_learned(spark):
    df = documents(spark, ["one two three four " * 30] * 200 + ["four three two one " * 30])
    got = {r["doc_id"]: r["score"] for r in score_texts(df, F.col("doc_id") < 200).collect()}
    assert got[0] > got[200] / 2


def test_odd_rows(spark):
    texts = [(None, "a b"), (1, None), (2, ""), (3, "a A a"), (3, "a A a"), (4, "z" * 200 + " z"), (5, "a " * 30_000)]
    df = documents(spark, texts)
    rows = score_texts(df, F.col("doc_id") > 2, frequent=2, common=2).collect()
    want = sorted(str((i, w[0], w[1])) for i, w in expected_base(texts, lambda i: i is not None and i > 2))
    assert sorted(str((r["doc_id"], r["n_tokens"], r["n_known"])) for r in rows) == want
    assert all(math.isfinite(r["score"]) and r["score"] <= 0 for r in rows)
    untaught = score_texts(df, F.lit(False)).collect()
    assert {r["base_score"] for r in untaught} == {0.0} and all(r["n_known"] == 0 for r in untaught)
    assert score_texts(df.limit(0), F.lit(True)).count() == 0

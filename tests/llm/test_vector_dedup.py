import math

import numpy as np
import pytest

from keyfold.llm.vector_dedup import group_embeddings, near_vectors
from tests.llm.test_simhash import groups


def expected(rows, threshold=0.9):
    """(vec_id, links, component, kept) by comparing all pairs."""
    usable = {i: v for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids = sorted(usable)
    linked = np.zeros((0, 0), bool)
    if ids:
        x = np.array([usable[i] for i in ids], np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked = x @ x.T >= threshold
    pairs = [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(linked, 1))]
    root, links = groups([i for i, _ in rows], pairs), dict(zip(ids, linked.sum(axis=1) - 1, strict=True))
    return sorted((i, int(links.get(i, 0)), root[i], root[i] == i) for i, _ in rows)


@pytest.mark.parametrize("table", ["medium", "odd"])
def test_all_embeddings_equal_brute_force(spark, request, table):
    folder = request.getfixturevalue(table)
    rows = [tuple(r)[:2] for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, group_embeddings(spark, folder).collect())) == expected(rows)


@pytest.mark.parametrize("group", [3000, 60])
def test_links_near_the_threshold_are_found(spark, group):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(300, 32))
    near = np.repeat(centres, 5, axis=0) + rng.normal(size=(1500, 32)) * rng.uniform(0.05, 0.4, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in near_vectors(df, leaf_size=100, group=group).collect()}
    want = expected(rows)
    assert all(got[i]["n_links"] <= n for i, n, _, _ in want)
    assert sum(r["n_links"] for r in got.values()) >= 0.98 * sum(n for _, n, _, _ in want)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 0.0], [1.0, 0.0], [5.0, 0.1], [0.0, 1.0], [0.7, 0.7], [-1.0, 0.0]]
    rows = list(enumerate(vectors))
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, node string")
    assert sorted(map(tuple, near_vectors(df).collect())) == expected(rows)
    assert near_vectors(df.limit(0)).count() == 0
    assert sorted(map(tuple, near_vectors(df.where("vec_id < 6")).collect())) == [(i, 0, i, True) for i in range(6)]


def test_each_length_has_its_links(spark):
    rows = [(i, [1.0, i / 100] + [0.0] * (i % 3)) for i in range(12)] + [(20, [0.0, 1.0]), (21, [0.0, 0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = [(i, 3, i % 3, i < 3) for i in range(12)] + [(20, 0, 20, True), (21, 0, 21, True)]
    for sample in (20_000, 1):
        assert sorted(map(tuple, near_vectors(df, sample=sample).collect())) == want


def test_links_do_not_need_ids_of_their_own(spark):
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.1]), (5, [0.0, 1.0]), (5, [-1.0, 0.0]), (6, [0.1, 1.0]), (7, [-1.0, 0.1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = near_vectors(df).collect()
    assert [r["n_links"] for r in got] == [1] * 6
    assert sorted((r["vec_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 0), (5, 5), (5, 5), (6, 5), (7, 5)]

import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from keyfold.llm.components import connected_components
from keyfold.llm.simhash import fingerprint, group_documents, link_fingerprints, near_duplicates
from tests.llm.rows import documents


def plain_fingerprint(text, n):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, linked):
    """Value -> least value connected with it."""
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in linked:
        x, y = sorted((top(a), top(b)))
        root[y] = x
    return {v: top(v) for v in values}


def close_pairs(values, distance):
    held = np.array(values, np.uint64)
    for i, v in enumerate(held):
        for j in np.flatnonzero(np.bitwise_count(held[:i] ^ v) <= distance):
            yield values[i], values[j]


@pytest.mark.parametrize("table", ["medium", "odd"])
def test_corpus_equals_brute_force(spark, request, table):
    folder = request.getfixturevalue(table)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    prints = {d: plain_fingerprint(t, 4) for d, t in texts.items()}
    values = sorted(set(prints.values()))
    root = groups(values, close_pairs(values, 4))
    first = defaultdict(lambda: 1 << 62)
    for d, v in prints.items():
        first[root[v]] = min(first[root[v]], d)
    want = sorted((d, f"{v:016x}", first[root[v]]) for d, v in prints.items())
    assert sorted(map(tuple, group_documents(spark, folder).collect())) == want


@pytest.mark.parametrize("distance,group", [(4, 20_000), (4, 6), (3, 9), (1, 20_000)])
def test_all_links_are_connected(spark, distance, group):
    rng = np.random.default_rng(distance)
    centres = rng.integers(-(2**63), 2**63 - 1, 40)
    values = {int(c) for c in centres}
    for c in centres:
        for _ in range(12):
            c = int(np.int64(c) ^ np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 64, 3)))
            values.add(c)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = [tuple(r) for r in link_fingerprints(df, distance, group).collect()]
    assert all(bin((a ^ b) & (2**64 - 1)).count("1") <= distance for a, b in found)
    unsigned = {v % 2**64: v for v in values}
    pairs = [(unsigned[a], unsigned[b]) for a, b in close_pairs(sorted(unsigned), distance)]
    assert groups(values, found) == groups(values, pairs)


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "One", "one", "a b c d", "A  b\nc D", "é É", "x " * 50_000, (None, "solo text"), (3, "One")]
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    got = near_duplicates(documents(spark, rows), shingle=4).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"] % 2**64) for r in got) == sorted((str(d), plain_fingerprint(t, 4)) for d, t in rows)
    by = {r["doc_id"]: r["component_id"] for r in got}
    assert [by[i] for i in range(7)] == [0, 0, 0, 3, 3, 5, 5] and by[None] is None
    assert near_duplicates(documents(spark, rows).limit(0)).count() == 0
    assert fingerprint("a b", 4) % 2**64 == xxhash.xxh64_intdigest("a b", seed=42)


def test_long_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (102, 100), (7, 7), (500, 500)]
    df = spark.createDataFrame(edges, "a long, b long").repartition(3)
    got = {r["node"]: r["root"] for r in connected_components(df).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}
    assert connected_components(df.where(F.lit(False))).count() == 0

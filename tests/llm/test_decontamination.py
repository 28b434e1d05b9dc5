import hashlib
import re

import pytest

from keyfold.llm.decontamination import check_documents, with_contamination
from tests.llm.rows import documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(texts, items, window=10):
    windows = {}
    for item, text in items:
        w = plain(text)
        for i in range(max(len(w) - window + 1, min(len(w), 1))):
            windows.setdefault(tuple(w[i : i + window]), set()).add(item)
    sizes = {len(k) for k in windows}
    for doc_id, text in texts:
        w, hit, found = plain(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i : i + n])):
                    hit |= {*range(i, i + n)}
                    found |= ids
        yield doc_id, len(w), hit, sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("table", ["medium", "odd"])
def test_corpus_equals_brute_force(spark, request, table):
    folder = request.getfixturevalue(table)
    texts = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    want = sorted((d, n, len(h), len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), bool(h)) for d, n, h, i in expected(texts, items))
    assert sorted(map(tuple, check_documents(spark, folder).collect())) == want
    assert any(r[-1] for r in want)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_odd_items_and_offsets(spark, block_bytes):
    passage = "One two three four five six seven eight nine ten eleven"
    items = [(1, passage), (1, "Élan vital"), (None, "no id here"), (2, ""), (3, None), (4, "élan VITAL"), (5, "--"), (11, passage)]
    texts = [None, "", "x " + passage.upper().replace(" ", ", ") + "!", "an élan-vital day", "no id  here", "onetwo three", "élan vitals",
             "two three four five six seven eight nine ten", "naïve " * 5 + "ÉLAN Élan vital " * 3]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in with_contamination(documents(spark, texts), benchmark, block_bytes=block_bytes).select("doc_id", "found.*").collect()}
    for doc_id, n, hit, found in expected(list(enumerate(texts)), items):
        row = got[doc_id]
        assert (row["n_words"], {h["word"] for h in row["hits"]}, row["items"]) == (n, hit, found)
        for h in row["hits"]:
            assert plain(texts[doc_id][h["start"] : h["end"]]) == [plain(texts[doc_id])[h["word"]]]


def test_empty_tables(spark):
    df, items = documents(spark, ["a b"]), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert with_contamination(df.limit(0), items).count() == 0
    assert with_contamination(df, items.limit(0)).first()["found"]["hits"] == []

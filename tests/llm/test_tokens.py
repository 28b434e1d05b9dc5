import os
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyfold.llm.byte_bpe import ByteBpe
from keyfold.llm.packed_ids import BLOCK, pack, pack_documents, packed, unpack
from keyfold.llm.prefix_counts import PrefixCounter, count_document_tokens, count_tokens, longest_prefix
from tests.llm.rows import documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    "", " ", "  a", "a  b\n\n c\t\td ", "it's we'll they've 'tis don't'''s", "x<|endoftext|>y <|endoftext|>  <|endof",
    "naïve café 東京都 😀👩‍👩‍👧 ²³Ⅷ a\x1cb\x85c　　d", "!!!???...---===", "0123456789 12 3", "\r\n\r\n  x", "_a_ b_c",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "    x", "\x00\x01'S 'RE",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(PATH, limit=50)


@cache
def kept_counter():
    return PrefixCounter(PATH)


def exact(library, text):
    return [len(library.encode(text[:i], add_special_tokens=False)) for i in range(len(text) + 1)]


@pytest.mark.parametrize("text", ODD)
def test_every_prefix_is_exact(library, counter, text):
    table = counter.table(text)
    assert table.tolist() == exact(library, text)
    for budget in (0, 1, 3, 1000):
        assert longest_prefix(table, budget) == max(i for i, n in enumerate(table) if n <= budget)
    assert ByteBpe(PATH).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_letters_before_marks_are_encoded_once(library):
    bpe = ByteBpe(PATH)
    for text in ("x naïve, naïve! naïve... naïve", "a 東京$$$ b's' c'd, e-f! it's. ²³, x²! ... ,a", "a b,\n\n c!  d? "):
        assert bpe.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert "naïve" in bpe.words and " naïve" not in bpe.pieces


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("aeinrst'd .\n  ÉñßþAZ09_-東😀"), max_size=40))
def test_random_prefixes_are_exact(text):
    assert kept_counter().table(text).tolist() == exact(kept_counter().library, text)


@pytest.mark.parametrize("table", ["medium", "odd"])
def test_corpus_counts_and_files_equal_the_library(spark, request, table, library):
    folder = request.getfixturevalue(table)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    order = sorted(texts)
    ids = {d: e.ids for d, e in zip(order, library.encode_batch([texts[d] for d in order], add_special_tokens=False), strict=True)}
    counts = {r["doc_id"]: r for r in count_document_tokens(spark, folder).collect()}
    assert {d: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for d, r in counts.items()} == {
        d: (len(texts[d].encode()), len(ids[d]), len(ids[d]) > 1024) for d in order}
    want, start = [], 0
    for d in order:
        held = np.array([*ids[d], 2], "<u4")
        want.append((d, start, len(held), zlib.crc32(held.tobytes())))
        start += len(held)
    assert sorted(map(tuple, pack_documents(spark, folder).collect())) == want


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), min_size=1, max_size=300), st.sampled_from([0.0, 0.5, 0.9, 1.0]))
def test_blocks_round_trip(ids, percentile):
    held = np.array(ids, "<u4")
    assert unpack(pack(held, percentile)).tolist() == ids


def test_full_block_round_trip():
    ids = np.random.default_rng(1).integers(0, 50_000, BLOCK).astype("<u4")
    assert (unpack(pack(ids)) == ids).all() and len(pack(ids)) < 2.1 * BLOCK


def test_odd_rows(spark, library):
    df = documents(spark, [(None, "a b"), (5, None), (5, "x"), (5, "x"), (1, ""), (-3, "long " * 100_000)])
    got = [tuple(r) for r in packed(df).orderBy("start").collect()]
    assert [r[0] for r in got] == [None, -3, 1, 5, 5, 5]
    assert got[-1][1] + got[-1][2] == sum(r[2] for r in got)
    counted = count_tokens(df, PATH, budget=10, with_table=True).collect()
    assert all((r["counts"] or [0])[-1] == r["n_tokens"] for r in counted)
    assert packed(df.limit(0)).count() == 0 and count_tokens(df.limit(0), PATH).count() == 0

"""All credentials here are made up for the tests."""

import hashlib
import random
import re
import time

import numpy as np
import pytest

from keyfold.llm.secret_scan import P_BINS, least_bins, scan_document_secrets, scan_secrets
from tests.llm.rows import documents

ASSIGN = re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def base_spans(text):
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def text_of(spans):
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in spans)


@pytest.mark.parametrize("table", ["medium", "odd"])
def test_known_shapes_equal_plain_matching(spark, request, table):
    folder = request.getfixturevalue(table)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = scan_document_secrets(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = base_spans(texts[r["doc_id"]] or "")
        assert r["base_sha256"] == hashlib.sha256(text_of(want).encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[1] == k for s in want) for k in range(3)]
        assert set(filter(None, text_of(want).split(","))) <= set(r["spans"].split(","))


def test_odd_spans(spark):
    texts = [
        None, "", "é𝄞 password = 'abcdef' and Token:short secret=token=abcdefg", "password = token = abcdefgh",
        "AKIA" + "A" * 15 + " AKIA" + "B" * 16, "0" * 24 + "g" + "f" * 23, "api_key: \"x-y.z/1\"", "a" * 50_000 + "1",
        "PASSWORD=" + "q" * 6 + "\npasswd:12345",
    ]
    got = {r["doc_id"]: r for r in scan_secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = sorted((s["start"], k, s["end"], name) for k, name in enumerate(("assign", "access", "hex")) for s in got[i][name])
        assert spans == base_spans(text or "")
    assert scan_secrets(documents(spark, ["x"]).limit(0)).count() == 0


def test_random_tokens_are_told_from_identifiers(spark):
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=40)) for _ in range(60)]
    plain = [f"report_of_the_committee_for_year_{i}_final_edit" for i in range(1900, 1960)]
    texts = [f"see {k} here" for k in keys] + [f"see {p} here" for p in plain]
    got = {r["doc_id"]: len(r["random"]) for r in scan_secrets(documents(spark, texts)).collect()}
    assert sum(got[i] for i in range(60)) >= 50
    assert sum(got[i] for i in range(60, 120)) <= 3


def test_keys_alone_in_their_class_are_found(spark):
    """One made-up key for each alphabet and length, among identifiers or with no other text."""
    rng = random.Random(8)
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = [upper + "234567", digits + upper, digits + upper.lower(), digits + upper + upper.lower(), digits + upper + upper.lower() + "+/"]
    keys = ["".join(rng.choices(a, k=k - 1)) + "7" for a in alphabets for k in (21, 26, 36, 50, 70, 100, 140, 200)]
    plain = [f"report_of_the_committee_for_year_{i}_final_edit" for i in range(1700, 2000)]
    for others in ([], plain):
        got = {r["doc_id"]: len(r["random"]) for r in scan_secrets(documents(spark, [f"see {k} here" for k in keys + others])).collect()}
        assert sum(got[i] for i in range(len(keys))) >= 0.8 * len(keys)
        assert sum(got[i] for i in range(len(keys), len(got))) <= 0.02 * len(others)


def test_a_higher_p_value_is_never_refused():
    rng = np.random.default_rng(2)
    for size in (0, 1, 5, 50, 500):
        others = {(e, n): np.bincount(rng.integers(0, P_BINS, size) * rng.integers(0, 2, size), minlength=P_BINS) for e, n in ((3, 9), (3, 10), (6, 8))}
        passed = [at >= least_bins(others | {(3, 9): others[3, 9] + (np.arange(P_BINS) == at)}, 0.1)[3, 9] for at in range(P_BINS)]
        assert passed == sorted(passed) and all(passed[P_BINS // 2 :])
        assert size or passed == [False] + [True] * (P_BINS - 1)


def test_a_text_with_very_many_hashes(spark):
    """The hashes are made up for the test."""
    digests = [hashlib.md5(str(i).encode()).hexdigest() for i in range(20_000)]
    text = "é " + " ".join(digests)
    started = time.monotonic()
    row = scan_secrets(documents(spark, [text, "short"])).where("doc_id = 0").first()
    assert time.monotonic() - started < 120
    assert [(s["start"], s["end"]) for s in row["hex"]] == [(2 + 33 * i, 34 + 33 * i) for i in range(len(digests))]
    assert not row["random"] and not row["assign"]

"""Exact token counts for every prefix of a text, by dynamic programming.

For each end position inside a pre-token exactly one vocabulary token can be
the last one of the encoding that stops there: the one whose pairing with the
last token before it survives encoding. So the count at a position is the count
before its last token plus one. The resulting table answers how many tokens any
prefix has, and where to cut a text for a token budget, without encoding again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from keyfold.llm.byte_bpe import ENDINGS, PRE_TOKEN, ByteBpe, Recent, batched, letters, loaded, rows

INNER_SPACE = regex.compile(r"\s{2,}(?=\S)")


class PrefixCounter(ByteBpe):
    """Counts the tokens of all prefixes of a text."""

    def __init__(self, path: str, limit: int = 300_000):
        super().__init__(path, limit)
        self.names = {i: t for t, i in self.library.get_vocab(with_added_tokens=False).items()}
        self.automaton = ahocorasick.Automaton()
        for i, token in self.names.items():
            self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.pairs = Recent(self._survives, 1_000_000)
        self.steps = Recent(self._steps, limit)

    def _survives(self, pair: tuple[int, int]) -> bool:
        """Whether the second token may follow the first (-1: nothing) in an encoding."""
        wanted = [i for i in pair if i >= 0]
        return [t.id for t in self.model.tokenize("".join(self.names[i] for i in wanted))] == wanted

    def _steps(self, piece: str) -> bytes:
        """Change of the count with each character of one pre-token."""
        if piece in ENDINGS:
            counts = [len(self.library.encode(piece[:i], add_special_tokens=False)) for i in range(len(piece) + 1)]
        else:
            coded = letters(piece)
            count, last = [0] * (len(coded) + 1), [-1] * (len(coded) + 1)
            for end, (token, length) in self.automaton.iter(coded):
                before = end + 1 - length
                if not count[end + 1] and self.pairs[last[before], token]:
                    count[end + 1], last[end + 1] = count[before] + 1, token
            if len(coded) == len(piece):
                counts = count
            else:
                ends = np.cumsum([0] + [len(c.encode()) for c in piece])
                counts = [count[e] for e in ends]
        return np.diff(counts).astype("<i2").tobytes()

    def _ordinary(self, text: str) -> np.ndarray:
        steps = np.frombuffer(b"".join(map(self.steps.__getitem__, PRE_TOKEN.findall(text))), "<i2")
        for run in INNER_SPACE.finditer(text):
            # White space at the end of a prefix is one pre-token; before a word its last character is not.
            whole, rest, last = (np.frombuffer(self.steps[s], "<i2").sum() for s in (run[0], run[0][:-1], run[0][-1]))
            if not steps.flags.writeable:
                steps = steps.copy()
            steps[run.end() - 1] += whole - rest - last
            steps[run.end()] -= whole - rest - last
        return steps

    def table(self, text: str) -> np.ndarray:
        """Tokens of ``text[:i]`` for every i from 0 to its length."""
        steps, at = [np.zeros(1, "<i2")], 0
        for special in self.special.finditer(text):
            # Until its last character a special string is ordinary text.
            part = self._ordinary(text[at : special.end() - 1])
            before = part[: special.start() - at].sum()
            steps += [part, np.array([before + 1 - part.sum()])]
            at = special.end()
        return np.cumsum(np.concatenate([*steps, self._ordinary(text[at:])]), dtype=np.int64)


def longest_prefix(table: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    if table[-1] <= budget:
        return len(table) - 1
    return int(np.flatnonzero(table <= budget)[-1])


def count_tokens(documents: DataFrame, tokenizer: str, budget: int = 1024, with_table: bool = False) -> DataFrame:
    """One row per document row: doc_id, n_bytes, n_tokens, fitting_chars and, if asked for, its table.

    ``tokenizer`` is a byte-level BPE file that every executor can open.
    ``fitting_chars`` is the length of the longest prefix within ``budget``
    tokens; ``counts`` holds the token count after each character. Null texts
    count as empty; an empty table gives an empty result.
    """
    fields = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("fitting_chars", pa.int64())]
    schema = pa.schema(fields + [("counts", pa.list_(pa.int32()))] * with_table)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = loaded(PrefixCounter, tokenizer)

        def one(doc_id: int | None, text: str | None) -> tuple:
            table = counter.table(text or "")
            row = (doc_id, len((text or "").encode()), int(table[-1]), longest_prefix(table, budget))
            return (*row, table[1:].astype(np.int32)) if with_table else row

        return batched((one(*row) for row in rows(batches)), schema)

    types = "doc_id long, n_bytes long, n_tokens long, fitting_chars long" + ", counts array<int>" * with_table
    return documents.select("doc_id", "text").mapInArrow(counted, types)


def count_document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Token counts of the whole corpus, and which documents exceed a context of ``limit`` tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, limit)
    return counts.select("doc_id", "n_bytes", "n_tokens", (counts.n_tokens > limit).alias("over_limit"), "fitting_chars")

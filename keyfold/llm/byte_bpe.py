"""Byte-level BPE through the tokenizers library, one pre-token at a time.

A byte-level tokenizer first cuts a text into pre-tokens and then encodes each
alone, so the library is asked once per distinct pre-token and its answers are
kept while they are in use. A pre-token always starts at a space before a
visible character, so answers are also kept for words with the space before
them. Results are those of encoding whole texts.
"""

from __future__ import annotations

import codecs
import json
import re
import string
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

# The split pattern of byte-level BPE tokenizers, and the endings it splits off.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ENDINGS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
LONGEST_KEPT = 64
WORD_START = re.compile(r" (?=\S)")
# Marks that form one pre-token when they follow letters; an apostrophe may begin an ending instead.
MARKS = string.punctuation.replace("'", "")


def _byte_letters() -> str:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


BYTE_LETTERS = _byte_letters()


def letters(text: str) -> str:
    """The text's UTF-8 bytes as vocabulary letters."""
    return codecs.charmap_decode(text.encode(), "strict", BYTE_LETTERS)[0]


class Recent(dict):
    """Values computed on first use; when full, those unused since the last time are forgotten."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.compute(key)
        if isinstance(key, str) and len(key) > LONGEST_KEPT:
            return value
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class MixedSpace(ValueError):
    """A space is followed by more white space or by nothing."""


class ByteBpe:
    """Whole-text encoding with a byte-level BPE tokenizer file."""

    def __init__(self, path: str, limit: int = 1_000_000):
        with open(path, encoding="utf-8") as f:
            splitter = json.load(f).get("pre_tokenizer") or {}
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
            raise ValueError(f"{path} is not a byte-level tokenizer without prefix space")
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.pieces = Recent(self._encode_piece, limit // 4)
        self.words = Recent(self._encode_word, limit)

    def _encode_piece(self, piece: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(letters(piece))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_part(self, part: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PRE_TOKEN.findall(part)))

    def _encode_word(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise MixedSpace
        plain = word.rstrip(MARKS)
        if not plain.isalpha():
            return self._encode_part(" " + word)
        if plain == word:
            return self._encode_piece(" " + word)
        return self.words[plain] + self.pieces[word[len(plain) :]]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text, special strings inside it as the library reads them."""
        if self.special.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4")
        first, *words = text.split(" ")
        try:
            ids = b"".join(map(self.words.__getitem__, words))
        except MixedSpace:
            first, *words = WORD_START.split(text)
            ids = b"".join(map(self.words.__getitem__, words))
        return np.frombuffer(self._encode_part(first) + ids, "<u4")


_loaded: dict[tuple, object] = {}


def loaded(kind: type, path: str):
    """One tokenizer of each kind per Python worker, kept between tasks."""
    if (kind, path) not in _loaded:
        _loaded[kind, path] = kind(path)
    return _loaded[kind, path]


def rows(batches: Iterator[pa.RecordBatch], size: int = 256) -> Iterator[tuple]:
    """The batches' rows as tuples, turned into Python objects a few at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            yield from zip(*(c.to_pylist() for c in part.columns), strict=True)


def batched(records: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches of at most ``size`` rows."""
    held: list[tuple] = []
    for record in records:
        held.append(record)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*held, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

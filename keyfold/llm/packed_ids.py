"""Write token ids as patched frame-of-reference blocks and read them back.

Ids are cut into blocks. Each block stores its minimum, the differences to it
packed at the width that most of them fit, and the high bits of the others in an
exception list. Blocks of neighbouring documents form a chunk with an index of
block starts, so single blocks can be read. Chunks are rows of a Parquet table:
Spark commits them atomically and any store that Spark reaches can hold them.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.byte_bpe import ByteBpe, batched, loaded, rows
from keyfold.llm.saved import saved

BLOCK = 4096
CHUNK = 1 << 18
HEAD = struct.Struct("<HIBH")
CHUNKS = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("block_starts", pa.list_(pa.int64())), ("blocks", pa.binary()),
])
CHUNK_TYPES = "part int, start long, doc_ids array<long>, lengths array<long>, block_starts array<long>, blocks binary"


def pack(ids: np.ndarray, percentile: float = 0.9) -> bytes:
    """One block of 1 to ``BLOCK`` ids: head, packed low bits, exceptions' places and high bits."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype("<u4")
    at = int(percentile * (len(rest) - 1))
    width = int(np.partition(rest, at)[at]).bit_length()
    high = rest.astype(np.uint64) >> np.uint64(width)
    patched = np.flatnonzero(high)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    head = HEAD.pack(len(ids), low, width, len(patched))
    packed = np.packbits(bits.ravel(), bitorder="little").tobytes()
    return head + packed + patched.astype("<u2").tobytes() + high[patched].astype("<u4").tobytes()


def unpack(block: bytes | memoryview) -> np.ndarray:
    """The ids of one block."""
    n, low, width, n_patched = HEAD.unpack_from(block)
    ids = np.zeros((n, 4), np.uint8)
    at = HEAD.size + (n * width + 7) // 8
    if width:
        bits = np.unpackbits(np.frombuffer(block, np.uint8, at - HEAD.size, HEAD.size), count=n * width, bitorder="little")
        packed = np.packbits(bits.reshape(n, width), axis=1, bitorder="little")
        ids[:, : packed.shape[1]] = packed
    rest = ids.view("<u4").ravel()
    places = np.frombuffer(block, "<u2", n_patched, at)
    high = np.frombuffer(block, "<u4", n_patched, at + 2 * n_patched).astype(np.uint64)
    rest[places] |= (high << np.uint64(width)).astype(np.uint32)
    return rest + np.uint32(low)


def _chunks(documents: Iterator[tuple[int | None, np.ndarray]], percentile: float) -> Iterator[tuple]:
    part, start = TaskContext.get().partitionId(), 0
    held: list[tuple[int | None, np.ndarray]] = []

    def chunk() -> tuple:
        ids = np.concatenate([x for _, x in held])
        blocks = [pack(ids[i : i + BLOCK], percentile) for i in range(0, len(ids), BLOCK)]
        starts = np.cumsum([0] + [len(b) for b in blocks[:-1]])
        return part, start, [d for d, _ in held], [len(x) for _, x in held], starts, b"".join(blocks)

    size = 0
    for doc_id, ids in documents:
        held.append((doc_id, ids))
        size += len(ids)
        if size >= CHUNK:
            yield chunk()
            start, size, held = start + size, 0, []
    if held:
        yield chunk()


def write_ids(documents: DataFrame, tokenizer: str, end_id: int, percentile: float = 0.9) -> DataFrame:
    """Encodes the texts and writes them, each closed by ``end_id``, in ascending doc_id order.

    Returns the written chunks. Documents stay whole within a chunk. Null ids
    come first, null texts are empty, rows sharing an id stay next to each other.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = loaded(ByteBpe, tokenizer), np.array([end_id], "<u4")
        ids = ((doc_id, np.concatenate([bpe.encode(text or ""), end])) for doc_id, text in rows(batches))
        return batched(_chunks(ids, percentile), CHUNKS, 8)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(encoded, CHUNK_TYPES), "token-ids")


def read_ids(chunks: DataFrame) -> DataFrame:
    """One row per written document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum covers
    its ids as little-endian unsigned 32-bit integers.
    """
    sizes = chunks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    # One row of two numbers per writing task, so the chunks stay where they are.
    placed = chunks.join(F.broadcast(offsets), "part").select(
        (F.col("before") + F.col("start")).alias("start"), "doc_ids", "lengths", "block_starts", "blocks"
    )
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents() -> Iterator[tuple]:
            for start, doc_ids, lengths, starts, blocks in rows(batches, 4):
                view = memoryview(blocks)
                ids = np.concatenate([unpack(view[a:]) for a in starts])
                at = 0
                for doc_id, n in zip(doc_ids, lengths, strict=True):
                    yield doc_id, start + at, n, zlib.crc32(ids[at : at + n].astype("<u4").tobytes())
                    at += n

        return batched(documents(), schema)

    return placed.mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids_crc32 long")


def pack_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Encodes the whole corpus into packed id blocks and reports what was read back."""
    return packed(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, end_id)


def packed(documents: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes the documents' ids and reads them back, as ``read_ids`` returns them."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_ids(write_ids(documents, path, end_id))

"""Registry frames around Protobuf bodies, read and written as Column expressions.

A framed value is byte 00, a four-byte big-endian schema id, a message-index
list (the single byte 00 for the first message of a schema file), then the
proto3 body. All header work happens in the JVM; only the body goes to the
codec in ``keyfold.functions.protobuf``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 6


def _zero() -> Column:
    return F.lit(bytearray(b"\x00"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_magic(value: Column | str) -> Column:
    return F.substring(_col(value), 1, 1) == _zero()


def schema_id(value: Column | str) -> Column:
    """Bytes 1-4 as a signed big-endian int; null for a null value, under five bytes or a wrong first byte."""
    v = _col(value)
    unsigned = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned).cast("int")
    return F.when(v.isNotNull() & (F.length(v) >= 5) & has_magic(v), signed)


def frame_ok(value: Column | str) -> Column:
    """True when the header is well formed: six bytes at least, magic byte 00, index list 00."""
    v = _col(value)
    return (F.length(v) >= HEADER_BYTES) & has_magic(v) & (F.substring(v, HEADER_BYTES, 1) == _zero())


def body(value: Column | str) -> Column:
    """The Protobuf body after the six header bytes (empty when there is none)."""
    v = _col(value)
    return F.substring(v, HEADER_BYTES + 1, 2**31 - 1)


def frame(schema: Column | int, payload: Column) -> Column:
    """Wrap a body: 00, the schema id big-endian, 00, body."""
    sid = F.lit(schema) if isinstance(schema, int) else schema
    header = F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(sid.cast("bigint")), 8, "0"), F.lit("00")))
    return F.concat(header, payload)

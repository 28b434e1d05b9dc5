"""Raw logs to typed logs: frame checks in the JVM, bodies in the Arrow codec.

Every record gets a verdict instead of failing the job. The record type comes
from the schema id in the frame, looked up in the registry; it is never guessed
from the key or by trying parsers, since one message's bytes can parse as
another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions import frames
from keyfold.functions.protobuf import decode_mixed, decode_test_object
from keyfold.sources.logs import key_text
from keyfold.sources.side_tables import registry_lookup

OBJECT_TYPES = ("TestObject",)
MIXED_TYPES = ("Person", "Transaction")


def with_frame(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds schema_id, record_type (null when the id is unknown) and frame_ok."""
    df = log.withColumn("schema_id", frames.schema_id("value"))
    df = df.join(registry_lookup(registry), on="schema_id", how="left")
    return df.withColumn("frame_ok", F.coalesce(frames.frame_ok("value"), F.lit(False)))


def frame_status(expected_types: tuple[str, ...] | None, parsed_ok: str | None = None) -> F.Column:
    """First problem of a non-null value, or 'ok'.

    Order: bad_frame, unknown_schema, wrong_type (only when ``expected_types``
    is given), bad_body (only when the column ``parsed_ok`` is given).
    """
    status = F.when(F.col("value").isNull(), F.lit("null_value")).when(~F.col("frame_ok"), F.lit("bad_frame"))
    status = status.when(F.col("record_type").isNull(), F.lit("unknown_schema"))
    if expected_types is not None:
        status = status.when(~F.col("record_type").isin(*expected_types), F.lit("wrong_type"))
    if parsed_ok is not None:
        status = status.when(~F.coalesce(F.col(parsed_ok), F.lit(False)), F.lit("bad_body"))
    return status.otherwise(F.lit("ok"))


def decode_objects(records: DataFrame, registry: DataFrame, expected_types: tuple[str, ...] = OBJECT_TYPES) -> DataFrame:
    """Decodes TestObject values, keeping the raw columns.

    Adds key_text, is_delete, name, val1, val2, enabled, schema_id,
    record_type and reject_reason (null for valid values and deletes).
    Only bodies that passed the frame and type checks reach the codec.
    """
    df = with_frame(records, registry)
    parse = F.col("frame_ok") & F.col("record_type").isin(*expected_types)
    df = df.withColumn("_obj", decode_test_object(F.when(parse, frames.body("value"))))
    status = frame_status(expected_types, "_obj.ok")
    df = df.withColumn("reject_reason", F.when(~status.isin("ok", "null_value"), status))
    valid = F.col("value").isNotNull() & F.col("reject_reason").isNull()
    return df.select(
        *records.columns,
        key_text("key").alias("key_text"),
        F.col("value").isNull().alias("is_delete"),
        *[F.when(valid, F.col(f"_obj.{f}")).alias(f) for f in ("name", "val1", "val2", "enabled")],
        "schema_id",
        "record_type",
        "reject_reason",
    )


def decode_mixed_records(records: DataFrame, registry: DataFrame, only_when: F.Column | None = None) -> DataFrame:
    """Decodes values of any registered type, keeping the raw columns.

    Adds key_text, schema_id, record_type, person, transaction and
    reject_reason (bad_frame, unknown_schema or bad_body). Only the struct
    named by record_type is filled; record_type is null for rejects and
    deletes. With ``only_when``, other rows skip the codec and get null
    record_type, structs and reject_reason.
    """
    df = with_frame(records, registry)
    parse = F.col("frame_ok") & F.col("record_type").isNotNull()
    wanted = F.lit(True) if only_when is None else F.coalesce(only_when, F.lit(False))
    df = df.withColumn("_wanted", wanted)
    parse = parse & F.col("_wanted")
    df = df.withColumn(
        "_dec", decode_mixed(F.when(parse, F.col("record_type")), F.when(parse, frames.body("value")))
    )
    status = frame_status(None, "_dec.ok")
    df = df.withColumn("reject_reason", F.when(F.col("_wanted") & ~status.isin("ok", "null_value"), status))
    valid = F.col("_wanted") & F.col("value").isNotNull() & F.col("reject_reason").isNull()
    return df.select(
        *records.columns,
        key_text("key").alias("key_text"),
        "schema_id",
        F.when(valid, F.col("record_type")).alias("record_type"),
        F.when(valid, F.col("_dec.person")).alias("person"),
        F.when(valid, F.col("_dec.transaction")).alias("transaction"),
        "reject_reason",
    )


def validation_status(records: DataFrame, registry: DataFrame, expected_types: tuple[str, ...]) -> DataFrame:
    """Adds status: null_value, bad_frame, unknown_schema, wrong_type, bad_body or ok."""
    df = with_frame(records, registry)
    parse = F.col("frame_ok") & F.col("record_type").isin(*expected_types)
    df = df.withColumn(
        "_dec", decode_mixed(F.when(parse, F.col("record_type")), F.when(parse, frames.body("value")))
    )
    return df.withColumn("status", frame_status(expected_types, "_dec.ok")).drop("_dec", "frame_ok")

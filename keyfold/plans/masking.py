"""The mixed log with people's names replaced by pseudonyms, for systems that may not see them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import frames, wire
from keyfold.plans.mixed_log import decoded_mixed
from keyfold.session import workspace

HASH_BLOCK = 64


def pseudonym(name: Column, secret: str) -> Column:
    """The name's HMAC-SHA256 under the secret, as 64 hex digits; an empty name stays empty.

    Equal names get equal pseudonyms; without the secret they cannot be traced
    to a name, nor can guessed names be tried.
    """
    key = secret.encode().ljust(HASH_BLOCK, b"\0")
    if len(key) > HASH_BLOCK:
        raise ValueError(f"the secret may have at most {HASH_BLOCK} bytes")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(name, "UTF-8")), 256))), 256)
    return F.when(name == "", name).otherwise(digest)


def masked_records(decoded: DataFrame, secret: str) -> DataFrame:
    """Persons, transactions and deletes with their names masked and descriptions emptied, framed as before.

    Rejected values and other record types are left out, as their bytes may hold
    names. Keys, positions, amounts, places and schema ids stay.
    """
    kept = decoded.where(F.col("value").isNull() | F.col("record_type").isin("Person", "Transaction"))
    person, transaction = F.col("person"), F.col("transaction")
    for field in ("first_name", "middle_name", "last_name"):
        person = person.withField(field, pseudonym(F.col(f"person.{field}"), secret))
    for field in ("from", "to"):
        transaction = transaction.withField(field, pseudonym(F.col(f"transaction.{field}"), secret))
    # The bodies are built from plain columns, one step at a time, so that each digest is computed once.
    masked = kept.withColumn("person", person).withColumn("transaction", transaction.withField("description", F.lit("")))
    bodies = masked.withColumn("home", wire.location(F.col("person.home"))).withColumn("amount", wire.decimal(F.col("transaction.amount")))
    is_person = F.col("record_type") == "Person"
    value = F.coalesce(
        wire.null_unless(is_person, frames.frame(F.col("schema_id"), wire.person(F.col("person"), F.col("home")))),
        wire.null_unless(~is_person, frames.frame(F.col("schema_id"), wire.transaction(F.col("transaction"), F.col("amount")))),
    )
    return bodies.select("partition", "offset", "timestamp", "key", value.alias("value"))


def mask_mixed_log(spark: SparkSession, data_dir: str, secret: str = "change me") -> DataFrame:
    """The masked copy of the mixed log, as written. Give a ``secret`` of your own and keep it."""
    path = f"{workspace(spark, 'mask_mixed_log')}/mixed-input"
    masked_records(decoded_mixed(spark, data_dir), secret).write.parquet(path)
    return spark.read.parquet(path)

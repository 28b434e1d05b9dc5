"""The people behind the Person records of the mixed log: who they are, and where they lived when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.ordered import with_latest_as_of
from keyfold.operators.routing import TRANSACTIONS, branch_of, cents, dollars
from keyfold.plans.mixed_log import decoded_type, routed_transactions
from keyfold.session import workspace

# All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def routed_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Persons of the router's ids output: position, create time, key text and the five fields."""
    persons = decoded_type(spark, data_dir, "Person").where(branch_of(F.col("key_text")) != TRANSACTIONS)
    fields = {
        "first_name": "first_name", "middle_name": "middle_name", "last_name": "last_name",
        "city": "home.City", "state": "home.State",
    }
    return persons.select("partition", "offset", "timestamp", F.col("key_text").alias("key"),
                          *[F.coalesce(f"person.{path}", F.lit("")).alias(name) for name, path in fields.items()])


def person_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person, since a key names several people after a producer restart.

    Records are of one person if all names and the home agree but for case and
    outer white space. The person is spelled as in the latest record.
    """
    fields = ["first_name", "middle_name", "last_name", "city", "state"]
    persons = routed_persons(spark, data_dir)
    alike = [F.lower(F.btrim(F.col(f), F.lit(WHITE_SPACE))).alias(f"_{f}") for f in fields]
    latest = F.struct("timestamp", "offset", "partition", *fields)
    # Grouping by key first keeps a person who holds most records from being counted in one task.
    per_key = persons.groupBy(*alike, "key").agg(
        F.max(latest).alias("latest"), F.count("*").alias("records"), F.min("timestamp").alias("first_seen"))
    people = per_key.groupBy(*[f"_{f}" for f in fields]).agg(
        F.max("latest").alias("latest"), F.sum("records").alias("records"), F.count("*").alias("keys"),
        F.min("first_seen").alias("first_seen"))
    return people.select(*[f"latest.{f}" for f in fields], "records", "keys", "first_seen",
                         F.col("latest.timestamp").alias("last_seen"))


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 3_600)


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The router's large transactions with the homes that sender and receiver had at the time.

    Transactions name people by first name alone, so the home is that of the
    latest Person so named who was recorded by then; it is null where there is
    none.
    """
    out = workspace(spark, "enrich_transactions")
    persons = routed_persons(spark, data_dir).where(F.col("first_name") != "")
    persons.select(F.col("first_name").alias("name"), "timestamp", "offset", "partition",
                   F.struct("city", "state").alias("home")).write.parquet(f"{out}/homes")
    payment = F.struct(
        "partition", "offset", F.col("transaction.from").alias("sender"), F.col("transaction.to").alias("receiver"),
        (dollars().cast("long") * 100 + cents()).alias("amount_cents"))
    sides = F.explode(F.create_map(F.lit("sender"), F.col("payment.sender"), F.lit("receiver"), F.col("payment.receiver")))
    routed_transactions(spark, data_dir).where(F.col("outcome") == TRANSACTIONS).select(
        "timestamp", payment.alias("payment")).select("*", sides.alias("side", "name")).write.parquet(f"{out}/parties")
    placed = with_latest_as_of(spark.read.parquet(f"{out}/parties"), spark.read.parquet(f"{out}/homes"),
                               "name", "timestamp", ["offset", "partition"], "home", _hour(F.col("timestamp")))
    homes = [F.max(F.when(F.col("side") == side, F.col("home"))).alias(side) for side in ("sender", "receiver")]
    return placed.groupBy("payment").agg(*homes).select(
        "payment.*", *[F.col(f"{side}.{f}").alias(f"{side}_{f}") for side in ("sender", "receiver") for f in ("city", "state")])

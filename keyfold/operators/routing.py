"""Routing a mixed log by key prefix, as plain Column logic.

Branch rule: a key starting with ``ID`` is branch ``ids``; else one starting
with ``Tr`` is ``transactions``; anything else is ``Unknown``. Prefixes are
case-sensitive and need no underscore, so ``IDLE`` and ``Trash`` match while
``TR_1`` and ``id_1`` do not. ``ids`` and ``Unknown`` both go to topic ``ids``
whatever their value; ``transactions`` records go to topic ``transactions``
when their whole-dollar amount exceeds the threshold (cents ignored), are
dropped otherwise, and are rejected when their value is missing, undecodable
or not a Transaction. A null key is rejected. The key text is never trimmed and
repeated keys are all kept.

All of it is narrow: no step here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.operators.decode import decode_mixed_records

DEFAULT_THRESHOLD = 200
IDS, TRANSACTIONS, UNKNOWN = "ids", "transactions", "Unknown"
# Branch names and the key prefixes that select them, in the order they are tried.
BRANCH_PREFIXES = ((IDS, "ID"), (TRANSACTIONS, "Tr"))


def branch_of(key: Column, prefixes=BRANCH_PREFIXES, default: str = UNKNOWN) -> Column:
    """First branch whose prefix the key text starts with, else ``default``; null for a null key."""
    out = None
    for name, prefix in prefixes:
        cond = key.startswith(prefix)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return F.when(key.isNotNull(), out.otherwise(F.lit(default)))


def expected_type(key: Column) -> Column:
    """The reader's view: Person for ID keys, Transaction for Tr keys, else Unexpected."""
    return (
        F.when(key.startswith("ID"), F.lit("Person"))
        .when(key.startswith("Tr"), F.lit("Transaction"))
        .otherwise(F.lit("Unexpected"))
    )


def dollars(transaction: Column | None = None) -> Column:
    """Whole dollars of a decoded transaction; an absent amount reads 0."""
    transaction = F.col("transaction") if transaction is None else transaction
    return F.coalesce(transaction.getField("amount").getField("dollars"), F.lit(0))


def cents(transaction: Column | None = None) -> Column:
    transaction = F.col("transaction") if transaction is None else transaction
    return F.coalesce(transaction.getField("amount").getField("cents"), F.lit(0))


def route(records: DataFrame, registry: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Adds key_text, branch, outcome, topic and reason to each record.

    outcome is one of ids, transactions, dropped, rejected; topic is the
    output topic (null unless routed); reason says why a record was rejected:
    null_key, null_value, bad_payload or wrong_type. Only values of the
    transactions branch are decoded, since nothing else looks at them.
    """
    key = F.make_valid_utf8(F.col("key").cast("string"))
    df = records.withColumn("branch", branch_of(key))
    df = decode_mixed_records(df, registry, only_when=F.col("branch") == TRANSACTIONS)
    is_tr = F.col("branch") == TRANSACTIONS
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(is_tr & F.col("value").isNull(), F.lit("null_value"))
        .when(is_tr & F.col("reject_reason").isNotNull(), F.lit("bad_payload"))
        .when(is_tr & (F.col("record_type") != "Transaction"), F.lit("wrong_type"))
    )
    outcome = (
        F.when(reason.isNotNull(), F.lit("rejected"))
        .when(~is_tr, F.lit(IDS))
        .when(dollars() > F.lit(threshold), F.lit(TRANSACTIONS))
        .otherwise(F.lit("dropped"))
    )
    df = df.withColumn("reason", reason).withColumn("outcome", outcome)
    return df.withColumn("topic", F.when(F.col("outcome").isin(IDS, TRANSACTIONS), F.col("outcome")))


def stage_counts(routed: DataFrame) -> list[Column]:
    """Aggregate expressions counting records at each stage of the router."""
    b, o = F.col("branch"), F.col("outcome")
    return [
        F.count(F.lit(1)).alias("input"),
        F.count_if(b == IDS).alias("ids_branch"),
        F.count_if(b == TRANSACTIONS).alias("transactions_branch"),
        F.count_if(b == UNKNOWN).alias("unknown_branch"),
        F.count_if(o == TRANSACTIONS).alias("transactions_kept"),
        F.count_if(o == "dropped").alias("dropped"),
        F.count_if(o == "rejected").alias("rejected"),
        F.count_if(o == IDS).alias("to_ids"),
    ]


def keep_large(transactions: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Transactions whose whole-dollar amount exceeds ``threshold``; cents are ignored."""
    return transactions.where(dollars() > F.lit(threshold))

"""Remove lines that many documents share, keeping each in one document.

Lines are compared by a 128-bit hash of their key. The hashes are range
partitioned by (hash, document) and sorted by document and position, so that a
line found everywhere spreads over many tasks and the occurrences stream by in
order. The result is a run-length coded keep bitmap per document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.saved import saved

SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_lines(text: Column) -> Column:
    """The text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.trim(line, F.lit(SPACES))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def _identity(documents: DataFrame) -> DataFrame:
    """doc_id, text and a hash of the text, so that rows sharing an id stay apart."""
    return documents.select("doc_id", "text", F.xxhash64("text").alias("version"))


def dropped_lines(documents: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """Per document that loses lines: doc_id, version, and ``dropped``, its lines' places in order.

    A key of at least ``min_length`` code points found in at least
    ``min_documents`` documents stays only in the largest doc_id that holds it.
    """
    lines = _identity(documents).select(
        "doc_id", "version", F.posexplode(split_lines(F.col("text"))).alias("at", "line")
    )
    keyed = lines.withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= min_length)
    hashes = saved(
        keyed.select(
            F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(7), "line").alias("check"),
            "doc_id", "version", "at",
        ),
        "line-hashes",
    )
    occurrences = saved(
        hashes.repartitionByRange("hash", "check", "doc_id", "version")
        .sortWithinPartitions("hash", "check", "doc_id", "version", "at")
        .groupBy("hash", "check", "doc_id", "version")
        .agg(F.collect_set("at").alias("places"))
        .withColumn("range", F.spark_partition_id()),
        "line-occurrences",
    )
    # Ranges are about equal, so a line that most documents share fills several of them. Its counts
    # are put together over their borders: only the first and last line of a range can go beyond it.
    key = F.struct("hash", "check")
    borders = occurrences.groupBy("range").agg(F.array(F.min(key), F.max(key)).alias("keys"))
    borders = borders.select(F.explode("keys").alias("key")).select("key.*").distinct()
    beyond = occurrences.join(F.broadcast(borders), ["hash", "check"]).groupBy("hash", "check").agg(
        F.count("*").alias("all_rows"), F.max("doc_id").alias("all_last")
    )
    within = Window.partitionBy("range", "hash", "check")
    counted = occurrences.select("*", F.count("*").over(within).alias("rows"), F.max("doc_id").over(within).alias("last"))
    counted = counted.join(F.broadcast(beyond), ["hash", "check"], "left")
    last = F.when(F.col("all_rows").isNull(), F.col("last")).otherwise(F.col("all_last"))
    return (
        counted.where(F.coalesce("all_rows", "rows") >= min_documents)
        .where(~F.col("doc_id").eqNullSafe(last))
        .groupBy("doc_id", "version")
        .agg(F.array_sort(F.flatten(F.collect_list("places"))).alias("dropped"))
    )


def keep_runs(dropped: Column, n_lines: Column) -> Column:
    """Run-length coded keep bitmap: the runs of kept lines as (first, count), first from 0."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(n_lines))
    runs = F.zip_with(
        before, after,
        lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("count")),
    )
    return F.filter(runs, lambda r: r["count"] > 0)


def apply_runs(lines: Column, runs: Column) -> Column:
    """The kept lines joined by newlines."""
    kept = F.transform(runs, lambda r: F.slice(lines, r["first"] + 1, r["count"]))
    return F.array_join(F.flatten(kept), "\n")


def dedup_lines(documents: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """One row per document row: doc_id, text, n_lines, n_dropped and its keep bitmap ``runs``.

    ``runs`` is null where nothing is dropped. A null doc_id counts as the
    smallest. Rows that repeat a doc_id are told apart by their texts.
    An empty table gives an empty result.
    """
    dropped = dropped_lines(documents, min_length, min_documents).select(
        F.col("doc_id").alias("of"), F.col("version").alias("of_version"), "dropped"
    )
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    n_lines = F.size(split_lines(F.col("text")))
    return _identity(documents).join(dropped, same, "left").select(
        "doc_id", "text", n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNotNull(), keep_runs(F.col("dropped"), n_lines)).alias("runs"),
    )


def dedup_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drops boilerplate lines from the whole corpus and digests what each document keeps."""
    result = dedup_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    kept = F.when(F.col("runs").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        apply_runs(split_lines(F.col("text")), F.col("runs"))
    )
    return result.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"), "runs"
    )

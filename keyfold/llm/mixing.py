"""Mix sources to target weights by capped water-filling.

Sources share a volume of words by weight. A source may be repeated at most
``max_epochs`` times, so its share is clamped there and the excess goes to the
others by weight, until no share is above its clamp. Documents are then taken
whole as often as the share holds the whole source, and a seeded selection of
them once more for the remaining fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.saved import saved

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(BINS)).cast("int")


def _ranked(sources: DataFrame) -> DataFrame:
    """Adds ``rank``: the source's place by code point from 0, null last.

    The sort is distributed; only one row per partition goes through a single task.
    """
    place = F.monotonically_increasing_id()
    ordered = saved(
        sources.orderBy(F.col("source").asc_nulls_last()).withColumn("place", place), "mix-sources"
    ).withColumn("part", F.shiftright("place", 33))
    sizes = ordered.groupBy("part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    in_part = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.join(offsets, "part").select(
        "source", "source_size", (F.col("before") + in_part).alias("rank")
    )


def _water_level(sources: DataFrame) -> float:
    """Words per unit of weight at which the shares, clamped at ``cap``, use the whole volume."""
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    if not total:
        return 0.0
    level, clamped = total / weight, 0
    while True:
        over = F.col("weight") * F.lit(level) > F.col("cap")
        n, cap, held = (
            sources.where(over).agg(F.count("*"), F.sum("cap"), F.sum("weight")).first()
        )
        if n == clamped or held == weight:
            return level
        level, clamped = (total - cap) / (weight - held), n


def plan_sources(
    sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3
) -> DataFrame:
    """One row per source: its size, target, whole repetitions and draw threshold.

    ``sizes`` has columns source, size and draw (0 to ``BINS`` - 1). Weights go
    to the sources in code point order, repeating. Documents whose draw is
    below ``threshold`` are taken once more than ``whole`` times; the threshold
    is the one whose words come nearest to the remaining fraction.
    """
    bins = saved(sizes.groupBy("source", "draw").agg(F.sum("size").alias("words")), "mix-bins")
    ranked = _ranked(bins.groupBy("source").agg(F.sum("words").alias("source_size")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = saved(
        ranked.select(
            "source", "source_size", weight.alias("weight"),
            (F.col("source_size") * max_epochs).alias("cap"),
        ),
        "mix-weights",
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(_water_level(sources)))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    targets = sources.withColumn("target", target).withColumn("whole", F.coalesce(whole, F.lit(0)))
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("draw"))
    middles = bins.select(
        F.col("source").alias("of"), "draw", (up_to - F.col("words") / 2).alias("middle")
    )
    taken = (F.col("middle") <= rest) & (rest > 0)
    return saved(
        targets.join(middles, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source", "source_size", "target", "whole")
        .agg(F.coalesce(F.max(F.when(taken, F.col("draw") + 1)), F.lit(0)).alias("threshold")),
        "mix-plan",
    )


def mix_sizes(
    documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """What the mix takes of each document: doc_id, source, size, source_size, target, repeats, taken.

    The words taken of a source differ from its target by at most half of one
    in ``BINS`` parts of the source, or half a document where that is more.
    Null texts have size 0; a null source is a source of its own; rows with the
    same doc_id share one draw. An empty table gives an empty result.
    """
    sizes = saved(
        documents.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"),
            _draw(F.col("doc_id"), seed).alias("draw"),
        ),
        "mix-sizes",
    )
    plan = plan_sources(sizes, weights, max_epochs).withColumnRenamed("source", "of")
    repeats = F.col("whole") + (F.col("draw") < F.col("threshold")).cast("long")
    return (
        sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("repeats", repeats)
        .select(
            "doc_id", "source", "size", "source_size", "target", "repeats",
            (F.col("size") * F.col("repeats")).alias("taken"),
        )
    )


def mix_documents(
    documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """The mixed corpus: each document's row as often as the mix takes it, columns unchanged.

    The plan has one row per source; Spark broadcasts it when its measured size
    allows and otherwise joins by source, splitting hot ones at run time.
    """
    sizes = documents.select(
        "source", word_count(F.col("text")).alias("size"), _draw(F.col("doc_id"), seed).alias("draw")
    )
    plan = plan_sources(sizes, weights, max_epochs)
    plan = plan.select([F.col(c).alias(f"__mix_{c}") for c in ("source", "whole", "threshold")])
    extra = (_draw(F.col("doc_id"), seed) < F.col("__mix_threshold")).cast("int")
    repeats = F.array_repeat(F.lit(0), F.col("__mix_whole").cast("int") + extra)
    return (
        documents.join(plan, documents["source"].eqNullSafe(F.col("__mix_source")))
        .withColumn("__mix_copy", F.explode(repeats))
        .select([documents[c] for c in documents.columns])
    )


def mix_all_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mixes the whole corpus by sources weighing 1, 2, 3, repeating, each at most three times over."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sizes(documents).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )

"""Find secrets in texts: known key shapes, and tokens that look randomly drawn.

Known shapes are matched by pattern. Any other long token that mixes letters
and digits is put through a battery of randomness tests for the encoding its
characters suggest. Ordinary identifiers fail the battery and keys pass it; how
well it must be passed is set per encoding and length, so that the expected
share of ordinary tokens among those reported stays below a bound. Short tokens
tell less, so they have to pass more clearly. Rare encodings and lengths borrow
from similar ones.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.saved import saved

ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RUN = "A-Za-z0-9+/_-"
CANDIDATE = rf"(?<![{RUN}])[A-Za-z+/_-]*+[0-9][{RUN}]*+"

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# Encodings from the narrowest alphabet to the widest; the last one takes every candidate.
ENCODINGS = {
    "hex": ("^[0-9a-f]+$", DIGITS + "abcdef"),
    "upper_hex": ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    "base32": ("^[A-Z2-7]+$", LOWER.upper() + "234567"),
    "upper_base36": ("^[0-9A-Z]+$", DIGITS + LOWER.upper()),
    "base36": ("^[0-9a-z]+$", DIGITS + LOWER),
    "base62": ("^[0-9A-Za-z]+$", DIGITS + LOWER.upper() + LOWER),
    "base64": ("", LOWER.upper() + LOWER + DIGITS + "+/"),
}
P_BINS = 20
# Tokens that a class needs to set its threshold by itself.
ENOUGH = 200
SLICE = 256
SPAN = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, value), in code points, end exclusive.

    The matches are placed slice by slice, each going on where the last one
    ended, so that a text with very many is not copied once for each.
    """
    pairs = F.filter(F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    ), lambda p: p["value"].isNotNull())
    # As the only element of an array, the pairs are computed once for all slices.
    slices = F.flatten(F.transform(F.array(pairs), lambda all_pairs: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_pairs) - 1) / SLICE).cast("int")),
        lambda i: F.slice(all_pairs, i * SLICE + 1, F.lit(SLICE)))))
    none = F.array().cast(SPAN)

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    def place_slice(done: Column, part: Column) -> Column:
        begin = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("found"))
        return F.concat(done, F.array(F.aggregate(part, begin, place)))

    start = F.array(F.struct(F.lit(0).alias("at"), none.alias("found")))
    found = F.aggregate(slices, start, place_slice, lambda done: F.flatten(F.transform(done, lambda s: s["found"])))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _normal_cdf(z: Column) -> Column:
    """Logistic approximation of the normal distribution function, within 0.0002."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def _two_sided(z: Column) -> Column:
    return 2 * (1 - _normal_cdf(F.abs(z)))


def _by_alphabet(codes: Column, k: int) -> Column:
    """p-value of the battery for symbol codes 0 to k - 1 under uniform independent draws."""
    n = F.size(codes).cast("double")
    squares = F.aggregate(
        F.array_distinct(codes), F.lit(0.0),
        lambda a, x: a + F.pow(F.size(F.filter(codes, lambda y: y == x)).cast("double"), F.lit(2.0)),
    )
    free = k - 1
    chi = F.greatest(squares * k / n - n, F.lit(0.0))
    spread = 2 / (9 * free)
    uniform = 1 - _normal_cdf((F.pow(chi / free, F.lit(1 / 3)) - (1 - spread)) / spread**0.5)

    nexts = F.slice(codes, F.lit(2), F.size(codes) - 1)
    befores = F.slice(codes, F.lit(1), F.size(codes) - 1)
    high = F.size(F.filter(codes, lambda x: x >= k // 2)).cast("double")
    pairs = 2 * high * (n - high)
    changes = F.zip_with(befores, nexts, lambda a, b: ((a >= k // 2) != (b >= k // 2)).cast("int"))
    runs = 1 + F.aggregate(changes, F.lit(0), lambda a, x: a + x)
    variance = pairs * (pairs - n) / (n * n * (n - 1))
    run_test = F.when(variance > 0, _two_sided((runs - pairs / n - 1) / F.sqrt(variance))).otherwise(0.0)

    mean, var = (k - 1) / 2, (k * k - 1) / 12
    products = F.zip_with(befores, nexts, lambda a, b: (a - mean) * (b - mean))
    serial = F.aggregate(products, F.lit(0.0), lambda a, x: a + x) / (var * F.sqrt(n - 1))

    # Cauchy combination: valid for dependent tests.
    bounded = [F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9)) for p in (uniform, run_test, _two_sided(serial))]
    score = reduce(lambda a, b: a + b, [F.tan((0.5 - p) * 3.141592653589793) for p in bounded]) / 3
    return 0.5 - F.atan(score) / 3.141592653589793


def randomness(token: Column, encoding: Column) -> Column:
    """Combined p-value of the battery: near 0 for structured tokens, uniform for random ones."""
    chars = F.split(F.translate(token, "-_", "+/"), "")
    result = F.lit(None).cast("double")
    for name, (_, alphabet) in ENCODINGS.items():
        codes = F.transform(chars, lambda c: F.position(c, F.lit(alphabet)) - 1)
        result = F.when(encoding == name, _by_alphabet(codes, len(alphabet))).otherwise(result)
    return result


def infer_encoding(token: Column) -> Column:
    """Name of the narrowest alphabet that holds the token."""
    *narrow, widest = ENCODINGS
    return F.coalesce(*[F.when(token.rlike(ENCODINGS[e][0]), e) for e in narrow], F.lit(widest))


def _length_class(length: Column) -> Column:
    return F.floor(2 * F.log2(length.cast("double"))).cast("int")


def _pooled(counts: dict[tuple[int, int], np.ndarray], own: tuple[int, int]) -> np.ndarray:
    """Tokens per p-value bin of a class; a thin class is filled up to ``ENOUGH`` from the classes nearest to it.

    What all classes together lack is filled up as if every other token were
    random and the rest in the lowest bin.
    """
    rings: dict[int, np.ndarray] = {}
    for (encoding, length), n in counts.items():
        away = abs(encoding - own[0]) + abs(length - own[1])
        rings[away] = rings.get(away, 0) + n
    pooled = counts[own].astype(float)
    usual = np.full(P_BINS, 0.5 / P_BINS)
    usual[0] += 0.5
    for ring in [*[rings[away] - (0 if away else counts[own]) for away in sorted(rings)], usual * ENOUGH]:
        if ring.sum() and pooled.sum() < ENOUGH:
            pooled += ring * min(1, (ENOUGH - pooled.sum()) / ring.sum())
    return pooled


def least_bins(counts: dict[tuple[int, int], np.ndarray], max_false_share: float) -> dict[tuple[int, int], int]:
    """Least p-value bin to report for every class (encoding, length) of ``counts``.

    Random tokens spread evenly over the p-values, so twice those above one
    half estimates how many there are; what exceeds their even share above a
    threshold is counted as false. Every bin can be the threshold, whether it
    holds a token or not, so a higher p-value never gets a token refused, and
    none above one half is.
    """
    least = {}
    for own in counts:
        pooled = _pooled(counts, own)
        above = pooled[::-1].cumsum()[::-1]
        random = 2 * above[P_BINS // 2] * (1 - np.arange(P_BINS) / P_BINS)
        least[own] = int(np.argmax(random >= (1 - max_false_share) * above - 1e-9))
    return least


def _thresholds(tested: DataFrame, max_false_share: float) -> dict[tuple[int, int], int]:
    """``least_bins`` of the tested tokens; only their counts per class and bin reach the driver."""
    counts: dict[tuple[int, int], np.ndarray] = {}
    for encoding, length, at, n in tested.groupBy("encoding", "length", "bin").agg(F.count("*")).collect():
        counts.setdefault((encoding, length), np.zeros(P_BINS, np.int64))[at] = n
    return least_bins(counts, max_false_share)


def scan_secrets(documents: DataFrame, min_length: int = 20, max_false_share: float = 0.1) -> DataFrame:
    """One row per document row: doc_id and arrays ``assign``, ``access``, ``hex``, ``random`` of spans.

    ``random`` holds tokens of at least ``min_length`` characters that pass the
    randomness battery and lie in no span of the other kinds. Null and empty
    texts have no spans; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    secrets = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)).alias("secret")
    assign = F.transform(
        F.filter(F.arrays_zip(matches(text, ASSIGN).alias("span"), secrets), lambda m: F.char_length(m["secret"]) >= 6),
        lambda m: m["span"],
    )
    candidates = F.filter(
        matches(text, CANDIDATE),
        lambda m: (m["end"] - m["start"] >= min_length) & m["value"].rlike("[A-Za-z]"),
    )
    found = saved(
        documents.select(
            "doc_id", assign.alias("assign"), matches(text, ACCESS).alias("access"),
            matches(text, HEX).alias("hex"), candidates.alias("candidates"),
        ),
        "secret-shapes",
    )

    def known(span: Column) -> Column:
        # Access keys and hex strings never reach beyond a token, so the token itself tells whether it holds one.
        inside = span["value"].rlike(ACCESS) | span["value"].rlike(HEX)
        return inside | F.exists("assign", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))

    def tested(span: Column) -> Column:
        encoding = infer_encoding(span["value"])
        place = F.array_position(F.array(*map(F.lit, ENCODINGS)), encoding).cast("int")
        p = randomness(span["value"], encoding)
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"),
            place.alias("encoding"), _length_class(span["end"] - span["start"]).alias("length"),
            F.least(F.floor(p * P_BINS), F.lit(P_BINS - 1)).cast("int").alias("bin"),
        )

    scored = saved(
        found.withColumn("candidates", F.transform("candidates", tested)).withColumn("known", F.transform("candidates", known)),
        "secret-candidates",
    )
    least = _thresholds(scored.select(F.inline("candidates")), max_false_share)

    def passes(span: Column) -> Column:
        cases = [F.when((span["encoding"] == e) & (span["length"] == n), span["bin"] >= b) for (e, n), b in sorted(least.items())]
        return F.coalesce(*cases, F.lit(False))

    new = F.filter("candidates", lambda c, i: passes(c) & ~F.get("known", i))
    spans = F.transform(new, lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), c["value"].alias("value")))
    return scored.select("doc_id", "assign", "access", "hex", spans.alias("random"))


def span_list(**kinds: Column) -> Column:
    """All spans as ``kind:start:end``, by start and then by kind as given, comma-joined."""
    def ranked(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    keyed = [ranked(spans, rank, kind) for rank, (kind, spans) in enumerate(kinds.items())]
    return F.array_join(
        F.transform(F.array_sort(F.concat(*keyed)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def scan_document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scans the whole corpus for secrets and lists where they are."""
    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = {k: F.col(k) for k in ("assign", "access", "hex")}
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(span_list(**base), 256).alias("base_sha256"),
        span_list(**base, random=F.col("random")).alias("spans"),
    )

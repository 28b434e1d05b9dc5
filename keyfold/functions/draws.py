"""Seeded random draws that depend only on (seed, field, row id).

``rand(seed)`` changes with the partition layout; a hash of the seed, a field
name and the row's id does not, so generated data is identical on any cluster
and for any number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, field: str | Column, idx: Column) -> Column:
    """A 60-bit non-negative integer from MD5 of 'seed:field:idx'."""
    name = F.lit(field) if isinstance(field, str) else field
    text = F.concat(F.lit(f"{seed}:"), name, F.lit(":"), idx.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def uniform(seed: int, field: str | Column, idx: Column, n: int | Column) -> Column:
    """An integer drawn uniformly from 0..n-1."""
    size = F.lit(n) if isinstance(n, int) else n
    return F.pmod(draw(seed, field, idx), size.cast("bigint"))


def pick(seed: int, field: str, idx: Column, pool: list[str]) -> Column:
    """One element of a fixed pool, drawn uniformly."""
    arr = F.array(*[F.lit(v) for v in pool])
    return F.element_at(arr, (uniform(seed, field, idx, len(pool)) + 1).cast("int"))


def made_up_word(seed: int, field: str, idx: Column, syllables: int) -> Column:
    """A word of so many syllables, each a drawn consonant and vowel, that could be a name.

    The letters are drawn by one expression applied to each of them: written out
    letter by letter, a record of several words becomes more generated code than
    the JVM compiles, and is interpreted at a fraction of the speed.
    """
    letters = [(f"{field}:{kind}{i}", pool) for i in range(syllables) for kind, pool in (("c", "bdfgklmnprstvz"), ("v", "aeiou"))]
    drawn = F.transform(
        F.array(*[F.struct(F.lit(name).alias("name"), F.lit(pool).alias("pool")) for name, pool in letters]),
        lambda x: F.substring(x["pool"], (uniform(seed, x["name"], idx, F.length(x["pool"])) + 1).cast("int"), F.lit(1)))
    return F.array_join(drawn, "")

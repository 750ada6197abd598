"""Seeded random draws that depend only on (seed, stable keys).

A draw is a 64-bit xxhash of the seed and the row's keys, so it repeats across
runs, partitionings and executor retries (unlike ``rand()`` or ``randomSplit``),
and it is a JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1
_TWO53 = float(1 << 53)


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def hash64(seed: int, *keys) -> Column:
    return F.xxhash64(F.lit(int(seed)), *_cols(keys))


def uniform(seed: int, *keys) -> Column:
    """Uniform double in [0, 1) from 53 hash bits."""
    return (hash64(seed, *keys).bitwiseAND(F.lit(_MASK53))).cast("double") / F.lit(_TWO53)


def randint(n: Column | int, seed: int, *keys) -> Column:
    """Uniform integer in 0..n-1 (n may be a column)."""
    n = F.lit(int(n)) if isinstance(n, int) else n
    return F.floor(uniform(seed, *keys) * n).cast("long")


def smallest_by_hash(df: DataFrame, group: str, m: int, seed: int, key: str = "sample_id",
                     margin: float | None = None) -> DataFrame:
    """The m rows of every group with the smallest seeded draw of ``key`` (all rows of smaller groups), ranked as _r.

    Ranking a whole group with a window would shuffle and sort every row of it
    (and a hot group in one task). Instead each group keeps only rows whose draw
    falls under a threshold expected to pass a few more than m rows, which is a
    filter next to the scan; the window then ranks that small remainder. The m
    smallest draws always pass the threshold, so the result is exactly the
    full ranking's first m; a group that happens to keep fewer than m rows is
    ranked again without the threshold. ``margin`` is the expected number of
    rows kept beyond m (default 10 sqrt(m) + 20).
    """
    counts = df.groupBy(group).agg(F.count("*").alias("_n"))
    keep = float(m + (10.0 * m ** 0.5 + 20.0 if margin is None else margin))
    u = uniform(seed, key)
    scored = df.join(counts, group).withColumn("_u", u)
    w = Window.partitionBy(group).orderBy("_u", key)

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= m)

    first = ranked(scored.where(F.col("_u") < F.lit(keep) / F.col("_n")))
    got = first.groupBy(group).agg(F.count("*").alias("_got"))
    short = counts.join(got, group, "left").where(
        F.coalesce(F.col("_got"), F.lit(0)) < F.least(F.col("_n"), F.lit(m))
    ).select(group)
    if short.limit(1).count() == 0:
        return first.drop("_n", "_u")
    again = ranked(scored.join(short, group))
    return first.join(short, group, "left_anti").unionByName(again).drop("_n", "_u")

"""Readers of the input tables and the cleaning rules shared by many jobs.

Every table is one Parquet dataset ``<base>/<name>.parquet``. Readers select only
the columns a job needs so the scan prunes the rest (``ReadSchema``), and
filters are written as plain predicates so Catalyst pushes them to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

IMAGE_SIDE = 8
IMAGE_SIZE = IMAGE_SIDE * IMAGE_SIDE
TASK_IMAGES = 250_000


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, rows: int = 0) -> DataFrame:
    """Spread a scan over the default parallelism, and over a task for every ``TASK_IMAGES`` of ``rows``, before CPU-heavy row work.

    Images take a tenth of their size in a file, so a split of usual size holds gigabytes of them. An
    input with enough splits is returned unchanged (no shuffle).
    """
    target = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_IMAGES))
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def complete_array(col: str | Column, size: int) -> Column:
    """True when the array has exactly ``size`` elements and none is null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.size(c) == size) & F.forall(c, lambda x: x.isNotNull())


def usable_images(spark: SparkSession, base: str, *extra: str) -> DataFrame:
    """glyph_samples rows with exactly 64 non-null pixels: (sample_id, pixels, *extra)."""
    df = read_table(spark, base, "glyph_samples")
    return spread(df.where(complete_array("pixels", IMAGE_SIZE)).select("sample_id", "pixels", *extra), df.count())


def labelled_images(spark: SparkSession, base: str, *extra: str) -> DataFrame:
    """Usable images that also carry a label: (sample_id, pixels, label, *extra)."""
    df = read_table(spark, base, "glyph_samples")
    return spread(
        df.where(complete_array("pixels", IMAGE_SIZE) & F.col("label").isNotNull())
        .select("sample_id", "pixels", "label", *extra),
        df.count(),
    )


def usable_vectors(spark: SparkSession, base: str, size: int = 64) -> DataFrame:
    """embeddings rows whose vector has ``size`` non-null values, as DOUBLE arrays."""
    df = read_table(spark, base, "embeddings")
    return df.where(complete_array("embedding", size)).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector")
    )


def filter_bank(spark: SparkSession, base: str, bank: str) -> DataFrame:
    """Rows of one bank of filter_banks: (unit_index, filter_id, n_rows, n_cols, weights, bias)."""
    df = read_table(spark, base, "filter_banks")
    return df.where(F.col("bank") == bank).select(
        "unit_index", "filter_id", "n_rows", "n_cols", "weights", "bias"
    )


# Filter banks are fixed parameter sets (a few dozen units). They are read to the
# driver only after checking their size, then inlined as literal arrays, which
# Spark ships with the task like a broadcast.
MAX_BANK_UNITS = 4096
MAX_BANK_VALUES = 1 << 22


def collect_bank(spark: SparkSession, base: str, bank: str) -> tuple[list[list[float]], list[float | None], list[int]]:
    """(weights per unit, bias per unit, filter ids) of a bank in unit_index order, size-checked."""
    df = filter_bank(spark, base, bank)
    stats = df.agg(F.count("*").alias("n"), F.sum(F.size("weights")).alias("v")).first()
    if stats["n"] > MAX_BANK_UNITS or (stats["v"] or 0) > MAX_BANK_VALUES:
        raise ValueError(f"filter bank {bank!r} is too large to inline ({stats['n']} units)")
    rows = df.orderBy("unit_index").collect()
    if not rows:
        raise ValueError(f"filter bank {bank!r} is empty")
    return (
        [[float(v) for v in r["weights"]] for r in rows],
        [None if r["bias"] is None else float(r["bias"]) for r in rows],
        [int(r["filter_id"]) for r in rows],
    )

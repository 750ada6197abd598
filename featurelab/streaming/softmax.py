"""A softmax classifier trained month by month on labelled images as image files arrive.

The stream sorts usable images into a table by the month in which they were taken, each row once. Months are then trained in
order, every one from the weights that the month before left: ``steps`` gradient steps on all its rows. The executors
compute the sums of a month with more than ``DRIVER_ROWS`` rows; a smaller one is not worth a job per step. What a month gave is kept with its number of rows. A later call goes on after the last month
whose rows are unchanged, so neither the cut of the files nor a restart changes a result.
"""

from __future__ import annotations

import time

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import networks as N
from ..operators import training as T
from ..sources.tables import IMAGE_SIZE, complete_array
from .arrivals import append_rows, arriving

CLASSES = 10
DRIVER_ROWS = 20_000
WEIGHTS_SCHEMA = "name string, i int, values array<double>"
MONTH_SCHEMA = ("month date, n long, accuracy_before double, accuracy_after double, loss double, "
                "weights array<double>, trained_at long")


def _labelled(images: DataFrame) -> DataFrame:
    taken = F.to_date(F.to_utc_timestamp("captured_at", F.current_timezone()))
    rows = images.where(complete_array("pixels", IMAGE_SIZE) & F.col("label").between(0, CLASSES - 1))
    return rows.select(F.transform("pixels", lambda v: v / F.lit(16.0)).alias("x"), "label", F.trunc(taken, "month").alias("month"))


def train_month(rows: DataFrame, n: int, theta: np.ndarray, steps: int, rate: float) -> tuple[np.ndarray, float, float, float]:
    """(new parameters, accuracy before and after, mean negative log-likelihood after) of gradient steps on the ``n`` rows (x, label)."""
    small = n <= DRIVER_ROWS
    data, accuracy = T.frame(rows.toArrow().combine_chunks().to_batches()[0]) if small else T.batches(rows), []
    for step in range(steps + 1):
        parameters = (theta, IMAGE_SIZE, CLASSES, "x")
        sums = (N.softmax_regression_sums(data, parameters) if small
                else T.row_sums(data, N.softmax_regression_sums, 3 + len(theta), parameters))
        accuracy.append(float(sums[2] / sums[0]))
        if step < steps:
            theta = theta - rate * sums[3:] / sums[0]
    if not small:
        data.unpersist()
    return theta, accuracy[0], accuracy[-1], float(sums[1] / sums[0])


def _kept(spark: SparkSession, state_dir: str) -> list:
    """The latest result of every month, in order."""
    try:
        results = spark.read.schema(MONTH_SCHEMA).parquet(f"{state_dir}/months")
    except AnalysisException:
        return []
    latest = results.groupBy("month").agg(F.max_by(F.struct(*results.columns), "trained_at").alias("r"))
    return latest.select("r.*").orderBy("month").collect()


def train_stream(spark: SparkSession, source_dir: str, state_dir: str, steps: int = 20, rate: float = 0.13, max_files: int | None = None) -> list:
    """Train on the months of every image file that arrived in ``source_dir``; returns one result per month, in order."""
    images = spark.read.parquet(append_rows(_labelled(arriving(spark, source_dir, max_files)), state_dir, "images", "month"))
    months = images.groupBy("month").agg(F.count("*").alias("n")).orderBy("month").collect()
    kept, theta, unchanged, last = _kept(spark, state_dir), np.zeros((IMAGE_SIZE + 1) * CLASSES), True, 0
    for i, found in enumerate(months):
        old = kept[i] if i < len(kept) else None
        unchanged = unchanged and old is not None and (old.month, old.n) == (found.month, found.n) and old.trained_at > last
        if unchanged:
            theta, last = np.array(old.weights), old.trained_at
            continue
        theta, before, after, loss = train_month(images.where(F.col("month") == found.month).select("x", "label"), found.n, theta, steps, rate)
        row = (found.month, found.n, before if i else None, after, loss, theta.tolist(), time.time_ns())
        spark.createDataFrame([row], MONTH_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state_dir}/months")
    return _kept(spark, state_dir)


def partial_fit_stream(spark: SparkSession, source_dir: str, state_dir: str, **training) -> DataFrame:
    """Continue training on every image file that arrived since the last run; return the weights (name W with i = input, or b)."""
    months = train_stream(spark, source_dir, state_dir, **training)
    if not months:
        return spark.createDataFrame([], WEIGHTS_SCHEMA)
    w, b = T.unpack(np.array(months[-1].weights), [(IMAGE_SIZE, CLASSES), (CLASSES,)])
    return T.parameter_rows(spark, {"W": w, "b": b})


def monthly_accuracy(spark: SparkSession, source_dir: str, state_dir: str, **training) -> DataFrame:
    """(month, n, accuracy_before, accuracy_after, loss): how well each month was known before and after training on it."""
    rows = [(r.month, r.n, r.accuracy_before, r.accuracy_after, r.loss) for r in train_stream(spark, source_dir, state_dir, **training)]
    return spark.createDataFrame(rows, "month date, n long, accuracy_before double, accuracy_after double, loss double")

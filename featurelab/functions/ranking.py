"""Global positions and running totals without funnelling rows into one task.

A window with ORDER BY but no PARTITION BY moves every row to one partition.
These helpers keep the work spread out:

* ``global_index`` sorts with a range-partitioned sort and numbers rows with
  their place within a partition plus the rows of the partitions before it.
* ``running_sum`` cuts a dense integer order key into fixed-size blocks, sums
  blocks, turns the (few) block sums into offsets, then runs a window inside
  each block only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.session import cut_lineage


def global_index(df: DataFrame, order: Sequence[Column], name: str, start: int = 0) -> DataFrame:
    """Append ``name`` = start + position of the row in ``order`` (dense, distinct).

    The sorted rows are checkpointed, so their partitions stay as they are; each row
    then has its partition and its place in it from ``monotonically_increasing_id``,
    and a table with one row per partition holds how many rows come before.
    """
    placed = cut_lineage(df.orderBy(*order)).withColumn("_place", F.monotonically_increasing_id())
    part, offset = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")
    )
    return (
        placed.withColumn("_part", part).join(F.broadcast(bases), "_part")
        .withColumn(name, F.col("_base") + offset + F.lit(start)).drop("_part", "_base", "_place")
    )


def running_sum(
    df: DataFrame, key: str, value: str, name: str, block_size: int = 1 << 16
) -> DataFrame:
    """Append ``name`` = sum of ``value`` over rows with key <= this row's key.

    ``key`` must be a dense non-negative integer (an index). Each window runs
    over one block of at most ``block_size`` keys; block offsets come from a
    table with one row per block, joined back by broadcast (its size is
    number_of_keys / block_size rows).
    """
    blocked = df.withColumn("_block", F.floor(F.col(key) / F.lit(block_size)).cast("long"))
    sums = blocked.groupBy("_block").agg(F.sum(value).alias("_bsum"))
    offsets = sums.select(
        "_block",
        (F.sum("_bsum").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0.0, subset=["_offset"])
    inner = Window.partitionBy("_block").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocked.join(F.broadcast(offsets), "_block")
        .withColumn(name, F.col("_offset") + F.sum(value).over(inner))
        .drop("_block", "_offset")
    )

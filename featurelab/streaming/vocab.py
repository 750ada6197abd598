"""Running word counts of the corpus as line files arrive.

A line counts once per (file_name, line_no), whatever batch or redelivery brings it. The keys seen and the counts are
Spark's streaming state, so they never depend on how lines fall into batches or on restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import words as W
from ..plans.stored import store, stored
from .arrivals import arriving, process_available


def current(spark: SparkSession, state_dir: str) -> DataFrame:
    found = stored(spark, f"{state_dir}/counts")
    return found if found is not None else spark.createDataFrame([], "word string, cn long")


def vocab_stream(spark: SparkSession, source_dir: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Add the words of every line file that arrived in ``source_dir`` since the last run; return (word, cn)."""
    lines = arriving(spark, source_dir, max_files).dropDuplicates(["file_name", "line_no"])
    words = lines.select(F.explode(F.flatten(W.sentence_words(F.col("line")))).alias("word"))
    counts = W.word_counts(words).writeStream.outputMode("complete").foreachBatch(lambda df, _: store(df, f"{state_dir}/counts"))
    process_available(counts, state_dir, "counts")
    return current(spark, state_dir)

"""The clean monthly series table kept current as observation files arrive.

For every (series_name, period) the row with the latest loaded_at (ties: larger obs_id) is Spark's streaming state, so
a late older row never overwrites a correction, and a batch that runs again changes nothing. Rows that do not
parse go to the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import series as S
from ..plans.stored import store, stored
from .arrivals import append_rows, arriving, process_available

TABLE_SCHEMA = "series_name string, period date, value double, unit string, obs_id long"


def current(spark: SparkSession, state_dir: str) -> DataFrame:
    found = stored(spark, f"{state_dir}/series")
    return found if found is not None else spark.createDataFrame([], TABLE_SCHEMA)


def series_stream(spark: SparkSession, source_dir: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Upsert every observation file that arrived in ``source_dir`` since the last run; return the clean table."""
    good, quarantine = S.classify(arriving(spark, source_dir, max_files))
    append_rows(quarantine, state_dir, "quarantine")
    latest = S.latest_per_month(good).drop("loaded_at").writeStream.outputMode("complete")
    process_available(latest.foreachBatch(lambda df, _: store(df, f"{state_dir}/series")), state_dir, "series")
    return current(spark, state_dir)

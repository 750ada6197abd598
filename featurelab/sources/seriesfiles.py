"""Monthly series as text files: one file per series, a first line with a title or column names, then one line per month.

Fields that hold the separator, quotes or line ends are quoted, with quotes doubled, so any text survives. A file is read by one task
from start to end, which keeps quoted line ends inside their line and gives every line its number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MISSING = "NA"


def _field(text: Column, separator: str) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when((text == "") | text.rlike(f'[{separator}"\\s]'), quoted).otherwise(text), F.lit(MISSING))


def write_series_files(rows: DataFrame, folder: str, columns: Sequence[str], order: str, separator: str, first_line: Column) -> None:
    """Write ``columns`` of every series of ``rows`` as a text file below ``folder``, in ``order``, behind ``first_line``."""
    line = F.concat_ws(separator, *[_field(F.col(c), separator) for c in columns])
    lines = rows.select("series_name", F.lit(1).alias("part"), F.col(order).alias("at"), line.alias("value")).unionByName(
        rows.select("series_name", F.lit(0).alias("part"), F.lit(0).cast("long").alias("at"), first_line.alias("value")).distinct())
    ordered = lines.repartition("series_name").sortWithinPartitions("series_name", "part", "at")
    ordered.select("series_name", "value").write.partitionBy("series_name").text(folder)


def read_series_files(spark: SparkSession, folder: str, columns: Sequence[str], separator: str, skip: int = 1) -> DataFrame:
    """(series_name, line_no, *columns) of every line behind the first ``skip`` ones, as text; ``columns`` names the fields."""
    schema = ", ".join([*(f"`{c}` string" for c in columns), "series_name string"])
    lines = spark.read.schema(schema).csv(folder, sep=separator, header=False, multiLine=True, quote='"', escape='"', mode="PERMISSIVE").select(
        "series_name", *columns, F.monotonically_increasing_id().alias("_at"))
    number = F.row_number().over(Window.partitionBy("series_name").orderBy("_at")) - skip
    return lines.withColumn("line_no", number.cast("long")).where(F.col("line_no") > 0).select("series_name", "line_no", *columns)

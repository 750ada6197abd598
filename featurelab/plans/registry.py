"""Registry jobs over the ``registry_log`` change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import registry as R
from ..sources.tables import read_table


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "registry_log")


def current_registry(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    applied, quarantine = R.replay(R.prepare(_log(spark, base)))
    return R.current_state(applied), quarantine


def registry_current_state(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Current record of every data set and model; bad events written to a quarantine table.

    The stored registry and quarantine are built whole from the log, and a rerun replaces them.
    """
    current, quarantine = current_registry(spark, base)
    current = session.cut_lineage(current)
    return current


def registry_meta_lookup(spark: SparkSession, base: str, keys: Sequence[str] = ("is_probabilistic",),
                         default: str = "false") -> DataFrame:
    """Chosen metadata keys of current model records, with a default where absent."""
    current, _ = current_registry(spark, base)
    return R.meta_lookup(current, list(keys), default)


def registry_copy(spark: SparkSession, base: str,
                  names: Sequence[str] = ("ref_logistic", "logit_l2_000000_e8f8", "tree_gini_000001_e942"),
                  target: DataFrame | None = None, overwrite: bool = False, out_dir: str | None = None,
                  files_dir: str | None = None) -> DataFrame:
    """Copy chosen models and the data sets they reference into a target registry, with their stored files.

    Files are looked for below ``files_dir`` (default: next to the tables) and copied into ``files`` of the target; the table
    ``copied_files`` there tells which were copied and which were absent.
    """
    current, _ = current_registry(spark, base)
    result = session.cut_lineage(R.copy_records(current, list(names), target, overwrite))
    files = R.stored_files(result.where("source = 'copied'"))
    return result


ROWS_PER_FILE = 1_000_000


def stored_datasets(sets: DataFrame, name: str, folder: str) -> DataFrame:
    """Store the rows of each value of ``name`` as a data set of its own; returns (name, n_rows, file, stored_files).

    Sets lie in a folder named for their content, so a rerun over the same rows finds them there and writes nothing.
    """
    spark = sets.sparkSession
    counts = session.cut_lineage(sets.groupBy(name).agg(F.count("*").alias("_n"), F.sum(F.xxhash64(*sets.columns).cast("decimal(38,0)")).alias("_sum")))
    digest = counts.agg(F.sum(F.xxhash64(name, "_n", "_sum").cast("decimal(38,0)"))).first()[0] or 0
    path = f"{folder}/sets-{int(digest) % (1 << 64):016x}"
    try:
        there = spark.read.schema(sets.schema).parquet(path)
    except AnalysisException:
        parts = session.with_small_side(counts.select(name, F.ceil(F.col("_n") / ROWS_PER_FILE).alias("_parts")))
        dealt = sets.join(parts, name).withColumn("_part", F.pmod(F.xxhash64(*sets.columns), "_parts"))
        dealt.repartition(name, "_part").select(*sets.columns, F.col(name).alias("_set")).write.partitionBy("_set").mode("append").parquet(path)
        there = spark.read.schema(sets.schema).parquet(path)
    files = there.select(F.col(name).alias("name"), F.col("_metadata.file_path").alias("file")).distinct().groupBy("name").agg(
        F.array_sort(F.collect_list("file")).alias("files"))
    return files.join(counts.select(F.col(name).alias("name"), F.col("_n").alias("n_rows")), "name").select(
        "name", "n_rows", F.regexp_replace(F.get("files", F.lit(0)), "/[^/]*$", "").alias("file"), F.to_json("files").alias("stored_files"))


def load_dataset(records: DataFrame, name: str) -> DataFrame:
    """The rows of the data set that ``records`` (kind, name, meta) hold under ``name``."""
    found = records.where((F.col("kind") == "data") & (F.col("name") == name)).select(F.col("meta")["file"].alias("file")).first()
    if found is None:
        raise KeyError(name)
    return records.sparkSession.read.parquet(found["file"])


# DuckDB statements stating what the jobs above return, over the raw tables as views.
_REPLAY_CTE = r"""
ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY logged_at) AS rn FROM registry_log)
  WHERE rn = 1),
prep AS (
  SELECT *, lower(trim(action)) AS act,
         coalesce(json_valid(meta) AND json_type(meta::JSON) = 'OBJECT', false) AS obj
  FROM ev),
good AS (SELECT * FROM prep WHERE act IN ('put', 'update', 'remove') AND (act = 'remove' OR obj)),
flag AS (
  SELECT *, coalesce(last_value(CASE WHEN act IN ('put', 'remove') THEN act END IGNORE NULLS) OVER (
           PARTITION BY kind, name ORDER BY version, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'put',
           false) AS ex
  FROM good),
applied AS (SELECT * FROM flag WHERE act = 'put' OR ex),
summary AS (
  SELECT kind, name, count(*) AS n_events,
         arg_max(act, (version, event_id)) FILTER (WHERE act IN ('put', 'remove')) AS last_act,
         max((version, event_id)) FILTER (WHERE act = 'put') AS put_stamp,
         arg_max(path, (version, event_id)) AS path, max(version) AS version
  FROM applied GROUP BY kind, name),
alive AS (SELECT * FROM summary WHERE last_act = 'put'),
entries AS (
  SELECT a.kind, a.name, a.version AS v, a.event_id AS e, unnest(json_keys(a.meta::JSON)) AS key, a.meta
  FROM applied a JOIN alive s USING (kind, name) WHERE (a.version, a.event_id) >= s.put_stamp),
vals AS (
  SELECT kind, name, key,
         arg_max(CASE WHEN json_type(meta::JSON, '$."' || key || '"') = 'VARCHAR'
                      THEN json_extract_string(meta::JSON, '$."' || key || '"')
                      WHEN json_type(meta::JSON, '$."' || key || '"') = 'NULL' THEN NULL
                      ELSE json_extract(meta::JSON, '$."' || key || '"')::VARCHAR END, (v, e)) AS value
  FROM entries GROUP BY kind, name, key),
current AS (
  SELECT s.kind, s.name, map_from_entries(list((v.key, v.value))) AS meta, s.path, s.version, s.n_events
  FROM alive s JOIN vals v USING (kind, name) GROUP BY s.kind, s.name, s.path, s.version, s.n_events)"""

CURRENT_REGISTRY_SQL = "WITH " + _REPLAY_CTE + "\nSELECT kind, name, meta, path, version, n_events FROM current"

PROBABILISTIC_FLAG_SQL = "WITH " + _REPLAY_CTE + """
SELECT name, 'is_probabilistic' AS key, coalesce(meta['is_probabilistic'], 'false') AS value,
       map_contains(meta, 'is_probabilistic') AS present
FROM current WHERE kind = 'model'"""

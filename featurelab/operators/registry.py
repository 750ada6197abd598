"""Data and model registry kept as an append-only change log.

Events are (event_id, kind, name, action put|update|remove, meta JSON, path,
version). Replaying the log in (version, event_id) order per (kind, name):
put sets the record, update merges keys into an existing record (its values
win), remove deletes an existing record. Events that cannot apply go to a
quarantine table with a reason.

The replay needs no sequential loop. Whether a record exists before an event
depends only on the latest earlier put/remove: a running ``last`` within
version-range chunks of each (kind, name), plus the carry from earlier chunks. The current record is the last put's keys overlaid by every
later update: exploded to (key, value, version) rows and reduced with a
per-key ``max_by`` aggregate, which Spark combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACTIONS = ("put", "update", "remove")
REGISTRY_KEY = ["kind", "name"]
STORED_FILES = "stored_files"
DATA_REFERENCES = ("train_data", "validation_data", "test_data")


def prepare(log: DataFrame) -> DataFrame:
    """Events once each (copies share event_id), action normalised, meta parsed to a map."""
    once = log.dropDuplicates(["event_id"])
    return once.select(
        "event_id", "kind", "name", F.lower(F.trim("action")).alias("act"), "meta",
        F.from_json("meta", "map<string,string>").alias("meta_map"), "path", "version", "logged_at",
    )


def replay(events: DataFrame, chunks: int = 256) -> tuple[DataFrame, DataFrame]:
    """(applied events with an ``applied`` flag, quarantine) of prepared events.

    Whether a record exists before an event is the latest put/remove before it
    in (version, event_id) order. One name can hold a large share of the log,
    so its history is not ranked in one task: each key's events are cut into
    ``chunks`` version ranges, the last put/remove of every chunk is a
    map-side-combined aggregate, the carry into a chunk is the latest of the
    earlier chunks' (a window over at most ``chunks`` summary rows per key), and
    the ranking runs only within (key, chunk).
    """
    known = F.col("act").isin(*ACTIONS)
    needs_meta = F.col("act").isin("put", "update")
    shape = (
        F.when(~known, F.lit("unknown action"))
        .when(needs_meta & F.col("meta_map").isNull(), F.lit("meta is not a JSON object"))
    )
    good = events.where(shape.isNull())
    span = good.agg(F.min("version").alias("lo"), F.max("version").alias("hi")).first()
    lo, hi = span["lo"] or 0, span["hi"] or 0
    width = max(1, (hi - lo) // chunks + 1)
    good = good.withColumn("_chunk", ((F.col("version") - F.lit(lo)) / F.lit(width)).cast("long"))
    is_pr = F.col("act").isin("put", "remove")
    stamp = F.struct("version", "event_id")
    summaries = good.where(is_pr).groupBy(*REGISTRY_KEY, "_chunk").agg(F.max_by("act", stamp).alias("_chunk_last"))
    marks = good.select(*REGISTRY_KEY, "_chunk").distinct().join(summaries, [*REGISTRY_KEY, "_chunk"], "left")
    into = Window.partitionBy(*REGISTRY_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.select(*REGISTRY_KEY, "_chunk", F.last("_chunk_last", ignorenulls=True).over(into).alias("_carry"))
    order = Window.partitionBy(*REGISTRY_KEY, "_chunk").orderBy("version", "event_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    local = F.last(F.when(is_pr, F.col("act")), ignorenulls=True).over(before)
    flagged = good.join(marks, [*REGISTRY_KEY, "_chunk"]).withColumn(
        "_exists", F.coalesce(F.coalesce(local, F.col("_carry")) == "put", F.lit(False))
    )
    applied_flag = (F.col("act") == "put") | F.col("_exists")
    flagged = flagged.withColumn("applied", applied_flag).drop("_chunk", "_carry")
    bad_shape = events.where(shape.isNotNull()).select(
        "event_id", "kind", "name", "act", "meta", "path", "version", shape.alias("reason")
    )
    no_record = flagged.where(~F.col("applied")).select(
        "event_id", "kind", "name", "act", "meta", "path", "version", F.lit("no current record").alias("reason")
    )
    return flagged.where(F.col("applied")).drop("_exists"), bad_shape.unionByName(no_record)


def current_state(applied: DataFrame) -> DataFrame:
    """(kind, name, meta, path, version, n_events) for every record that exists after the log."""
    stamp = F.struct("version", "event_id")
    summary = applied.groupBy(*REGISTRY_KEY).agg(
        F.max_by(F.struct("act", "version", "event_id"), F.when(F.col("act").isin("put", "remove"), stamp)).alias("_last_pr"),
        F.max_by(F.struct("path", "version"), stamp).alias("_last"),
        F.count(F.lit(1)).alias("n_events"),
    )
    alive = summary.where(F.col("_last_pr.act") == "put").select(
        *REGISTRY_KEY,
        F.col("_last_pr.version").alias("_pv"), F.col("_last_pr.event_id").alias("_pe"),
        F.col("_last.path").alias("path"), F.col("_last.version").alias("version"), "n_events",
    )
    since_put = applied.join(alive.select(*REGISTRY_KEY, "_pv", "_pe"), REGISTRY_KEY).where(
        F.struct("version", "event_id") >= F.struct(F.col("_pv"), F.col("_pe"))
    )
    entries = since_put.select(*REGISTRY_KEY, "version", "event_id", F.explode("meta_map").alias("key", "value"))
    latest = entries.groupBy(*REGISTRY_KEY, "key").agg(F.max_by("value", F.struct("version", "event_id")).alias("value"))
    records = latest.groupBy(*REGISTRY_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("meta")
    )
    return alive.join(records, REGISTRY_KEY, "left").select(
        *REGISTRY_KEY,
        F.coalesce(F.col("meta"), F.create_map().cast("map<string,string>")).alias("meta"),
        "path", "version", "n_events",
    )


def meta_lookup(current: DataFrame, keys: Sequence[str], default: str, kind: str = "model") -> DataFrame:
    """(name, key, value, present): chosen metadata keys with a default for absent ones."""
    records = current.where(F.col("kind") == kind)
    per_key = records.select("name", "meta", F.explode(F.array(*[F.lit(k) for k in keys])).alias("key"))
    present = F.map_contains_key("meta", F.col("key"))
    return per_key.select(
        "name", "key",
        F.when(present, F.element_at("meta", F.col("key"))).otherwise(F.lit(default)).alias("value"),
        present.alias("present"),
    )


def chosen_records(current: DataFrame, names: Sequence[str]) -> DataFrame:
    """Current model records named in ``names`` plus the data records they reference (each once)."""
    spark = current.sparkSession
    wanted = spark.createDataFrame([(n,) for n in sorted(set(names))], "name string")
    models = current.where(F.col("kind") == "model").join(F.broadcast(wanted), "name")
    refs = models.select(
        F.explode(F.array(*[F.element_at("meta", F.lit(k)) for k in DATA_REFERENCES])).alias("name")
    ).where(F.col("name").isNotNull()).distinct()
    data = current.where(F.col("kind") == "data").join(refs, "name", "left_semi")
    return models.select(*current.columns).unionByName(data.select(*current.columns))


def copy_records(current: DataFrame, names: Sequence[str], target: DataFrame | None = None,
                 overwrite: bool = False) -> DataFrame:
    """Target registry after copying the chosen records: (kind, name, meta, path, source)."""
    chosen = chosen_records(current, names).select(*REGISTRY_KEY, "meta", "path", F.lit("copied").alias("source"))
    if overwrite or target is None:
        return chosen
    kept = target.join(chosen.select(*REGISTRY_KEY), REGISTRY_KEY, "left_anti").select(
        *REGISTRY_KEY, "meta", "path", F.lit("kept").alias("source")
    )
    return chosen.unionByName(kept)


def stored_files(records: DataFrame) -> DataFrame:
    """Distinct stored files of the records: each file is copied once."""
    files = F.from_json(F.element_at("meta", F.lit(STORED_FILES)), "array<string>")
    return records.select(F.explode(files).alias("file")).where(F.col("file").isNotNull()).distinct()

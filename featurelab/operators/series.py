"""Monthly series: parsing raw observations, cleaning, profiles and classical decomposition.

A series is (series_name, period DATE = first of month, value). Parsing accepts
two month formats: ``Mon-YY`` (English abbreviation, any case; 69-99 -> 19YY,
00-68 -> 20YY, the POSIX pivot) and ``YYYYMmm``. Everything is a Spark
expression; no row is parsed in Python.

Series are keyed by name and a series holds at most one row per month, so a
window partitioned by series is bounded by its time span (a few hundred rows),
not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_MON_YY = r"^([A-Za-z]{3})-([0-9]{2})$"
_YYYY_M_MM = r"^([0-9]{4})M([0-9]{2})$"
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _abbreviated_month(t: Column) -> Column:
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(F.regexp_extract(t, _MON_YY, 1))).cast("int")
    yy = F.regexp_extract(t, _MON_YY, 2).try_cast("int")
    year = F.when(yy >= 69, F.lit(1900) + yy).otherwise(F.lit(2000) + yy)
    return F.when(t.rlike(_MON_YY) & (month > 0), F.make_date(year, month, F.lit(1)))


def _numbered_month(t: Column) -> Column:
    year, month = (F.regexp_extract(t, _YYYY_M_MM, i).try_cast("int") for i in (1, 2))
    return F.when(t.rlike(_YYYY_M_MM) & month.between(1, 12), F.make_date(year, month, F.lit(1)))


MONTH_FORMATS = {"Mon-YY": _abbreviated_month, "YYYYMmm": _numbered_month}


def parse_month(text: Column, *formats: str) -> Column:
    """First day of the month named by ``text`` (trimmed) in one of ``formats`` (default: any known), or null when it does not parse."""
    return F.coalesce(*[MONTH_FORMATS[f](F.trim(text)) for f in formats or MONTH_FORMATS])


def parse_value(text: Column) -> Column:
    """The decimal number in ``text`` after trimming and removing thousands commas, else null."""
    t = F.regexp_replace(F.trim(text), ",", "")
    return F.when(t.rlike(_NUMBER), t.cast("double"))


def classify(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows with parsed period and value, quarantine rows with a reason) of raw observations."""
    parsed = obs.select(
        "obs_id", "series_name", "period_text", "value_text", "unit", "loaded_at",
        parse_month(F.col("period_text")).alias("period"), parse_value(F.col("value_text")).alias("value"),
    )
    reason = (
        F.when(F.col("period").isNull(), F.lit("unparseable period"))
        .when(F.col("value").isNull(), F.lit("unparseable value"))
    )
    quarantine = parsed.where(reason.isNotNull()).select(
        "obs_id", "series_name", "period_text", "value_text", "unit", "loaded_at", reason.alias("reason")
    )
    good = parsed.where(F.col("period").isNotNull() & F.col("value").isNotNull())
    return good, quarantine


def latest_per_month(good: DataFrame) -> DataFrame:
    """One row per (series_name, period): the latest loaded_at wins (ties: larger obs_id); keeps loaded_at."""
    best = F.max_by(F.struct("value", "unit", "obs_id", "loaded_at"), F.struct("loaded_at", "obs_id"))
    return good.groupBy("series_name", "period").agg(best.alias("w")).select(
        "series_name", "period", "w.value", "w.unit", "w.obs_id", "w.loaded_at"
    )


def ingest(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) from raw observations.

    clean: one row per (series_name, period), the latest loaded_at winning
    (ties: larger obs_id). quarantine: rows whose period or value does not
    parse, with a reason.
    """
    good, quarantine = classify(obs)
    return latest_per_month(good).drop("loaded_at"), quarantine


def month_index(period: Column) -> Column:
    """Months since January 1900."""
    return ((F.year(period) - 1900) * 12 + F.month(period) - 1).cast("int")


def profile(clean: DataFrame) -> DataFrame:
    agg = clean.groupBy("series_name").agg(
        F.min("period").alias("start"), F.max("period").alias("end"), F.count(F.lit(1)).alias("n_obs")
    )
    span = (month_index(F.col("end")) - month_index(F.col("start")) + 1).cast("long")
    return agg.select(
        "series_name", "start", "end", F.lit(12).alias("frequency"), "n_obs", (span - F.col("n_obs")).alias("n_missing")
    )


def time_axis(clean: DataFrame) -> DataFrame:
    return clean.select(
        "series_name", "period", F.month("period").cast("int").alias("cycle"),
        F.date_format("period", "MMM yyyy").alias("label"),
    )


def head(clean: DataFrame, n: int = 6) -> DataFrame:
    w = Window.partitionBy("series_name").orderBy("period")
    return clean.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "series_name", "rank", "period", "value"
    )


def union_two(clean: DataFrame, a: str, b: str) -> DataFrame:
    sa = clean.where(F.col("series_name") == a).select("period", F.col("value").alias("value_a"))
    sb = clean.where(F.col("series_name") == b).select("period", F.col("value").alias("value_b"))
    return sa.join(sb, "period", "full").select("period", "value_a", "value_b")


def decompose(clean: DataFrame, freq: int = 12) -> DataFrame:
    """Classical additive decomposition with a centred 2 x freq moving average (freq even)."""
    half = freq // 2
    m = month_index(F.col("period"))
    base = clean.select("series_name", "period", "value", m.alias("m"))
    by_month = Window.partitionBy("series_name").orderBy("m")
    around = by_month.rangeBetween(-half, half)
    with_trend = base.select(
        "*",
        F.count(F.lit(1)).over(around).alias("_n"),
        F.sum("value").over(around).alias("_s"),
        F.lag("value", half).over(by_month).alias("_first"),
        F.lead("value", half).over(by_month).alias("_last"),
    ).withColumn(
        "trend",
        F.when(F.col("_n") == 2 * half + 1,
               (F.col("_s") - F.col("_first") / 2 - F.col("_last") / 2) / F.lit(float(freq))),
    )
    detr = with_trend.withColumn("_d", F.col("value") - F.col("trend")).withColumn(
        "_c", F.pmod(F.col("m"), F.lit(freq))
    )
    figures = detr.groupBy("series_name", "_c").agg(F.avg("_d").alias("_f"))
    per_series = figures.groupBy("series_name").agg(
        F.count("_f").alias("_nf"), F.avg("_f").alias("_fm")
    )
    seasonal = figures.join(per_series, "series_name").select(
        "series_name", "_c", F.when(F.col("_nf") == freq, F.col("_f") - F.col("_fm")).alias("seasonal")
    )
    out = detr.join(seasonal, ["series_name", "_c"], "left")
    return out.select(
        "series_name", "period", "value", "trend", "seasonal",
        (F.col("value") - F.col("trend") - F.col("seasonal")).alias("remainder"),
    )


def seasonal_naive_metrics(clean: DataFrame, lag: int = 12) -> DataFrame:
    """Explained variance, MSE and MAE of forecasting each month by the value ``lag`` months earlier."""
    m = month_index(F.col("period"))
    now = clean.select("series_name", m.alias("m"), F.col("value").alias("y"))
    past = clean.select("series_name", (m + lag).alias("m"), F.col("value").alias("f"))
    pairs = now.join(past, ["series_name", "m"]).select("series_name", "y", (F.col("y") - F.col("f")).alias("e"))
    agg = pairs.groupBy("series_name").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("y").alias("_vy"), F.var_pop("e").alias("_ve"),
        F.avg(F.col("e") * F.col("e")).alias("mse"), F.avg(F.abs("e")).alias("mae"),
    )
    return agg.select(
        "series_name", "n",
        F.when(F.col("_vy") != 0, F.lit(1.0) - F.col("_ve") / F.col("_vy")).alias("explained_variance"),
        "mse", "mae",
    )


def forecast_backtest(clean: DataFrame, held: int = 12) -> DataFrame:
    """Errors of three forecasts of each series' last ``held`` months, made from the months before.

    ``naive`` repeats the latest value of the calendar month, ``trend`` is the least-squares line
    plus the calendar month's mean residual, ``average`` their mean. Months without a
    value or without history of their calendar month aren't scored; a series with no
    scored month, or with fewer than two months to learn from, has n 0 and null errors.
    """
    points = clean.select("series_name", month_index(F.col("period")).alias("t"), "value")
    ends = points.groupBy("series_name").agg(F.max("t").alias("last"))
    points = points.join(ends, "series_name").withColumn("cycle", F.pmod("t", F.lit(12)))
    known = points.where(F.col("t") <= F.col("last") - held)
    slopes = known.groupBy("series_name").agg(
        F.covar_pop("t", "value").alias("cov"), F.var_pop("t").alias("var")
    ).where("var > 0").select("series_name", (F.col("cov") / F.col("var")).alias("slope"))
    cycles = known.groupBy("series_name", "cycle").agg(
        F.max_by("value", "t").alias("naive"), F.avg("value").alias("mean"), F.avg("t").alias("centre"))
    # line + mean residual of the calendar month = the month's mean, moved along the slope
    forecasts = points.where(F.col("t") > F.col("last") - held).join(slopes, "series_name").join(
        cycles, ["series_name", "cycle"]
    ).withColumn("trend", F.col("mean") + F.col("slope") * (F.col("t") - F.col("centre"))).withColumn(
        "average", (F.col("naive") + F.col("trend")) / 2)
    methods = ["average", "naive", "trend"]
    errors = forecasts.select("series_name", F.explode(F.create_map(
        *[c for m in methods for c in (F.lit(m), F.col("value") - F.col(m))])).alias("method", "e"))
    scores = errors.groupBy("series_name", "method").agg(
        F.count("e").alias("n"), F.avg(F.abs("e")).alias("mae"), F.avg(F.col("e") * F.col("e")).alias("mse"))
    every = ends.select("series_name", F.explode(F.array(*map(F.lit, methods))).alias("method"))
    rank = F.row_number().over(Window.partitionBy("series_name").orderBy(F.col("mse").asc_nulls_last(), "method"))
    return every.join(scores, ["series_name", "method"], "left").select(
        "series_name", "method", F.coalesce("n", F.lit(0)).alias("n"), "mae", "mse",
        ((rank == 1) & F.col("mse").isNotNull()).alias("best"))


def line_fit(clean: DataFrame) -> DataFrame:
    """Least-squares value = intercept + slope * t (t = months since 1900) per series with two or more months."""
    t = month_index(F.col("period")).cast("double")
    pts = clean.select("series_name", t.alias("t"), F.col("value").alias("y"))
    params = pts.groupBy("series_name").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("t", "y").alias("_cov"), F.var_pop("t").alias("_vt"),
        F.avg("t").alias("_mt"), F.avg("y").alias("_my"),
    ).where(F.col("n") >= 2).select(
        "series_name", "n", (F.col("_cov") / F.col("_vt")).alias("slope"), "_mt", "_my",
    ).withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mt"))
    resid = pts.join(params.select("series_name", "slope", "intercept"), "series_name").select(
        "series_name", (F.col("y") - F.col("intercept") - F.col("slope") * F.col("t")).alias("r")
    )
    mse = resid.groupBy("series_name").agg(F.avg(F.col("r") * F.col("r")).alias("mse"))
    return params.join(mse, "series_name").select("series_name", "n", "slope", "intercept", "mse")

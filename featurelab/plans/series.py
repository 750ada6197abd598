"""Monthly series jobs over ``series_obs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import seasonal
from ..operators import series as S
from ..sources.seriesfiles import read_series_files
from ..sources.tables import read_table
from .stored import job_dir, store


def _obs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "series_obs").select(
        "obs_id", "series_name", "period_text", "value_text", "unit", "loaded_at"
    )


def clean_series(spark: SparkSession, base: str) -> DataFrame:
    return S.ingest(_obs(spark, base))[0]


def parse_month(spark: SparkSession, base: str) -> DataFrame:
    """Raw month text of every observation parsed to the first day of its month (null if invalid)."""
    return _obs(spark, base).select(
        "obs_id", "series_name", "period_text", S.parse_month(F.col("period_text")).alias("period")
    )


def series_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Clean monthly series (latest correction per month), stored by series next to a quarantine table of bad rows.

    A rerun replaces both tables.
    """
    clean, quarantine = S.ingest(_obs(spark, base))
    clean = session.cut_lineage(clean)
    target = job_dir(spark, "series_ingest", base, out_dir)
    store(quarantine, f"{target}/quarantine")
    store(clean.repartition("series_name"), f"{target}/series", "series_name")
    return clean.select("series_name", "period", "value", "unit", "obs_id")


def read_text_series(spark: SparkSession, folder: str, separator: str, months: str, skip: int = 1) -> DataFrame:
    """(series_name, line_no, period, value) of text files with a month and a value per line; ``months`` names the date format."""
    lines = read_series_files(spark, folder, ["period_text", "value_text"], separator, skip)
    return lines.select("series_name", "line_no", S.parse_month(F.col("period_text"), months).alias("period"),
                        S.parse_value(F.col("value_text")).alias("value"))


def series_profile(spark: SparkSession, base: str) -> DataFrame:
    """Start, end, frequency and completeness of each clean series."""
    return S.profile(clean_series(spark, base))


def series_time_axis(spark: SparkSession, base: str) -> DataFrame:
    """Every present month of each series with its cycle position and label."""
    return S.time_axis(clean_series(spark, base))


def series_window(spark: SparkSession, base: str, start: str = "1995-01-01", end: str = "2004-12-01") -> DataFrame:
    """Each clean series cut to an inclusive range of months."""
    clean = clean_series(spark, base)
    return clean.where(F.col("period").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).select(
        "series_name", "period", "value"
    )


def series_head(spark: SparkSession, base: str, n: int = 6) -> DataFrame:
    """First n months of each clean series."""
    return S.head(clean_series(spark, base), n)


def series_union(spark: SparkSession, base: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """Two series on one time axis (default: the first two series names in order)."""
    clean = clean_series(spark, base)
    if a is None or b is None:
        names = [r["series_name"] for r in clean.select("series_name").distinct().orderBy("series_name").limit(2).collect()]
        names += [None] * (2 - len(names))
        a = a or names[0]
        b = b or names[1]
    return S.union_two(clean, a, b)


def series_decompose(spark: SparkSession, base: str) -> DataFrame:
    """Trend, seasonal and remainder of each clean series, period 12."""
    return S.decompose(clean_series(spark, base))


def series_stl(spark: SparkSession, base: str, period: int = 12, inner: int = 2) -> DataFrame:
    """Trend, seasonal and remainder of each clean series by loess with a periodic seasonal window."""
    return seasonal.stl(clean_series(spark, base), period, inner)


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Quality of the same-month-last-year forecast per series."""
    return S.seasonal_naive_metrics(clean_series(spark, base))


def series_forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Errors of three simple forecasts of each clean series' last year."""
    return S.forecast_backtest(clean_series(spark, base))


def linear_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of each clean series against months since 1900."""
    return S.line_fit(clean_series(spark, base))


# DuckDB statements stating what the jobs above return, over the raw tables as views.
_PARSED_CTE = r"""
parsed AS (
  SELECT *,
    CASE
      WHEN regexp_matches(trim(period_text), '^[A-Za-z]{3}-[0-9]{2}$')
       AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                         lower(substr(trim(period_text), 1, 3))) IS NOT NULL
      THEN make_date(
        CASE WHEN substr(trim(period_text), 5, 2)::INT >= 69 THEN 1900 ELSE 2000 END + substr(trim(period_text), 5, 2)::INT,
        list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                      lower(substr(trim(period_text), 1, 3))), 1)
      WHEN regexp_matches(trim(period_text), '^[0-9]{4}M[0-9]{2}$')
       AND substr(trim(period_text), 6, 2)::INT BETWEEN 1 AND 12
      THEN make_date(substr(trim(period_text), 1, 4)::INT, substr(trim(period_text), 6, 2)::INT, 1)
    END AS period,
    CASE WHEN regexp_matches(replace(trim(value_text), ',', ''), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN replace(trim(value_text), ',', '')::DOUBLE END AS value
  FROM series_obs
)"""

_CLEAN_CTE = _PARSED_CTE + r""",
clean AS (
  SELECT series_name, period, value, unit, obs_id FROM (
    SELECT *, row_number() OVER (PARTITION BY series_name, period ORDER BY loaded_at DESC, obs_id DESC) AS rn
    FROM parsed WHERE period IS NOT NULL AND value IS NOT NULL) WHERE rn = 1
),
cm AS (SELECT *, (year(period) - 1900) * 12 + month(period) - 1 AS m FROM clean)"""

MONTH_PARSE_SQL = "WITH " + _PARSED_CTE + "\nSELECT obs_id, series_name, period_text, period FROM parsed"

CLEAN_SERIES_SQL = "WITH " + _CLEAN_CTE + "\nSELECT series_name, period, value, unit, obs_id FROM clean"

SERIES_PROFILE_SQL = "WITH " + _CLEAN_CTE + """
SELECT series_name, min(period) AS start, max(period) AS "end", 12 AS frequency, count(*) AS n_obs,
       max(m) - min(m) + 1 - count(*) AS n_missing
FROM cm GROUP BY series_name"""

TIME_AXIS_SQL = "WITH " + _CLEAN_CTE + """
SELECT series_name, period, month(period)::INT AS cycle, strftime(period, '%b %Y') AS label FROM clean"""

MONTH_RANGE_SQL = "WITH " + _CLEAN_CTE + """
SELECT series_name, period, value FROM clean WHERE period BETWEEN DATE '1995-01-01' AND DATE '2004-12-01'"""

FIRST_MONTHS_SQL = "WITH " + _CLEAN_CTE + """
SELECT series_name, rank::INT AS rank, period, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_name ORDER BY period) AS rank FROM clean) WHERE rank <= 6"""

TWO_SERIES_SQL = "WITH " + _CLEAN_CTE + """,
names AS (SELECT series_name, row_number() OVER (ORDER BY series_name) AS k FROM (SELECT DISTINCT series_name FROM clean)),
a AS (SELECT period, value AS value_a FROM clean JOIN names USING (series_name) WHERE k = 1),
b AS (SELECT period, value AS value_b FROM clean JOIN names USING (series_name) WHERE k = 2)
SELECT coalesce(a.period, b.period) AS period, value_a, value_b FROM a FULL OUTER JOIN b ON a.period = b.period"""

ADDITIVE_DECOMPOSITION_SQL = "WITH " + _CLEAN_CTE + """,
t AS (
  SELECT c.series_name, c.period, c.value, c.m,
         (SELECT CASE WHEN count(*) = 13 THEN (sum(o.value) - sum(o.value) FILTER (WHERE o.m = c.m - 6) / 2
                                                - sum(o.value) FILTER (WHERE o.m = c.m + 6) / 2) / 12 END
          FROM cm o WHERE o.series_name = c.series_name AND o.m BETWEEN c.m - 6 AND c.m + 6) AS trend
  FROM cm c),
f AS (SELECT series_name, m % 12 AS cyc, avg(value - trend) AS fig FROM t GROUP BY 1, 2),
fs AS (SELECT series_name, count(fig) AS nf, avg(fig) AS fm FROM f GROUP BY 1),
s AS (SELECT f.series_name, cyc, CASE WHEN nf = 12 THEN fig - fm END AS seasonal FROM f JOIN fs USING (series_name))
SELECT t.series_name, t.period, t.value, t.trend, s.seasonal, t.value - t.trend - s.seasonal AS remainder
FROM t LEFT JOIN s ON s.series_name = t.series_name AND s.cyc = t.m % 12"""

SEASONAL_NAIVE_SQL = "WITH " + _CLEAN_CTE + """,
p AS (SELECT a.series_name, a.value AS y, a.value - b.value AS e
      FROM cm a JOIN cm b ON a.series_name = b.series_name AND b.m = a.m - 12)
SELECT series_name, count(*) AS n,
       CASE WHEN var_pop(y) <> 0 THEN 1 - var_pop(e) / var_pop(y) END AS explained_variance,
       avg(e * e) AS mse, avg(abs(e)) AS mae
FROM p GROUP BY series_name"""

FORECAST_ERROR_SQL = "WITH " + _CLEAN_CTE + """,
ends AS (SELECT series_name, max(m) AS last FROM cm GROUP BY 1),
known AS (SELECT cm.* FROM cm JOIN ends USING (series_name) WHERE m <= last - 12),
fit AS (SELECT series_name, regr_slope(value, m) AS b, regr_intercept(value, m) AS a FROM known GROUP BY 1 HAVING count(*) > 1),
cycles AS (
  SELECT series_name, m % 12 AS c, avg(value - a - b * m) AS residual, arg_max(value, m) AS naive
  FROM known JOIN fit USING (series_name) GROUP BY 1, 2),
forecasts AS (
  SELECT cm.series_name, value, naive, a + b * m + residual AS trend
  FROM cm JOIN ends USING (series_name) JOIN fit USING (series_name)
  JOIN cycles ON cycles.series_name = cm.series_name AND c = m % 12 WHERE m > last - 12),
errors AS (
  SELECT series_name, 'average' AS method, value - (naive + trend) / 2 AS e FROM forecasts
  UNION ALL SELECT series_name, 'naive', value - naive FROM forecasts
  UNION ALL SELECT series_name, 'trend', value - trend FROM forecasts),
scores AS (SELECT series_name, method, count(*) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse FROM errors GROUP BY 1, 2),
every AS (SELECT series_name, unnest(['average', 'naive', 'trend']) AS method FROM ends)
SELECT series_name, method, coalesce(n, 0) AS n, mae, mse,
       mse IS NOT NULL AND row_number() OVER (PARTITION BY series_name ORDER BY mse NULLS LAST, method) = 1 AS best
FROM every LEFT JOIN scores USING (series_name, method)"""

LINE_FIT_SQL = "WITH " + _CLEAN_CTE + """,
fit AS (
  SELECT series_name, count(*) AS n, regr_slope(value, m) AS slope, regr_intercept(value, m) AS intercept
  FROM cm GROUP BY series_name HAVING count(*) >= 2)
SELECT f.series_name, f.n, f.slope, f.intercept, avg(power(c.value - f.intercept - f.slope * c.m, 2)) AS mse
FROM fit f JOIN cm c USING (series_name) GROUP BY f.series_name, f.n, f.slope, f.intercept"""

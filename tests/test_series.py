"""Monthly series jobs against DuckDB statements and hand-made edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from featurelab.operators import series as S
from featurelab.plans import series as P

from .conftest import assert_same

CASES = [
    ("parse_month", "MONTH_PARSE_SQL"),
    ("series_ingest", "CLEAN_SERIES_SQL"),
    ("series_profile", "SERIES_PROFILE_SQL"),
    ("series_time_axis", "TIME_AXIS_SQL"),
    ("series_window", "MONTH_RANGE_SQL"),
    ("series_head", "FIRST_MONTHS_SQL"),
    ("series_union", "TWO_SERIES_SQL"),
    ("series_decompose", "ADDITIVE_DECOMPOSITION_SQL"),
    ("regression_metrics", "SEASONAL_NAIVE_SQL"),
    ("linear_fit", "LINE_FIT_SQL"),
    ("series_forecast_backtest", "FORECAST_ERROR_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(P, job)(spark, base), base, getattr(P, sql))


def _obs(spark, rows):
    t = dt.datetime(2025, 1, 1)
    data = [(i, n, p, v, "u", t + dt.timedelta(seconds=s)) for i, (n, p, v, s) in enumerate(rows)]
    return spark.createDataFrame(
        data, "obs_id long, series_name string, period_text string, value_text string, unit string, loaded_at timestamp")


def test_parse_edges(spark):
    obs = _obs(spark, [
        ("a", "Mar-68", "1", 0), ("a", "mar-69", "2", 0), (" a", " Jan-00 ", " 1,234 ", 0),
        ("a", "13M1990", "1", 0), ("a", "1990M13", "1", 0), ("a", "Mar1997", "1", 0), ("a", "??", "1", 0),
        ("b", "1984M07", "NA", 0), ("b", "1984M08", "-", 0), ("b", "1984M09", "", 0), ("b", "1984M10", "n/a", 0),
        ("c", "Feb-01", "5", 0), ("c", "FEB-01", "6", 9),
    ])
    got = {r.obs_id: r.period for r in obs.select("obs_id", S.parse_month(obs.period_text).alias("period")).collect()}
    assert got[0] == dt.date(2068, 3, 1) and got[1] == dt.date(1969, 3, 1) and got[2] == dt.date(2000, 1, 1)
    assert got[3] is None and got[4] is None and got[5] is None and got[6] is None
    clean, quarantine = S.ingest(obs)
    rows = {(r.series_name, r.period): r.value for r in clean.collect()}
    assert rows[(" a", dt.date(2000, 1, 1))] == 1234.0
    assert rows[("c", dt.date(2001, 2, 1))] == 6.0  # the later correction wins
    assert quarantine.count() == 8


def test_decompose_recovers_planted_season(spark):
    rows = []
    for k in range(60):
        y, m = 1990 + k // 12, k % 12 + 1
        value = 100 + 0.5 * k + [5, -3, 2, 0, -1, 4, -6, 1, 3, -2, -4, 1][m - 1]
        rows.append(("s", f"{y}M{m:02d}", f"{value}", 0))
    out = S.decompose(S.ingest(_obs(spark, rows))[0]).orderBy("period").collect()
    season = [5, -3, 2, 0, -1, 4, -6, 1, 3, -2, -4, 1]
    mean = sum(season) / 12
    for r in out:
        assert abs(r.seasonal - (season[r.period.month - 1] - mean)) < 1e-9
        if r.trend is not None:
            assert abs(r.remainder) < 1e-9
    assert sum(1 for r in out if r.trend is None) == 12


def test_stl_recovers_trend_and_season(spark):
    import datetime as dt

    import numpy as np

    from featurelab.operators import seasonal

    # made-up series: straight trend plus a fixed monthly pattern, with two months missing
    months = [dt.date(2000 + k // 12, k % 12 + 1, 1) for k in range(72)]
    pattern = np.sin(np.arange(12) * np.pi / 6) * 5
    values = [10 + 0.5 * k + pattern[k % 12] for k in range(72)]
    rows = [("made_up", d, float(v)) for k, (d, v) in enumerate(zip(months, values)) if k not in (30, 31)]
    clean = spark.createDataFrame(rows, "series_name string, period date, value double")
    out = sorted(seasonal.stl(clean, inner=10).collect(), key=lambda r: r["period"])
    assert len(out) == 70
    for r in out:
        assert abs(r["value"] - r["trend"] - r["seasonal"] - r["remainder"]) < 1e-9
    mid = out[12:-12]
    assert max(abs(r["remainder"]) for r in mid) < 0.2
    k = {r["period"]: r for r in out}
    jan = [k[d]["seasonal"] for d in months if d.month == 1 and d in k]
    assert max(jan) - min(jan) < 1e-6


def test_stl_on_tables_adds_up(spark, small):
    from featurelab.plans import series as P

    out = P.series_stl(spark, small).collect()
    assert out
    assert all(abs(r["value"] - r["trend"] - r["seasonal"] - r["remainder"]) < 1e-6 for r in out)
    assert len({(r["series_name"], r["period"]) for r in out}) == len(out)

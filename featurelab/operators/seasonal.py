"""Seasonal-trend decomposition by loess (STL) of monthly series, one series per task group.

STL smooths along one series' own time axis, so each series is one
``applyInPandas`` group; a monthly series is bounded by the calendar (a few
hundred months), and the table grows by adding series, which spread over
tasks. Months missing inside a series are filled by straight-line
interpolation for fitting only; rows are returned for observed months.

The decomposition follows the published STL procedure with a periodic seasonal
window: the seasonal smoother of every cycle-subseries becomes its mean, the
low-pass filter is moving averages of period, period and 3 followed by a loess
of degree 1 over the next odd number to the period, and the trend is a loess
of degree 1 over the next odd number to 1.5 * period. No robustness loop.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .series import month_index

STL_SCHEMA = "series_name string, period date, value double, trend double, seasonal double, remainder double"


def _next_odd(x: float) -> int:
    n = int(math.ceil(x))
    return n if n % 2 == 1 else n + 1


def loess(y: np.ndarray, span: int, degree: int, at: np.ndarray | None = None) -> np.ndarray:
    """Local polynomial (degree 0 or 1) fit of y over positions 0..n-1 with tricube weights on ``span`` neighbours."""
    n = len(y)
    x = np.arange(n, dtype="float64")
    at = x if at is None else at
    q = min(span, n)
    out = np.empty(len(at))
    for k, x0 in enumerate(at):
        dist = np.abs(x - x0)
        h = np.partition(dist, q - 1)[q - 1]
        if span > n:
            h += (span - n) / 2.0
        h = max(h, 1e-12)
        w = np.clip(1.0 - (dist / h) ** 3, 0.0, None) ** 3
        w[dist >= h] = 0.0
        if w.sum() <= 0:
            out[k] = np.nan
            continue
        if degree == 0:
            out[k] = (w * y).sum() / w.sum()
            continue
        xm = (w * x).sum() / w.sum()
        ym = (w * y).sum() / w.sum()
        sxx = (w * (x - xm) ** 2).sum()
        slope = (w * (x - xm) * (y - ym)).sum() / sxx if sxx > 1e-12 else 0.0
        out[k] = ym + slope * (x0 - xm)
    return out


def _moving_average(v: np.ndarray, length: int) -> np.ndarray:
    c = np.concatenate([[0.0], np.cumsum(v)])
    return (c[length:] - c[:-length]) / length


def stl_periodic(y: np.ndarray, period: int = 12, inner: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(trend, seasonal, remainder) of a regular series with a periodic seasonal component."""
    n = len(y)
    t_span = _next_odd(1.5 * period / (1.0 - 1.5 / (10 * n + 1)))
    l_span = _next_odd(period)
    trend = np.zeros(n)
    seasonal = np.zeros(n)
    for _ in range(inner):
        detrended = y - trend
        cycle = np.empty(n + 2 * period)
        for c in range(period):
            values = detrended[c::period]
            mean = values.mean() if len(values) else 0.0
            cycle[c::period] = mean
        low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
        low = loess(low, l_span, 1)
        seasonal = cycle[period:period + n] - low
        trend = loess(y - seasonal, t_span, 1)
    return trend, seasonal, y - trend - seasonal


def stl(clean: DataFrame, period: int = 12, inner: int = 2) -> DataFrame:
    """STL components of every clean series with at least two full periods of months (``inner`` passes)."""
    rows = clean.select("series_name", "period", "value", month_index(F.col("period")).alias("m"))

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("m")
        m = pdf["m"].to_numpy()
        if len(m) == 0 or m[-1] - m[0] + 1 < 2 * period:
            return pd.DataFrame(columns=["series_name", "period", "value", "trend", "seasonal", "remainder"])
        grid = np.arange(m[0], m[-1] + 1)
        y = np.interp(grid, m, pdf["value"].to_numpy().astype("float64"))
        # on the regular grid, positions counted from the first month map one to one to calendar months
        trend, seasonal, remainder = stl_periodic(y, period, inner)
        pos = m - m[0]
        return pd.DataFrame({
            "series_name": pdf["series_name"].to_numpy(), "period": pdf["period"].to_numpy(),
            "value": pdf["value"].to_numpy(), "trend": trend[pos], "seasonal": seasonal[pos],
            "remainder": remainder[pos],
        })

    return rows.groupBy("series_name").applyInPandas(one, STL_SCHEMA)


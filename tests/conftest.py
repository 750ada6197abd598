"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "glyph_samples", "model_predictions", "registry_log", "corpus_lines",
    "text_posts", "series_obs", "filter_banks", "embeddings",
]


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the test data")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="featurelab-test-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("featurelab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("featurelab.output.dir", os.path.join(scratch, "outputs"))
    yield session
    session.stop()


def duck(base: str):
    """A DuckDB connection with every table of ``base`` as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    """Python value with rows, maps and tuples turned into comparable plain values."""
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(v):
    """Exact for non-floats, coarse (4 significant digits) for floats, so rows align."""
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return ("~", str(v))
        return ("f", float(f"{v:.4g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_sort_key(x) for x in v))
    return ("v", repr(v))


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel * 1e-3)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(df, columns):
    rows = [tuple(_plain(r[c]) for c in columns) for r in df.collect()]
    return sorted(rows, key=_sort_key)


def oracle_rows(base, sql, columns):
    con = duck(base)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(_plain(rec[c]) for c in columns))
    return sorted(out, key=_sort_key)


def assert_same(df, base, sql, rel=1e-6):
    """The DataFrame and the DuckDB statement give the same rows (floats to a relative tolerance)."""
    columns = df.columns
    got = rows_of(df, columns)
    want = oracle_rows(base, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != oracle {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"

"""Streaming jobs: the final tables equal the batch jobs whatever the batches, redeliveries and restarts."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
from featurelab.plans import series as SP
from featurelab.streaming import series as SS
from featurelab.streaming import softmax as XS
from featurelab.streaming import vocab as VS

from .conftest import rows_of


def _slices(base: str, table: str, order: str, n: int):
    data = pq.read_table(os.path.join(base, f"{table}.parquet"))
    data = data.take(pc.sort_indices(data, sort_keys=[(order, "ascending")]))
    step = -(-data.num_rows // n)
    return [data.slice(i * step, step) for i in range(n) if i * step < data.num_rows]


def _deliver(folder: str, parts, start: int) -> None:
    """Write parts as arrival files with increasing modification times (the stream reads them in that order)."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts, start):
        path = os.path.join(folder, f"arrival-{i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _run_in_two_parts(spark, base, table, order, job, n=6, cut=3, redeliver=1):
    """Deliver the first ``cut`` slices, run, deliver the rest plus a copy of one slice, run again."""
    root = tempfile.mkdtemp(prefix="stream-")
    source, state = os.path.join(root, "source"), os.path.join(root, "state")
    parts = _slices(base, table, order, n)
    _deliver(source, parts[:cut], 0)
    job(spark, source, state, max_files=1)
    _deliver(source, parts[cut:] + [parts[redeliver]], cut)
    return job(spark, source, state, max_files=2)


def test_series_stream_equals_batch(spark, small):
    got = _run_in_two_parts(spark, small, "series_obs", "loaded_at", SS.series_stream)
    want = SP.series_ingest(spark, small, out_dir=None)
    cols = ["series_name", "period", "value", "unit", "obs_id"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_a_micro_batch_takes_a_file_for_every_core(spark, small):
    root = tempfile.mkdtemp(prefix="stream-")
    source, state = os.path.join(root, "source"), os.path.join(root, "state")
    _deliver(source, _slices(small, "corpus_lines", "loaded_at", 8), 0)
    VS.vocab_stream(spark, source, state)
    batches = [f for f in os.listdir(os.path.join(state, "_progress", "counts", "commits")) if f.isdigit()]
    assert len(batches) == -(-8 // spark.sparkContext.defaultParallelism)


def _plain_months(rows, steps, rate):
    """(month, n, accuracy before and after, loss) by gradient steps on all rows of each month in turn."""
    w, b, out = np.zeros((64, 10)), np.zeros(10), []
    for month in sorted({r[0] for r in rows}):
        x = np.array([r[1] for r in rows if r[0] == month]) / 16
        y = np.array([r[2] for r in rows if r[0] == month])
        seen = []
        for step in range(steps + 1):
            z = np.exp(x @ w + b - (x @ w + b).max(1, keepdims=True))
            p = z / z.sum(1, keepdims=True)
            seen.append(((p.argmax(1) == y).mean(), -np.log(p[np.arange(len(y)), y]).mean()))
            if step < steps:
                d = (p - np.eye(10)[y]) / len(y)
                w, b = w - rate * x.T @ d, b - rate * d.sum(0)
        out.append((month, len(y), seen[0][0] if out else None, *seen[-1]))
    return out


def test_months_are_trained_in_order_however_files_arrive(spark, small, monkeypatch):
    slices = _slices(small, "glyph_samples", "captured_at", 60)[:7]
    taken = [r for part in slices for r in part.to_pylist()]
    usable = [(r["captured_at"].date().replace(day=1), r["pixels"], r["label"]) for r in taken
              if r["label"] is not None and r["pixels"] and len(r["pixels"]) == 64 and None not in r["pixels"]]
    want = _plain_months(usable, 3, 0.13)
    assert len(want) > 2
    for cut, driver_rows in ((7, 20_000), (3, 0)):
        monkeypatch.setattr(XS, "DRIVER_ROWS", driver_rows)
        root = tempfile.mkdtemp(prefix="stream-")
        source, state = os.path.join(root, "source"), os.path.join(root, "state")
        _deliver(source, slices[:cut], 0)
        first = XS.partial_fit_stream(spark, source, state, steps=3, max_files=2).collect()
        assert {(r["name"], r["i"]) for r in first} == {("W", i) for i in range(64)} | {("b", 0)}
        _deliver(source, slices[cut:], cut)
        got = [tuple(r) for r in XS.monthly_accuracy(spark, source, state, steps=3).orderBy("month").collect()]
        assert [g[:2] for g in got] == [w[:2] for w in want] and got[0][2] is None
        assert np.allclose([g[3:] for g in got], [w[3:] for w in want]) and np.allclose([g[2] for g in got[1:]], [w[2] for w in want[1:]])

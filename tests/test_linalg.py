"""Principal components, ZCA, patch whitening, filter banks and Nystroem maps against NumPy and their laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.functions import draws
from featurelab.operators import linalg as L
from featurelab.plans import linalg as P


def _usable(small):
    import duckdb

    rows = duckdb.sql(
        f"SELECT sample_id, pixels FROM read_parquet('{small}/glyph_samples.parquet') "
        "WHERE len(pixels) = 64 AND list_count(pixels) = 64 ORDER BY sample_id").fetchall()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype="float64")


def _features(df):
    rows = sorted((r["sample_id"], r["features"]) for r in df.collect())
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype="float64")


def test_pca_rows_matches_numpy_up_to_sign(spark, small):
    ids, x = _usable(small)
    x0 = x - x.mean(axis=1, keepdims=True)
    vals, vecs = np.linalg.eigh(x0.T @ x0 / len(x0))
    want = x0 @ vecs[:, np.argsort(vals)[::-1][:5]]
    got_ids, got = _features(P.pca_rows(spark, small, n_components=5))
    assert (got_ids == ids).all()
    for j in range(5):
        sign = np.sign(got[:, j] @ want[:, j]) or 1.0
        assert np.allclose(got[:, j], sign * want[:, j], atol=1e-6)
    cov = got.T @ got / len(got)
    assert np.allclose(cov - np.diag(np.diag(cov)), 0.0, atol=1e-6)


def test_whitened_pca_has_unit_variance(spark, small):
    _, got = _features(P.pca_rows(spark, small, n_components=8, whiten=True, axis=0))
    got = got - got.mean(axis=0)
    assert np.allclose(got.T @ got / len(got), np.eye(8), atol=1e-6)


def test_zca_laws(spark, small):
    ids, x = _usable(small)
    _, plain = _features(P.zca_whiten(spark, small))
    assert np.allclose(plain, x - x.mean(axis=1, keepdims=True), atol=1e-9)
    _, white = _features(P.zca_whiten(spark, small, whiten=True, axis=0))
    cov = white.T @ white / len(white)
    vals, vecs = np.linalg.eigh(np.cov((x - x.mean(0)).T, bias=True))
    live = vecs[:, vals > 1e-8 * vals.max()]
    assert np.allclose(live.T @ cov @ live, np.eye(live.shape[1]), atol=1e-5)


def test_patch_whitening_matches_numpy(spark, small):
    _, x = _usable(small)
    xc = x - x.mean(axis=1, keepdims=True)
    xn = xc / np.sqrt(np.maximum((xc ** 2).sum(1, keepdims=True), 10.0))
    m = xn.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(xn.T))
    p = vecs @ np.diag(1.0 / np.sqrt(np.clip(vals, 0, None) + 0.01)) @ vecs.T
    rows = {(r["kind"], r["i"]): np.array(r["values"]) for r in P.patch_whitening(spark, small).collect()}
    assert np.allclose(rows[("mean", 0)], m, atol=1e-9)
    got = np.array([rows[("whiten", i)] for i in range(64)])
    assert np.allclose(got, got.T, atol=1e-9)
    assert np.allclose(got, p, atol=1e-6)


def test_filter_banks_have_requested_shape(spark, small):
    proj = P.filterbank_projections(spark, small, n=6, seed=3).collect()
    assert [r["unit"] for r in proj] == list(range(6))
    assert all(len(r["weights"]) == 64 and np.isfinite(r["weights"]).all() for r in proj)
    patches = P.filterbank_patches(spark, small, n=5, seed=3).collect()
    assert len(patches) == 5 and len({r["sample_id"] for r in patches}) == 5


@pytest.mark.parametrize("margin", [None, -11.0])
def test_smallest_by_hash_equals_full_ranking(spark, margin):
    # a negative margin keeps too few rows in most groups, so the re-ranking path runs
    df = spark.range(0, 3000).select(
        F.when(F.col("id") < 2500, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string")))
        .alias("g"), F.col("id").alias("sample_id"))
    got = {(r["g"], r["_r"], r["sample_id"]) for r in draws.smallest_by_hash(df, "g", 12, 5, margin=margin).collect()}
    pdf = df.withColumn("_u", draws.uniform(5, "sample_id")).toPandas().sort_values(["g", "_u", "sample_id"])
    pdf["_r"] = pdf.groupby("g").cumcount() + 1
    want = {(g, int(r), int(i)) for g, r, i in pdf[pdf._r <= 12][["g", "_r", "sample_id"]].itertuples(index=False)}
    assert got == want


def test_nystroem_reproduces_landmark_kernel(spark):
    rng = np.random.default_rng(0)
    # made-up images in two sets, the second smaller than the landmark count
    rows = [("a" if i < 90 else "b", i, [float(v) for v in rng.integers(0, 17, 64)]) for i in range(100)]
    images = spark.createDataFrame(rows, "dataset string, sample_id long, pixels array<double>")
    gamma = 1.0 / 640
    feats = {r["sample_id"]: np.array(r["features"]) for r in L.nystroem(images, 20, gamma=gamma, seed=1).collect()}
    assert len(feats) == 100
    picked = draws.smallest_by_hash(images, "dataset", 20, 1).where("dataset = 'a'").collect()
    x = {i: np.array(p) for _, i, p in rows}
    for a in picked[:6]:
        for b in picked[:6]:
            k = np.exp(-gamma * ((x[a["sample_id"]] - x[b["sample_id"]]) ** 2).sum())
            assert abs(feats[a["sample_id"]] @ feats[b["sample_id"]] - k) < 1e-6


def test_whitened_rows_are_one_product_per_batch_of_images(spark, small, tmp_path, monkeypatch):
    def by_lambda(*_):
        raise AssertionError("a lambda per element takes ten times as long")

    monkeypatch.setattr(L.A, "matvec", by_lambda)
    found = {r["kind"]: r["values"] for r in P.patch_whitening(spark, small, out_dir=str(tmp_path)).where("i = 0").collect()}
    white = np.array([r.features for r in spark.read.parquet(f"{tmp_path}/whitened").collect()])
    assert len(found) == 2 and white.shape[1] == 64 and np.allclose(white.mean(0), 0, atol=1e-9)

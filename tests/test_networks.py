"""Learned image features: gradients against finite differences, stated laws and the given-weight transform."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featurelab.operators import networks as N
from featurelab.plans import networks as P

from .conftest import assert_same


def _numeric_grad(fun, theta, eps=1e-6, picks=25, seed=0):
    rng = np.random.default_rng(seed)
    idx = rng.choice(theta.size, size=min(picks, theta.size), replace=False)
    out = []
    for i in idx:
        e = np.zeros_like(theta)
        e[i] = eps
        out.append((fun(theta + e)[0] - fun(theta - e)[0]) / (2 * eps))
    return idx, np.array(out)


def _batch(x):
    return pd.DataFrame({"sample_id": np.arange(len(x)), "v": list(x)})


def test_sparse_filter_gradient_is_exact():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(30, 64))
    pdf = _batch(x)
    d, h = 64, 6

    def fun(theta):
        w = theta.reshape(d, h)
        c = np.sqrt(N.sparse_filter_column_sums(pdf, (w, "v")))
        cost, g = N.sparse_filter_gradient(N.sparse_filter_sums(pdf, (w, c, "v")), w, c)
        return cost, g.ravel()

    theta = rng.normal(size=d * h)
    idx, num = _numeric_grad(fun, theta)
    assert np.allclose(fun(theta)[1][idx], num, rtol=1e-4, atol=1e-6)


def test_sparse_autoencoder_gradient_is_exact():
    rng = np.random.default_rng(2)
    x = rng.uniform(0.1, 0.9, size=(40, 64))
    pdf = _batch(x)
    d, h = 64, 5
    for linear in (False, True):
        def fun(theta):
            sums = N.sparse_ae_sums(pdf, (theta, d, h, "v", linear))
            return N.sparse_ae_objective(sums, theta, d, h, 0.05, 1e-3, 3.0)

        theta = N.ae_init(d, h, 0)
        idx, num = _numeric_grad(fun, theta)
        assert np.allclose(fun(theta)[1][idx], num, rtol=1e-4, atol=1e-7)


def test_sparse_filter_transform_matches_sql(spark, small):
    assert_same(P.sparse_filter_transform(spark, small), small, P.SPARSE_FILTER_SQL)


def test_sparse_filter_features_multiply_batches_of_rows(spark):
    images = spark.createDataFrame([(1, [3.0, 0.0]), (2, [0.0, 4.0])], "sample_id long, pixels array<double>")
    found = P.sparse_filter_features(images, np.eye(2))
    assert "ArrowEvalPython" in found._jdf.queryExecution().executedPlan().toString()
    assert np.allclose([r.features for r in found.orderBy("sample_id").collect()], np.eye(2), atol=1e-4)


def test_sparse_filter_transform_odd_rows(spark, odd):
    assert_same(P.sparse_filter_transform(spark, odd), odd, P.SPARSE_FILTER_SQL)


def test_sparse_filter_fit_laws(spark, small):
    w = P.sparse_filter_fit(spark, small, hid=8, max_iter=8, out_dir=None)
    rows = w.collect()
    assert [r["unit"] for r in rows] == list(range(8))
    images = P.usable_images(spark, small)
    fitted = np.array([r["weights"] for r in rows]).T
    start = np.random.default_rng(0).standard_normal((64, 8))

    def cost(wm):
        return sum(sum(r["features"]) for r in P.sparse_filter_features(images, wm).collect())

    assert cost(fitted) < cost(start)
    lengths = [np.linalg.norm(r["features"]) for r in P.sparse_filter_features(images, fitted).collect()]
    assert np.allclose(lengths, 1.0)


@pytest.mark.parametrize("patience", [120, 8])  # an epoch has about 18 steps: shorter and longer than the patience
def test_mlp_fit_beats_majority(spark, small, patience):
    out = P.mlp_fit(spark, small, hidden=20, learning_rate=0.1, patience=patience)
    rows = out.join(P.labelled_images(spark, small).select("sample_id", "label"), "sample_id").collect()
    assert all(abs(sum(r["proba"]) - 1) < 1e-9 and r["predicted"] == int(np.argmax(r["proba"])) for r in rows)
    labels = [r["label"] for r in rows]
    acc = np.mean([r["predicted"] == r["label"] for r in rows])
    assert acc > max(labels.count(c) for c in set(labels)) / len(labels)


def test_stacked_autoencoder_outputs(spark, small):
    out = P.stacked_autoencoder(spark, small, sizes=(24, 12), corruptions=(0.1, 0.2), epochs=2, patience=100)
    rows = out.collect()
    assert rows and all(len(r["features"]) == 12 and 0 <= r["predicted"] < 10 for r in rows)
    assert out.select("sample_id").distinct().count() == len(rows)
    assert out.where(F.col("predicted").isNull()).count() == 0

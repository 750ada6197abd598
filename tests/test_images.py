"""Image feature jobs against DuckDB statements, NumPy twins and stated laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.operators import images as I
from featurelab.plans import images as P
from featurelab.sources.tables import TASK_IMAGES, collect_bank, spread, usable_images

from .conftest import assert_same, duck

CASES = [
    ("row_normalize", "UNIT_LENGTH_SQL"),
    ("scale_unit_interval", "UNIT_INTERVAL_SQL"),
    ("contrast_normalize", "CONTRAST_NORMALIZED_SQL"),
    ("normalize_image01", "RANGE_01_SQL"),
    ("center_distances", "CENTER_DISTANCE_SQL"),
    ("soft_threshold", "SOFT_THRESHOLD_SQL"),
    ("triangle_features", "TRIANGLE_FEATURES_SQL"),
    ("hidden_layer_scores", "HIDDEN_ACTIVATION_SQL"),
    ("mlp_scores", "NETWORK_SCORES_SQL"),
    ("hinge_cost", "HINGE_COST_SQL"),
    ("max_pool", "BLOCK_MAXIMA_SQL"),
    ("filterbank_ncc", "NORMALIZED_CROSS_CORRELATION_SQL"),
    ("conv_pool_layer", "POOLED_CONVOLUTION_SQL"),
    ("column_mean_std", "POSITION_MEAN_STD_SQL"),
    ("gram_matrix", "PIXEL_COVARIANCE_SQL"),
    ("gini_by_group", "LABEL_GINI_SQL"),
    ("patch_select", "ALL_ROWS_PATCH_SQL"),
    ("dictionary_matrix", "SCATTERED_DICTIONARY_SQL"),
    ("strided_windows", "STRIDED_WINDOW_SQL"),
    ("nearest_samples", "COSINE_TOP_CENTERS_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(P, job)(spark, base), base, getattr(P, sql))


def _df(spark, rows):
    return spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(rows)], "sample_id long, pixels array<double>")


def test_edge_images(spark):
    zero, const = [0.0] * 64, [3.0] * 64
    df = _df(spark, [zero, const])
    rn = {r.sample_id: r.features for r in I.row_normalize(df).collect()}
    assert rn[0] == zero and abs(sum(v * v for v in rn[1]) - 1) < 1e-12
    su = {r.sample_id: r.features for r in I.scale_unit_interval(df).collect()}
    assert su[1] == [0.0] * 64
    cn = {r.sample_id: r.features for r in I.contrast_normalize(df, beta=0.0).collect()}
    assert cn[0] is None and cn[1] is None
    n01 = {r.sample_id: r.features for r in I.normalize_image01(df).collect()}
    assert n01[1] == [0.5] * 64


def test_pooling_shapes(spark):
    img = list(range(64))
    df = _df(spark, [img])
    keep = I.max_pool(df, p=3, ignore_border=False).first()
    drop = I.max_pool(df, p=3, ignore_border=True).first()
    assert keep.side == 3 and len(keep["values"]) == 9 and keep["values"][-1] == 63.0
    assert drop.side == 2 and drop["values"] == [18.0, 21.0, 42.0, 45.0]


def test_strided_windows_twin(spark):
    ids = spark.createDataFrame([("a", i * 3) for i in range(7)], "dataset string, sample_id long")
    ordered = I.ordered_ids(ids)
    for stride, subsize in [(2, 3), (3, 10), (1, 1), (7, 2)]:
        got = sorted((r.window, r.t, r.sample_id) for r in I.strided_windows(ordered, stride, subsize).collect())
        seq = [i * 3 for i in range(7)]
        ext = seq + seq[: min(subsize, len(seq))]
        want = sorted((w, t, ext[w * stride + t]) for w in range(len(seq) // stride)
                      for t in range(subsize) if w * stride + t < len(ext))
        assert got == want


def test_bootstrap_and_split_laws(spark, small):
    b = P.bootstrap_windows(spark, small, n_iter=4, subsize=50, seed=3)
    counts = {r.dataset: r["count"] for r in b.groupBy("dataset").count().collect()}
    assert set(counts.values()) == {200}
    ids = spark.read.parquet(f"{small}/glyph_samples.parquet").select("dataset", "sample_id")
    assert b.join(ids, ["dataset", "sample_id"], "left_anti").count() == 0
    split = P.train_validation_split(spark, small, fraction=0.2, seed=1)
    again = P.train_validation_split(spark, small, fraction=0.2, seed=1).repartition(3)
    assert sorted(split.collect()) == sorted(again.collect())
    n = split.count()
    share = split.where(F.col("part") == "validation").count() / n
    assert abs(share - 0.2) <= 4 * (0.2 * 0.8 / n) ** 0.5


def test_sample_patches_match_images(spark, small):
    patches = P.sample_patches(spark, small, n=50, rows=3, cols=4, seed=2).collect()
    imgs = {r.sample_id: r.pixels for r in spark.read.parquet(f"{small}/glyph_samples.parquet").collect()}
    assert len(patches) == 50
    for p in patches:
        assert 0 <= p.r0 < 5 and 0 <= p.c0 < 4
        img = np.array(imgs[p.sample_id]).reshape(8, 8)
        assert np.allclose(np.array(p["values"]).reshape(3, 4), img[p.r0:p.r0 + 3, p.c0:p.c0 + 4])


def test_sampled_centres_score_one(spark, small):
    images = spark.read.parquet(f"{small}/glyph_samples.parquet")
    feats = P.sampling_soft_threshold(spark, small, n=5, seed=4).collect()
    assert all(v == 0 or 0 <= v <= 1 + 1e-12 for r in feats for v in r.features)
    assert sum(1 for r in feats if max(r.features) > 1 - 1e-9) >= 5
    assert images.count() >= len(feats)


def test_gram_twin(spark, small):
    rows = [r.pixels for r in spark.read.parquet(f"{small}/glyph_samples.parquet").collect()
            if r.pixels is not None and len(r.pixels) == 64 and all(v is not None for v in r.pixels)]
    x = np.array(rows)
    want = np.cov(x.T, bias=False)
    got = np.zeros((64, 64))
    for r in P.gram_matrix(spark, small, ddof=1).collect():
        got[r.i, r.j] = r.c
    assert np.allclose(got, want, atol=1e-9)
    assert np.allclose(got, got.T)


def test_two_sided_threshold_equals_numpy(spark, small):
    banks, _, _ = collect_bank(spark, small, "hidden_64x32")
    w = np.array(banks) / np.linalg.norm(banks, axis=1, keepdims=True)
    images = {r.sample_id: np.array(r.pixels) for r in usable_images(spark, small).collect()}
    for r in P.soft_threshold_two_sided(spark, small, 0.1).collect():
        x = images[r.sample_id]
        s = w @ x / (np.linalg.norm(x) or 1.0)
        assert np.allclose(r.features, np.concatenate([np.where(s >= 0.1, s, 0), np.where(-s >= 0.1, -s, 0)]))


def test_each_layer_is_multiplied_once_for_a_batch(spark, capsys):
    rng = np.random.default_rng(0)
    x, w1, w2 = rng.random((7, 5)), rng.standard_normal((4, 5)), rng.standard_normal((3, 4))
    rows = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)] + [(7, None)], "sample_id long, pixels array<double>")
    got = I.mlp_scores(rows, w1.tolist(), [0.5] * 4, w2.tolist(), [None, 1.0, 2.0])
    got.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 2
    found = {r.sample_id: r.scores for r in got.collect()}
    assert found.pop(7) is None
    assert np.allclose([found[i] for i in range(7)], np.tanh(x @ w1.T + 0.5) @ w2.T + [0, 1, 2])


def test_ncc_is_one_product_per_batch_of_images(spark):
    rng = np.random.default_rng(3)
    x, f = rng.uniform(0, 16, 64), rng.normal(size=25)
    images = spark.createDataFrame([(1, x.tolist())], "sample_id long, pixels array<double>")
    patches = np.array([x.reshape(8, 8)[r:r + 5, c:c + 5].ravel() for r in range(4) for c in range(4)])
    for remove_mean in (True, False):
        found = I.filterbank_ncc(images, [f.tolist()], remove_mean)
        assert "ArrowEvalPython" in found._jdf.queryExecution().executedPlan().toString()
        q = patches - patches.mean(1, keepdims=True) * remove_mean
        assert np.allclose(found.first()["values"], q @ f / np.sqrt((q * q).sum(1)))


def test_two_sided_threshold_is_one_product_per_batch_of_images(spark, capsys):
    rows = spark.createDataFrame([(1, [3.0, 4.0]), (2, [0.0, 0.0]), (3, None)], "sample_id long, pixels array<double>")
    found = I.soft_threshold_two_sided(rows, [[1.0, 0.0], [0.0, -2.0], [0.0, 0.0]], 0.1)
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    got = {r.sample_id: r.features for r in found.collect()}
    assert np.allclose(got[1], [0.6, 0, 0, 0, 0.8, 0]) and got[2] == [0.0] * 6 and got[3] is None


def test_many_images_are_spread_over_more_tasks(spark):
    """Tasks hold a bounded number of images, however few splits their files have."""
    images = spark.range(100, numPartitions=4)
    assert spread(images, 40 * TASK_IMAGES).rdd.getNumPartitions() == 40
    assert spread(images, 100).rdd.getNumPartitions() == 4

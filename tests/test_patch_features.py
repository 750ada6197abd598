"""The patch classifier: its laws on the tables, and its features against a loop over windows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.operators import patch_features as K
from featurelab.plans import images


@pytest.fixture(scope="module")
def found(spark, small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("patches")
    rows = images.patch_feature_classifier(spark, small, out_dir=str(folder)).toPandas()
    return rows, spark.read.parquet(str(folder / "models"))


def test_laws(spark, small, found):
    rows, models = found
    truth = spark.read.parquet(f"{small}/glyph_samples.parquet").select("sample_id", "label", "pixels").toPandas()
    rows = rows.merge(truth, on="sample_id")
    x = np.stack(rows["features"])
    assert x.shape[1] == 128 and x.min() >= 0 and x.max() <= 1 and rows["sample_id"].is_unique
    assert set(models.toPandas()["suffix"]) == {d.removeprefix("glyphs_val_") for d in rows["dataset"]}
    for _, own in rows.dropna(subset=["label"]).groupby("dataset"):
        assert (own["label"] == own["predicted"]).mean() > own["label"].value_counts(normalize=True).max()
    rows["pixels"] = rows["pixels"].map(tuple)
    for _, same in rows.groupby(["dataset", "pixels"]):
        assert len({(tuple(f), p) for f, p in zip(same["features"], same["predicted"])}) == 1


def test_validation_images_change_no_other_row(spark, small, found):
    rows, models = found
    half = spark.read.parquet(f"{small}/glyph_samples.parquet").where("dataset like 'glyphs_val%' and sample_id % 2 = 0 and size(pixels) = 64")
    again = K.classify(half.withColumn("suffix", F.substring_index("dataset", "glyphs_val_", -1)), models).toPandas()
    merged = again.merge(rows, on="sample_id")
    assert len(merged) == len(again) > 0
    assert (merged["predicted_x"] == merged["predicted_y"]).all() and all(np.array_equal(a, b) for a, b in zip(merged["features_x"], merged["features_y"]))


def test_features_equal_a_loop():
    draw = np.random.default_rng(1)
    pixels = np.vstack([draw.integers(0, 17, (3, 64)), np.zeros((1, 64)), np.full((1, 64), 16)]).astype(float)
    mean, whitening, centres = draw.normal(size=25), draw.normal(size=(25, 25)), K._unit(draw.normal(size=(4, 25)))
    for image, features in zip(pixels, K.pooled_features(pixels, mean, whitening, centres)):
        maps = np.zeros((8, 4, 4))
        for i in range(4):
            for j in range(4):
                w = image.reshape(8, 8)[i : i + 5, j : j + 5].ravel()
                w = (w - w.mean()) / np.sqrt(((w - w.mean()) ** 2).sum() + K.CONTRAST)
                s = centres @ (y := (w - mean) @ whitening) / np.linalg.norm(y)
                maps[:, i, j] = [*np.maximum(s, 0), *np.maximum(-s, 0)]
        want = [maps[:, a : a + 2, b : b + 2].max((1, 2)) for a in (0, 2) for b in (0, 2)]
        assert np.allclose(features, np.concatenate(want), atol=1e-8)

"""Whitening, principal components and kernel maps of ``glyph_samples`` images."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import arrays as A
from ..functions import draws
from ..operators import images as I
from ..operators import linalg as L
from ..sources.tables import usable_images


def pca_rows(spark: SparkSession, base: str, n_components: int = 16, eps: float = 0.0, whiten: bool = False,
             axis: int = 1) -> DataFrame:
    """Projection on the leading principal components after removing each image's mean (axis 1)."""
    return L.pca_rows(session.cut_lineage(usable_images(spark, base)), n_components, eps, whiten, axis)


def zca_whiten(spark: SparkSession, base: str, eps: float = 0.0, whiten: bool = False, axis: int = 1) -> DataFrame:
    """ZCA transform: principal axes, optional whitening, rotated back."""
    return L.zca(session.cut_lineage(usable_images(spark, base)), eps, whiten, axis)


def _whitening(spark: SparkSession, base: str, gamma: float, remove_mean: bool, beta: float, hard_beta: bool):
    normed = I.contrast_normalize(usable_images(spark, base), remove_mean, beta, hard_beta)
    normed = session.cut_lineage(normed.where(F.col("features").isNotNull()))
    m, p = L.whitening_filter(normed, gamma)
    return normed, m, p


def patch_whitening(spark: SparkSession, base: str, gamma: float = 0.01, remove_mean: bool = True,
                    beta: float = 10.0, hard_beta: bool = True, out_dir: str | None = None) -> DataFrame:
    """Mean M and whitening matrix P of contrast-normalised images; whitened rows go to a side table."""
    normed, m, p = _whitening(spark, base, gamma, remove_mean, beta, hard_beta)
    rows = [("mean", 0, [float(v) for v in m])] + [("whiten", i, [float(v) for v in p[i]]) for i in range(p.shape[0])]
    target = out_dir or session.output_dir(spark, "patch_whitening")
    if target:
        # (x - M) P = x P - M P: one matrix product per batch of rows
        whitened = A.affine("features", p.T.tolist(), (-(m @ p)).tolist())
        normed.select("sample_id", whitened.alias("features")).write.mode("overwrite").parquet(f"{target}/whitened")
    return spark.createDataFrame(rows, "kind string, i int, values array<double>")


def filterbank_projections(spark: SparkSession, base: str, n: int = 16, gamma: float = 0.01, seed: int = 0) -> DataFrame:
    """n random unit directions mapped through the whitening matrix, as a filter bank."""
    _, _, p = _whitening(spark, base, gamma, True, 10.0, True)
    bank = L.random_projections(p, n, seed)
    return spark.createDataFrame([(i, [float(v) for v in bank[i]]) for i in range(n)], "unit int, weights array<double>")


def filterbank_patches(spark: SparkSession, base: str, n: int = 16, gamma: float = 0.01, seed: int = 0) -> DataFrame:
    """Filters from n sampled images: minus M, times P, unit length, times P again."""
    normed, m, p = _whitening(spark, base, gamma, True, 10.0, True)
    picked = normed.orderBy(draws.hash64(seed, "sample_id"), "sample_id").limit(n).collect()
    x = np.array([r["features"] for r in picked], dtype="float64")
    y = (x - m) @ p
    y /= np.where(np.linalg.norm(y, axis=1, keepdims=True) > 0, np.linalg.norm(y, axis=1, keepdims=True), 1.0)
    bank = y @ p
    rows = [(i, int(picked[i]["sample_id"]), [float(v) for v in bank[i]]) for i in range(len(picked))]
    return spark.createDataFrame(rows, "unit int, sample_id long, weights array<double>")


def nystroem_features(spark: SparkSession, base: str, n_components: int = 50, kernel: str = "rbf",
                      gamma: float = 1.0 / 64, degree: int = 3, seed: int = 0) -> DataFrame:
    """Nystroem kernel features per image set from m randomly drawn landmark images."""
    images = usable_images(spark, base, "dataset")
    return L.nystroem(images, n_components, kernel, gamma, degree, 1.0, seed)

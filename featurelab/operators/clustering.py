"""k-means based features: k-means soft threshold, per-patch triangle k-means, random patches.

Centres come from MLlib's distributed k-means (k-means|| start, Lloyd
iterations as distributed aggregates). Several patch fits run side by side from
a small driver thread pool over one checkpointed input.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session
from ..functions import arrays as A
from . import images as I
from .models import fit_many


def kmeans(k: int, seed: int = 0, max_iter: int = 50) -> KMeans:
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features", initMode="k-means||")


def fit_centres(df: DataFrame, col: str, k: int, seed: int = 0) -> list[list[float]]:
    model = kmeans(k, seed).fit(df.select(array_to_vector(col).alias("features")))
    return [list(map(float, c)) for c in model.clusterCenters()]


def kmeans_soft_threshold(df: DataFrame, k: int, thr: float = 0.0, seed: int = 0, col: str = "pixels") -> DataFrame:
    centres = fit_centres(df, col, k, seed)
    return I.soft_threshold(df, centres, thr, col=col)


def patch_triangle_features(df: DataFrame, patches: Sequence[Sequence[int]], ks: Sequence[int], seed: int = 0,
                            col: str = "pixels", fit: DataFrame | None = None, threads: int = 4) -> DataFrame:
    """One k-means per patch; features = per patch max(0, mean_c - d_c), blocks side by side.

    ``fit`` (default: the transformed rows themselves) is where the centres and
    the mean distances are taken from.
    """
    src = session.cut_lineage(df.select("sample_id", col))
    fit_rows = src if fit is None else session.cut_lineage(fit.select("sample_id", col))
    with_patches = fit_rows.select(*[A.pick(col, p).alias(f"_p{i}") for i, p in enumerate(patches)])
    with_patches = session.cut_lineage(with_patches)
    jobs = [(str(i), kmeans(ks[i], seed + i), with_patches.select(array_to_vector(f"_p{i}").alias("features")))
            for i in range(len(patches))]
    models = fit_many(jobs, threads)
    blocks = []
    for i, p in enumerate(patches):
        centres = [list(map(float, c)) for c in models[str(i)].clusterCenters()]
        means = I.distance_means(with_patches, centres, f"_p{i}")
        blocks.append(I.triangle_expr(A.pick(col, p), centres, means))
    return src.select("sample_id", F.concat(*blocks).alias("features"))


def random_patches(n_patches: int, patch_size: int, sampling: str | None, seed: int, side: int = 8) -> list[list[int]]:
    """Random index sets of an image grid: any positions, a consecutive run ('1d') or a square block ('2d')."""
    rng = np.random.default_rng(seed)
    total = side * side
    out = []
    for _ in range(n_patches):
        if sampling == "1d":
            start = int(rng.integers(0, total - patch_size + 1))
            out.append(list(range(start, start + patch_size)))
        elif sampling == "2d":
            w = max(1, int(round(patch_size ** 0.5)))
            r0, c0 = (int(v) for v in rng.integers(0, side - w + 1, size=2))
            out.append([(r0 + a) * side + (c0 + b) for a in range(w) for b in range(w)])
        else:
            out.append(sorted(int(v) for v in rng.choice(total, size=patch_size, replace=False)))
    return out


def clusters_per_patch(n_features: int, n_patches: int) -> list[int]:
    """n_features split over the patches; the remainder goes to the last patch."""
    each = n_features // n_patches
    return [each] * (n_patches - 1) + [n_features - each * (n_patches - 1)]

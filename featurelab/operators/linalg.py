"""Linear algebra on image vectors: PCA / ZCA by rows, patch whitening, filter banks, Nystroem maps.

The data pass is always a distributed sum: per-partition NumPy products of the
centred rows, summed by Spark into one d x d scatter matrix (d = 64 pixels), so
only d*d numbers reach the driver. The eigen-decomposition of that small matrix
runs on the driver; the resulting d x d (or d x n) projection is inlined as an
array literal and applied to every row next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import arrays as A
from ..functions import draws
from . import images as I

MAX_DIM = 4096


def sorted_eigh(c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues descending and eigenvectors as columns, each signed so its largest-magnitude entry is positive."""
    vals, vecs = np.linalg.eigh(c)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for i in range(vecs.shape[1]):
        j = int(np.argmax(np.abs(vecs[:, i])))
        if vecs[j, i] < 0:
            vecs[:, i] = -vecs[:, i]
    return np.clip(vals, 0.0, None), vecs


def _inv_sqrt(vals: np.ndarray, eps: float) -> np.ndarray:
    d = vals + eps
    tiny = 1e-12 * max(float(vals.max(initial=0.0)), 1.0)
    return np.where(d > tiny, 1.0 / np.sqrt(np.where(d > tiny, d, 1.0)), 0.0)


def centred(df: DataFrame, axis: int, means: np.ndarray | None, col: str = "pixels",
            keep: Sequence[str] = ("sample_id",)) -> DataFrame:
    """Rows centred by their own mean (axis 1) or by the given position means (axis 0), as ``_x0``."""
    if axis == 1:
        return df.select(*keep, A.centred(col).alias("_x0"))
    m = A.lit_vector(means)
    return df.select(*keep, F.zip_with(col, m, lambda v, mu: v - mu).alias("_x0"))


def project(df: DataFrame, rows: np.ndarray, col: str = "_x0", keep: Sequence[str] = ("sample_id",),
            out: str = "features") -> DataFrame:
    """[x . rows[j] for j] for a small literal matrix."""
    return df.select(*keep, A.matvec(col, A.lit_matrix(rows.tolist())).alias(out))


def covariance(df: DataFrame, axis: int, col: str = "pixels") -> tuple[np.ndarray, int, np.ndarray | None]:
    dim = df.agg(F.max(F.size(col)).alias("d")).first()["d"] or 0
    if dim > MAX_DIM:
        raise ValueError(f"{dim} columns: the {dim} x {dim} eigen-problem is too large for one machine")
    mat, n, means = I.scatter_matrix(df, dim, col=col, center="row" if axis == 1 else "column")
    return mat / max(n, 1), n, means


def pca_rows(df: DataFrame, n_components: int, eps: float = 0.0, whiten: bool = False, axis: int = 1,
             col: str = "pixels") -> DataFrame:
    c, _, means = covariance(df, axis, col)
    vals, vecs = sorted_eigh(c)
    comps = vecs[:, :n_components].T
    if whiten:
        comps = comps * _inv_sqrt(vals[:n_components], eps)[:, None]
    return project(centred(df, axis, means, col), comps)


def zca(df: DataFrame, eps: float = 0.0, whiten: bool = False, axis: int = 1, col: str = "pixels") -> DataFrame:
    c, _, means = covariance(df, axis, col)
    x0 = centred(df, axis, means, col)
    if not whiten:
        return x0.select("sample_id", F.col("_x0").alias("features"))
    vals, vecs = sorted_eigh(c)
    m = vecs @ np.diag(_inv_sqrt(vals, eps)) @ vecs.T
    return project(x0, m)


def whitening_filter(normed: DataFrame, gamma: float, col: str = "features") -> tuple[np.ndarray, np.ndarray]:
    """(M, P): column mean and V diag(1/sqrt(D + gamma)) V' of the sample covariance (n - 1)."""
    dim = normed.agg(F.max(F.size(col)).alias("d")).first()["d"] or 0
    mat, n, means = I.scatter_matrix(normed, dim, col=col, center="column")
    cov = mat / max(n - 1, 1)
    vals, vecs = np.linalg.eigh(cov)
    vals = np.clip(vals, 0.0, None)
    p = vecs @ np.diag(1.0 / np.sqrt(vals + gamma)) @ vecs.T
    return np.asarray(means), p


def random_projections(p: np.ndarray, n: int, seed: int) -> np.ndarray:
    """n random unit directions mapped through P (rows)."""
    rng = np.random.default_rng(seed)
    d = rng.standard_normal((n, p.shape[0]))
    d /= np.linalg.norm(d, axis=1, keepdims=True)
    return d @ p


def nystroem_maps(landmarks: pd.DataFrame, kernel: str, gamma: float, degree: int, coef0: float) -> dict:
    """Per dataset: (landmark matrix, K_mm^(-1/2) by pseudo-inverse square root)."""
    out = {}
    for name, grp in landmarks.groupby("dataset"):
        L = np.stack(grp.sort_values("_r")["pixels"].to_numpy()).astype("float64")
        K = kernel_matrix(L, L, kernel, gamma, degree, coef0)
        vals, vecs = np.linalg.eigh((K + K.T) / 2)
        tol = vals.max(initial=0.0) * max(K.shape) * np.finfo(float).eps
        inv = np.where(vals > tol, 1.0 / np.sqrt(np.where(vals > tol, vals, 1.0)), 0.0)
        out[name] = (L, vecs @ np.diag(inv) @ vecs.T)
    return out


def kernel_matrix(x: np.ndarray, y: np.ndarray, kernel: str, gamma: float, degree: int, coef0: float) -> np.ndarray:
    if kernel == "rbf":
        d2 = (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * x @ y.T
        return np.exp(-gamma * np.clip(d2, 0.0, None))
    if kernel == "polynomial":
        return (gamma * (x @ y.T) + coef0) ** degree
    raise ValueError(f"unknown kernel {kernel!r}")


MAX_BROADCAST_VALUES = 20_000_000


def _nystroem_batch(maps, group: str, kernel: str, gamma: float, degree: int, coef0: float):
    def run(batches):
        for pdf in batches:
            out = []
            for name, grp in pdf.groupby(group):
                lm, norm = maps.value[name]
                x = np.stack(grp["pixels"].to_numpy()).astype("float64")
                feats = kernel_matrix(x, lm, kernel, gamma, degree, coef0) @ norm
                out.append(pd.DataFrame({group: grp[group].to_numpy(), "sample_id": grp["sample_id"].to_numpy(),
                                         "features": list(feats)}))
            if out:
                yield pd.concat(out, ignore_index=True)
    return run


def nystroem(images: DataFrame, m: int, kernel: str = "rbf", gamma: float = 1.0 / 64, degree: int = 3,
             coef0: float = 1.0, seed: int = 0, group: str = "dataset") -> DataFrame:
    """Nystroem features per group: k(x, landmarks) K_mm^(-1/2), landmarks = m distinct rows drawn by seeded hash.

    The landmark maps (m x 64 landmarks and an m x m normaliser per group) are
    broadcast to the tasks. When all groups' maps together exceed the broadcast
    budget, the groups are taken in chunks that fit, each chunk scanning only
    its own groups, and the chunk results are unioned.
    """
    spark = images.sparkSession
    picked = draws.smallest_by_hash(images.select(group, "sample_id", "pixels"), group, m, seed)
    per_group = m * (m + 64)
    if per_group > MAX_BROADCAST_VALUES:
        raise ValueError(f"{m} landmarks give a map larger than the broadcast budget")
    names = [r[group] for r in picked.select(group).distinct().orderBy(group).collect()]
    if not names:
        return spark.createDataFrame([], f"{group} string, sample_id long, features array<double>")
    chunk = max(1, MAX_BROADCAST_VALUES // per_group)
    parts = []
    for start in range(0, len(names), chunk):
        chosen = names[start:start + chunk]
        rows = picked.where(F.col(group).isin(chosen)) if len(names) > chunk else picked
        maps = spark.sparkContext.broadcast(
            nystroem_maps(rows.select(group, "_r", "pixels").toPandas(), kernel, gamma, degree, coef0))
        src = images.where(F.col(group).isin(chosen)) if len(names) > chunk else images
        parts.append(src.select(group, "sample_id", "pixels").mapInPandas(
            _nystroem_batch(maps, group, kernel, gamma, degree, coef0),
            f"{group} string, sample_id long, features array<double>"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

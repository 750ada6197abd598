"""Classify images by a dictionary of small windows learnt from each training set.

Every training set gets its own whitening, centres and softmax classifier. Sets are many and small, so each is one unit of
work and all are fitted by one Spark job; a set with more than ``max_rows`` images is fitted on a seeded sample of about that many.
Validation images are only ever scored by the stored models.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import draws
from ..session import with_small_side
from .training import lbfgs

SIDE, WINDOW, CLASSES = 8, 5, 10
STEPS = SIDE - WINDOW + 1
CONTRAST, RIDGE, PENALTY = 10.0, 0.1, 1e-3
MODEL_SCHEMA = "suffix string, mean array<double>, whitening array<double>, centres array<double>, weights array<double>"


def windows(pixels: np.ndarray) -> np.ndarray:
    """(images, positions, 25): every 5x5 window of 8x8 images, each without its mean and at regularised length."""
    cut = np.lib.stride_tricks.sliding_window_view(pixels.reshape(-1, SIDE, SIDE), (WINDOW, WINDOW), axis=(1, 2))
    flat = cut.reshape(len(pixels), STEPS * STEPS, WINDOW * WINDOW).astype("float64")
    flat = flat - flat.mean(2, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(2, keepdims=True) + CONTRAST)


def _unit(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows, axis=-1, keepdims=True)
    return np.divide(rows, lengths, out=np.zeros_like(rows), where=lengths > 1e-12)


def whitening_of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(mean, matrix): shifted and multiplied by them, rows have uncorrelated columns of about equal variance."""
    mean = rows.mean(0)
    values, vectors = np.linalg.eigh(np.cov(rows - mean, rowvar=False))
    return mean, vectors @ np.diag(1 / np.sqrt(np.clip(values, 0, None) + RIDGE * max(values.mean(), 1e-12))) @ vectors.T


def centres_of(rows: np.ndarray, k: int, seed: int, rounds: int = 20) -> np.ndarray:
    """k directions by k-means on unit rows; a centre that loses its rows starts again at a random one."""
    draw = np.random.default_rng(seed)
    rows = _unit(rows)
    centres = rows[draw.integers(0, len(rows), k)]
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(1)
        sums = np.stack([np.bincount(own, rows[:, j], k) for j in range(rows.shape[1])], 1)
        sums[np.bincount(own, minlength=k) == 0] = rows[draw.integers(0, len(rows))]
        centres = _unit(sums)
    return centres


def pooled_features(pixels: np.ndarray, mean: np.ndarray, whitening: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """8 values per centre: the highest positive and negative cosine in each quarter of the window positions."""
    similar = _unit((windows(pixels) - mean) @ whitening) @ centres.T
    both = np.concatenate([np.maximum(similar, 0), np.maximum(-similar, 0)], 2)
    quarters = both.reshape(len(pixels), 2, STEPS // 2, 2, STEPS // 2, -1).max((2, 4))
    # rounded, so that equal images in different batches have exactly equal features
    return np.round(np.minimum(quarters.reshape(len(pixels), -1), 1.0), 9)


def softmax_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """(features + 1) x 10 weights of a softmax classifier, the last row being the bias."""
    x1, wanted = np.hstack([x, np.ones((len(x), 1))]), np.eye(CLASSES)[y]

    def cost(theta: np.ndarray) -> tuple[float, np.ndarray]:
        w = theta.reshape(-1, CLASSES)
        z = x1 @ w
        z -= z.max(1, keepdims=True)
        p = np.exp(z)
        total = p.sum(1, keepdims=True)
        penalised = np.vstack([w[:-1], np.zeros((1, CLASSES))])
        nll = (np.log(total[:, 0]) - (z * wanted).sum(1)).mean()
        return float(nll + PENALTY * (penalised**2).sum()), (x1.T @ (p / total - wanted) / len(x) + 2 * PENALTY * penalised).ravel()

    start = np.zeros((x1.shape[1], CLASSES)).ravel()
    return lbfgs(cost, start, max_iter=100)[0] if len(x) else start


def fit_sets(training: DataFrame, k: int = 16, seed: int = 0, max_rows: int = 50_000) -> DataFrame:
    """A model per ``suffix`` of ``training`` (suffix, sample_id, pixels, label): (suffix, mean, whitening, centres, weights)."""

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("sample_id")
        pixels = np.stack(rows["pixels"].to_numpy())
        flat = windows(pixels).reshape(-1, WINDOW * WINDOW)
        mean, whitening = whitening_of(flat)
        centres = centres_of((flat - mean) @ whitening, k, seed)
        known = rows["label"].between(0, CLASSES - 1).to_numpy()
        weights = softmax_weights(pooled_features(pixels[known], mean, whitening, centres), rows["label"][known].to_numpy().astype(int))
        return pd.DataFrame({"suffix": [rows["suffix"].iloc[0]], "mean": [mean], "whitening": [whitening.ravel()],
                             "centres": [centres.ravel()], "weights": [weights]})

    sizes = with_small_side(training.groupBy("suffix").agg(F.count("*").alias("_n")))
    chosen = training.join(sizes, "suffix").where(draws.uniform(seed, "sample_id") * F.col("_n") < max_rows).drop("_n")
    return chosen.groupBy("suffix").applyInPandas(fitted, MODEL_SCHEMA)


def classify(images: DataFrame, models: DataFrame) -> DataFrame:
    """(sample_id, dataset, features, predicted) of (suffix, sample_id, dataset, pixels) by the model of each row's suffix."""

    def scored(batches):
        for batch in batches:
            for _, rows in batch.groupby("suffix"):
                model = rows.iloc[0]
                whitening, centres = (model[c].reshape(-1, WINDOW * WINDOW) for c in ("whitening", "centres"))
                x = pooled_features(np.stack(rows["pixels"].to_numpy()), model["mean"], whitening, centres)
                weights = model["weights"].reshape(-1, CLASSES)
                yield pd.DataFrame({"sample_id": rows["sample_id"], "dataset": rows["dataset"], "features": list(x),
                                    "predicted": (x @ weights[:-1] + weights[-1]).argmax(1)})

    return images.select("suffix", "sample_id", "dataset", "pixels").join(with_small_side(models, 1 << 12), "suffix").mapInPandas(
        scored, "sample_id long, dataset string, features array<double>, predicted int")

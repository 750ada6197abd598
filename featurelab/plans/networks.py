"""Learned image features: sparse filtering, autoencoders and softmax networks on ``glyph_samples``.

Parameters are fitted by distributed passes over the whole image table (see
``operators.training``); the fitted hidden layer is then applied to every row
as a Spark expression with the weights inlined (64 x hid values), so the
feature table is produced next to the scan. Fitted parameters go below the
session's output folder when one is configured.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import arrays as A
from ..operators import images as I
from ..operators import networks as N
from ..operators import training as T
from ..sources.tables import IMAGE_SIZE, collect_bank, labelled_images, usable_images

SPARSE_FILTER = "sparse_filter_64x24"
CLASSES = 10


def _layer(x: str | Column, w: np.ndarray, b: np.ndarray, act: str) -> Column:
    """act(x W + b) for a small fitted matrix W (d x h), as an array expression."""
    return A.activation(A.affine(x, w.T.tolist(), [float(v) for v in b]), act)


def _store(spark: SparkSession, job: str, named: dict[str, np.ndarray], out_dir: str | None,
           extra: dict[str, DataFrame] | None = None) -> None:
    target = out_dir or session.output_dir(spark, job)
    if not target:
        return
    T.parameter_rows(spark, named).write.mode("overwrite").parquet(f"{target}/parameters")
    for name, df in (extra or {}).items():
        df.write.mode("overwrite").parquet(f"{target}/{name}")


def _images01(spark: SparkSession, base: str, *extra: str) -> DataFrame:
    """normalize_image01 output of the usable images: (sample_id, features in [0.1, 0.9], *extra)."""
    return I.normalize_image01(usable_images(spark, base, *extra))


# ---------------------------------------------------------------- sparse filtering

def sparse_filter_features(df: DataFrame, w: np.ndarray, col: str = "pixels") -> DataFrame:
    """Soft absolute responses, each feature divided by its length over the table, then each row by its length."""
    f = F.transform(A.affine(col, w.T.tolist(), [None] * w.shape[1]), A.soft_absolute)
    staged = df.select("sample_id", f.alias("_f"))
    sq = staged.agg(*[F.sum(F.get("_f", F.lit(j)) ** 2).alias(f"c{j}") for j in range(w.shape[1])]).first()
    inv = [1.0 / float(np.sqrt(sq[f"c{j}"])) if sq[f"c{j}"] else 0.0 for j in range(w.shape[1])]
    g = F.zip_with("_f", A.lit_vector(inv), lambda v, s: v * s)
    return staged.select("sample_id", A.let(g, lambda gv: A.divided(gv, A.norm(gv))).alias("features"))


def sparse_filter_transform(spark: SparkSession, base: str, bank: str = SPARSE_FILTER) -> DataFrame:
    """Sparse filtering features of every usable image with the given weights (unit j = column j)."""
    weights, _, _ = collect_bank(spark, base, bank)
    return sparse_filter_features(usable_images(spark, base), np.array(weights).T)


def fit_sparse_filter(images: DataFrame, hid: int, max_iter: int, seed: int, col: str = "pixels",
                      ) -> tuple[np.ndarray, list[float]]:
    """W (d x hid) minimising the sum of the normalised feature matrix, from a seeded normal start."""
    d = IMAGE_SIZE
    w0 = np.random.default_rng(seed).standard_normal((d, hid))
    length = 1 + hid + 2 * d * hid
    rows = T.batches(images.select(col))

    def objective(theta):
        w = theta.reshape(d, hid)
        c = np.sqrt(T.row_sums(rows, N.sparse_filter_column_sums, hid, (w, col)))
        sums = T.row_sums(rows, N.sparse_filter_sums, length, (w, c, col))
        cost, grad = N.sparse_filter_gradient(sums, w, c)
        return cost, grad.ravel()

    theta, history = T.lbfgs(objective, w0.ravel(), max_iter=max_iter)
    rows.unpersist()
    return theta.reshape(d, hid), history


def sparse_filter_fit(spark: SparkSession, base: str, hid: int = 24, max_iter: int = 30, seed: int = 0,
                      out_dir: str | None = None) -> DataFrame:
    """Learned sparse filtering weights (one row per unit); the transformed images go to a side table."""
    images = T.prepared(usable_images(spark, base))
    w, history = fit_sparse_filter(images, hid, max_iter, seed)
    _store(spark, "sparse_filter_fit", {"W": w.T, "cost": np.array(history)}, out_dir,
           {"features": sparse_filter_features(images, w)})
    return spark.createDataFrame([(j, [float(v) for v in w[:, j]]) for j in range(hid)],
                                 "unit int, weights array<double>")


# ---------------------------------------------------------------- sparse autoencoders

def fit_sparse_autoencoder(rows: DataFrame, col: str, hid: int, rho: float, l2: float, beta: float,
                           max_iter: int, seed: int, linear: bool) -> tuple[list[np.ndarray], list[float]]:
    d = IMAGE_SIZE
    length = N.sparse_ae_length(d, hid)
    kept = T.batches(rows.select(col))

    def objective(theta):
        sums = T.row_sums(kept, N.sparse_ae_sums, length, (theta, d, hid, col, linear))
        return N.sparse_ae_objective(sums, theta, d, hid, rho, l2, beta)

    theta, history = T.lbfgs(objective, N.ae_init(d, hid, seed), max_iter=max_iter)
    kept.unpersist()
    return T.unpack(theta, N.ae_shapes(d, hid)), history


def _sparse_ae_job(spark, rows: DataFrame, col: str, job: str, hid, rho, l2, beta, max_iter, seed, linear,
                   out_dir) -> DataFrame:
    rows = T.prepared(rows)
    (w1, b1, w2, b2), history = fit_sparse_autoencoder(rows, col, hid, rho, l2, beta, max_iter, seed, linear)
    _store(spark, job, {"W1": w1, "b1": b1, "W2": w2, "b2": b2, "cost": np.array(history)}, out_dir)
    return rows.select("sample_id", _layer(col, w1, b1, "sigmoid").alias("features"))


def sparse_autoencoder(spark: SparkSession, base: str, hid: int = 25, rho: float = 0.01, l2: float = 1e-4,
                       beta: float = 3.0, max_iter: int = 40, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Hidden activations of a sigmoid sparse autoencoder fitted on the [0.1, 0.9]-normalised images."""
    return _sparse_ae_job(spark, _images01(spark, base), "features", "sparse_autoencoder", hid, rho, l2, beta,
                          max_iter, seed, False, out_dir)


def linear_decoder(spark: SparkSession, base: str, hid: int = 25, rho: float = 0.035, l2: float = 3e-3,
                   beta: float = 5.0, max_iter: int = 40, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Hidden activations of a sparse autoencoder with a linear output layer, fitted on raw pixels."""
    return _sparse_ae_job(spark, usable_images(spark, base), "pixels", "linear_decoder", hid, rho, l2, beta,
                          max_iter, seed, True, out_dir)


# ---------------------------------------------------------------- tied autoencoders

def fit_tied(rows: DataFrame, col: str, d: int, hid: int, epochs: int, lr: float, batch: int, corruption: float,
             level: float, seed: int) -> tuple[list[np.ndarray], list[dict]]:
    """Tied-weight autoencoder by averaged SGD epochs; the parameters of the epoch with the lowest mean cost."""
    payload = (d, hid, col, lr, batch, corruption, level, seed)
    kept = T.batches(rows.select("sample_id", col))
    _, log = T.averaged_epochs(kept, N.tied_step, N.tied_init(d, hid, seed), epochs, payload)
    kept.unpersist()
    best = min(log, key=lambda e: e["cost"])
    return T.unpack(best["theta"], N.tied_shapes(d, hid)), log


def _cost_table(spark, log: list[dict]) -> DataFrame:
    return spark.createDataFrame([(e["epoch"], e["cost"]) for e in log], "epoch int, mean_cost double")


def denoising_autoencoder(spark: SparkSession, base: str, hid: int = 32, corruption: float = 0.3, epochs: int = 8,
                          learning_rate: float = 0.1, batch_size: int = 20, seed: int = 0,
                          out_dir: str | None = None) -> DataFrame:
    """Hidden layer of the clean images under a tied denoising autoencoder (best epoch kept)."""
    rows = T.prepared(_images01(spark, base))
    (w, b, bp), log = fit_tied(rows, "features", IMAGE_SIZE, hid, epochs, learning_rate, batch_size, corruption,
                               0.0, seed)
    _store(spark, "denoising_autoencoder", {"W": w, "b": b, "b_prime": bp}, out_dir, {"costs": _cost_table(spark, log)})
    return rows.select("sample_id", _layer("features", w, b, "sigmoid").alias("features"))


def contractive_autoencoder(spark: SparkSession, base: str, hid: int = 32, level: float = 0.1, epochs: int = 8,
                            learning_rate: float = 0.1, batch_size: int = 20, seed: int = 0,
                            out_dir: str | None = None) -> DataFrame:
    """Hidden layer under a tied contractive autoencoder (cross-entropy plus the Jacobian penalty)."""
    rows = T.prepared(_images01(spark, base))
    (w, b, bp), log = fit_tied(rows, "features", IMAGE_SIZE, hid, epochs, learning_rate, batch_size, 0.0, level, seed)
    _store(spark, "contractive_autoencoder", {"W": w, "b": b, "b_prime": bp}, out_dir,
           {"costs": _cost_table(spark, log)})
    return rows.select("sample_id", _layer("features", w, b, "sigmoid").alias("features"))


# ---------------------------------------------------------------- softmax networks

def _patience_stop(patience_steps: int, steps_per_round: int, improvement: float = 0.995):
    """Early stopping on validation error counted in minibatch steps (checked once per round)."""
    state = {"patience": patience_steps, "best": np.inf}

    def stop(turn: int, cost: float, checks: np.ndarray, log: list) -> bool:
        err = checks[0] / checks[1] if checks[1] else np.inf
        log[-1]["validation_error"] = err
        step = turn * steps_per_round
        if err < state["best"]:
            if err < state["best"] * improvement:
                state["patience"] = max(state["patience"], 2 * step)
            state["best"] = err
        return turn > 0 and state["patience"] <= step
    return stop


def _share_step(n_rounds: int):
    """Training step on the share of the rows that belongs to the round, so ``n_rounds`` rounds see every row once."""
    def step(pdf: pd.DataFrame, theta: np.ndarray, turn: int, payload) -> tuple[np.ndarray, float]:
        share = pd.util.hash_array(pdf["sample_id"].to_numpy()) % n_rounds
        return N.net_step(pdf[share == turn % n_rounds], theta, turn, payload)
    return step


def fit_network(rows: DataFrame, col: str, sizes: list[int], act: str, theta0: np.ndarray, lr: float,
                batch: int, l1: float, l2: float, patience: int) -> tuple[np.ndarray, list[dict], int]:
    """Softmax network by averaged SGD rounds with early stopping; the trained parameters of the best validation error.

    A round takes at most half the patience in minibatch steps, however long an epoch is. Each
    round's job also scores the incoming parameters on the validation rows, so the error
    logged for round r belongs to the parameters after round r - 1. Returns (parameters, log, steps per round).
    """
    payload = (sizes, CLASSES, col, act, lr, batch, l1, l2)
    n_train = rows.where(F.col("part") == "train").count()
    epoch = max(1, -(-n_train // batch))
    n_rounds = -(-epoch // max(1, min(epoch, patience // 2)))
    steps = -(-epoch // n_rounds)
    kept = T.batches(rows.select("sample_id", col, "label", "part"))
    _, log = T.averaged_epochs(kept, _share_step(n_rounds), theta0, sys.maxsize,
                               payload, check=N.net_validation_errors, check_len=2, stop=_patience_stop(patience, steps))
    kept.unpersist()
    if len(log) < 2:
        return theta0, log, steps
    best = int(np.argmin([e["validation_error"] for e in log[1:]]))
    return log[best]["theta"], log, steps


def _scores(rows: DataFrame, col: str, theta: np.ndarray, sizes: list[int], act: str) -> DataFrame:
    """Last hidden layer, first most probable class and class probabilities; one column per layer."""
    layers = T.unpack(theta, N.net_shapes(sizes, CLASSES))
    staged = rows.select("sample_id", F.col(col).alias("_h"))
    for i in range(0, len(layers) - 2, 2):
        staged = staged.select("sample_id", _layer("_h", layers[i], layers[i + 1], act).alias("_h"))
    staged = staged.select("sample_id", "_h", _layer("_h", layers[-2], layers[-1], "linear").alias("_s"))
    return I.softmax_cols(staged.select("sample_id", "_h", "_s", A.first_argmax("_s").alias("predicted")), "_s",
                          "proba", keep=("sample_id", "_h", "predicted")).withColumnRenamed("_h", "hidden")


def _log_table(spark, log: list[dict], steps: int) -> DataFrame:
    return spark.createDataFrame(
        [((e["epoch"]) * steps, float(e.get("validation_error", np.nan)), e["cost"]) for e in log],
        "step long, validation_error double, train_cost double")


def mlp_fit(spark: SparkSession, base: str, hidden: int = 50, l1: float = 0.0, l2: float = 1e-4,
            learning_rate: float = 0.01, batch_size: int = 20, patience: int = 5000,
            fraction: float = 0.2, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Class and probabilities of every labelled image under a tanh network trained with early stopping."""
    rows = T.prepared(labelled_images(spark, base).withColumn("part", I.validation_split(fraction, seed))
                      .withColumn("pixels", F.transform("pixels", lambda v: v / F.lit(16.0))))
    sizes = [IMAGE_SIZE, hidden]
    theta, log, steps = fit_network(rows, "pixels", sizes, "tanh", N.net_init(sizes, CLASSES, seed, "tanh"),
                                    learning_rate, batch_size, l1, l2, patience)
    _store(spark, "mlp_fit", dict(zip(["W1", "b1", "W2", "b2"], T.unpack(theta, N.net_shapes(sizes, CLASSES)))),
           out_dir, {"validation_log": _log_table(spark, log, steps)})
    return _scores(rows, "pixels", theta, sizes, "tanh").select("sample_id", "predicted", "proba")


def stacked_autoencoder(spark: SparkSession, base: str, sizes: tuple[int, ...] = (48, 32),
                        corruptions: tuple[float, ...] = (0.1, 0.2), epochs: int = 5,
                        learning_rate: float = 0.1, finetune_rate: float = 0.1, batch_size: int = 20,
                        patience: int = 5000, fraction: float = 0.2, seed: int = 0,
                        out_dir: str | None = None) -> DataFrame:
    """Greedy layer-wise denoising pretraining on all images, then supervised tuning with a softmax top."""
    images = T.prepared(_images01(spark, base, "label"))
    layer_in, col, d = images, "features", IMAGE_SIZE
    pretrained, costs = [], []
    for i, (h, corruption) in enumerate(zip(sizes, corruptions)):
        (w, b, _), log = fit_tied(layer_in, col, d, h, epochs, learning_rate, batch_size, corruption, 0.0, seed + i)
        pretrained += [w, b]
        costs += [(i, e["epoch"], e["cost"]) for e in log]
        layer_in = T.prepared(layer_in.select("sample_id", _layer(col, w, b, "sigmoid").alias("_next"))
                              .withColumnRenamed("_next", "h"))
        col, d = "h", h
    top = np.zeros((sizes[-1], CLASSES)), np.zeros(CLASSES)
    theta0 = T.pack(*pretrained, *top)
    labelled = T.prepared(images.where(F.col("label").isNotNull())
                          .withColumn("part", I.validation_split(fraction, seed)))
    all_sizes = [IMAGE_SIZE, *sizes]
    theta, log, steps = fit_network(labelled, "features", all_sizes, "sigmoid", theta0, finetune_rate,
                                    batch_size, 0.0, 0.0, patience)
    _store(spark, "stacked_autoencoder", {f"p{i}": p for i, p in enumerate(T.unpack(theta, N.net_shapes(all_sizes, CLASSES)))},
           out_dir, {"validation_log": _log_table(spark, log, steps),
                     "pretraining": spark.createDataFrame(costs, "layer int, epoch int, mean_cost double")})
    return _scores(images, "features", theta, all_sizes, "sigmoid").select(
        "sample_id", F.col("hidden").alias("features"), "predicted")


SPARSE_FILTER_SQL = """
WITH usable AS MATERIALIZED (
  SELECT sample_id, list_transform(pixels, lambda v: coalesce(v, 0.0)) AS pixels FROM glyph_samples
  WHERE pixels IS NOT NULL AND len(pixels) = 64 AND len(list_filter(pixels, lambda v: v IS NOT NULL)) = 64),
bank AS (SELECT unit_index AS j, weights FROM filter_banks WHERE bank = 'sparse_filter_64x24'),
f AS (SELECT u.sample_id, b.j, sqrt(1e-8 + pow(list_dot_product(u.pixels, b.weights), 2)) AS f FROM usable u, bank b),
c AS (SELECT j, sqrt(sum(f * f)) AS c FROM f GROUP BY j),
g AS (SELECT f.sample_id, f.j, f.f / c.c AS g FROM f JOIN c USING (j)),
r AS (SELECT sample_id, sqrt(sum(g * g)) AS r FROM g GROUP BY sample_id)
SELECT g.sample_id, list(g.g / r.r ORDER BY g.j) AS features FROM g JOIN r USING (sample_id) GROUP BY g.sample_id"""

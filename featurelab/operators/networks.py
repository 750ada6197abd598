"""Per-batch NumPy pieces of the image networks: sparse filtering, autoencoders, softmax networks.

Each ``*_sums`` function returns the additive pieces of a full-batch objective
for one Arrow batch (cost, gradient sums, statistics); the driver combines the
sums of all batches into the cost and gradient (see ``training.row_sums``).
Each ``*_step`` function runs minibatch SGD over one batch for
``training.averaged_epochs``. Hidden rows of a fitted model are applied to the
table by Spark expressions or a batch-wise NumPy product, never on the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from .training import matrix, pack, sigmoid, unpack

SOFT_EPS = 1e-8
LOG_EPS = 1e-12


# ---------------------------------------------------------------- sparse filtering

def soft_response(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    u = x @ w
    return u, np.sqrt(SOFT_EPS + u * u)


def sparse_filter_column_sums(pdf: pd.DataFrame, payload) -> np.ndarray:
    """Sum over rows of f_j^2 for each unit (the squared per-feature lengths)."""
    w, col = payload
    _, f = soft_response(matrix(pdf, col), w)
    return (f * f).sum(axis=0)


def sparse_filter_sums(pdf: pd.DataFrame, payload) -> np.ndarray:
    """[cost, S, M1, X'U] of one batch for the sparse filtering gradient.

    With Y = F / c (c the per-feature lengths), Z = Y / |Y_i| and cost sum(Z):
    dY = 1/r - Y sum(Y_i)/r^3 row by row; then dL/dW = M1 - X'U * S / c^3 with
    M1 = X'((dY / c) * U / F) and S_j = sum_i dY_ij F_ij.
    """
    w, c, col = payload
    x = matrix(pdf, col)
    u, f = soft_response(x, w)
    y = f / c
    r = np.sqrt((y * y).sum(axis=1, keepdims=True))
    cost = (y / r).sum()
    dy = 1.0 / r - y * y.sum(axis=1, keepdims=True) / r ** 3
    s = (dy * f).sum(axis=0)
    m1 = x.T @ ((dy / c) * u / f)
    return np.concatenate([[cost], s, m1.ravel(), (x.T @ u).ravel()])


def sparse_filter_gradient(sums: np.ndarray, w: np.ndarray, c: np.ndarray) -> tuple[float, np.ndarray]:
    d, h = w.shape
    cost, s = sums[0], sums[1:1 + h]
    m1 = sums[1 + h:1 + h + d * h].reshape(d, h)
    xu = sums[1 + h + d * h:].reshape(d, h)
    return float(cost), m1 - xu * (s / c ** 3)[None, :]


# ---------------------------------------------------------------- sparse autoencoder

def ae_shapes(d: int, h: int) -> list[tuple[int, ...]]:
    return [(d, h), (h,), (h, d), (d,)]


def ae_init(d: int, h: int, seed: int) -> np.ndarray:
    r = np.sqrt(6.0 / (d + h + 1))
    rng = np.random.default_rng(seed)
    return pack(rng.uniform(-r, r, (d, h)), np.zeros(h), rng.uniform(-r, r, (h, d)), np.zeros(d))


def sparse_ae_sums(pdf: pd.DataFrame, payload) -> np.ndarray:
    """[n, squared error, gW1, gb1, gW2, gb2, sum H, X'H(1-H), sum H(1-H)] of one batch (unscaled)."""
    theta, d, h, col, linear = payload
    w1, b1, w2, b2 = unpack(theta, ae_shapes(d, h))
    x = matrix(pdf, col)
    hid = sigmoid(x @ w1 + b1)
    pre = hid @ w2 + b2
    z = pre if linear else sigmoid(pre)
    e = z - x
    dz = 2.0 * e if linear else 2.0 * e * z * (1.0 - z)
    slope = hid * (1.0 - hid)
    da = (dz @ w2.T) * slope
    return np.concatenate([
        [len(x), (e * e).sum()], (x.T @ da).ravel(), da.sum(0), (hid.T @ dz).ravel(), dz.sum(0),
        hid.sum(0), (x.T @ slope).ravel(), slope.sum(0),
    ])


def sparse_ae_length(d: int, h: int) -> int:
    return 2 + d * h + h + h * d + d + h + d * h + h


def sparse_ae_objective(sums: np.ndarray, theta: np.ndarray, d: int, h: int, rho: float, l2: float,
                        beta: float) -> tuple[float, np.ndarray]:
    """Mean squared reconstruction + l2 * sum W^2 + beta * sum KL(rho || mean activation), and its gradient."""
    w1, _, w2, _ = unpack(theta, ae_shapes(d, h))
    n = max(sums[0], 1.0)
    gw1, gb1, gw2, gb2, sum_h, xs, ss = unpack(sums[2:], [(d, h), (h,), (h, d), (d,), (h,), (d, h), (h,)])
    rho_hat = np.clip(sum_h / n, 1e-9, 1 - 1e-9)
    kl = rho * np.log(rho / rho_hat) + (1 - rho) * np.log((1 - rho) / (1 - rho_hat))
    cost = sums[1] / n + l2 * ((w1 ** 2).sum() + (w2 ** 2).sum()) + beta * kl.sum()
    sp = beta * (-rho / rho_hat + (1 - rho) / (1 - rho_hat)) / n
    grad = pack(gw1 / n + xs * sp[None, :] + 2 * l2 * w1, gb1 / n + ss * sp, gw2 / n + 2 * l2 * w2, gb2 / n)
    return float(cost), grad


# ---------------------------------------------------------------- tied-weight autoencoders

def tied_shapes(d: int, h: int) -> list[tuple[int, ...]]:
    return [(d, h), (h,), (d,)]


def tied_init(d: int, h: int, seed: int) -> np.ndarray:
    r = 4.0 * np.sqrt(6.0 / (d + h))
    rng = np.random.default_rng(seed)
    return pack(rng.uniform(-r, r, (d, h)), np.zeros(h), np.zeros(d))


def cross_entropy(x: np.ndarray, z: np.ndarray) -> np.ndarray:
    z = np.clip(z, LOG_EPS, 1 - LOG_EPS)
    return -(x * np.log(z) + (1 - x) * np.log(1 - z)).sum(axis=1)


def batch_seed(seed: int, epoch: int, ids: np.ndarray) -> np.random.Generator:
    """A generator fixed by (seed, epoch, the batch's row ids): repeatable on retry and any executor."""
    return np.random.default_rng([seed, epoch, int(ids.min()), int(ids.max()), len(ids)])


def tied_step(pdf: pd.DataFrame, theta: np.ndarray, epoch: int, payload) -> tuple[np.ndarray, float]:
    """SGD over one batch for a denoising (corruption > 0) or contractive (level > 0) tied autoencoder."""
    d, h, col, lr, batch, corruption, level, seed = payload
    x_all = matrix(pdf, col)
    ids = pdf["sample_id"].to_numpy()
    rng = batch_seed(seed, epoch, ids)
    theta = theta.copy()
    w, b, bp = unpack(theta, tied_shapes(d, h))
    total = 0.0
    for start in range(0, len(x_all), batch):
        x = x_all[start:start + batch]
        m = len(x)
        xt = x * (rng.random(x.shape) >= corruption) if corruption > 0 else x
        hid = sigmoid(xt @ w + b)
        z = sigmoid(hid @ w.T + bp)
        cost = cross_entropy(x, z)
        dz = (z - x) / m
        dh = (dz @ w) * hid * (1 - hid)
        gw = dz.T @ hid + xt.T @ dh
        if level > 0:
            a = hid * (1 - hid)
            wn = (w * w).sum(axis=0)
            jac = (a * a) @ wn
            cost = cost + level * jac
            dpre = (level / m) * 2.0 * a * a * (1 - 2 * hid) * wn[None, :]
            gw = gw + xt.T @ dpre + (level / m) * 2.0 * w * (a * a).sum(axis=0)[None, :]
            dh = dh + dpre
        total += float(cost.sum())
        w -= lr * gw
        b -= lr * dh.sum(axis=0)
        bp -= lr * dz.sum(axis=0)
    return theta, total


def jacobian_norms(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    a = sigmoid(x @ w + b)
    a = a * (1 - a)
    return (a * a) @ (w * w).sum(axis=0)


# ---------------------------------------------------------------- softmax networks

def softmax(s: np.ndarray) -> np.ndarray:
    e = np.exp(s - s.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def net_shapes(sizes: list[int], classes: int) -> list[tuple[int, ...]]:
    shapes = []
    for a, b in zip(sizes, sizes[1:] + [classes]):
        shapes += [(a, b), (b,)]
    return shapes


def net_init(sizes: list[int], classes: int, seed: int, act: str) -> np.ndarray:
    rng = np.random.default_rng(seed)
    parts = []
    for i, (a, b) in enumerate(zip(sizes, sizes[1:] + [classes])):
        if i == len(sizes) - 1:
            parts += [np.zeros((a, b)), np.zeros(b)]
        else:
            r = np.sqrt(6.0 / (a + b)) * (4.0 if act == "sigmoid" else 1.0)
            parts += [rng.uniform(-r, r, (a, b)), np.zeros(b)]
    return pack(*parts)


def _act(u: np.ndarray, act: str) -> np.ndarray:
    return np.tanh(u) if act == "tanh" else sigmoid(u)


def net_forward(x: np.ndarray, layers: list[np.ndarray], act: str) -> tuple[list[np.ndarray], np.ndarray]:
    outs = [x]
    for i in range(0, len(layers) - 2, 2):
        outs.append(_act(outs[-1] @ layers[i] + layers[i + 1], act))
    return outs, softmax(outs[-1] @ layers[-2] + layers[-1])


def net_step(pdf: pd.DataFrame, theta: np.ndarray, epoch: int, payload) -> tuple[np.ndarray, float]:
    """SGD over the training rows of one batch: mean NLL + l1 sum|W| + l2 sum W^2 (weights, not biases)."""
    sizes, classes, col, act, lr, batch, l1, l2 = payload
    train = pdf[pdf["part"] == "train"]
    if not len(train):
        return theta, 0.0
    x_all = matrix(train, col)
    y_all = train["label"].to_numpy().astype("int64")
    theta = theta.copy()
    layers = unpack(theta, net_shapes(sizes, classes))
    total = 0.0
    for start in range(0, len(x_all), batch):
        x, y = x_all[start:start + batch], y_all[start:start + batch]
        m = len(x)
        outs, p = net_forward(x, layers, act)
        total += float(-np.log(np.clip(p[np.arange(m), y], LOG_EPS, None)).sum())
        delta = p.copy()
        delta[np.arange(m), y] -= 1.0
        delta /= m
        for i in range(len(layers) - 2, -1, -2):
            w = layers[i]
            gw = outs[i // 2].T @ delta + l1 * np.sign(w) + 2 * l2 * w
            gb = delta.sum(axis=0)
            if i > 0:
                back = delta @ w.T
                hid = outs[i // 2]
                delta = back * ((1 - hid * hid) if act == "tanh" else hid * (1 - hid))
            w -= lr * gw
            layers[i + 1] -= lr * gb
    return theta, total


def net_validation_errors(pdf: pd.DataFrame, theta: np.ndarray, payload) -> np.ndarray:
    """[misclassified, rows] of the incoming parameters on the validation rows of one batch."""
    sizes, classes, col, act = payload[:4]
    val = pdf[pdf["part"] == "validation"]
    if not len(val):
        return np.zeros(2)
    layers = unpack(theta, net_shapes(sizes, classes))
    _, p = net_forward(matrix(val, col), layers, act)
    wrong = (p.argmax(axis=1) != val["label"].to_numpy()).sum()
    return np.array([float(wrong), float(len(val))])


def softmax_regression_sums(pdf: pd.DataFrame, payload) -> np.ndarray:
    """[rows, NLL sum, correct, gW, gb] of a linear softmax classifier on one batch (unscaled sums)."""
    theta, d, classes, col = payload
    w, b = unpack(theta, [(d, classes), (classes,)])
    x = matrix(pdf, col)
    y = pdf["label"].to_numpy().astype("int64")
    p = softmax(x @ w + b)
    nll = -np.log(np.clip(p[np.arange(len(x)), y], LOG_EPS, None)).sum()
    correct = float((p.argmax(axis=1) == y).sum())
    delta = p.copy()
    delta[np.arange(len(x)), y] -= 1.0
    return np.concatenate([[len(x), nll, correct], (x.T @ delta).ravel(), delta.sum(axis=0)])

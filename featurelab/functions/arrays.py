"""Array maths as Spark Column expressions.

A scalar that depends on the whole row (a mean, a norm, a maximum) must not be
written inside a ``transform`` lambda: Spark would evaluate it once per
element. A column of its own is not enough either, because the optimizer
merges adjacent projections and pushes filters through them, putting the
scalar's expression back inside the lambda. ``let`` binds such a value to a
lambda variable, which every use reads without evaluating it again.

Vectors are ``ARRAY<DOUBLE>`` columns. Everything here is built from Spark's
higher-order functions (``transform``, ``zip_with``, ``aggregate``), so it runs
in the JVM next to the scan with no Python per row. Products with a whole
parameter matrix are the exception: NumPy multiplies a batch of rows at once,
which takes a small part of the time of a lambda per element. Small parameter
matrices (centres, weights) are passed as Python lists.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def lit_vector(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def lit_matrix(rows: Sequence[Sequence[float]]) -> Column:
    return F.array(*[lit_vector(r) for r in rows]).cast("array<array<double>>")


def let(value: Column, body) -> Column:
    """body(v) with v = ``value`` evaluated once per row (a one-element ``aggregate`` whose start is the value)."""
    return F.aggregate(F.array(F.lit(0)), value, lambda acc, _: acc, body)


def centred(a: str | Column) -> Column:
    """The array minus its own mean, the mean computed once per row."""
    arr = _c(a)
    return let(mean(arr), lambda m: F.transform(arr, lambda x: x - m))


def divided(a: str | Column, s: Column) -> Column:
    """The array divided by a per-row scalar computed once."""
    arr = _c(a)
    return let(s, lambda v: F.transform(arr, lambda x: x / v))


def total(arr: str | Column) -> Column:
    """Sum of the elements (0 for an empty array)."""
    return F.aggregate(_c(arr), F.lit(0.0), lambda acc, x: acc + x)


def dot(a: str | Column, b: str | Column) -> Column:
    return total(F.zip_with(_c(a), _c(b), lambda x, y: x * y))


def sq_norm(a: str | Column) -> Column:
    return F.aggregate(_c(a), F.lit(0.0), lambda acc, x: acc + x * x)


def norm(a: str | Column) -> Column:
    return F.sqrt(sq_norm(a))


def mean(a: str | Column) -> Column:
    return total(a) / F.size(_c(a))


def scale(a: str | Column, s: Column | float) -> Column:
    s = s if isinstance(s, Column) else F.lit(float(s))
    return F.transform(_c(a), lambda x: x * s)


def sq_distance(a: str | Column, b: str | Column) -> Column:
    return total(F.zip_with(_c(a), _c(b), lambda x, y: (x - y) * (x - y)))


def matvec(x: str | Column, rows: Column) -> Column:
    """[x . rows[j] for j]: one value per row of the matrix column ``rows``; ``x`` is evaluated once."""
    return let(_c(x), lambda xv: F.transform(rows, lambda w: dot(xv, w)))


def by_batch(x: str | Column, product: Callable[[np.ndarray], np.ndarray], size: int, units: int) -> Column:
    """``product`` of batches of rows (n x size) as arrays of ``units`` values; null rows stay null.

    ``x`` must be a stored column or one made without lambdas: Spark does not run a Python function on those.
    """

    @F.arrow_udf("array<double>")
    def layer(rows: pa.Array) -> pa.Array:
        values = product(rows.flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(-1, size))
        missing = rows.is_null()
        lengths = np.where(missing.to_numpy(zero_copy_only=False), 0, units)
        ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), "int32")
        return pa.ListArray.from_arrays(ends, values.ravel(), mask=missing)

    return layer(_c(x))


def affine(x: str | Column, weights: Sequence[Sequence[float]], bias: Sequence[float | None]) -> Column:
    """x . w_j + b_j for each unit j of a literal weight matrix (bias None counts 0), one matrix product per batch of rows."""
    w = np.array(weights, dtype="float64").T
    b = np.array([0.0 if v is None else v for v in bias])
    return by_batch(x, lambda rows: rows @ w + b, len(w), len(b))


def cosines(x: str | Column, units: Sequence[Sequence[float]]) -> Column:
    """The row's cosine with each of ``units``, vectors of length 1 or 0; a zero row has cosine 0 with all."""
    w = np.array(units, dtype="float64").T

    def product(rows: np.ndarray) -> np.ndarray:
        lengths = np.sqrt((rows * rows).sum(1, keepdims=True))
        return rows / np.where(lengths == 0, 1.0, lengths) @ w

    return by_batch(x, product, len(w), w.shape[1])


def sigmoid(u: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-u))


def activation(arr: Column, act: str) -> Column:
    if act == "tanh":
        return F.transform(arr, lambda u: F.tanh(u))
    if act == "sigmoid":
        return F.transform(arr, sigmoid)
    if act in ("none", "linear", None):
        return arr
    raise ValueError(f"unknown activation {act!r}")


def first_argmax(arr: str | Column) -> Column:
    """0-based position of the first maximum (null for an empty or null array)."""
    a = _c(arr)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def soft_absolute(u: Column) -> Column:
    return F.sqrt(F.lit(1e-8) + u * u)


def pick(arr: str | Column, positions: Sequence[int]) -> Column:
    """Elements at the given 0-based positions, in list order, repeats allowed."""
    a = _c(arr)
    return F.array(*[F.get(a, F.lit(int(p))) for p in positions])

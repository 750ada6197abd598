"""Feature transforms of image vectors (8x8 grey images as 64-value arrays).

Per-row transforms are Spark array expressions evaluated next to the scan;
filter banks and centres are small fixed parameter matrices inlined as array
literals (size-checked by ``sources.tables.collect_bank``). Whole-table
statistics (means, deviations, Gram matrices) are single-pass partial
aggregates or per-partition NumPy products summed by Spark, so no row set is
ever gathered in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import arrays as A
from ..functions import draws
from ..functions.ranking import global_index

SIDE = 8


# ---------------------------------------------------------------- row transforms

def row_normalize(df: DataFrame, col: str = "pixels") -> DataFrame:
    staged = df.select("sample_id", col, A.norm(col).alias("_n"))
    return staged.select(
        "sample_id",
        F.when(F.col("_n") == 0, F.col(col)).otherwise(F.transform(col, lambda v: v / F.col("_n"))).alias("features"),
    )


def scale_unit_interval(df: DataFrame, eps: float = 1e-8, col: str = "pixels") -> DataFrame:
    bounds = F.struct(F.array_min(col).alias("lo"), (F.array_max(col) - F.array_min(col) + F.lit(eps)).alias("w"))
    scaled = A.let(bounds, lambda b: F.transform(col, lambda v: (v - b["lo"]) / b["w"]))
    return df.select("sample_id", scaled.alias("features"))


def contrast_normalize_cols(df: DataFrame, col: str, out: str, remove_mean: bool = True, beta: float = 10.0,
                            hard_beta: bool = True, keep: Sequence[str] = ("sample_id",)) -> DataFrame:
    """Add ``out`` = xc / sqrt(d): xc = x minus its mean (optional), d = max(|xc|^2, beta) or |xc|^2 + beta.

    Per-row scalars are separate columns so each is computed once per row. d = 0
    (beta 0 and a constant image) gives null rather than a division by zero.
    """
    xc = A.centred(col) if remove_mean else F.col(col)

    def scaled(x: Column) -> Column:
        l2 = A.sq_norm(x)
        d = F.greatest(l2, F.lit(float(beta))) if hard_beta else l2 + F.lit(float(beta))
        return A.let(d, lambda dv: F.when(dv > 0, F.transform(x, lambda v: v / F.sqrt(dv))))

    return df.select(*keep, A.let(xc, scaled).alias(out))


def contrast_normalize(df: DataFrame, remove_mean: bool = True, beta: float = 10.0, hard_beta: bool = True,
                       col: str = "pixels") -> DataFrame:
    return contrast_normalize_cols(df, col, "features", remove_mean, beta, hard_beta)


def normalize_image01(df: DataFrame, col: str = "pixels") -> DataFrame:
    """Remove each row's mean, clip at 3 global population std devs, map to [0.1, 0.9].

    The global deviation comes from per-row sums and sums of squares in one
    partial-aggregated pass.
    """
    rest = [c for c in df.columns if c not in ("sample_id", col)]
    centred = df.select("sample_id", A.centred(col).alias("x0"), *rest)
    stats = centred.agg(
        F.sum(A.total("x0")).alias("s1"), F.sum(A.sq_norm("x0")).alias("s2"), F.sum(F.size("x0")).alias("m")
    ).first()
    m = float(stats["m"] or 0)
    var = (stats["s2"] / m - (stats["s1"] / m) ** 2) if m else 0.0
    s = 3.0 * math.sqrt(max(var, 0.0))
    if s == 0.0:
        feats = F.transform("x0", lambda v: F.lit(0.5))
    else:
        sl = F.lit(s)
        feats = F.transform("x0", lambda v: (F.least(F.greatest(v, -sl), sl) / sl + F.lit(1.0)) * F.lit(0.4) + F.lit(0.1))
    return centred.select("sample_id", feats.alias("features"), *rest)


# ---------------------------------------------------------------- centres and layers

def center_distances(df: DataFrame, centers: Sequence[Sequence[float]], col: str = "pixels") -> DataFrame:
    """(sample_id, center, dist): Euclidean distance to every centre, one explode per row."""
    c = A.lit_matrix(centers)
    dists = F.transform(c, lambda w: F.sqrt(A.sq_distance(col, w)))
    return df.select("sample_id", F.posexplode(dists).alias("center", "dist")).withColumn(
        "center", F.col("center").cast("int")
    )


def unit_rows(df: DataFrame, col: str, out: str, keep: Sequence[str] = ("sample_id",)) -> DataFrame:
    """Add ``out`` = the row scaled to unit length (zero rows stay zero), norm computed once per row."""
    c = F.col(col)
    unit = A.let(A.norm(c), lambda n: F.when(n == 0, c).otherwise(F.transform(c, lambda v: v / n)))
    return df.select(*keep, unit.alias(out))


def unit_centers(centers: Sequence[Sequence[float]]) -> list[list[float]]:
    out = []
    for c in centers:
        n = math.sqrt(sum(v * v for v in c))
        out.append([v / n for v in c] if n > 0 else [float(v) for v in c])
    return out


def soft_threshold_cols(df: DataFrame, col: str, out: str, centers: Sequence[Sequence[float]], thr: float = 0.0,
                        normalized: bool = False, keep: Sequence[str] = ("sample_id",)) -> DataFrame:
    sims = df.select(*keep, A.cosines(col, unit_centers(centers)).alias("_c"))
    cut = sims.select(*keep, F.transform("_c", lambda v: F.when(v < F.lit(float(thr)), F.lit(0.0)).otherwise(v)).alias("_s"))
    if normalized:
        return unit_rows(cut, "_s", out, keep)
    return cut.withColumnRenamed("_s", out)


def soft_threshold(df: DataFrame, centers: Sequence[Sequence[float]], thr: float = 0.0, normalized: bool = False,
                   col: str = "pixels") -> DataFrame:
    return soft_threshold_cols(df, col, "features", centers, thr, normalized)


def soft_threshold_two_sided(df: DataFrame, centers: Sequence[Sequence[float]], thr: float = 0.0, col: str = "pixels") -> DataFrame:
    """Cosines of at least thr, then negated cosines of at least thr, in centre order; all others 0."""
    def side(sign: int) -> Column:
        return F.transform("_c", lambda v: F.when(v * sign >= F.lit(float(thr)), F.abs(v)).otherwise(0.0))

    sims = df.select("sample_id", A.cosines(col, unit_centers(centers)).alias("_c"))
    return sims.select("sample_id", F.concat(side(1), side(-1)).alias("features"))


def distance_means(df: DataFrame, centers: Sequence[Sequence[float]], col: str = "pixels") -> list[float]:
    """Mean distance of the rows to each centre: one partial-aggregated pass."""
    c = A.lit_matrix(centers)
    d = df.select(F.transform(c, lambda w: F.sqrt(A.sq_distance(col, w))).alias("d"))
    row = d.agg(*[F.avg(F.get(F.col("d"), F.lit(i))).alias(f"m{i}") for i in range(len(centers))]).first()
    return [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(centers))]


def triangle_expr(x: Column, centers: Sequence[Sequence[float]], means: Sequence[float]) -> Column:
    c = A.lit_matrix(centers)
    d = F.transform(c, lambda w: F.sqrt(A.sq_distance(x, w)))
    return F.zip_with(d, A.lit_vector(means), lambda di, m: F.greatest(F.lit(0.0), m - di))


def triangle_features(fit: DataFrame, df: DataFrame, centers: Sequence[Sequence[float]],
                      col: str = "pixels") -> DataFrame:
    """max(0, mean_c - d_c) with mean_c taken over the fit rows."""
    means = distance_means(fit, centers, col)
    return df.select("sample_id", triangle_expr(F.col(col), centers, means).alias("features"))


def hidden_layer(df: DataFrame, weights, bias, act: str = "tanh", col: str = "pixels") -> DataFrame:
    return df.select("sample_id", A.activation(A.affine(col, weights, bias), act).alias("features"))


def mlp_scores(df: DataFrame, hidden_w, hidden_b, out_w, out_b, col: str = "pixels") -> DataFrame:
    h = df.select("sample_id", A.activation(A.affine(col, hidden_w, hidden_b), "tanh").alias("_h"))
    scored = h.select("sample_id", A.affine("_h", out_w, out_b).alias("scores"))
    return softmax_cols(scored.select("sample_id", "scores", A.first_argmax("scores").alias("predicted")),
                        "scores", "proba", keep=("sample_id", "scores", "predicted"))


def softmax_cols(df: DataFrame, col: str, out: str, keep: Sequence[str]) -> DataFrame:
    """Add ``out`` = exp(s - max s) / sum exp(s - max s), with the max and the sum computed once per row."""
    c = F.col(col)
    e = A.let(F.array_max(c), lambda mx: F.transform(c, lambda v: F.exp(v - mx)))
    return df.select(*keep, A.let(e, lambda ev: A.divided(ev, A.total(ev))).alias(out))


def hinge_cost(df: DataFrame, hidden_w, hidden_b, out_w, out_b, group: str = "dataset",
               col: str = "pixels") -> DataFrame:
    """Per group: sum over classes of the mean of max(0, 1 - t_c s_c), t_c = +1 for the row's class."""
    staged = df.select(group, "label", A.activation(A.affine(col, hidden_w, hidden_b), "tanh").alias("_h"))
    s = A.affine("_h", out_w, out_b)
    classes = F.sequence(F.lit(0), F.lit(len(out_w) - 1))
    hinge = F.zip_with(
        s, classes,
        lambda sc, c: F.greatest(F.lit(0.0), F.lit(1.0) - F.when(c == F.col("label"), 1.0).otherwise(-1.0) * sc),
    )
    return staged.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg(A.total(hinge)).alias("cost"))


# ---------------------------------------------------------------- image geometry

def block_positions(p: int, ignore_border: bool, side: int = SIDE) -> list[list[int]]:
    blocks = side // p if ignore_border else -(-side // p)
    out = []
    for i in range(blocks):
        for j in range(blocks):
            out.append([r * side + c for r in range(i * p, min(i * p + p, side))
                        for c in range(j * p, min(j * p + p, side))])
    return out


def max_pool(df: DataFrame, p: int = 2, ignore_border: bool = False, col: str = "pixels") -> DataFrame:
    blocks = block_positions(p, ignore_border)
    side = SIDE // p if ignore_border else -(-SIDE // p)
    values = F.array(*[F.array_max(A.pick(col, b)) for b in blocks]) if blocks else F.array().cast("array<double>")
    return df.select("sample_id", F.lit(side).cast("int").alias("side"), values.alias("values"))


def patch_positions(r: int, c: int, size: int, side: int = SIDE) -> list[int]:
    return [(r + a) * side + (c + b) for a in range(size) for b in range(size)]


def filterbank_ncc(df: DataFrame, filters: Sequence[Sequence[float]], remove_mean: bool = True, beta: float = 1e-8,
                   hard_beta: bool = True, shift: float = 0.0, size: int = 5, col: str = "pixels") -> DataFrame:
    """Normalised cross-correlation of each valid size x size patch with each filter.

    With q a patch and m its mean, sum((q - m) * f) = q . (f - mean(f)). So the
    products of all patches and filters are one matrix product with the image, the
    filters laid at every position. Each is divided by sqrt(d), d being the
    regularised squared length of the centred patch, computed once per patch.
    """
    n = SIDE - size + 1
    places = [patch_positions(r, c, size) for r in range(n) for c in range(n)]
    step = df.select("sample_id", F.col(col).alias("_x"), F.array(*[A.pick(col, p) for p in places]).alias("_p"))
    if remove_mean:
        step = step.select("sample_id", "_x", "_p", F.transform("_p", lambda q: A.mean(q)).alias("_m"))
        ssq = F.zip_with("_p", "_m", lambda q, m: F.aggregate(q, F.lit(0.0), lambda acc, v: acc + (v - m) * (v - m)))
    else:
        ssq = F.transform("_p", lambda q: A.sq_norm(q))
    d = F.transform(ssq, lambda v: F.greatest(v, F.lit(float(beta)))) if hard_beta else F.transform(
        ssq, lambda v: v + F.lit(float(beta)))
    step = step.select("sample_id", "_x", F.transform(d, lambda v: F.when(v > 0, F.lit(1.0) / F.sqrt(v))).alias("_inv"))
    laid = []
    for f in filters:
        f = np.asarray(f, dtype="float64")
        for place in places:
            laid.append(np.zeros(SIDE * SIDE))
            laid[-1][place] = f - f.mean() if remove_mean else f
    step = step.select("sample_id", "_inv", A.affine("_x", laid, [None] * len(laid)).alias("_q"))
    per_filter = F.transform(
        F.sequence(F.lit(0), F.lit(len(filters) - 1)),
        lambda i: F.zip_with(
            F.slice("_q", i * len(places) + 1, len(places)), F.col("_inv"), lambda num, inv: num * inv - F.lit(float(shift))),
    )
    return step.select("sample_id", F.posexplode(per_filter).alias("filter", "values")).withColumn(
        "filter", F.col("filter").cast("int")
    )


def conv_pool_layer(df: DataFrame, filters: Sequence[Sequence[float]], biases: Sequence[float | None],
                    size: int = 5, pool: int = 2, col: str = "pixels") -> DataFrame:
    """tanh(max-pool(valid true convolution) + bias) per (sample, filter)."""
    n = SIDE - size + 1
    flipped = [list(reversed(f)) for f in filters]  # true convolution: filter turned in both axes
    patches = F.array(*[A.pick(col, patch_positions(r, c, size)) for r in range(n) for c in range(n)])
    pooled_side = n // pool
    pool_idx = [[(i * pool + a) * n + (j * pool + b) for a in range(pool) for b in range(pool)]
                for i in range(pooled_side) for j in range(pooled_side)]
    bias_lit = A.lit_vector([0.0 if b is None else b for b in biases])
    conv = F.transform(A.lit_matrix(flipped), lambda f: F.transform(F.col("_p"), lambda p: A.dot(p, f)))
    out = F.zip_with(
        conv, bias_lit,
        lambda m, b: F.array(*[F.tanh(F.array_max(A.pick(m, idx)) + b) for idx in pool_idx]),
    )
    return df.select("sample_id", patches.alias("_p")).select(
        "sample_id", F.posexplode(out).alias("filter", "values")
    ).withColumn("filter", F.col("filter").cast("int"))


# ---------------------------------------------------------------- statistics

def column_mean_std(df: DataFrame, dim: int = SIDE * SIDE, unbiased: bool = False, remove_std0: bool = False,
                    col: str = "pixels") -> DataFrame:
    """(pos, mean, std) per position in one partial-aggregated pass (no explode)."""
    sd = F.stddev_samp if unbiased else F.stddev_pop
    aggs = []
    for i in range(dim):
        v = F.get(F.col(col), F.lit(i))
        aggs += [F.avg(v).alias(f"m{i}"), sd(v).alias(f"s{i}")]
    one = df.agg(*aggs)
    std = [F.col(f"s{i}") for i in range(dim)]
    if remove_std0:
        std = [F.when(s == 0, F.lit(1.0)).otherwise(s) for s in std]
    rows = F.arrays_zip(
        F.sequence(F.lit(0), F.lit(dim - 1)).alias("pos"),
        F.array(*[F.col(f"m{i}") for i in range(dim)]).alias("mean"),
        F.array(*std).alias("std"),
    )
    return one.select(F.explode(rows).alias("r")).select(
        F.col("r.pos").cast("int").alias("pos"), F.col("r.mean").alias("mean"), F.col("r.std").alias("std")
    )


def _gram_partials(dim: int, means: np.ndarray | None):
    def run(batches):
        acc = np.zeros((dim, dim))
        n = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["v"].to_numpy()).astype("float64")
            if means is not None:
                x = x - means
            acc += x.T @ x
            n += len(x)
        if n:
            yield pd.DataFrame({"k": np.arange(dim * dim, dtype="int64"), "s": acc.ravel(), "n": n})
    return run


def centred_rows(df: DataFrame, col: str, center: str) -> tuple[DataFrame, np.ndarray | None]:
    """Rows as ``v`` centred by 'row' (own mean), or with position means to subtract for 'column'."""
    src = df.select(F.col(col).alias("v"))
    if center == "row":
        return src.select(A.centred("v").alias("v")), None
    if center == "column":
        dim = src.agg(F.max(F.size("v")).alias("d")).first()["d"] or 0
        row = src.agg(*[F.avg(F.get(F.col("v"), F.lit(i))).alias(f"m{i}") for i in range(dim)]).first()
        return src, np.array([row[f"m{i}"] or 0.0 for i in range(dim)])
    return src, None


def scatter_matrix(df: DataFrame, dim: int, col: str = "pixels", center: str = "column",
                   ) -> tuple[np.ndarray, int, np.ndarray | None]:
    """(sum of outer products of centred rows as a dim x dim array, row count, position means).

    center: 'column' (subtract position means), 'row' (subtract each row's own
    mean) or 'none'. Each partition multiplies its rows in NumPy; Spark sums the
    dim*dim partials by cell, so only dim*dim numbers reach the driver.
    """
    src, means = centred_rows(df, col, center)
    partial = src.mapInPandas(_gram_partials(dim, means), "k long, s double, n long")
    cells = partial.groupBy("k").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).collect()
    mat = np.zeros(dim * dim)
    n_rows = 0
    for r in cells:
        mat[r["k"]] = r["s"]
        n_rows = int(r["n"])
    return mat.reshape(dim, dim), n_rows, means


def gram_rows(spark, mat: np.ndarray) -> DataFrame:
    dim = mat.shape[0]
    rows = [(i, j, float(mat[i, j])) for i in range(dim) for j in range(dim)]
    return spark.createDataFrame(rows, "i int, j int, c double")


# ---------------------------------------------------------------- index sets and draws

def ordered_ids(df: DataFrame, group: str = "dataset", id_col: str = "sample_id") -> DataFrame:
    """(group, id, q, n): 0-based position of each id in its group's ascending order, and group size."""
    idx = global_index(df.select(group, id_col), [F.col(group), F.col(id_col)], "_g")
    first = idx.groupBy(group).agg(F.min("_g").alias("_g0"), F.count(F.lit(1)).alias("n"))
    return idx.join(first, group).select(
        group, id_col, (F.col("_g") - F.col("_g0")).alias("q"), "n"
    )


def strided_windows(ids: DataFrame, stride: int, subsize: int, group: str = "dataset",
                    id_col: str = "sample_id") -> DataFrame:
    """Wrap-around windows: every id emits the (window, t) slots it fills; no group is gathered."""
    q, n = F.col("q"), F.col("n")
    n_windows = F.floor(n / F.lit(stride))
    positions = F.filter(F.array(q, q + n), lambda pos: pos < n + F.least(F.lit(subsize), n))

    def slots(pos: Column) -> Column:
        lo = F.greatest(F.lit(0), F.ceil((pos - F.lit(subsize - 1)) / F.lit(stride)))
        hi = F.least(n_windows - 1, F.floor(pos / F.lit(stride)))
        ws = F.when(hi >= lo, F.sequence(lo.cast("long"), hi.cast("long"))).otherwise(F.array().cast("array<long>"))
        return F.transform(ws, lambda w: F.struct(w.alias("window"), (pos - w * F.lit(stride)).alias("t")))

    out = ids.select(group, id_col, F.explode(F.flatten(F.transform(positions, slots))).alias("s"))
    return out.select(
        group, F.col("s.window").cast("int").alias("window"), F.col("s.t").cast("int").alias("t"), id_col
    )


def bootstrap_windows(ids: DataFrame, n_iter: int, subsize: int, seed: int, group: str = "dataset",
                      id_col: str = "sample_id") -> DataFrame:
    """n_iter x subsize uniform draws with replacement per group, joined back to the ids by position."""
    sizes = ids.select(group, "n").distinct()
    draws_df = sizes.select(
        group, "n", F.explode(F.sequence(F.lit(0), F.lit(n_iter * subsize - 1))).alias("_d")
    ).select(
        group,
        (F.col("_d") / F.lit(subsize)).cast("int").alias("iter"),
        (F.col("_d") % F.lit(subsize)).cast("int").alias("k"),
        draws.randint(F.col("n"), seed, group, "_d").alias("q"),
    )
    return draws_df.join(ids.select(group, "q", id_col), [group, "q"]).select(group, "iter", "k", id_col)


def validation_split(fraction: float = 0.2, seed: int = 0, id_col: str = "sample_id") -> Column:
    """'validation' with probability ``fraction`` from a seeded hash of the id, else 'train'."""
    return F.when(draws.uniform(seed, id_col) < F.lit(float(fraction)), F.lit("validation")).otherwise(F.lit("train"))


def top_k_by_query(scored: DataFrame, query: str, item: str, score: str, k: int) -> DataFrame:
    """Top k items per query by score (ties: smaller item id), rank 1..k.

    Spark applies the row_number limit inside each map partition before the
    shuffle (window group limit), so each query's final window sees at most
    k rows per upstream partition.
    """
    w = Window.partitionBy(query).orderBy(F.col(score).desc(), F.col(item).asc())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )

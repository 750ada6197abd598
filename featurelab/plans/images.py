"""Image feature jobs over ``glyph_samples`` with the fixed weights of ``filter_banks``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import arrays as A
from ..functions import draws
from ..functions.ranking import global_index
from ..operators import images as I
from ..operators import patch_features
from ..sources.tables import collect_bank, filter_bank, labelled_images, read_table, usable_images

CENTERS = "centers_k16"
CONV = "conv5x5_k8"
HIDDEN = "hidden_64x32"
SVM = "svm_32x10"
TOP_LEFT_5X5 = [r * 8 + c for r in range(5) for c in range(5)]


def row_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Every image scaled to unit length; all-zero images unchanged."""
    return I.row_normalize(usable_images(spark, base))


def scale_unit_interval(spark: SparkSession, base: str, eps: float = 1e-8) -> DataFrame:
    """Every image rescaled by its own minimum and maximum."""
    return I.scale_unit_interval(usable_images(spark, base), eps)


def contrast_normalize(spark: SparkSession, base: str, remove_mean: bool = True, beta: float = 10.0,
                       hard_beta: bool = True) -> DataFrame:
    """Every image minus its mean (optional) divided by its regularised length."""
    return I.contrast_normalize(usable_images(spark, base), remove_mean, beta, hard_beta)


def normalize_image01(spark: SparkSession, base: str) -> DataFrame:
    """Images centred per row, clipped at three global deviations and mapped into [0.1, 0.9]."""
    return I.normalize_image01(usable_images(spark, base))


def center_distances(spark: SparkSession, base: str) -> DataFrame:
    """Euclidean distance of every image to every centre of the centre bank."""
    centers, _, _ = collect_bank(spark, base, CENTERS)
    return I.center_distances(usable_images(spark, base), centers)


def soft_threshold(spark: SparkSession, base: str, thr: float = 0.0, normalized: bool = False) -> DataFrame:
    """Cosine of each image with each centre, values below thr set to 0."""
    centers, _, _ = collect_bank(spark, base, CENTERS)
    return I.soft_threshold(usable_images(spark, base), centers, thr, normalized)


def soft_threshold_two_sided(spark: SparkSession, base: str, thr: float = 0.0) -> DataFrame:
    """Positive and negative parts of each image's cosine with the 32 given hidden units, side by side."""
    centers, _, _ = collect_bank(spark, base, "hidden_64x32")
    return I.soft_threshold_two_sided(usable_images(spark, base), centers, thr)


def triangle_features(spark: SparkSession, base: str) -> DataFrame:
    """max(0, mean distance to a centre minus own distance), means over all usable images."""
    centers, _, _ = collect_bank(spark, base, CENTERS)
    images = usable_images(spark, base)
    return I.triangle_features(images, images, centers)


def hidden_layer_scores(spark: SparkSession, base: str, act: str = "tanh") -> DataFrame:
    """act(pixels . w_j + b_j) for the 32 units of the given hidden layer."""
    w, b, _ = collect_bank(spark, base, HIDDEN)
    return I.hidden_layer(usable_images(spark, base), w, b, act)


def mlp_scores(spark: SparkSession, base: str) -> DataFrame:
    """Given one-hidden-layer network: class scores, first argmax and softmax per image."""
    hw, hb, _ = collect_bank(spark, base, HIDDEN)
    ow, ob, _ = collect_bank(spark, base, SVM)
    return I.mlp_scores(usable_images(spark, base), hw, hb, ow, ob)


def hinge_cost(spark: SparkSession, base: str) -> DataFrame:
    """One-versus-all hinge cost of the given classifier on the given tanh layer, per image set."""
    hw, hb, _ = collect_bank(spark, base, HIDDEN)
    ow, ob, _ = collect_bank(spark, base, SVM)
    return I.hinge_cost(labelled_images(spark, base, "dataset"), hw, hb, ow, ob).select("dataset", "n", "cost")


def max_pool(spark: SparkSession, base: str, p: int = 2, ignore_border: bool = False) -> DataFrame:
    """p x p block maxima of every 8x8 image, partial edge blocks kept unless ignore_border."""
    return I.max_pool(usable_images(spark, base), p, ignore_border)


def filterbank_ncc(spark: SparkSession, base: str, remove_mean: bool = True, beta: float = 1e-8,
                   hard_beta: bool = True, shift: float = 0.0) -> DataFrame:
    """Normalised cross-correlation of every valid 5x5 patch with each filter of the 5x5 bank."""
    filters, _, _ = collect_bank(spark, base, CONV)
    return I.filterbank_ncc(usable_images(spark, base), filters, remove_mean, beta, hard_beta, shift)


def conv_pool_layer(spark: SparkSession, base: str) -> DataFrame:
    """tanh(2x2 max-pool of the valid convolution + bias) per image and filter."""
    filters, biases, _ = collect_bank(spark, base, CONV)
    return I.conv_pool_layer(usable_images(spark, base), filters, biases)


def column_mean_std(spark: SparkSession, base: str, unbiased: bool = False, remove_std0: bool = False) -> DataFrame:
    """Mean and standard deviation of every pixel position."""
    return I.column_mean_std(usable_images(spark, base), unbiased=unbiased, remove_std0=remove_std0)


def gram_matrix(spark: SparkSession, base: str, ddof: int = 0) -> DataFrame:
    """Centred Gram (covariance) matrix of the 64 pixel positions, both orders of (i, j)."""
    mat, n, _ = I.scatter_matrix(usable_images(spark, base), 64, center="column")
    return I.gram_rows(spark, mat / max(n - ddof, 1))


def gini_by_group(spark: SparkSession, base: str, n_classes: int = 10) -> DataFrame:
    """Class counts and Gini impurity of the labels of each image set."""
    df = read_table(spark, base, "glyph_samples").where(F.col("label").between(0, n_classes - 1))
    agg = df.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(F.col("label") == k, 1)).alias(f"c{k}") for k in range(n_classes)],
    )
    counts = F.array(*[F.col(f"c{k}") for k in range(n_classes)])
    gini = F.lit(1.0) - A.total(F.transform(counts, lambda c: (c / F.col("n")) * (c / F.col("n"))))
    return agg.select("dataset", "n", counts.alias("counts"), gini.alias("gini"))


def patch_select(spark: SparkSession, base: str, rows: Sequence[int] | None = None,
                 cols: Sequence[int] | None = None) -> DataFrame:
    """Sub-matrix by a row list (or all rows by id) and a column list (or all), order and repeats kept."""
    images = usable_images(spark, base)
    feats = A.pick("pixels", cols) if cols is not None else F.col("pixels")
    if rows is None:
        picked = global_index(images.select("sample_id", "pixels"), [F.col("sample_id")], "seq")
    else:
        wanted = spark.createDataFrame([(i, int(r)) for i, r in enumerate(rows)], "seq long, sample_id long")
        picked = wanted.join(images, "sample_id")
    return picked.select(F.col("seq").cast("long").alias("seq"), "sample_id", feats.alias("features"))


def dictionary_matrix(spark: SparkSession, base: str, cols: Sequence[int] = tuple(TOP_LEFT_5X5)) -> DataFrame:
    """Patch centres of the 5x5 bank scattered to full image width, zeros outside the patch."""
    cols_lit = F.array(*[F.lit(int(c)) for c in cols])
    bank = filter_bank(spark, base, CONV)
    per_col = bank.select(
        F.col("unit_index").alias("feature"), "weights", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("col")
    )
    k = F.array_position(cols_lit, F.col("col"))
    weight = F.when(k > 0, F.get(F.col("weights"), (k - 1).cast("int"))).otherwise(F.lit(0.0))
    return per_col.select(F.col("feature").cast("int"), F.col("col").cast("int"), weight.alias("weight"))


def _ids(spark: SparkSession, base: str) -> DataFrame:
    samples = read_table(spark, base, "glyph_samples").select("dataset", "sample_id")
    return I.ordered_ids(samples)


def strided_windows(spark: SparkSession, base: str, stride: int = 10, subsize: int = 25) -> DataFrame:
    """Wrap-around strided windows over each image set's ascending sample ids."""
    return I.strided_windows(_ids(spark, base), stride, subsize)


def bootstrap_windows(spark: SparkSession, base: str, n_iter: int = 10, subsize: int = 100, seed: int = 0) -> DataFrame:
    """n_iter random subsequences (with replacement) of each image set's sample ids."""
    return I.bootstrap_windows(_ids(spark, base), n_iter, subsize, seed)


def train_validation_split(spark: SparkSession, base: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Seeded, partition-independent train / validation assignment of labelled images."""
    return labelled_images(spark, base).select("sample_id", I.validation_split(fraction, seed).alias("part"))


def sample_patches(spark: SparkSession, base: str, n: int = 1000, rows: int = 5, cols: int = 5,
                   seed: int = 0) -> DataFrame:
    """n random rows x cols patches of random images (offsets uniform, the last offset never drawn)."""
    images = global_index(usable_images(spark, base), [F.col("sample_id")], "_q")
    total = images.count()
    if total == 0:
        return spark.createDataFrame([], "patch int, sample_id long, r0 int, c0 int, values array<double>")
    max_r, max_c = max(8 - rows, 1), max(8 - cols, 1)
    patches = spark.range(n).select(
        F.col("id").cast("int").alias("patch"),
        draws.randint(total, seed, "id").alias("_q"),
        draws.randint(max_r, seed + 1, "id").cast("int").alias("r0"),
        draws.randint(max_c, seed + 2, "id").cast("int").alias("c0"),
    )
    joined = patches.join(images, "_q")
    positions = F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(rows - 1)),
        lambda a: F.transform(F.sequence(F.lit(0), F.lit(cols - 1)), lambda b: (F.col("r0") + a) * 8 + F.col("c0") + b),
    ))
    values = F.transform(positions, lambda p: F.get(F.col("pixels"), p))
    return joined.select("patch", "sample_id", "r0", "c0", values.alias("values"))


def drawn_centers(images: DataFrame, n: int, seed: int) -> list[list[float]]:
    """n distinct rows drawn uniformly without replacement (smallest seeded hash first)."""
    if n > 1_000_000:
        raise ValueError("too many centres to inline")
    picked = images.orderBy(draws.hash64(seed, "sample_id"), "sample_id").limit(n).collect()
    return [list(map(float, r["pixels"])) for r in picked]


def sampling_soft_threshold(spark: SparkSession, base: str, n: int = 16, thr: float = 0.0, seed: int = 0) -> DataFrame:
    """Soft-threshold features against n images drawn at random as centres."""
    images = usable_images(spark, base)
    centers = drawn_centers(images, n, seed)
    return I.soft_threshold(images, centers, thr)


def nearest_samples(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For each non-zero centre of the centre bank, the k most cosine-similar non-zero images."""
    w, _, ids = collect_bank(spark, base, CENTERS)
    queries = [(fid, vec) for fid, vec in zip(ids, w) if any(v != 0 for v in vec)]
    images = usable_images(spark, base).where(A.sq_norm("pixels") > 0)
    ux = I.unit_rows(images, "pixels", "_ux")
    sims = A.matvec("_ux", A.lit_matrix(I.unit_centers([vec for _, vec in queries])))
    qids = F.array(*[F.lit(fid).cast("long") for fid, _ in queries])
    scored = ux.select(
        "sample_id", F.explode(F.arrays_zip(qids.alias("filter_id"), sims.alias("cosine"))).alias("z")
    ).select("z.filter_id", "sample_id", "z.cosine")
    return I.top_k_by_query(scored, "filter_id", "sample_id", "cosine", k).select(
        "filter_id", "rank", "sample_id", "cosine"
    )


def patch_feature_classifier(spark: SparkSession, base: str, k: int = 16, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Classify every validation image by small windows learnt from the training set of the same suffix; the models are stored."""
    images = usable_images(spark, base, "dataset", "label").withColumns({
        "part": F.regexp_extract("dataset", "^glyphs_(train|val)_(.*)$", 1), "suffix": F.regexp_extract("dataset", "^glyphs_(train|val)_(.*)$", 2)})
    training, validation = (images.where(F.col("part") == part) for part in ("train", "val"))
    paired = session.with_small_side(validation.select("suffix").distinct())
    target = f"{out_dir or session.output_dir(spark, 'patch_feature_classifier')}/models"
    patch_features.fit_sets(training.join(paired, "suffix", "left_semi"), k, seed).write.parquet(target)
    return patch_features.classify(validation, spark.read.parquet(target))


# DuckDB statements stating what the jobs above return, over the raw tables as views.
_IMAGES_CTE = """
usable AS MATERIALIZED (
  SELECT * REPLACE (list_transform(pixels, lambda v: coalesce(v, 0.0)) AS pixels) FROM glyph_samples
  WHERE pixels IS NOT NULL AND len(pixels) = 64 AND len(list_filter(pixels, lambda v: v IS NOT NULL)) = 64
),
labelled AS (SELECT * FROM usable WHERE label IS NOT NULL)"""


def _bank_cte(name: str, bank: str) -> str:
    return f"{name} AS (SELECT unit_index, filter_id, weights, coalesce(bias, 0) AS bias FROM filter_banks WHERE bank = '{bank}')"


UNIT_LENGTH_SQL = "WITH " + _IMAGES_CTE + """
SELECT sample_id,
       CASE WHEN list_sum(list_transform(pixels, lambda v: v * v)) = 0 THEN pixels
            ELSE list_transform(pixels, lambda v: v / sqrt(list_sum(list_transform(pixels, lambda w: w * w)))) END
       AS features
FROM usable"""

UNIT_INTERVAL_SQL = "WITH " + _IMAGES_CTE + """
SELECT sample_id,
       list_transform(pixels, lambda v: (v - list_min(pixels)) / (list_max(pixels) - list_min(pixels) + 1e-8)) AS features
FROM usable"""

CONTRAST_NORMALIZED_SQL = "WITH " + _IMAGES_CTE + """,
c AS (SELECT sample_id, list_transform(pixels, lambda v: v - list_avg(pixels)) AS xc FROM usable)
SELECT sample_id,
       list_transform(xc, lambda v: v / sqrt(greatest(list_sum(list_transform(xc, lambda w: w * w)), 10.0))) AS features
FROM c"""

RANGE_01_SQL = "WITH " + _IMAGES_CTE + """,
c AS (SELECT sample_id, list_transform(pixels, lambda v: v - list_avg(pixels)) AS x0 FROM usable),
s AS (SELECT 3 * stddev_pop(v) AS s FROM (SELECT unnest(x0) AS v FROM c))
SELECT sample_id,
       CASE WHEN s.s = 0 THEN list_transform(x0, lambda v: 0.5)
            ELSE list_transform(x0, lambda v: (least(greatest(v, -s.s), s.s) / s.s + 1) * 0.4 + 0.1) END AS features
FROM c, s"""

CENTER_DISTANCE_SQL = "WITH " + _IMAGES_CTE + ", " + _bank_cte("centers", CENTERS) + """
SELECT g.sample_id, c.unit_index::INT AS center, list_distance(g.pixels, c.weights) AS dist
FROM usable g, centers c"""

SOFT_THRESHOLD_SQL = "WITH " + _IMAGES_CTE + ", " + _bank_cte("centers", CENTERS) + """,
cos AS (
  SELECT g.sample_id, c.unit_index,
         CASE WHEN list_dot_product(g.pixels, g.pixels) = 0 OR list_dot_product(c.weights, c.weights) = 0 THEN 0.0
              ELSE list_dot_product(g.pixels, c.weights)
                   / (sqrt(list_dot_product(g.pixels, g.pixels)) * sqrt(list_dot_product(c.weights, c.weights))) END AS s
  FROM usable g, centers c)
SELECT sample_id, list(CASE WHEN s < 0 THEN 0.0 ELSE s END ORDER BY unit_index) AS features
FROM cos GROUP BY sample_id"""

TRIANGLE_FEATURES_SQL = "WITH " + _IMAGES_CTE + ", " + _bank_cte("centers", CENTERS) + """,
d AS (SELECT g.sample_id, c.unit_index, list_distance(g.pixels, c.weights) AS d FROM usable g, centers c),
m AS (SELECT unit_index, avg(d) AS m FROM d GROUP BY unit_index)
SELECT sample_id, list(greatest(0.0, m.m - d.d) ORDER BY unit_index) AS features
FROM d JOIN m USING (unit_index) GROUP BY sample_id"""

HIDDEN_ACTIVATION_SQL = "WITH " + _IMAGES_CTE + ", " + _bank_cte("layer", HIDDEN) + """
SELECT g.sample_id, list(tanh(list_dot_product(g.pixels, l.weights) + l.bias) ORDER BY l.unit_index) AS features
FROM usable g, layer l GROUP BY g.sample_id"""

_NETWORK_CTE = "WITH " + _IMAGES_CTE + ", " + _bank_cte("layer", HIDDEN) + ", " + _bank_cte("svm", SVM) + """,
h AS (
  SELECT g.sample_id, any_value(g.dataset) AS dataset, any_value(g.label) AS label,
         list(tanh(list_dot_product(g.pixels, l.weights) + l.bias) ORDER BY l.unit_index) AS h
  FROM usable g, layer l GROUP BY g.sample_id),
s AS (
  SELECT h.sample_id, any_value(h.dataset) AS dataset, any_value(h.label) AS label,
         list(list_dot_product(h.h, v.weights) + v.bias ORDER BY v.unit_index) AS scores
  FROM h, svm v GROUP BY h.sample_id)"""

NETWORK_SCORES_SQL = _NETWORK_CTE + """
SELECT sample_id, scores, (list_position(scores, list_max(scores)) - 1)::INT AS predicted,
       list_transform(scores, lambda x: exp(x - list_max(scores))
                                       / list_sum(list_transform(scores, lambda y: exp(y - list_max(scores))))) AS proba
FROM s"""

HINGE_COST_SQL = _NETWORK_CTE + """
SELECT dataset, count(*) AS n,
       avg(list_sum(list_transform(generate_series(0, 9),
           lambda c: greatest(0.0, 1 - CASE WHEN c = label THEN 1 ELSE -1 END * scores[c + 1])))) AS cost
FROM s WHERE label IS NOT NULL GROUP BY dataset"""


def _list_literal(items) -> str:
    return "[" + ", ".join(str(i) for i in items) + "]"


def _max_pool_sql(p: int, ignore_border: bool) -> str:
    blocks = I.block_positions(p, ignore_border)
    side = 8 // p if ignore_border else -(-8 // p)
    parts = ", ".join(f"list_max(list_transform({_list_literal(b)}, lambda i: pixels[i + 1]))" for b in blocks)
    return "WITH " + _IMAGES_CTE + f"\nSELECT sample_id, {side}::INT AS side, [{parts}] AS \"values\" FROM usable"


BLOCK_MAXIMA_SQL = _max_pool_sql(2, False)


def _ncc_sql() -> str:
    rows = ", ".join(
        f"({r * 4 + c}, {_list_literal(I.patch_positions(r, c, 5))})" for r in range(4) for c in range(4)
    )
    return "WITH " + _IMAGES_CTE + ", " + _bank_cte("filters", CONV) + f""",
positions(pos, idx) AS (VALUES {rows}),
patches AS (
  SELECT g.sample_id, p.pos, list_transform(p.idx, lambda i: g.pixels[i + 1]) AS patch FROM usable g, positions p),
centred AS (SELECT sample_id, pos, list_transform(patch, lambda v: v - list_avg(patch)) AS pc FROM patches),
q AS (
  SELECT sample_id, pos,
         list_transform(pc, lambda v: v / sqrt(greatest(list_sum(list_transform(pc, lambda w: w * w)), 1e-8))) AS q
  FROM centred)
SELECT q.sample_id, f.unit_index::INT AS filter, list(list_dot_product(q.q, f.weights) ORDER BY q.pos) AS "values"
FROM q, filters f GROUP BY q.sample_id, f.unit_index"""


NORMALIZED_CROSS_CORRELATION_SQL = _ncc_sql()


def _conv_sql() -> str:
    rows = ", ".join(
        f"({r * 4 + c}, {_list_literal(I.patch_positions(r, c, 5))})" for r in range(4) for c in range(4)
    )
    pools = [[(i * 2 + a) * 4 + (j * 2 + b) for a in range(2) for b in range(2)] for i in range(2) for j in range(2)]
    pooled = ", ".join(f"tanh(list_max(list_transform({_list_literal(p)}, lambda k: m[k + 1])) + bias)" for p in pools)
    return "WITH " + _IMAGES_CTE + ", " + _bank_cte("filters", CONV) + f""",
positions(pos, idx) AS (VALUES {rows}),
conv AS (
  SELECT g.sample_id, f.unit_index, any_value(f.bias) AS bias,
         list(list_dot_product(list_transform(p.idx, lambda i: g.pixels[i + 1]), list_reverse(f.weights)) ORDER BY p.pos) AS m
  FROM usable g, positions p, filters f GROUP BY g.sample_id, f.unit_index)
SELECT sample_id, unit_index::INT AS filter, [{pooled}] AS "values" FROM conv"""


POOLED_CONVOLUTION_SQL = _conv_sql()

POSITION_MEAN_STD_SQL = "WITH " + _IMAGES_CTE + """,
cells AS (SELECT unnest(pixels) AS v, generate_subscripts(pixels, 1) - 1 AS pos FROM usable)
SELECT pos::INT AS pos, avg(v) AS mean, stddev_pop(v) AS std FROM cells GROUP BY pos"""

PIXEL_COVARIANCE_SQL = "WITH " + _IMAGES_CTE + """,
cells AS (SELECT sample_id, unnest(pixels) AS v, generate_subscripts(pixels, 1) - 1 AS pos FROM usable),
m AS (SELECT pos, avg(v) AS m FROM cells GROUP BY pos),
c AS (SELECT sample_id, pos, v - m AS d FROM cells JOIN m USING (pos)),
n AS (SELECT count(*) AS n FROM usable)
SELECT a.pos::INT AS i, b.pos::INT AS j, sum(a.d * b.d) / any_value(n.n) AS c
FROM c a JOIN c b USING (sample_id), n GROUP BY a.pos, b.pos"""

LABEL_GINI_SQL = """
WITH per AS (
  SELECT dataset, label, count(*) AS c FROM glyph_samples WHERE label BETWEEN 0 AND 9 GROUP BY dataset, label),
tot AS (SELECT dataset, sum(c) AS n FROM per GROUP BY dataset),
grid AS (
  SELECT g.dataset, g.k, coalesce(p.c, 0) AS c, t.n
  FROM (SELECT dataset, k FROM tot, range(10) r(k)) g
  JOIN tot t USING (dataset) LEFT JOIN per p ON p.dataset = g.dataset AND p.label = g.k)
SELECT dataset, any_value(n)::BIGINT AS n, list(c ORDER BY k) AS counts, 1 - sum(power(c / n, 2)) AS gini
FROM grid GROUP BY dataset"""

ALL_ROWS_PATCH_SQL = "WITH " + _IMAGES_CTE + """
SELECT (row_number() OVER (ORDER BY sample_id) - 1)::BIGINT AS seq, sample_id, pixels AS features FROM usable"""

SCATTERED_DICTIONARY_SQL = f"""
SELECT f.unit_index::INT AS feature, r.col::INT AS col,
       CASE WHEN list_position({_list_literal(TOP_LEFT_5X5)}, r.col) IS NOT NULL
            THEN f.weights[list_position({_list_literal(TOP_LEFT_5X5)}, r.col)] ELSE 0.0 END AS weight
FROM filter_banks f, range(64) r(col) WHERE f.bank = '{CONV}'"""

STRIDED_WINDOW_SQL = """
WITH seq AS (
  SELECT dataset, sample_id, row_number() OVER (PARTITION BY dataset ORDER BY sample_id) - 1 AS q,
         count(*) OVER (PARTITION BY dataset) AS n
  FROM glyph_samples),
sizes AS (SELECT DISTINCT dataset, n FROM seq),
slots AS (
  SELECT s.dataset, w.w AS window, t.t, w.w * 10 + t.t AS pos, s.n
  FROM sizes s, range(0, 100000) w(w), range(0, 25) t(t)
  WHERE w.w < s.n // 10 AND w.w * 10 + t.t < s.n + least(25, s.n))
SELECT sl.dataset, sl.window::INT AS window, sl.t::INT AS t, q.sample_id
FROM slots sl JOIN seq q ON q.dataset = sl.dataset AND q.q = sl.pos % sl.n"""

COSINE_TOP_CENTERS_SQL = "WITH " + _IMAGES_CTE + ", " + _bank_cte("centers", CENTERS) + """,
scored AS (
  SELECT c.filter_id, g.sample_id,
         list_dot_product(g.pixels, c.weights)
           / (sqrt(list_dot_product(g.pixels, g.pixels)) * sqrt(list_dot_product(c.weights, c.weights))) AS cosine
  FROM usable g, centers c
  WHERE list_dot_product(g.pixels, g.pixels) > 0 AND list_dot_product(c.weights, c.weights) > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY cosine DESC, sample_id) AS rank FROM scored)
SELECT filter_id, rank::INT AS rank, sample_id, cosine FROM ranked WHERE rank <= 10"""

"""Jobs over the ``embeddings`` vectors: word classes, nearest neighbours and the text vector file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import vectors as V
from ..sources import textfiles
from ..sources.tables import usable_vectors


def word_classes(spark: SparkSession, base: str, k: int = 10, iters: int = 10) -> DataFrame:
    """Spherical k-means classes started from position mod k, as the word-class output does."""
    return V.spherical_kmeans(usable_vectors(spark, base), k, iters).select(
        "vec_id", F.col("class").cast("int").alias("class")
    )


def nearest_vectors(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every vector, the k other vectors most similar by cosine."""
    return V.nearest(usable_vectors(spark, base), k)


def save_word_vectors(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Lines of the plain-text vector format (header 'V D', then 'word v1 ... vD ' per vector)."""
    vectors = usable_vectors(spark, base).select("vec_id", F.col("vec_id").cast("string").alias("word"), "vector")
    lines = session.cut_lineage(textfiles.vector_lines(vectors, order_col="vec_id"))
    target = out_dir or session.output_dir(spark, "save_word_vectors")
    if target:
        textfiles.save_lines(lines, f"{target}/vectors.txt")
    return lines


# DuckDB statements stating what the jobs above return, over the raw tables as views.
_VECTORS_CTE = """
v AS MATERIALIZED (
  SELECT vec_id, list_transform(embedding, lambda x: coalesce(x::DOUBLE, 0.0)) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND len(list_filter(embedding, lambda x: x IS NOT NULL)) = 64)"""

COSINE_NEIGHBOURS_SQL = "WITH " + _VECTORS_CTE + """,
nz AS (SELECT * FROM v WHERE list_dot_product(e, e) > 0),
pairs AS (
  SELECT a.vec_id, b.vec_id AS other_id,
         list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS cosine
  FROM nz a, nz b WHERE a.vec_id <> b.vec_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, other_id) AS rank FROM pairs)
SELECT vec_id, rank::INT AS rank, other_id, cosine FROM ranked WHERE rank <= 10"""

VECTOR_TEXT_SQL = "WITH " + _VECTORS_CTE + """
SELECT 0::BIGINT AS seq, (SELECT count(*) FROM v) || ' 64' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY vec_id)::BIGINT AS seq,
       vec_id::VARCHAR || ' ' || array_to_string(list_transform(e, lambda x: printf('%.6f', x) || ' '), '') AS line
FROM v"""

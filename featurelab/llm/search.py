"""Exact top-k inner products over an impact-ordered index.

Vectors are integers. A block of vectors is indexed by dimension: its entries are cut
into segments by value (quantised impact), highest first. A query adds up each segment's
contributions, largest possible impact first, over all dimensions; counted from the lowest
value of a dimension, no contribution is negative. What is left can add at most the sum of the next
segments' upper values. Once that cannot lift any vector outside the current candidates over the k-th
best lower bound, the scan stops and only the candidates are scored exactly.

Blocks of vectors and blocks of queries meet by key, so each pair of blocks is one unit
of work; the best k per block are merged with a ranked window.

Defined cases: rows without an id, and vectors that are null or hold null or non-finite values, take no part; ties
go to the smaller id; repeated ids are repeated candidates, and a query is never its own candidate;
queries whose number of dimensions differs from a vector's are not compared with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.sources.tables import read_table

SEGMENTS = 8


class ImpactIndex:
    """Posting segments of an integer matrix (rows x dimensions), per dimension by falling value."""

    def __init__(self, vectors: np.ndarray, segments: int = SEGMENTS):
        self.vectors, (n, dims) = vectors, vectors.shape
        order = np.argsort(-vectors, axis=0, kind="stable")
        cuts = np.linspace(0, n, segments + 1).astype(int)
        self.low, self.high = vectors.min(0), vectors.max(0)
        self.postings = [
            [(rows := order[a:b, d], vectors[rows, d].astype(np.float64)) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
            for d in range(dims)
        ]
        self.upper = np.array([[values[0] for _, values in p] for p in self.postings])
        self.lower = np.array([[values[-1] for _, values in p] for p in self.postings])

    def top(self, query: np.ndarray, k: int, without: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of every row that may be among the k best, with exact scores; ``without`` are rows to leave out."""
        n, dims = self.vectors.shape
        q, steps = query.astype(np.float64), self.upper.shape[1]
        found = np.zeros(n)  # sum of contributions so far, each counted from the dimension's least
        if without is not None:
            found[without] = -np.inf
        floor = np.where(q >= 0, self.low, self.high)
        # impact left in a dimension before each step: positive weights go down the values, negative ones up
        impact = np.where(q[:, None] >= 0, (self.upper - floor[:, None]) * q[:, None], (self.lower[:, ::-1] - floor[:, None]) * q[:, None])
        segments = [(float(impact[d, s]), d, s) for d in range(dims) if q[d] for s in range(steps)]
        segments.sort(key=lambda x: (-x[0], x[2]))
        ahead, left = np.zeros(dims, int), np.where(q != 0, impact[:, 0], 0.0)
        every = max(1, len(segments) // 16)
        k = min(k, n if without is None else n - len(without))
        if k <= 0:
            return np.zeros(0, int), np.zeros(0, np.int64)
        possible = np.flatnonzero(found > -np.inf)
        for i, (_, d, s) in enumerate(segments):
            rows, values = self.postings[d][s if q[d] >= 0 else steps - 1 - s]
            found[rows] += (values - floor[d]) * q[d]
            ahead[d] = s + 1
            left[d] = impact[d, s + 1] if s + 1 < steps else 0.0
            if i % every == every - 1:
                best = np.partition(found, n - k)[n - k]
                possible = np.flatnonzero(found + left.sum() >= best)
                if len(possible) <= 4 * k:
                    break
        else:
            best = np.partition(found, n - k)[n - k]
            possible = np.flatnonzero(found >= best)
        return possible, self.vectors[possible] @ query


def usable(vector: str | Column) -> Column:
    """The vector has entries and all are finite numbers."""
    v = F.col(vector) if isinstance(vector, str) else vector
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(v.isNotNull() & (F.size(v) > 0) & fine, F.lit(False))


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = 16_384, query_rows: int = 4_096) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best of ``candidates`` for each query; both are (vec_id, vector of longs)."""
    queries, candidates = queries.where("vec_id is not null"), candidates.where("vec_id is not null")
    n_blocks = max(1, -(-candidates.count() // block_rows))
    n_parts = max(1, -(-queries.count() // query_rows))

    def keyed(df: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        return df.select(
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>")).alias(other), "vec_id", "vector",
        ).groupBy("block", "part")

    def best(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = [np.zeros((0, 3), np.int64)]
        for size, same in rows.groupby(rows["vector"].map(len)):
            ids, index = same["vec_id"].to_numpy(), ImpactIndex(np.stack(same["vector"].to_list()).astype(np.int64))
            for query_id, q in zip(asked["vec_id"], asked["vector"]):
                if len(q) != size:
                    continue
                at, score = index.top(np.asarray(q, np.int64), k, np.flatnonzero(ids == query_id))
                order = np.lexsort((ids[at], -score))[:k]
                out.append(np.stack([np.full(len(order), query_id), ids[at][order], score[order]], 1))
        return pd.DataFrame(np.concatenate(out), columns=["query_id", "vec_id", "score"])

    found = keyed(queries, "part", n_parts, "block", n_blocks).cogroup(
        keyed(candidates, "block", n_blocks, "part", n_parts)
    ).applyInPandas(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten embeddings with the highest integer inner product for every hundredth embedding."""
    scaled = read_table(spark, base, "embeddings").where(usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")
    )
    return nearest(scaled.where(F.col("vec_id") % 100 == 0), scaled)

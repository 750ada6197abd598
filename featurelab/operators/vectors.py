"""Jobs over dense vectors: spherical k-means word classes and exact cosine nearest neighbours.

Word classes keep only k centres on the driver between rounds (k x D numbers,
bounded by k); each round is one aggregate over the vectors with the centres
inlined as literals, so the plan does not grow with the number of rounds.

Nearest neighbours are exact. Candidates are unit-normalised and shipped to
tasks in blocks of a checked size (a broadcast NumPy matrix); each task scores
its queries against the block with one matrix product and keeps k per query.
With more candidates than one block, blocks are scored in turn and the
per-block winners reduced with a top-k window, so no block ever exceeds the
bound and no pair list is materialised.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import arrays as A
from ..functions.ranking import global_index

MAX_BLOCK_VALUES = 1 << 20  # doubles per block of vectors (8 MB)


def class_centres(assigned: DataFrame, k: int, dim: int, vec: str = "vector") -> list[list[float]]:
    """Unit-length sum of each class's members (an empty or zero-sum class gives a zero centre)."""
    sums = assigned.groupBy("class").agg(*[F.sum(F.get(F.col(vec), F.lit(i))).alias(f"s{i}") for i in range(dim)])
    centres = [[0.0] * dim for _ in range(k)]
    for r in sums.collect():
        v = np.array([r[f"s{i}"] for i in range(dim)], dtype="float64")
        n = float(np.sqrt(v @ v))
        centres[int(r["class"])] = list(v / n) if n > 0 else [0.0] * dim
    return centres


def spherical_kmeans(vectors: DataFrame, k: int = 10, iters: int = 10, id_col: str = "vec_id",
                     vec: str = "vector") -> DataFrame:
    """(id, class): start class = position in id order mod k; each round assigns to the centre of
    largest inner product (lowest class on ties)."""
    dim = vectors.agg(F.max(F.size(vec)).alias("d")).first()["d"] or 0
    base = global_index(vectors.select(id_col, vec), [F.col(id_col)], "_idx")
    assigned = base.select(id_col, vec, (F.col("_idx") % k).cast("int").alias("class"))
    for _ in range(iters):
        centres = class_centres(assigned, k, dim, vec)
        scores = F.transform(A.lit_matrix(centres), lambda c: A.dot(vec, c))
        assigned = base.select(id_col, vec, A.first_argmax(scores).alias("class"))
    return assigned.select(id_col, "class")


def _top_k_block(block: np.ndarray, block_ids: np.ndarray, k: int, id_col: str):
    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            q = np.stack(pdf["_u"].to_numpy()).astype("float64")
            qid = pdf[id_col].to_numpy()
            sims = q @ block.T
            sims[qid[:, None] == block_ids[None, :]] = -np.inf  # a vector is not its own neighbour
            out_q, out_o, out_s = [], [], []
            kk = min(k, block.shape[0])
            for row in range(len(qid)):
                s = sims[row]
                if kk <= 0:
                    continue
                part = np.argpartition(-s, kk - 1)[:kk]
                thr = s[part].min()
                cand = np.nonzero(s >= thr)[0]
                cand = cand[np.isfinite(s[cand])]
                order = np.lexsort((block_ids[cand], -s[cand]))[:kk]
                chosen = cand[order]
                out_q.extend([qid[row]] * len(chosen))
                out_o.extend(block_ids[chosen].tolist())
                out_s.extend(s[chosen].tolist())
            yield pd.DataFrame({id_col: np.array(out_q, dtype="int64"), "other_id": np.array(out_o, dtype="int64"),
                                "cosine": np.array(out_s, dtype="float64")})
    return run


def nearest(vectors: DataFrame, k: int = 10, id_col: str = "vec_id", vec: str = "vector") -> DataFrame:
    """(id, rank, other_id, cosine): the k most cosine-similar other vectors (ties: smaller id).

    Rows fall into blocks by a hash of their id; every pair of blocks meets in one task, which keeps the best k.
    """
    units = vectors.where(A.sq_norm(vec) > 0).select(id_col, A.divided(vec, A.norm(vec)).alias("_u"))
    size = units.agg(F.sum(F.size("_u")).alias("n")).first()["n"] or 0
    n_blocks = max(1, -(-size // MAX_BLOCK_VALUES))
    own, every = F.pmod(F.xxhash64(id_col), F.lit(n_blocks)), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<long>"))
    rows = units.select(id_col, "_u", own.alias("_row"), every.alias("_column")).groupBy("_row", "_column")
    others = units.select(id_col, "_u", own.alias("_column"), every.alias("_row")).groupBy("_row", "_column")

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({id_col: [], "other_id": [], "cosine": []})
        score = _top_k_block(np.stack(right["_u"].to_list()), right[id_col].to_numpy(), k, id_col)
        return pd.concat(score(left[i:i + 512] for i in range(0, len(left), 512)))

    found = rows.cogroup(others).applyInPandas(best, f"{id_col} long, other_id long, cosine double")
    w = Window.partitionBy(id_col).orderBy(F.col("cosine").desc(), F.col("other_id").asc())
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        id_col, F.col("rank").cast("int").alias("rank"), "other_id", "cosine"
    )

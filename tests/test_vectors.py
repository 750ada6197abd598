"""Vector jobs against DuckDB statements and NumPy twins."""

from __future__ import annotations

import numpy as np
import pytest

from featurelab.operators import vectors as V
from featurelab.plans import vectors as P

from .conftest import assert_same


@pytest.mark.parametrize("job,sql", [("nearest_vectors", "COSINE_NEIGHBOURS_SQL"), ("save_word_vectors", "VECTOR_TEXT_SQL")])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(P, job)(spark, base), base, getattr(P, sql))


def _twin_classes(ids, x, k, iters):
    order = np.argsort(ids)
    ids, x = ids[order], x[order]
    cls = np.arange(len(ids)) % k
    for _ in range(iters):
        cent = np.zeros((k, x.shape[1]))
        for c in range(k):
            s = x[cls == c].sum(axis=0)
            n = np.sqrt(s @ s)
            cent[c] = s / n if n > 0 else 0
        cls = np.argmax(x @ cent.T, axis=1)
    return dict(zip(ids.tolist(), cls.tolist()))


@pytest.mark.parametrize("iters", [0, 1, 10])
def test_word_classes_twin(spark, small, iters):
    from featurelab.sources.tables import usable_vectors
    rows = usable_vectors(spark, small).collect()
    ids = np.array([r.vec_id for r in rows])
    x = np.array([r.vector for r in rows])
    got = {r.vec_id: r["class"] for r in P.word_classes(spark, small, k=7, iters=iters).collect()}
    assert got == _twin_classes(ids, x, 7, iters)


def test_nearest_blocks_agree(spark, small, monkeypatch):
    whole = sorted(P.nearest_vectors(spark, small, k=5).collect())
    monkeypatch.setattr(V, "MAX_BLOCK_VALUES", 64 * 37)
    blocked = sorted(P.nearest_vectors(spark, small, k=5).collect())
    assert [(r.vec_id, r.rank, r.other_id) for r in whole] == [(r.vec_id, r.rank, r.other_id) for r in blocked]

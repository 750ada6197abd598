"""Word-vector input jobs against their DuckDB statements and hand-made edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from featurelab.plans import words as P

from .conftest import assert_same


@pytest.mark.parametrize("which", ["small", "odd"])
def test_word_stream_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(P.word_stream(spark, base), base, P.WORD_STREAM_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_vocabulary_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(P.vocab_build(spark, base), base, P.VOCABULARY_SQL)


def test_token_index_and_pieces_match_sql(spark, odd):
    assert_same(P.vocab_lookup(spark, odd), odd, P.TOKEN_INDEX_SQL)
    assert_same(P.sentences(spark, odd), odd, P.SENTENCE_PIECES_SQL)


def test_noise_distribution_matches_sql(spark, odd):
    assert_same(P.negative_distribution(spark, odd), odd, P.NOISE_DISTRIBUTION_SQL)


def _lines(spark, rows):
    t = dt.datetime(2025, 1, 1)
    data = [(i, f, n, line, t + dt.timedelta(seconds=s)) for i, f, n, line, s in rows]
    return spark.createDataFrame(data, "line_id long, file_name string, line_no long, line string, loaded_at timestamp")


def test_negative_samples_never_hit_centre(spark, small):
    ns = P.negative_samples(spark, small, k=3, seed=5)
    pairs = P.context_pairs(spark, small, seed=5)
    joined = ns.join(pairs, ["line_id", "sent_id", "chunk", "center_pos", "context_pos"])
    assert joined.where(F.col("noise") == F.col("center")).count() == 0
    assert ns.count() <= pairs.count() * 3

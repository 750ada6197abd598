"""Word pairs by company and phrases, against dense or sequential plain versions."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from featurelab.operators import company, phrases
from featurelab.plans import words as P


def plain_partners(pieces, vocabulary, reach=5):
    words = sorted(vocabulary)
    at = {w: i for i, w in enumerate(words)}
    n = np.zeros((len(words), len(words)))
    for piece in pieces:
        for i, a in enumerate(piece):
            for j in range(max(0, i - reach), min(len(piece), i + reach + 1)):
                if i != j:
                    n[at[a], at[piece[j]]] += 1
    one = n.sum(1)
    with np.errstate(divide="ignore", invalid="ignore"):
        weight = np.nan_to_num(np.maximum(0, np.log(n * n.sum() / np.outer(one, one))), neginf=0.0)
        similar = weight @ weight.T / np.outer(*[np.linalg.norm(weight, axis=1)] * 2)
    similar = np.nan_to_num(similar)
    np.fill_diagonal(similar, 0)
    out = {}
    for w, row in zip(words, similar):
        top = row.max()
        out[w] = (words[int((row >= top - 1e-9).argmax())] if top > 0 else None, top)
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_partners_equal_a_dense_version(spark, request, which):
    base = request.getfixturevalue(which)
    pieces = [r.words for r in P.sentences(spark, base).collect()]
    vocabulary = [r.word for r in P.vocab_build(spark, base).where("idx >= 1").collect()]
    want = plain_partners(pieces, vocabulary)
    found = {r.word: (r.partner, r.similarity) for r in P.word_vectors_planted_pairs(spark, base).collect()}
    assert found.keys() == want.keys()
    for word, (partner, similarity) in want.items():
        assert found[word][0] == partner and found[word][1] == pytest.approx(similarity, abs=1e-9)


def test_blocks_do_not_change_partners(spark):
    rng = np.random.default_rng(2)
    rows = [(int(a), int(b), float(rng.random())) for a in range(50) for b in rng.choice(40, 6, replace=False)]
    weights = spark.createDataFrame(rows, "a int, b int, weight double")
    whole, cut = ({r.a: (r.partner, round(r.similarity, 9)) for r in company.most_similar(weights, 50, size).collect()} for size in (64, 7))
    assert whole == cut and len(whole) == 50


def plain_phrases(sentences, min_count, threshold):
    n = Counter(w for s in sentences for w in s)
    joint = Counter(pair for s in sentences for pair in zip(s, s[1:]))
    total = sum(n.values())
    fits = {(a, b) for (a, b), k in joint.items() if min(n[a], n[b]) >= min_count and (k - min_count) * total / (n[a] * n[b]) > threshold}
    out = []
    for s in sentences:
        words, i = [], 0
        while i < len(s):
            pair = tuple(s[i : i + 2])
            words.append("_".join(pair) if pair in fits else s[i])
            i += 2 if pair in fits else 1
        out.append((" ".join(words), len(s) - len(words)))
    return out


def test_phrases_equal_a_sequential_version(spark):
    rng = np.random.default_rng(3)
    texts = [list(rng.choice(["a", "b", "c", "d", "e_f", "g"], rng.integers(0, 12))) for _ in range(300)] + [["new", "york"] * 4, ["new", "new", "york"]] * 9 + [[]]
    texts = [[str(w) for w in s] for s in texts]
    sentences = spark.createDataFrame([(i // 3, i % 3, s) for i, s in enumerate(texts)], "line_id long, sent_id int, words array<string>")
    for min_count, threshold in ((5, 1.0), (5, 10.0), (1, 0.5)):
        table = phrases.phrase_table(sentences, min_count, threshold)
        found = phrases.join_phrases(sentences, table).orderBy("line_id", "sent_id").collect()
        assert [(r.text, r.n_phrases) for r in found] == plain_phrases(texts, min_count, threshold)


def test_phrases_of_the_corpus(spark, small, tmp_path):
    found = P.corpus_phrases(spark, small, out_dir=str(tmp_path))
    sentences = P.word_stream(spark, small).where("word = '</s>'").count()
    assert found.count() == sentences == found.select("line_id", "sent_id").distinct().count()
    table = spark.read.parquet(str(tmp_path / "phrases"))
    assert table.columns == ["a", "b", "n", "score"]
    assert not math.isnan(table.agg({"score": "sum"}).first()[0] or 0.0)

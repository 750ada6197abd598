"""Toxicity scores from a factorization machine over hashed terms.

A term is a word, one of its beginnings, or a beginning with the number of letters after
it (so that inflected and compound forms count), hashed to 2^18 buckets. All labelled
documents are counted to find the buckets that differ most between toxic and other
texts; over those, a second-order factorization machine learns a weight per term and a
short vector per term whose products score pairs, such as an insult next to a group's
name. Only the fit uses a sample: at most ``max_fit_rows`` labelled documents.

Scores depend on the text alone. Defined cases: null and empty texts hold no term and get
the score of the bias; labels that are null or whose document is absent are ignored, a
document labelled twice counts as toxic if either label says so; without labels of both
kinds every score is the share of toxic labels (0 without labels).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.draws import hash64
from featurelab.session import with_small_side
from featurelab.sources.tables import read_table

BUCKETS = 1 << 18
BEGINNINGS = (4, 5, 6, 7)
REMEMBERED_WORDS = 300_000


def terms_of(word: str) -> tuple[int, ...]:
    """Buckets of a word and its beginnings, without case and outer punctuation; none for words without letters."""
    w = "".join(c for c in word.lower() if c.isalpha())
    if not w:
        return ()
    parts = [w] + [p for n in BEGINNINGS if len(w) >= n for p in (f"^{w[:n]}", f"^{w[:n]}+{(len(w) - n + 1) // 2}")]
    return tuple({zlib.crc32(p.encode()) % BUCKETS for p in parts})


class TermReader:
    """Distinct buckets of texts, limited to ``kept`` (bucket -> column) where given; remembers frequent words."""

    def __init__(self, kept: dict[int, int] | None = None):
        self.kept, self.known = kept, {}

    def __call__(self, text: str | None) -> list[int]:
        found: set[int] = set()
        known, kept = self.known, self.kept
        for word in set((text or "").split()):
            terms = known.get(word)
            if terms is None:
                terms = terms_of(word)
                if kept is not None:
                    terms = tuple(kept[t] for t in terms if t in kept)
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                known[word] = terms
            if terms:
                found.update(terms)
        return sorted(found)


def _counts(batches):
    """Documents per (bucket, label) of one partition."""
    import pyarrow as pa

    read, counts = TermReader(), np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic, read(text)] += 1
    used = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_pydict({"term": used, "other": counts[0, used], "toxic": counts[1, used]})


def distinctive_terms(labelled: DataFrame, n_terms: int, min_errors: float = 5.0) -> list[int]:
    """At most ``n_terms`` buckets whose shares of toxic and other documents differ most, by ``min_errors`` standard errors or more."""
    n = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        return []
    seen = F.col("other") + F.col("toxic")
    spread = F.sqrt((seen / (n[0] + n[1])) * F.lit(1 / n[0] + 1 / n[1]))
    score = F.abs(F.col("toxic") / n[1] - F.col("other") / n[0]) / spread
    counts = labelled.select("text", "toxic").mapInArrow(_counts, "term long, other long, toxic long").groupBy("term").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")
    )
    top = counts.where((seen >= 3) & (score >= min_errors)).orderBy(score.desc(), "term").limit(n_terms)
    return [r["term"] for r in top.select("term").collect()]


class FactorizationMachine:
    """Logistic second-order factorization machine on sets of terms, fitted by Adam on minibatches."""

    def __init__(self, n_terms: int, size: int = 8, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.bias = np.zeros(1)
        self.weights = np.zeros(n_terms)
        self.factors = draw.normal(0, 0.01, (n_terms, size))

    def margins(self, x: np.ndarray) -> np.ndarray:
        sums = x @ self.factors
        return self.bias + x @ self.weights + 0.5 * ((sums**2).sum(1) - x @ (self.factors**2).sum(1))

    def fit(self, rows: list[list[int]], y: np.ndarray, steps: int = 900, batch: int = 256, rate: float = 0.02,
            l2: float = 2e-4, seed: int = 5) -> FactorizationMachine:
        draw = np.random.default_rng(seed)
        share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
        self.bias[:] = np.log(share / (1 - share))
        params = (self.bias, self.weights, self.factors)
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        while step < steps:
            order = draw.permutation(len(rows))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                x = np.zeros((len(chosen), len(self.weights)))
                for i, r in enumerate(chosen):
                    x[i, rows[r]] = 1.0
                error = (1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30))) - y[chosen]) / len(chosen)
                pairs = x.T @ (error[:, None] * (x @ self.factors)) - (x.T @ error)[:, None] * self.factors
                gradients = (np.array([error.sum()]), x.T @ error + l2 * self.weights, pairs + l2 * self.factors)
                step += 1
                for p, g, m, v in zip(params, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, terms: list[int]) -> float:
        f = self.factors[terms]
        margin = self.bias[0] + self.weights[terms].sum() + 0.5 * ((f.sum(0) ** 2).sum() - (f**2).sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, n_terms: int = 2048, max_fit_rows: int = 20_000, seed: int = 5) -> tuple[
    dict[int, int], FactorizationMachine
]:
    """Terms (bucket -> column) and machine learnt from (doc_id, toxic); all labels are counted, at most ``max_fit_rows`` fitted."""
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labelled = docs.select("doc_id", "text").join(with_small_side(known, 1 << 22), "doc_id")
    kept = {t: i for i, t in enumerate(distinctive_terms(labelled, n_terms))}
    n = known.count()
    share = min(1.0, max_fit_rows / max(n, 1))
    sample = labelled.where(F.pmod(hash64(seed, "doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def columns(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = TermReader(kept)
        for part in texts:
            yield part.map(read)

    rows = sample.select("toxic", F.pandas_udf(columns, "array<int>")("text").alias("terms")).collect()
    machine, y = FactorizationMachine(len(kept), seed=seed), np.array([r["toxic"] for r in rows], float)
    if kept and 0 < y.sum() < len(y):
        machine.fit([list(r["terms"]) for r in rows], y, seed=seed)
    else:
        share = np.clip(y.mean() if len(y) else 0.0, 1e-12, 1 - 1e-12)
        machine.bias[:] = np.log(share / (1 - share))
    return kept, machine


def toxicity(text: str | Column, model: tuple[dict[int, int], FactorizationMachine]) -> Column:
    """Column with the score (0 to 1) of a text under a fitted model."""
    kept, machine = model

    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = TermReader(kept)
        for part in texts:
            yield pd.Series([machine.score(read(t)) for t in part], dtype="float64")

    return F.pandas_udf(scores, "double")(text)


def third(doc_id: str | Column) -> Column:
    """Remainder by three of the CRC-32 of the id as text; null ids count as 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3, F.lit(0))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return docs.where(toxicity("text", fit(docs, labels)) < threshold)


def toxicity_scores(spark: SparkSession, base: str, threshold: float = 0.7) -> DataFrame:
    """Score of every document by a model that has seen two thirds of the labels; the others are held out."""
    docs, labels = read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "labels")
    model = fit(docs, labels.where(third("doc_id") != 1))
    return docs.select("doc_id", (third("doc_id") == 1).alias("held_out"), toxicity("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )

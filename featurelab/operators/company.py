"""Words by the company they keep: co-occurrence weights and each word's most similar other word.

``cooccurrences`` counts neighbours within a piece with array functions, one direction only, so half the pairs are
shuffled. Weights are the positive logarithms of how much more often than by chance two words meet.

``most_similar`` compares all words exactly. Words are cut into blocks, and every two blocks meet in one task that holds
both as inverted lists: per neighbour, the words that have it. Only words that share a neighbour are multiplied, and a
frequent neighbour's list is spread over as many tasks as there are pairs of blocks. The work grows with the
square of the vocabulary, not with the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import with_small_side

BLOCK_WORDS = 2048
TIE = 1e-9
ENTRY = np.dtype([("neighbour", "<i4"), ("word", "<i4"), ("weight", "<f8")])


def cooccurrences(pieces: DataFrame, reach: int = 5) -> DataFrame:
    """(a, b, n): ordered pairs of different positions at most ``reach`` apart in ``words`` that hold a and b."""
    n = F.size("words")
    pairs = F.flatten(F.array(*[
        F.arrays_zip(F.slice("words", F.lit(1), F.greatest(n - d, F.lit(0))).alias("a"), F.slice("words", F.lit(d + 1), F.greatest(n - d, F.lit(0))).alias("b"))
        for d in range(1, reach + 1)
    ]))
    met = pieces.where(n > 1).select(F.explode(pairs).alias("p")).select(F.least("p.a", "p.b").alias("a"), F.greatest("p.a", "p.b").alias("b"))
    counted = met.groupBy("a", "b").agg(F.count("*").alias("n"))
    directions = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b", (2 * F.col("n")).alias("n")))).otherwise(
        F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n")))
    return counted.select(F.explode(directions).alias("d")).select("d.*")


def company_weights(counts: DataFrame) -> DataFrame:
    """(a, b, weight) where a and b meet more often than by chance: ln(n(a,b) N / (n(a) n(b))), each word's weights at unit length."""
    totals = counts.groupBy("a").agg(F.sum("n").alias("total"))
    everything = float(totals.agg(F.sum("total")).first()[0] or 0)
    other = totals.select(F.col("a").alias("b"), F.col("total").alias("other"))
    weight = F.log(F.col("n") * F.lit(everything) / (F.col("total") * F.col("other")))
    weighted = counts.join(with_small_side(totals), "a").join(with_small_side(other), "b").select("a", "b", weight.alias("weight")).where("weight > 0")
    lengths = weighted.groupBy("a").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weighted.join(with_small_side(lengths), "a").select("a", "b", (F.col("weight") / F.col("length")).alias("weight"))


def _packed(rows: pd.DataFrame) -> pd.DataFrame:
    """A block's inverted lists, sorted by neighbour, as one binary value."""
    entries = np.rec.fromarrays([rows["b"], rows["a"], rows["weight"]], dtype=ENTRY)
    return pd.DataFrame({"block": [int(rows["block"].iloc[0])], "entries": [np.sort(entries, order=["neighbour", "word"]).tobytes()]})


def block_products(one: np.ndarray, two: np.ndarray, first_one: int, first_two: int, size: int) -> np.ndarray:
    """Inner products of the words of two blocks, neighbour by neighbour."""
    found = np.zeros((size, size))
    shared, at, to = np.intersect1d(one["neighbour"], two["neighbour"], return_indices=True)
    ends, stops = (np.searchsorted(x["neighbour"], shared, "right") for x in (one, two))
    for a, b, c, d in zip(at, ends, to, stops):
        found[np.ix_(one["word"][a:b] - first_one, two["word"][c:d] - first_two)] += np.outer(one["weight"][a:b], two["weight"][c:d])
    return found


def _best_of(similar: np.ndarray, first_row: int, first_column: int) -> pd.DataFrame:
    """(a, partner, similarity) per row: its highest value, the first column among equals."""
    top = similar.max(1)
    rows = np.flatnonzero(top > 0)
    column = (similar[rows] >= top[rows, None] - TIE).argmax(1)
    return pd.DataFrame({"a": rows + first_row, "partner": column + first_column, "similarity": similar[rows, column]})


def most_similar(weights: DataFrame, n_words: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(a, partner, similarity) for words numbered from 0 by ``a`` in ``weights``; ties within 1e-9 go to the smaller number."""
    blocks = max(1, -(-n_words // block_words))
    packed = weights.withColumn("block", F.floor(F.col("a") / block_words).cast("int")).groupBy("block").applyInPandas(_packed, "block int, entries binary")
    met = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "entries")

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        i, j = int(rows["i"].iloc[0]), int(rows["j"].iloc[0])
        lists = {b: np.frombuffer(e, ENTRY) for b, e in zip(rows["block"], rows["entries"])}
        if i not in lists or j not in lists:
            return pd.DataFrame({"a": [], "partner": [], "similarity": []})
        similar = block_products(lists[i], lists[j], i * block_words, j * block_words, block_words)
        if i == j:
            np.fill_diagonal(similar, 0)
            return _best_of(similar, i * block_words, j * block_words)
        return pd.concat([_best_of(similar, i * block_words, j * block_words), _best_of(similar.T, j * block_words, i * block_words)])

    found = met.groupBy("i", "j").applyInPandas(best, "a long, partner long, similarity double")
    highest = found.groupBy("a").agg(F.max("similarity").alias("top"), F.collect_list(F.struct("partner", "similarity")).alias("all"))  # one entry per block
    tied = F.filter("all", lambda x: x["similarity"] >= F.col("top") - TIE)
    return highest.select("a", F.array_min(tied).alias("p")).select("a", "p.partner", "p.similarity")

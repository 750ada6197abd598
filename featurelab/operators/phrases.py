"""Phrases: neighbouring words that occur together far more often than by chance, joined into one token.

Pairs are scored from grouped counts. In a sentence only every second position of an unbroken run of phrase pairs is
joined, since a joined word takes no further part; the place in the run is enough to tell which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import with_small_side

SENTENCE = ["line_id", "sent_id"]


def _neighbours(sentences: DataFrame) -> DataFrame:
    """(line_id, sent_id, pos, a, b) for every word but the last of each sentence and the one after it."""
    n = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("words", F.lit(1), n).alias("a"), F.slice("words", F.lit(2), n).alias("b"))
    return sentences.select(*SENTENCE, F.posexplode(pairs).alias("pos", "p")).select(*SENTENCE, "pos", "p.a", "p.b")


def phrase_table(sentences: DataFrame, min_count: int = 5, threshold: float = 10.0) -> DataFrame:
    """(a, b, n, score) of the pairs that score above ``threshold``: (n(a,b) - min_count) T / (n(a) n(b))."""
    words = sentences.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    total = words.agg(F.sum("n")).first()[0] or 0
    known = words.where(F.col("n") >= min_count)
    joint = _neighbours(sentences).groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") > min_count)
    first, second = (with_small_side(known.select(F.col("word").alias(c), F.col("n").alias(f"n_{c}"))) for c in ("a", "b"))
    score = (F.col("n") - min_count) * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))
    return joint.join(first, "a").join(second, "b").select("a", "b", "n", score.alias("score")).where(F.col("score") > threshold)


def join_phrases(sentences: DataFrame, phrases: DataFrame) -> DataFrame:
    """(line_id, sent_id, text, n_phrases): sentences with their phrases joined by '_', from left to right."""
    in_order = Window.partitionBy(*SENTENCE).orderBy("pos")
    hits = _neighbours(sentences).join(with_small_side(phrases.select("a", "b")), ["a", "b"]).select(
        *SENTENCE, "pos", (F.col("pos") - F.row_number().over(in_order)).alias("run"))
    start = F.min("pos").over(Window.partitionBy(*SENTENCE, "run"))
    joined = hits.withColumn("start", start).where((F.col("pos") - F.col("start")) % 2 == 0).groupBy(*SENTENCE).agg(F.collect_set("pos").alias("joined"))
    last = F.size("words") - 1
    parts = F.transform("words", lambda w, i: F.concat(
        w, F.when(i == last, "").when(F.coalesce(F.array_contains("joined", i), F.lit(False)), "_").otherwise(" ")))
    return sentences.join(joined, SENTENCE, "left").select(
        *SENTENCE, F.array_join(parts, "").alias("text"), F.when(F.col("joined").isNull(), 0).otherwise(F.size("joined")).alias("n_phrases"))

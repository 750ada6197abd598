"""Word-vector jobs over ``corpus_lines``: tokens, vocabulary and training inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions.ranking import global_index
from ..operators import company, phrases
from ..operators import words as W
from ..sources import textfiles
from ..sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "corpus_lines").select("line_id", "file_name", "line_no", "line", "loaded_at")


def word_stream(spark: SparkSession, base: str) -> DataFrame:
    """Positioned tokens with sentence-end markers, one row per token."""
    return W.word_stream(_lines(spark, base))


def _vocab(spark: SparkSession, base: str, min_count: int) -> DataFrame:
    counts = session.cut_lineage(W.word_counts(W.word_stream(_lines(spark, base))))  # ranking reads them several times
    return W.rank_vocabulary(counts, min_count=min_count)


def vocab_build(spark: SparkSession, base: str, min_count: int = 5, out_dir: str | None = None) -> DataFrame:
    """Ranked vocabulary (idx, word, cn); also written as a 'word count' text file."""
    vocab = session.cut_lineage(_vocab(spark, base, min_count))
    target = out_dir or session.output_dir(spark, "vocab_build")
    if target:
        textfiles.save_vocab(vocab, f"{target}/vocab.txt")
    return vocab


def vocab_lookup(spark: SparkSession, base: str, min_count: int = 5) -> DataFrame:
    """Every token with its vocabulary index (-1 when unknown, 0 for the marker)."""
    tokens = W.word_stream(_lines(spark, base))
    vocab = _vocab(spark, base, min_count)
    return W.lookup(tokens, vocab).select("line_id", "sent_id", "pos", "word", "idx")


def _known(spark: SparkSession, base: str, min_count: int) -> tuple[DataFrame, DataFrame]:
    tokens = W.word_stream(_lines(spark, base)).where(F.col("word") != W.MARKER)
    vocab = session.cut_lineage(_vocab(spark, base, min_count))
    known = W.lookup(tokens, vocab).where(F.col("idx") >= 1)
    return known, vocab


def sentences(spark: SparkSession, base: str, min_count: int = 5, max_len: int = W.MAX_SENTENCE) -> DataFrame:
    """Training sentences of known words, cut into pieces of at most ``max_len`` words."""
    known, _ = _known(spark, base, min_count)
    return W.sentence_pieces(known, max_len=max_len)


def subsample_tokens(spark: SparkSession, base: str, sample: float = 1e-3, seed: int = 1,
                     min_count: int = 5) -> DataFrame:
    """Known tokens thinned by the frequent-word keep probability."""
    known, vocab = _known(spark, base, min_count)
    return W.subsample(known, vocab, sample=sample, seed=seed).select("line_id", "sent_id", "pos", "word")


def context_pairs(spark: SparkSession, base: str, window: int = 5, seed: int = 1, min_count: int = 5) -> DataFrame:
    """Centre/context pairs within a random reduced window of each sentence piece."""
    known, _ = _known(spark, base, min_count)
    return W.context_pairs(W.sentence_pieces(known), window=window, seed=seed)


def negative_distribution(spark: SparkSession, base: str, power: float = 0.75, min_count: int = 5) -> DataFrame:
    """Noise-word distribution p ~ cn^power with its running total over idx."""
    vocab = session.cut_lineage(_vocab(spark, base, min_count))
    return W.noise_distribution(vocab, power=power)


def negative_samples(spark: SparkSession, base: str, k: int = 5, seed: int = 1, window: int = 5,
                     min_count: int = 5) -> DataFrame:
    """k noise words per context pair drawn from the noise distribution."""
    known, vocab = _known(spark, base, min_count)
    pairs = W.context_pairs(W.sentence_pieces(known), window=window, seed=seed)
    dist = session.cut_lineage(W.noise_distribution(vocab))
    return W.negative_samples(pairs, dist, k=k, seed=seed + 1)


def corpus_phrases(spark: SparkSession, base: str, min_count: int = 5, threshold: float = 10.0, out_dir: str | None = None) -> DataFrame:
    """Every sentence with its phrases joined into single tokens; the phrases are also written as a table."""
    words = W.latest_lines(_lines(spark, base)).select("line_id", F.posexplode(W.sentence_words(F.col("line"))).alias("sent_id", "words"))
    sentences = session.cut_lineage(words.withColumn("words", F.slice("words", F.lit(1), F.size("words") - 1)))  # without the marker
    target = f"{out_dir or session.output_dir(spark, 'corpus_phrases')}/phrases"
    phrases.phrase_table(sentences, min_count, threshold).write.mode("overwrite").parquet(target)
    return phrases.join_phrases(sentences, spark.read.parquet(target))


def word_vectors_planted_pairs(spark: SparkSession, base: str, min_count: int = 5, reach: int = 5) -> DataFrame:
    """For every vocabulary word the word used in the most similar company; trained word vectors can be checked against these pairs."""
    known, vocab = _known(spark, base, min_count)
    ids = session.cut_lineage(global_index(vocab.where("idx >= 1").select("word", F.col("idx").alias("rank")), [F.col("word").asc()], "id"))
    numbered = known.join(session.with_small_side(ids.select(F.col("rank").alias("idx"), "id")), "idx").withColumn("word", F.col("id").cast("int"))
    counts = session.cut_lineage(company.cooccurrences(W.sentence_pieces(numbered), reach))
    found = company.most_similar(company.company_weights(counts), ids.count())
    partners = ids.select(F.col("id").alias("partner"), F.col("word").alias("_partner"))
    return ids.join(found.withColumnRenamed("a", "id"), "id", "left").join(partners, "partner", "left").select(
        "word", F.col("_partner").alias("partner"), F.coalesce(F.least("similarity", F.lit(1.0)), F.lit(0.0)).alias("similarity"))


# DuckDB statements stating what the jobs above return, over the raw tables as views.
_TOKENS_CTE = r"""
dedup AS (
  SELECT line_id, line FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at DESC, line_id DESC) AS rn
    FROM corpus_lines) WHERE rn = 1
),
sents AS (
  SELECT line_id, unnest(parts) AS s, generate_subscripts(parts, 1) - 1 AS sent_id
  FROM (SELECT line_id, string_split(replace(line, chr(13), ''), chr(10)) AS parts FROM dedup)
),
toklists AS (
  SELECT line_id, sent_id,
         list_append(list_transform(list_filter(regexp_split_to_array(s, '[ \t]'), lambda x: x <> ''),
                                    lambda x: substring(x, 1, 98)), '</s>') AS ws
  FROM sents
),
toks AS (
  SELECT line_id, sent_id::INT AS sent_id, (generate_subscripts(ws, 1) - 1)::INT AS pos, unnest(ws) AS word
  FROM toklists
)"""

_VOCAB_CTE = _TOKENS_CTE + r""",
counts AS (SELECT word, count(*) AS cn FROM toks GROUP BY word),
vocab AS (
  SELECT (row_number() OVER (ORDER BY (word = '</s>') DESC, cn DESC, word)
          - CASE WHEN EXISTS (SELECT 1 FROM counts WHERE word = '</s>') THEN 1 ELSE 0 END)::INT AS idx,
         word, cn
  FROM counts WHERE cn >= 5 OR word = '</s>'
)"""

WORD_STREAM_SQL = "WITH " + _TOKENS_CTE + "\nSELECT line_id, sent_id, pos, word FROM toks"

WORD_COUNTS_SQL = "WITH " + _TOKENS_CTE + "\nSELECT word, count(*) AS cn FROM toks GROUP BY word"

VOCABULARY_SQL = "WITH " + _VOCAB_CTE + "\nSELECT idx, word, cn FROM vocab"

TOKEN_INDEX_SQL = "WITH " + _VOCAB_CTE + r"""
SELECT t.line_id, t.sent_id, t.pos, t.word, coalesce(v.idx, -1)::INT AS idx
FROM toks t LEFT JOIN vocab v ON t.word = v.word"""

SENTENCE_PIECES_SQL = "WITH " + _VOCAB_CTE + r""",
known AS (SELECT t.line_id, t.sent_id, t.pos, t.word FROM toks t JOIN vocab v ON t.word = v.word WHERE v.idx >= 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY line_id, sent_id ORDER BY pos) - 1 AS k FROM known)
SELECT line_id, sent_id, (k // 1000)::INT AS chunk, list(word ORDER BY pos) AS words, count(*)::INT AS n_words
FROM numbered GROUP BY line_id, sent_id, k // 1000"""

NOISE_DISTRIBUTION_SQL = "WITH " + _VOCAB_CTE + r"""
SELECT idx, word, pow(cn, 0.75) / sum(pow(cn, 0.75)) OVER () AS p,
       sum(pow(cn, 0.75)) OVER (ORDER BY idx) / sum(pow(cn, 0.75)) OVER () AS cdf
FROM vocab"""

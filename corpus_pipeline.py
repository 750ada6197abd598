"""From raw documents to token ids: drop toxic texts, near-copies and secrets, mix the sources, encode.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes each result
as Parquet to the session's shared folder and reads it back as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm import bpe, mixing, near_copies, secrets, toxicity
from featurelab.session import output_dir
from featurelab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_copies.without_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, source, n_tokens, ids): ids as little-endian unsigned 32-bit integers."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    encoded = docs.select("doc_id", "source", bpe.token_ids("text", rank_file).alias("ids"))
    return encoded.select("doc_id", "source", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    folder = output_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

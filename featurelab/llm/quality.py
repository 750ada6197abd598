"""Quality by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model counts runs of up to five characters (white space as one blank), which
works for any language without a word list. Counts, continuation counts, discounts
and back-off weights are grouped sums and joins over sharded tables. The finished model is written as
sorted shards in the shared folder; a task joins the distinct runs of its documents with one
shard at a time, so neither texts nor the whole model are moved or held.

A hash of the id deals the documents into two folds, and each fold is scored by a model of the trusted
documents in the other, so that trusted and other documents are equally new to it. A document is kept if
its perplexity is at most the ``quantile`` of the trusted documents of its language; a language with
fewer than 30 of them uses that of all trusted ones.

Defined cases: null and empty texts have perplexity null and are not kept; a null language is
a language of its own; null labels are not trusted; without trusted text every perplexity is null and
nothing is kept; with trusted text in one fold only, its model scores both; repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.files import mapped, new_file
from featurelab.session import cut_lineage, output_dir, with_small_side
from featurelab.sources.tables import read_table

ORDER, BITS = 5, 12
CHUNK_CHARS, TASK_CHARS = 4_000_000, 32_000_000
SHARD_ROWS = 4_000_000
FEWEST = 30


def runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(run that ends at each character, number of characters per text); a run packs five characters, 12 bits each.

    Each text is preceded by zeros. Characters from 4095 on share 2,048 classes.
    """
    cleaned = [" ".join(t.split()) for t in texts]
    lengths = np.array([len(t) for t in cleaned], np.int64)
    joined = ("\0" * (ORDER - 1)).join(["", *cleaned])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    codes = np.where(codes < 4095, codes, 2048 + codes * 40503 % 2047)
    packed = np.zeros(len(codes), np.int64)
    for back in range(ORDER):
        packed[back:] |= codes[: len(codes) - back] << (BITS * back)
    inside = np.repeat(np.arange(len(lengths)), lengths)
    return packed[np.arange(len(inside)) + (ORDER - 1) * (inside + 1)], lengths


def _chunks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with about CHUNK_CHARS characters each."""
    for batch in batches:
        texts, start, size = [], 0, 0
        for i, text in enumerate(batch.column(column)):
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= CHUNK_CHARS or i == len(batch) - 1:
                yield batch.slice(start, len(texts)), texts
                texts, start, size = [], i + 1, 0


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(run, n0, n1): how often runs occur in the texts of either fold, from (text, fold)."""
    keys, counts = np.zeros(0, np.int64), np.zeros((0, 2), np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts[:, 0]), pa.array(counts[:, 1])], names=["run", "n0", "n1"])

    for batch, texts in _chunks(batches, 0):
        found, lengths = runs(texts)
        fold = np.repeat(batch.column(1).to_numpy(), lengths)
        merged, at = np.unique(np.concatenate([keys, found]), return_inverse=True)
        more = np.bincount(2 * at[len(keys) :] + fold, minlength=2 * len(merged)).reshape(-1, 2)
        more[at[: len(keys)]] += counts
        keys, counts = merged, more
        if len(keys) > SHARD_ROWS:
            yield rows()
            keys, counts = keys[:0], counts[:0]
    yield rows()


def run_counts(texts: DataFrame) -> DataFrame:
    """(run, n0, n1) over all of ``texts`` (text, fold: 0 or 1).

    Every task passes on each of its runs once, so small partitions are joined to tasks of ``TASK_CHARS`` characters first.
    """
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, -(-chars // TASK_CHARS))
    counted = texts.coalesce(int(tasks)).mapInArrow(_counted, "run long, n0 long, n1 long")
    return cut_lineage(counted.groupBy("run").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))


def _discounts(counts: DataFrame) -> list[float]:
    """Discounts for counts of one, two, and three or more, from how many runs occur one to four times."""
    n = [0, *counts.agg(*[F.sum((F.col("n") == i).cast("long")) for i in (1, 2, 3, 4)]).first()]
    if not all(n[1:]):
        return [0.5, 0.75, 0.9]
    y = n[1] / (n[1] + 2 * n[2])
    return [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.01), i - 0.01) for i in (1, 2, 3)]


def fit(counted: DataFrame) -> list[DataFrame]:
    """Per order from 1 to 5: (run, p, back) with the probability of the last character after the others, and the
    weight that the run as a context gives to the next lower order, from ``counted`` (run, n) of runs of five."""
    counts = [counted]
    for order in range(ORDER - 1, 0, -1):  # lower orders count how many different characters precede a run
        shorter = F.col("run").bitwiseAND(F.lit((1 << BITS * order) - 1))
        counts.insert(0, cut_lineage(counts[0].groupBy(shorter.alias("run")).agg(F.count("*").alias("n"))))
    classes = counts[0].count()
    tables: list[DataFrame] = []
    for order, table in enumerate(counts, 1):
        d = _discounts(table)
        cut = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        context = F.shiftright("run", BITS)
        around = table.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("back"))
        found = table.withColumn("context", context).join(around, "context").withColumn("own", (F.col("n") - cut) / F.col("total"))
        if order == 1:
            p = found.select("run", (F.col("own") + F.col("back") / classes).alias("p"))
        else:
            lower = tables[-1].select(F.col("run").alias("_lower"), F.col("p").alias("_p"))
            p = found.withColumn("_lower", F.col("run").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1))).join(lower, "_lower").select(
                "run", (F.col("own") + F.col("back") * F.col("_p")).alias("p"))
            tables[-1] = tables[-1].join(around.select(F.col("context").alias("run"), "back"), "run", "full")
        tables.append(cut_lineage(p))
    tables[-1] = tables[-1].withColumn("back", F.lit(None).cast("double"))
    return tables


def write_model(tables: list[DataFrame], folder: str) -> list[list[str]]:
    """Write each order as shards sorted by run; returns the shard files per order."""
    files = []
    for order, table in enumerate(tables, 1):

        def written(batches: Iterator[pa.RecordBatch], order: int = order) -> Iterator[pa.RecordBatch]:
            parts = [np.rec.fromarrays([b.column(i).to_numpy(zero_copy_only=False) for i in range(3)], dtype=ENTRY) for b in batches if len(b)]
            if parts:
                rows = np.concatenate(parts)
                name = f"{folder}/order-{order}-{rows['run'][0]:016x}.bin"
                with new_file(name) as out:
                    out.write(rows.tobytes())
                yield pa.RecordBatch.from_pydict({"file": [name]})

        shards = max(1, -(-table.count() // SHARD_ROWS))
        ordered = table.select("run", F.log("p").alias("p"), F.log("back").alias("back")).repartitionByRange(shards, "run")
        files.append(sorted(r["file"] for r in ordered.sortWithinPartitions("run").mapInArrow(written, "file string").collect()))
    return files


ENTRY = np.dtype([("run", "<i8"), ("p", "<f4"), ("back", "<f4")])


def _looked_up(files: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability and log back-off weight of each key, not-a-number where the order lacks it."""
    p, back = np.full(len(keys), np.nan), np.full(len(keys), np.nan)
    for file in files:
        shard = mapped(file, ENTRY)
        runs_of = np.ascontiguousarray(shard["run"])
        at = np.minimum(np.searchsorted(runs_of, keys), len(runs_of) - 1)
        hit = runs_of[at] == keys
        p[hit], back[hit] = shard["p"][at[hit]], shard["back"][at[hit]]
    return p, back


def log_probabilities(files: list[list[str]], keys: np.ndarray) -> np.ndarray:
    """Log probability of each run's last character after the four before it."""
    lowest, _ = _looked_up(files[0], keys & ((1 << BITS) - 1))
    out = np.where(np.isnan(lowest), np.log(1e-6), lowest)
    for order in range(2, ORDER + 1):
        own, _ = _looked_up(files[order - 1], keys & ((1 << BITS * order) - 1))
        _, back = _looked_up(files[order - 2], (keys >> BITS) & ((1 << BITS * (order - 1)) - 1))
        out = np.where(np.isnan(own), out + np.nan_to_num(back), own)
    return out


def with_perplexity(docs: DataFrame, files: list[list[str]]) -> DataFrame:
    """(doc_id, lang, perplexity) of (doc_id, lang, text)."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _chunks(batches, 2):
            found, lengths = runs(texts)
            keys, at = np.unique(found, return_inverse=True)
            logs = log_probabilities(files, keys)[at] if files[0] else np.zeros(len(at))
            sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), logs, len(lengths))
            blank = (lengths == 0) | (not files[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.exp(-sums / np.maximum(lengths, 1)), mask=blank)],
                names=["doc_id", "lang", "perplexity"])

    return docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(scored, "doc_id long, lang string, perplexity double")


def judged(docs: DataFrame, trusted_ids: DataFrame, folder: str, quantile: float = 0.995) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, kept) of (doc_id, lang, text) by models of the documents in ``trusted_ids``."""
    trusted_ids = with_small_side(trusted_ids.select("doc_id").distinct(), 1 << 22)
    fold = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(2))
    learnt = run_counts(docs.join(trusted_ids, "doc_id", "left_semi").select("text", fold.cast("int").alias("fold")))
    others = (("n1", 0), ("n0", 1))  # a fold is scored by what the other one holds
    models = [write_model(fit(learnt.select("run", F.col(n).alias("n")).where("n > 0")), f"{folder}/{i}") for n, i in others]
    scores = cut_lineage(with_perplexity(docs.where(fold == 0), models[0] if models[0][0] else models[1]).unionByName(
        with_perplexity(docs.where(fold == 1), models[1] if models[1][0] else models[0])))
    trusted = scores.join(trusted_ids, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    overall = trusted.agg(limit).first()[0]
    limits = with_small_side(trusted.groupBy(F.col("lang").alias("_lang")).agg(
        F.when(F.count("perplexity") >= FEWEST, limit).alias("threshold")))
    return scores.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "doc_id", "lang", "perplexity", F.coalesce("threshold", F.lit(overall).cast("double")).alias("threshold"),
    ).withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and whether it is usual for its language."""
    good = read_table(spark, base, "labels").where("quality = 1")
    return judged(read_table(spark, base, "documents"), good, output_dir(spark, "quality_model"))

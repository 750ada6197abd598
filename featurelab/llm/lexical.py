"""Ranked lexical search for many queries at once, sharing what the queries have in common.

Queries repeat each other's terms, most of all the frequent ones. ``shared_plan`` mines term sets
that several queries hold: in every query neighbouring nodes, most used first, are joined where another query holds the same
two, again and again. The outcome is a graph in which a node is the sum of two others and a query is a sum of the few
nodes left to it. For a block of documents each node's scores are added up once and used by all queries above it.

1. One pass over the documents counts terms, documents and how many documents hold each query term.
2. A second pass scores blocks of documents along the graph. A task keeps only the k best documents per query.
3. The tasks' candidates are ranked per query.

Terms are runs of ASCII letters and digits and all characters beyond ASCII, A-Z lower-cased. Scores are whole numbers:
rarity of a term in thousandths, times a saturated term frequency that is discounted by the document's length.

Defined cases: texts that are null or hold no term are neither found nor counted; a query without terms finds nothing;
repeated rows are ranked as often as they occur, repeated queries once; documents without an id
come last among equal scores; an empty table of documents or queries gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.sources.tables import read_table

#: Queries scored in one pass over the documents, and numbers that a task holds for a block of documents.
QUERY_BLOCK, BLOCK_VALUES = 2_000, 6_000_000
NO_ID = (1 << 63) - 1
TO_BLANK = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(TO_BLANK).split()


def shared_plan(queries: list[list[int]]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """(sums, nodes per query) for queries given as lists of terms below ``n``, the number of terms.

    Node ``n + i`` is the sum of the two nodes in ``sums[i]``; each query is the sum of its nodes. A term that a query repeats
    counts as often; its first, second, ... copies are told apart so that queries share them.
    """
    n = 1 + max((t for q in queries for t in q), default=-1)
    copies: dict[tuple[int, int], int] = {}
    held = []
    for query in queries:
        held.append([copies.setdefault((t, c), len(copies)) for t, times in Counter(query).items() for c in range(times)])
    term, sums = [t for t, _ in copies], []
    while True:
        uses = Counter(x for own in held for x in own)
        for own in held:
            own.sort(key=lambda x: (-uses[x], x))
        pairs = Counter(pair for own in held for pair in zip(own, own[1:]))
        joined: dict[tuple[int, int], int] = {}
        for at, own in enumerate(held):
            out, i = [], 0
            while i < len(own):
                pair = tuple(own[i : i + 2])
                if len(pair) == 2 and pairs[pair] > 1 and pairs[pair] >= pairs[tuple(own[i + 1 : i + 3])]:
                    out.append(joined.setdefault(pair, len(term) + len(joined)))
                    i += 2
                else:
                    out.append(own[i])
                    i += 1
            held[at] = out
        if not joined:
            return sums, [[term[x] for x in own] for own in held]
        for a, b in joined:
            sums.append((term[a], term[b]))
            term.append(n + len(sums) - 1)


def _statistics(docs: DataFrame, index: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Number of documents and of terms in them, and the weight of each query term."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_docs, n_terms = Counter(), 0, 0
        for batch in batches:
            for text in batch.column(0):
                terms = terms_of(text.as_py())
                n_docs, n_terms = n_docs + bool(terms), n_terms + len(terms)
                held.update(map(index.get, index.keys() & terms))
        held.update({-1: n_docs, -2: n_terms})
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.int64()), pa.array(held.values(), pa.int64())], names=["term", "n"])

    sums = docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r["term"]: r["n"] for r in sums.collect()}
    n_docs = found.get(-1, 0)
    rarity = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(index))]
    return n_docs, found.get(-2, 0), np.array(rarity, np.int64)


class _Best:
    """The k best documents per query among those added so far."""

    def __init__(self, n: int, k: int):
        self.k, self.rows, self.bar = k, [np.zeros((0, 2), np.int64)] * n, np.zeros(n, np.int64)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        at = np.flatnonzero((scores > 0) & (scores >= self.bar[query]))
        if len(at):
            rows = np.concatenate([self.rows[query], np.stack([ids[at], scores[at]], 1)])
            rows = rows[np.lexsort((rows[:, 0], -rows[:, 1]))][: self.k]
            self.rows[query] = rows
            if len(rows) == self.k:
                self.bar[query] = rows[-1, 1]


def _searched(docs: DataFrame, queries: list[list[bytes]], k: int) -> DataFrame:
    """(query, doc_id, score): at least the k best documents for each of ``queries``, by its place in the list."""
    index = {t: i for i, t in enumerate(dict.fromkeys(t for q in queries for t in q))}
    sums, nodes = shared_plan([[index[t] for t in q] for q in queries])
    n_docs, n_terms, weights = _statistics(docs, index)
    size = max(64, BLOCK_VALUES // max(1, len(index) + len(sums)))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, get = _Best(len(nodes), k), index.get
        ids, rows = [], []  # of a block: document ids, and (place, term, occurrences, length discount)

        def score() -> None:
            place, term, tf, m = (np.concatenate(x) for x in zip(*rows))
            found = np.zeros((len(index) + len(sums), len(ids)), np.int64)
            found[term, place] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            for node, (a, b) in enumerate(sums, len(index)):
                np.add(found[a], found[b], out=found[node])
            numbers = np.array(ids, np.int64)
            for query, own in enumerate(nodes):
                if own:
                    best.add(query, numbers, found[own].sum(0))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = terms_of(text.as_py())
                held = Counter(map(get, terms))
                held.pop(None, None)
                if held:
                    own, tf = (np.fromiter(x, np.int64, len(held)) for x in (held.keys(), held.values()))
                    discount = 75 + 25 * len(terms) * n_docs // n_terms
                    rows.append((np.full(len(own), len(ids)), own, tf, np.full(len(own), discount)))
                    ids.append(NO_ID if doc_id is None else doc_id)
                    if len(ids) == size:
                        score()
                        ids, rows = [], []
        if ids:
            score()
        for query, found in enumerate(best.rows):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), query)), pa.array(found[:, 0], mask=found[:, 0] == NO_ID), pa.array(found[:, 1])],
                names=["query", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(searched, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text)."""
    spark = docs.sparkSession
    queries = queries.select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-queries.count() // query_block))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    out = None
    for i in range(blocks):
        rows = queries.where(block == i).orderBy("item_id", "text").collect()
        found = _searched(docs, [terms_of(r["text"]) for r in rows], k)
        best = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        names = F.broadcast(spark.createDataFrame([(at, r["item_id"]) for at, r in enumerate(rows)], "query long, item_id long"))
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(names, "query").select(
            "item_id", "rank", "doc_id", "score")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))

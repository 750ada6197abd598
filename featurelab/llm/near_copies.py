"""Near-copies by MinHash: banded minima, checked signatures, exact shingle sets, connected components.

A document's set holds its distinct five-word shingles (words are runs without ASCII white space,
A-Z lower-cased); a shorter text is one shingle. Two documents are linked when their sets'
Jaccard similarity reaches the threshold.

1. Documents with equal sets are one node, whatever their number.
2. 600 universal hash minima per node form bands, 60 of 10 at a threshold of 0.85 and 75 of 8 at 0.8.
   Nodes that share a band with the first node of its bucket hang together in a family; the band length
   is the longest with which a pair at the threshold shares none with a chance below one in 100,000.
3. Within a family every pair is compared by signature. Pairs that may reach the threshold and are
   not yet connected are confirmed on the full sets. Families too large for one task are cut
   into blocks, and blocks are compared pair by pair. Only links that connect something new are returned.
4. Components of those links are groups of near-copies; the smallest document id stays.

Defined cases: null and empty texts have no shingles and are linked with nothing; repeated
rows belong together; a group without any id has a null component; an empty table
gives no rows. Sets are identified by 64-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.components import components
from featurelab.session import cut_lineage, with_small_side
from featurelab.sources.tables import read_table

WIDTH, MINIMA = 5, 600
BLOCK_SHINGLES, BLOCK_TEXTS = 4_000_000, 4_000
U = np.uint64
_draw = np.random.default_rng(20)
FACTORS = _draw.integers(0, 1 << 31, MINIMA, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
OFFSETS = _draw.integers(0, 1 << 32, MINIMA, np.uint32)[:, None]
BAND_FACTORS = _draw.integers(0, 1 << 63, MINIMA, U) * U(2) + U(1)
BAND_OFFSETS = _draw.integers(0, 1 << 63, MINIMA, U)
WORD_FACTORS = [int(x) | 1 for x in _draw.integers(0, 1 << 63, WIDTH, U)]


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit digests of the text's word shingles."""
    words = (text or "").encode().lower().split()
    if len(words) < WIDTH:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], U)
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, words), U, len(words))
    n = len(words) - WIDTH + 1
    mixed = np.zeros(n, U)
    for i, factor in enumerate(WORD_FACTORS):
        part = digests[i : i + n] * U(factor)
        mixed += part ^ (part >> U(31))
    return np.unique(mixed * U(0x9E3779B97F4A7C15))


def minima(items: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a set."""
    x, best = (items >> U(32)).astype(np.uint32), np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), 2048):
        hashed = FACTORS * x[at : at + 2048]
        hashed += OFFSETS
        np.minimum(best, hashed.min(1), out=best)
    return best


def band_length(per_100: int, missed: float = 1e-5) -> int:
    """Most minima per band with which a pair of ``per_100`` % similarity shares no band with a chance below ``missed``."""
    fitting = [n for n in range(1, MINIMA + 1) if MINIMA % n == 0 and (1 - (per_100 / 100) ** n) ** (MINIMA // n) < missed]
    return max(fitting, default=1)


def band_keys(signature: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit key per band of ``length`` minima."""
    mixed = (signature.astype(U) * BAND_FACTORS).reshape(-1, length).sum(1, dtype=U) + BAND_OFFSETS[: MINIMA // length]
    return (mixed ^ (mixed >> U(29))) * U(0xBF58476D1CE4E5B9)


def _measured(length: int):
    """Set size, set id and band keys of texts, for bands of ``length`` minima."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                sets = [shingles(t.as_py()) for t in batch.column(1)]
                sizes = np.array([len(s) for s in sets])
                keys = [band_keys(minima(s), length) if len(s) else np.zeros(0, U) for s in sets]
                ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(2), pa.array(sizes),
                    pa.array(np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], U).view(np.int64), mask=sizes == 0),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).astype(U).view(np.int64))),
                ], names=["doc_id", "text_hash", "n_shingles", "set_id", "bands"])

    return measured


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b) of every node and the first node of its bucket, from rows sorted by (band, node)."""
    key, first = None, None
    for batch in batches:
        bands, nodes = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(bands):
            continue
        new = np.ones(len(bands), bool)
        new[1:] = bands[1:] != bands[:-1]
        starts = np.flatnonzero(new)
        leaders = nodes[starts].copy()
        if bands[0] == key:
            leaders[0] = first
        heads = np.repeat(leaders, np.diff(np.append(starts, len(bands))))
        key, first = bands[-1], heads[-1]
        linked = heads != nodes
        pairs = np.unique(np.stack([nodes[linked], heads[linked]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def family_links(nodes: list[int], sets: list[np.ndarray], side: list[bool], per_100: int) -> list[tuple[int, int]]:
    """Links at or above the threshold that connect all nodes which such links connect.

    With nodes on both sides only pairs across are compared, else all pairs.
    """
    n, sizes = len(nodes), np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    signatures = np.stack([minima(s).astype(np.uint16) for s in sets])[order]
    sizes, across, sides = sizes[order], len(set(side)) == 2, np.array(side)[order]
    least = per_100 / 100 - 5 * (per_100 * (100 - per_100) / 1e4 / MINIMA) ** 0.5
    root = np.arange(n)
    out = []
    for i in range(n - 1):
        stop = np.searchsorted(sizes, sizes[i] * 100 // per_100, "right")  # a larger set can't be similar enough
        rest = np.arange(i + 1, stop)
        rest = rest[(root[rest] != root[i]) & ((sides[rest] != sides[i]) if across else True)]
        if not len(rest):
            continue
        alike = (signatures[rest] == signatures[i]).mean(1)
        own = sets[order[i]]
        for j in rest[np.argsort(-alike)][: int((alike >= least).sum())]:
            if root[j] == root[i]:
                continue
            other = sets[order[j]]
            at = np.searchsorted(other, own)
            common = int((other[np.minimum(at, len(other) - 1)] == own).sum())
            if 100 * common >= per_100 * (len(own) + len(other) - common):
                root[root == root[j]] = root[i]
                out.append((nodes[order[i]], nodes[order[j]]))
    return out


def _confirmed(per_100: int):
    """Links of families whose rows (group, node, side, set) come sorted by group."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            found = family_links(*(list(x) for x in zip(*[(n, s, b) for n, (s, b) in members.items()])), per_100)
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        group, members = None, {}
        for batch in batches:
            for key, node, side, items in zip(*batch.columns):
                if key != group:
                    if len(members) > 1:
                        yield links()
                    group, members = key, {}
                members[node.as_py()] = (np.frombuffer(items.as_buffer(), U).copy(), side.as_py())
        if len(members) > 1:
            yield links()

    return confirmed


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, family, blocks, block, set) of the rows whose text has the set of the node that they stand for."""
    for whole in batches:
        for at in range(0, len(whole), 500):
            batch, keep, found = whole.slice(at, 500), [], []
            for i, (text, node) in enumerate(zip(batch.column(0), batch.column(1).to_pylist())):
                s = shingles(text.as_py())
                if xxhash.xxh3_64_intdigest(s.tobytes()) == node % (1 << 64):
                    keep.append(i)
                    found.append(s.tobytes())
            rest = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rest.columns[1:], pa.array(found, pa.binary())], names=["node", "family", "blocks", "items"])


def near_copies(docs: DataFrame, per_100: int = 85) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id, group) per row of ``docs`` (doc_id, text); links need ``per_100`` % similarity.

    ``group`` tells groups apart whatever their ids; it is null for texts without words.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    measured = cut_lineage(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _measured(band_length(per_100)), "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>"
    ))
    nodes = cut_lineage(measured.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.min(F.struct("doc_id", "text_hash")).alias("text_of"),
    ))
    buckets = nodes.select(F.explode("bands").alias("band"), "set_id").repartition("band").sortWithinPartitions("band", "set_id")
    families = components(buckets.mapInArrow(_bucket_links, "a long, b long"))
    members = families.join(nodes.select(F.col("set_id").alias("node"), "n_shingles", "text_of"), "node")
    blocks = members.groupBy("root").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    members = cut_lineage(members.join(blocks, "root").select(
        "node", F.col("root").alias("family"), "blocks", F.col("text_of.doc_id").alias("_doc"), F.col("text_of.text_hash").alias("_hash"),
    ))
    texts = docs.join(
        with_small_side(members), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    ).select("text", "node", "family", "blocks")
    sets = texts.mapInArrow(_sets, "node long, family long, blocks int, items binary")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.concat_ws(" ", "family", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "node",
        (F.col("own") > F.col("other")).alias("side"), "items",
    )
    links = placed.repartition("group").sortWithinPartitions("group").mapInArrow(_confirmed(per_100), "a long, b long")
    groups = components(links)
    docs_of = nodes.select(F.col("set_id").alias("node"), "first_doc").join(groups, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    least = docs_of.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = docs_of.join(least, "root").select(F.col("node").alias("set_id"), "component_id", F.col("root").alias("group"))
    return measured.drop("bands").join(named, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "group",
    )


def without_near_copies(docs: DataFrame, per_100: int = 80) -> DataFrame:
    """One document of every group of near-copies, the one with the smallest id, with all its columns.

    Different texts under one id, or without any, are documents of their own; of repeated rows one stays.
    """
    found = cut_lineage(near_copies(docs, per_100))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    groups = found.where("group is not null").groupBy(F.col("group").alias("_group")).agg(first, F.count("*").alias("n")).where("n > 1")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    row = [F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")]
    gone = found.join(with_small_side(groups), F.col("group") == F.col("_group")).where(~stays).select(*row).distinct()
    again = found.groupBy("doc_id", "text_hash").agg(F.count("*").alias("n")).where("n > 1").select(*row)
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    left = docs.join(with_small_side(gone), same, "left_anti")
    repeated = with_small_side(again)
    return left.join(repeated, same, "left_anti").unionByName(
        left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group of near-copies of every document, and whether it is the one that stays."""
    found = near_copies(read_table(spark, base, "documents"))
    return found.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )

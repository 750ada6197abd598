"""Document fingerprints that tell how far two versions of a text differ.

A text is cut into passages of at most four words within a sentence or line. An invertible
Bloom look-up sketch adds every distinct passage digest to three cells, each with a
count, a sum of digests and a sum of check values. The number of cells follows the text.
Subtracting the fingerprints of two texts (the larger one folded to the size of the other)
cancels what they share; cells with one entry left give back the digests that differ, which
are taken out in turn until all cells are empty. That works while at most about half as many
passages differ as the text has, for instance after a quarter of it was replaced. Texts further
apart are compared by larger sketches made from the texts, doubled until all digests come out.
Whole batches of texts go through these steps at once; ``compare`` takes two stored fingerprints.

Likeness is the share of common passages among all passages of both texts. Defined cases:
null texts count as empty; two texts without passages have likeness 1, one without passages
is unlike any other (0); documents without an id come first in the order; equal ids are
ordered by their texts; a table with one document has it as its own next one; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.sources.tables import read_table

PASSAGE = re.compile(r"(?:[^\s.!?]+[^\S\n]*){1,4}")
LEAST_WIDTH = 8
CELL = np.dtype([("count", "<i2"), ("keys", "<u8"), ("checks", "<u4")])
U = np.uint64


def passages(text: str) -> np.ndarray:
    """Distinct 64-bit digests of a text's passages, sorted."""
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.fromiter({digest(p.rstrip()) for p in PASSAGE.findall(text)}, U))


def _mixed(h: np.ndarray, turn: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (h ^ U(0x9E3779B97F4A7C15 * (turn + 1) & (1 << 64) - 1)) * U(0xFF51AFD7ED558CCD)
        x = (x ^ (x >> U(32))) * U(0xC4CEB9FE1A85EC53)
        return x ^ (x >> U(29))


class Sketches:
    """Sketches of many texts side by side; text i owns ``3 * width[i]`` cells, ``width`` being powers of two."""

    def __init__(self, width: np.ndarray):
        self.width = width.astype(np.int64)
        self.start = np.concatenate([[0], np.cumsum(3 * self.width)])
        self.count = np.zeros(self.start[-1], np.int64)
        self.keys, self.checks = np.zeros(self.start[-1], U), np.zeros(self.start[-1], np.uint32)

    def add(self, owner: np.ndarray, digests: np.ndarray, sign: np.ndarray) -> None:
        """Add digests (sign 1) to their owners' cells, or take them out (sign -1)."""
        factor, check = sign.astype(U), (_mixed(digests, 3) * sign.astype(U)).astype(np.uint32)
        with np.errstate(over="ignore"):
            for turn in range(3):
                spot = (_mixed(digests, turn) & (self.width[owner] - 1).astype(U)).astype(np.int64)
                cell = self.start[owner] + turn * self.width[owner] + spot
                np.add.at(self.count, cell, sign)
                np.add.at(self.keys, cell, digests * factor)
                np.add.at(self.checks, cell, check)

    @classmethod
    def of(cls, texts: list[np.ndarray], width: np.ndarray) -> Sketches:
        """The sketches of texts given by their digests."""
        made, sizes = cls(width), [len(t) for t in texts]
        owner = np.repeat(np.arange(len(texts)), sizes)
        made.add(owner, np.concatenate([*texts, np.zeros(0, U)]).astype(U), np.ones(len(owner), np.int64))
        return made

    def folded(self, width: np.ndarray) -> Sketches:
        """The same sketches with fewer cells: those that a narrower sketch would have had."""
        out = Sketches(width)
        owner = np.repeat(np.arange(len(width)), 3 * self.width)
        turn, spot = np.divmod(np.arange(self.start[-1]) - self.start[owner], self.width[owner])
        cell = out.start[owner] + turn * out.width[owner] + (spot & (out.width[owner] - 1))
        for name in ("count", "keys", "checks"):
            np.add.at(getattr(out, name), cell, getattr(self, name))
        return out

    def minus(self, other: Sketches) -> Sketches:
        """What is left of each sketch without the other's, at the smaller width of both."""
        width = np.minimum(self.width, other.width)
        left, right = self.folded(width), other.folded(width)
        left.count -= right.count
        with np.errstate(over="ignore"):
            left.keys -= right.keys
            left.checks -= right.checks
        return left

    def entries(self) -> np.ndarray:
        """Number of digests in each sketch."""
        return np.add.reduceat(self.count, self.start[:-1]) // 3 if len(self.width) else np.zeros(0, np.int64)

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """(number of entries taken out, whether all cells came out empty) per text."""
        taken, cells = np.zeros(len(self.width), np.int64), np.flatnonzero(self.count)
        while len(cells):
            sign = self.count[cells]
            one = np.abs(sign) == 1
            cells, sign = cells[one], sign[one]
            with np.errstate(over="ignore"):
                key = self.keys[cells] * sign.astype(U)
                pure = self.checks[cells] * sign.astype(np.uint32) == _mixed(key, 3).astype(np.uint32)
            key, sign = key[pure], sign[pure]
            owner = np.searchsorted(self.start, cells[pure], "right") - 1
            order = np.lexsort((key, owner))
            key, sign, owner = key[order], sign[order], owner[order]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
            key, sign, owner = key[new], sign[new], owner[new]
            if not len(key):
                break
            self.add(owner, key, -sign)
            taken += np.bincount(owner, minlength=len(taken))
            touched = [self.start[owner] + t * self.width[owner] + (
                _mixed(key, t) & (self.width[owner] - 1).astype(U)).astype(np.int64) for t in range(3)]
            cells = np.unique(np.concatenate(touched))
            cells = cells[self.count[cells] != 0]
        dirty = (self.count != 0) | (self.keys != 0)
        return taken, np.add.reduceat(dirty, self.start[:-1]) == 0 if len(taken) else np.zeros(0, bool)


def _width(entries: np.ndarray | int) -> np.ndarray:
    """Power of two above a quarter of ``entries``, so that three times as many cells give back half of them."""
    return np.maximum(LEAST_WIDTH, 1 << np.ceil(np.log2(np.maximum(entries, 1) / 4 + 1)).astype(np.int64))


def sketched(texts: list[np.ndarray]) -> Sketches:
    """The fingerprints of texts, of a size that follows each text."""
    return Sketches.of(texts, _width(np.array([len(t) for t in texts], np.int64)))


def _share(both: np.ndarray, apart: np.ndarray) -> np.ndarray:
    return np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)


def likeness(left: Sketches, right: Sketches, texts: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Share of common digests among all digests of each pair, by their fingerprints; by larger sketches of the texts where those fail."""
    apart, whole = left.minus(right).peel()
    both = left.entries() + right.entries()
    todo, width = np.flatnonzero(~whole), _width(2 * both)
    while len(todo):
        taken, whole = Sketches.of([texts[i] for i in todo], width[todo]).minus(Sketches.of([others[i] for i in todo], width[todo])).peel()
        apart[todo[whole]] = taken[whole]
        todo = todo[~whole]
        width[todo] *= 2
    return _share(both, apart)


def printed(sketches: Sketches) -> list[str]:
    """Each sketch as base64 text: its cells with count, sum of digests and sum of check values."""
    cells = np.empty(len(sketches.count), CELL)
    for name in CELL.names:
        cells[name] = getattr(sketches, name)
    return [base64.b64encode(cells[a:b].tobytes()).decode() for a, b in zip(sketches.start[:-1], sketches.start[1:])]


def compare(fingerprint: str, other: str) -> float | None:
    """Likeness of two stored fingerprints; None where the texts are too far apart for the fingerprints' size."""
    pair = []
    for text in (fingerprint, other):
        cells = np.frombuffer(base64.b64decode(text), CELL)
        pair.append(Sketches(np.array([len(cells) // 3])))
        for name in CELL.names:
            getattr(pair[-1], name)[:] = cells[name]
    apart, whole = pair[0].minus(pair[1]).peel()
    return float(_share(pair[0].entries() + pair[1].entries(), apart)[0]) if whole[0] else None


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many first characters of another text."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
BATCH_CHARS = 2_000_000


def with_following(docs: DataFrame, n_parts: int) -> DataFrame:
    """(part, rank, doc_id, text) sorted by part and order, where each part ends with a copy of the next part's first document.

    Parts are ranges of ids, ``n_parts`` at most; ``rank`` is 1 for the copy at a part's end, else 0.
    """
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), "doc_id", "text")
    order = ids.select("id")
    spots = [i / n_parts for i in range(n_parts)]
    marks = sorted({int(r[0]) for r in order.select(F.explode(F.percentile_approx("id", F.array(*map(F.lit, spots)), 10_000))).collect()
                    if r[0] is not None})
    if not marks:
        return ids.select(F.lit(0).alias("part"), F.lit(0).alias("rank"), "id", "doc_id", "text").limit(0)
    lowest = order.agg(F.min("id")).first()[0]
    marks = sorted({lowest, *marks})
    heads = {m: (i - 1) % len(marks) for i, m in enumerate(marks)}

    @F.pandas_udf("array<struct<part: int, rank: int>>")
    def places(key: pd.Series) -> pd.Series:
        parts = np.searchsorted(marks, key.to_numpy(), "right") - 1
        return pd.Series([
            [{"part": int(p), "rank": 0}] + ([{"part": heads[k], "rank": 1}] if k in heads else []) for k, p in zip(key, parts)
        ])

    placed = ids.select(F.explode(places("id")).alias("at"), "id", "doc_id", "text").select("at.*", "id", "doc_id", "text")
    return placed.repartitionById(len(marks), "part").sortWithinPartitions("part", "rank", "id", F.xxhash64("text"), "text")


def compare_with_next(docs: DataFrame, n_parts: int) -> DataFrame:
    """Fingerprint each text, the text edited with the next document's beginning, and the likeness to both."""
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[c.split()[1]] for c in COLUMNS.split(", ")]

    def result(rows: list[tuple[int | None, str, str]]) -> pa.RecordBatch:
        own, changed = [passages(t) for _, t, _ in rows], [edited(t, after) for _, t, after in rows]
        cut = [passages(t) for t in changed]
        # a row's following text mostly is the next row's own
        after = [b if x[2] is y[1] else passages(x[2]) for x, y, b in zip(rows, [*rows[1:], (None, None, None)], [*own[1:], None])]
        marks, cut_marks, after_marks = sketched(own), sketched(cut), sketched(after)
        columns = [
            [i for i, _, _ in rows], [len(t) for _, t, _ in rows], [hashlib.sha256(t.encode()).hexdigest() for t in changed],
            printed(marks), printed(cut_marks), likeness(marks, cut_marks, own, cut), likeness(marks, after_marks, own, after),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        ended = None
        for batch in batches:
            for part, rank, doc_id, text in zip(*[batch.column(i).to_pylist() for i in (0, 1, 3, 4)]):
                text = text or ""
                if last is not None and last[0] == part and ended != part:
                    rows.append((last[1], last[2], text))
                    size += len(last[2])
                if rank:
                    ended, last = part, None
                else:
                    last = (part, doc_id, text)
                if size >= BATCH_CHARS:
                    yield result(rows)
                    rows, size = [], 0
        if rows:
            yield result(rows)

    return with_following(docs, n_parts).mapInArrow(compared, COLUMNS)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likeness to the edited and to the next text."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_with_next(read_table(spark, base, "documents"), n)

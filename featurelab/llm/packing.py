"""Pack documents into training sequences of a fixed number of tokens by minimum bin slack.

A document is its token ids and an end id. Only documents longer than a sequence are cut, into pieces
of its full length and a rest. What matters for packing is how many pieces there are of each length,
a table with at most ``capacity`` rows whatever the corpus. ``combinations`` works on that table:
the longest piece left opens a sequence, a subset sum over bitsets finds the fullest way to complete it, and
that combination is taken as often as its lengths last.

Pieces of one length are numbered by task and place, so no length, however frequent, is gathered or sorted. The
number alone tells which use of which combination takes the piece.

Defined cases: a null or empty text is its end id alone; repeated rows are packed as often as they occur; rows
without an id are packed as well; an empty table gives no rows.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm.tokens import VISIBLE
from featurelab.session import output_dir, with_small_side
from featurelab.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 2048
MARKS, LAST_LATIN = (",", "."), "\u024f"
#: Python splits at these, tokenizers don't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
BATCH_BYTES = 8_000_000
PIECES = "doc_id long, piece int, start long, length int, part int, nth long, ids binary"
PLACES = "length int, first long, last long, copies long, sequence long, place long"


class WordEncoder:
    """Ids of texts as little-endian 32-bit integers, for a tokenizer that drops white space and never joins characters across it.

    Words repeat, so most are a dictionary look-up. At most ``limit`` words are remembered; then the memory starts anew.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.limit, self.known = limit, {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """A word of Latin letters is one pre-token, so the model alone is enough; it knows bytes by visible characters."""
        known, tokenize, other, marked = self.known, self.tokenizer.model.tokenize, [], []
        for word in words:
            core = word[:-1] if word[-1] in MARKS else word
            low = core.lower()
            if not low.isalpha() or not low.isascii() and max(low) > LAST_LATIN:
                other.append(word)
                continue
            if core not in known:
                visible = low if low.isascii() else low.encode().decode("latin-1").translate(VISIBLE)
                known[core] = array("I", [t.id for t in tokenize(visible)]).tobytes()
            if core != word:
                marked.append((word, core))
        known.update(zip(other, self._encode(other)))
        for word, core in marked:
            known[word] = known[core] + known[word[-1]]

    def __call__(self, text: str) -> bytes:
        if any(c in text for c in SEPARATORS):
            return self._encode([text])[0]
        words = text.split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > self.limit:
                self.known.clear()
            self._learn({w for w in (*words, *MARKS) if w not in self.known})
            return b"".join(map(self.known.__getitem__, words))


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document of (doc_id, text).

    ``start`` is the number of the document's ids before the piece, ``nth`` how many pieces of the same length the
    task ``part`` has made before it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        end, seen = np.array([end_id], "<u4").tobytes(), np.zeros(capacity + 1, np.int64)
        rows: list[tuple] = []
        size = 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                              names=["doc_id", "piece", "start", "length", "part", "nth", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    n = len(own) // 4
                    rows.append((doc_id, piece, at // 4, n, part, int(seen[n]), own))
                    seen[n] += 1
                size += len(ids)
                if size > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Copies of each length in the fullest sequence that holds the longest piece, as few and long pieces as possible."""
    longest = max(counts)
    room = capacity - longest
    inside = (1 << room + 1) - 1
    sums, lengths = [1], []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, most = sums[-1], min(counts[length] - (length == longest), room // length)
        copies = 1
        while most > 0:
            step = min(copies, most)
            left |= (left << step * length) & inside
            most, copies = most - step, 2 * copies
        sums.append(left)
        lengths.append(length)
        if left >> room & 1:
            break
    target, taken = sums[-1].bit_length() - 1, {longest: 1}
    for before, length in zip(sums[-2::-1], lengths[::-1]):
        n = 0
        while not before >> target & 1:
            target, n = target - length, n + 1
        if n:
            taken[length] = taken.get(length, 0) + n
    return taken


def combinations(counts: dict[int, int], capacity: int = CAPACITY) -> Iterator[tuple[dict[int, int], int]]:
    """(copies of each length, number of sequences filled that way), until no piece is left."""
    counts = {length: n for length, n in counts.items() if n}
    while counts:
        taken = fullest(counts, capacity)
        uses = min(counts[length] // n for length, n in taken.items())
        yield taken, uses
        for length, n in taken.items():
            counts[length] -= n * uses
            if not counts[length]:
                del counts[length]


def _places(counts: dict[int, int], capacity: int) -> list[tuple]:
    """Which numbered pieces of a length go where: (length, first, last, copies, sequence, place) per combination."""
    used, sequence, out = dict.fromkeys(counts, 0), 0, []
    for taken, uses in combinations(counts, capacity):
        place = 0
        for length, n in taken.items():
            out.append((length, used[length], used[length] + n * uses - 1, n, sequence, place))
            used[length] += n * uses
            place += n * length
        sequence += uses
    return out


def packed(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset) per piece of every document; the ids are kept in ``folder``."""
    spark = docs.sparkSession
    pieces(docs, tokenizer_file, end_id, capacity).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    cut = spark.read.schema(PIECES).parquet(f"{folder}/pieces")
    by_part = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    number = F.col("base") + F.col("nth")
    places = F.broadcast(spark.createDataFrame(_places(counts, capacity), PLACES))  # its size depends on the capacity alone
    numbered = cut.join(with_small_side(bases), ["length", "part"]).withColumn("number", number)
    return numbered.join(places, "length").where(F.col("number").between(F.col("first"), F.col("last"))).select(
        "doc_id", "piece", "start", "length", "ids",
        (F.col("sequence") + F.expr("(number - first) div copies")).alias("sequence_id"),
        (F.col("place") + (F.col("number") - F.col("first")) % F.col("copies") * F.col("length")).alias("offset"),
    )


def sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids, doc_ids) of every packed sequence, its documents in the order in which they stand."""
    members = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    joined = F.aggregate("members", F.lit(b""), lambda all_ids, m: F.concat(all_ids, m["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), members.alias("members")).select(
        "sequence_id", "length", joined.alias("ids"), F.col("members.doc_id").alias("doc_ids"))


def packed_documents(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document stands in sequences of 2,048 tokens, with a checksum of its ids."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    placed = packed(read_table(spark, base, "documents"), path, output_dir(spark, "packed_documents"))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")

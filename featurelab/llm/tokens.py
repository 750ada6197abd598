"""Token-id files for training: flat unsigned integers plus 64-bit document offsets.

The corpus is sorted by document id over range partitions. Partition k writes

* ``tokens-k.bin``: the ids of its documents one after the other, little-endian,
  16 bits wide while the vocabulary allows it, else 32;
* ``offsets-k.bin``: unsigned 64-bit positions where each document starts in that file,
  and the end of the last one;
* ``documents-k.bin``: the signed 64-bit document ids (the lowest value stands for null).

The position of a partition in the whole corpus is the sum of the partitions before it; the
returned table of shards holds it. Null texts count as empty, every document ends with
the end id, documents without an id come first, and repeated rows are written as often as
they occur. An empty table gives no shards.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm.chunks import ChunkMemory
from featurelab.llm.files import mapped, new_file
from featurelab.session import cut_lineage, output_dir
from featurelab.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
NO_ID = -(1 << 63)
#: Byte-level vocabularies write bytes that are not printable Latin-1 as the characters from 256 on, in turn.
VISIBLE = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}


@functools.lru_cache(maxsize=2)
def _encoder(path: str):
    """(function from texts to bytes of ids, id type) of a tokenizer file; one per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    dtype = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def encode(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype).tobytes() for x in found]

    def encode_words(words: list[str]) -> list[bytes]:
        """Letters after a blank are one pre-token, so the model alone is enough; it knows bytes by visible characters."""
        plain = [w for w in words if not w[1:].isalpha()]
        other = dict(zip(plain, encode(plain)))
        return [other[w] if w in other else np.array(
            [t.id for t in tokenizer.model.tokenize(w.encode().decode("latin-1").translate(VISIBLE))], dtype).tobytes() for w in words]

    parts = json.loads(tokenizer.to_str())
    by_blank = parts["normalizer"] is None and (parts["pre_tokenizer"] or {}).get("type") == "ByteLevel" and not parts[
        "pre_tokenizer"
    ]["add_prefix_space"]
    return (ChunkMemory(encode, 1_200_000, encode_words) if by_blank else encode), dtype


def write_shards(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the files of (doc_id, text); returns (shard, dtype, n_docs, n_tokens, base), one row per partition with rows."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, dtype = _encoder(tokenizer_file)
        end, width = np.array([end_id], dtype).tobytes(), np.dtype(dtype).itemsize
        first = next(batches, None)
        if first is None:
            return
        shard, lengths, ids = TaskContext.get().partitionId(), [0], []
        with new_file(f"{folder}/tokens-{shard:06d}.bin") as out:
            while first is not None:
                ids += [NO_ID if i is None else i for i in first.column(0).to_pylist()]
                for text in first.column(1):
                    tokens = encode([text.as_py() or ""])[0] + end
                    lengths.append(len(tokens) // width)
                    out.write(tokens)
                first = next(batches, None)
        offsets = np.cumsum(lengths, dtype="<u8")
        with new_file(f"{folder}/offsets-{shard:06d}.bin") as out:
            out.write(offsets.tobytes())
        with new_file(f"{folder}/documents-{shard:06d}.bin") as out:
            out.write(np.array(ids, "<i8").tobytes())
        yield pa.RecordBatch.from_pydict(
            {"shard": [shard], "dtype": [dtype], "n_docs": [len(ids)], "n_tokens": [int(offsets[-1])]}
        )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").withColumn("_tie", F.xxhash64("text")).repartitionByRange(
        F.col("doc_id").asc_nulls_first(), "_tie"
    ).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "_tie").drop("_tie")
    shards = cut_lineage(ordered.mapInArrow(written, "shard long, dtype string, n_docs long, n_tokens long"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_shards(shards: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document, from the files alone."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name = f"{row['shard']:06d}.bin"
                tokens = mapped(f"{folder}/tokens-{name}", row["dtype"])
                offsets = mapped(f"{folder}/offsets-{name}", "<u8").astype(np.int64)
                ids = mapped(f"{folder}/documents-{name}", "<i8")
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(offsets[:-1] + row["base"]), pa.array(np.diff(offsets)),
                     pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    n = shards.count()
    spread = shards.repartition(max(n, 1), "shard") if n > 1 else shards
    return spread.mapInArrow(found, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, base: str, tokenizer_file: str | None = None, end_id: int = 2,
                folder: str | None = None) -> DataFrame:
    """Write all documents as token-id files in ascending id order and read back where each stands, its length and checksum."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    target = folder or output_dir(spark, "token_files")
    return read_shards(write_shards(read_table(spark, base, "documents"), target, path, end_id), target)

"""Byte-level BPE: texts to token ids and back.

A text is split into pre-tokens by a pattern. A minimal perfect hash over the vocabulary
tells in one probe whether a whole pre-token is a token; the others start as single bytes
in a linked list, and a heap of neighbouring pairs merges the lowest rank first, the
leftmost of equals.

Null texts count as empty; an empty text has no ids and decodes to no bytes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.chunks import ChunkMemory
from featurelab.sources.tables import read_table

#: How the rank files' vocabularies split a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
REMEMBERED_WORDS = 200_000
REMEMBERED_CHUNKS = 250_000
TEXTS_AT_ONCE = 500
_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15


class PerfectHash:
    """Minimal perfect hash of distinct byte strings: n keys, n slots, one probe.

    Keys fall into buckets; each bucket has a displacement under which its keys hit free
    slots. Large buckets choose first; buckets of one key name a free slot directly.
    """

    def __init__(self, keys: list[bytes]):
        n = self.n = len(keys)
        self.n_buckets = max(1, n)
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        buckets: dict[int, list[int]] = {}
        for i, h in enumerate(hashes):
            buckets.setdefault(h % self.n_buckets, []).append(i)
        self.shift, self.slots = [0] * self.n_buckets, [-1] * n
        free = np.ones(n, bool)
        tries = np.arange(1, 65, dtype=np.uint64)
        for b, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:
                break
            h = np.array([hashes[i] for i in members], np.uint64)[:, None]
            start = 0
            while True:
                at = self._mix(h, tries + np.uint64(start)) % np.uint64(n)
                ordered = np.sort(at, axis=0)
                good = free[at].all(0) & (ordered[1:] != ordered[:-1]).all(0)
                if good.any():
                    break
                start += len(tries)
            k = int(good.argmax())
            self.shift[b] = start + k + 1
            for i, s in zip(members, at[:, k].tolist()):
                self.slots[s], free[s] = i, False
        left = iter(np.flatnonzero(free).tolist())
        for b, members in buckets.items():
            if len(members) == 1:
                s = next(left)
                self.shift[b], self.slots[s] = -s - 1, members[0]

    @staticmethod
    def _mix(h: np.ndarray, d: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            x = (h ^ (h >> np.uint64(29))) + d * np.uint64(_STEP)
            return (x * (h | np.uint64(1))) >> np.uint64(32)

    def place(self, key: bytes) -> int:
        """Index of the only key that may equal ``key``."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.shift[h % self.n_buckets]
        if d < 0:
            return self.slots[-d - 1]
        x = ((h ^ (h >> 29)) + d * _STEP) & _MASK
        return self.slots[(((x * (h | 1)) & _MASK) >> 32) % self.n]


class ByteBPE:
    """Encoder and decoder over ranks (token bytes -> id); ids are ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.tokens, self.ids = list(ranks), list(ranks.values())
        self.hash, self.split = PerfectHash(self.tokens), regex.compile(pattern).findall
        self.bytes_of, self.ranks = dict(zip(self.ids, self.tokens)), ranks
        self.words: dict[str, tuple[int, ...]] = {}

    @classmethod
    def from_file(cls, path: str, pattern: str = PATTERN) -> ByteBPE:
        with open(path, "rb") as f:
            return cls({base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}, pattern)

    def whole(self, piece: bytes) -> int | None:
        """Id of a pre-token that is a token, by one probe of the perfect hash."""
        i = self.hash.place(piece)
        return self.ids[i] if self.tokens[i] == piece else None

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that is no token itself."""
        n, rank = len(piece), self.ranks.get
        end = list(range(1, n + 1))  # the part that starts at i ends at end[i]; 0 once it is merged into the one before
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := rank(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (j := before[i]) >= 0 and (r := rank(piece[j:stop])) is not None:
                heapq.heappush(heap, (r, j, stop))
        out, i = [], 0
        while i < n:
            out.append(rank(piece[i : end[i]]))
            i = end[i]
        return out

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        for word in self.split(text):
            piece = word.encode()
            token = self.whole(piece)
            if token is not None:
                out.append(token)
                continue
            ids = self.words.get(word)
            if ids is None:
                if len(self.words) >= REMEMBERED_WORDS:
                    self.words.clear()
                ids = self.words[word] = tuple(self.merge(piece))
            out.extend(ids)
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[ByteBPE, ChunkMemory]:
    """One per Python worker, which later tasks use again."""
    bpe = ByteBPE.from_file(path)
    return bpe, ChunkMemory(lambda texts: [np.array(bpe.encode(t), "<u4").tobytes() for t in texts], REMEMBERED_CHUNKS)


def _ids(texts: Iterator[pa.Array], rank_file: str) -> Iterator[pa.Array]:
    """The ids of texts, ``TEXTS_AT_ONCE`` at a time, however many texts come in one batch."""
    _, encode = _encoder(rank_file)
    for part in texts:
        for start in range(0, len(part), TEXTS_AT_ONCE):
            yield pa.array([encode([t.as_py() or ""])[0] for t in part[start : start + TEXTS_AT_ONCE]], pa.binary())
    encode.forget()  # the worker goes on to other tasks, which need the memory


def token_ids(text: str | Column, rank_file: str) -> Column:
    """Binary column: the ids of a text as little-endian unsigned 32-bit integers."""

    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _ids(texts, rank_file)

    return F.arrow_udf(encoded, "binary")(text)


def token_text(ids: str | Column, rank_file: str) -> Column:
    """Binary column: the bytes that ids (as :func:`token_ids` writes them) stand for; null ids give none."""

    def decoded(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe, _ = _encoder(rank_file)
        for part in parts:
            yield pd.Series([bpe.decode(np.frombuffer(x or b"", "<u4").tolist()) for x in part], dtype=object)

    return F.pandas_udf(decoded, "binary")(ids)


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) per document: digests of its ids and of what they decode to."""

    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe, encode = _encoder(rank_file)
        for part in texts:
            rows = []
            for text in part:
                ids = encode([text or ""])[0]
                back = bpe.decode(np.frombuffer(ids, "<u4").tolist())
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    digest = F.pandas_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", digest("text").alias("_d")).select("doc_id", "_d.*")


def encoded_documents(spark: SparkSession, base: str, rank_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again with the multilingual vocabulary."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return round_trip(read_table(spark, base, "documents"), path)

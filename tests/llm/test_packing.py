"""Packing: ids against the tokenizer, gapless sequences, and how many sequences are needed."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from featurelab.llm import packing

SCHEMA = "doc_id long, text string, _doc long, length string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def ids_of(tokenizer_file, text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_every_piece_is_placed_once_and_without_gaps(spark, tokenizer_file, tmp_path):
    texts = [None, "", " \n ", "Ein Wort, noch  eins.\nZeile\tzwei!", "Ünïcödé İstanbul naïve Σας it's 12345", "<|endoftext|> not special",
             "  x", "é und 한국어, 漢字。", "wort " * 9000, "a" * 5000, "same text again", "same text again"]
    rows = [(i if i else None, t, 1, "x") for i, t in enumerate(texts)] + [(3, texts[3], 1, "x")]
    placed = packing.packed(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer_file, str(tmp_path / "out"), capacity=64).cache()
    found = placed.collect()

    want = sorted((i if i is not None else -1, at // 64, at, np.array(own[at : at + 64], "<u4").tobytes())
                  for i, t, *_ in rows for own in [ids_of(tokenizer_file, t)] for at in range(0, len(own), 64))
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.piece, r.start, bytes(r.ids)) for r in found) == want

    places = defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64

    whole = {r.sequence_id: r for r in packing.sequences(placed).collect()}
    assert whole.keys() == places.keys()
    for r in found:
        assert bytes(whole[r.sequence_id].ids)[4 * r.offset :][: 4 * r.length] == bytes(r.ids)
    assert sum(len(r.doc_ids) for r in whole.values()) == len(found)


def test_empty_table(spark, tokenizer_file, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed(empty, tokenizer_file, str(tmp_path / "out")).count() == 0


def test_fullest_combination_equals_all_combinations():
    rng = np.random.default_rng(5)
    for _ in range(30):
        counts = {int(x): int(rng.integers(1, 4)) for x in rng.integers(1, 31, 5)}
        longest = max(counts)
        best = max(sum(c) for k in range(16) for c in combinations_with_replacement(counts, k)
                   if sum(c) <= 30 - longest and all(c.count(x) <= counts[x] - (x == longest) for x in c))
        taken = packing.fullest(counts, 30)
        room = sum(length * n for length, n in taken.items())
        assert room <= 30 and all(n <= counts[x] for x, n in taken.items())
        assert room == longest + best


def test_sequences_are_nearly_as_few_as_possible():
    rng = np.random.default_rng(6)
    lengths = np.minimum(rng.lognormal(5.5, 1.1, 20_000).astype(int) + 1, 2048)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    used = defaultdict(int)
    total = 0
    for taken, uses in packing.combinations(counts):
        total += uses
        for length, n in taken.items():
            used[length] += n * uses
    assert used == counts
    assert total <= -(-int(lengths.sum()) // 2048) + 2


def test_whole_table(spark, small):
    found = packing.packed_documents(spark, small)
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    first = found.orderBy("doc_id", "piece").first()
    text = spark.read.parquet(f"{small}/documents.parquet").where(f"doc_id = {first.doc_id}").first().text
    own = ids_of(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), text)[:2048]
    assert (first.length, first.ids_crc32) == (len(own), zlib.crc32(np.array(own, "<u4").tobytes()))

"""Ranked search against a plain version of its formula, and the sharing plan against plain sums."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from featurelab.llm import lexical

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, queries, k):
    counted = [(i, Counter(plain_terms(t))) for i, t in docs if plain_terms(t)]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in queries:
        scored = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in plain_terms(text))
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_search_equals_the_plain_version(spark):
    draw = random.Random(8)
    words = ["the", "The", "año", "Año", "x1", "漢字", "É", *(f"w{i}" for i in range(60))]

    def text(n):
        return draw.choice([" ", ", ", "\x00", "\n"]).join(draw.choice(words) for _ in range(n))

    docs = [(i, text(draw.randint(1, 40))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(30)] + [(400, None), (401, ""), (402, " ,;"), (403, text(20_000)), docs[5]]
    queries = [(i, text(draw.randint(1, 30))) for i in range(25)] + [(90, None), (91, "?"), (92, "unknown"), (93, docs[7][1])]
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, query long, item_id string").repartition(5)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    want = plain_search(docs, queries, 10)
    assert sorted(map(tuple, lexical.search(rows, asked, 10).collect())) == want
    assert sorted(map(tuple, lexical.search(rows, asked, 10, query_block=7).collect())) == want


def test_small_blocks_of_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_VALUES", 1)
    docs = [(i, f"a b{i % 7} c{i % 3}") for i in range(200)]
    queries = [(1, "a b1 b1 c2"), (2, "b3 c0 a")]
    found = lexical.search(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame(queries, "item_id long, text string"), 20)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, queries, 20)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "same words"), (5, "same words"), (None, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in lexical.search(docs, items).orderBy("rank").collect()] == [(1, 5), (2, None)]
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).count() == 0


def test_plan_shares_sums():
    draw = random.Random(9)
    common = list(range(12))
    queries = [common + [draw.randrange(12, 200) for _ in range(6)] + [3] * (i % 3) for i in range(40)] + [[], [5]]
    sums, nodes = lexical.shared_plan(queries)
    values = [draw.randrange(1000) for _ in range(1 + max(t for q in queries for t in q))]
    plain = [sum(values[t] for t in q) for q in queries]
    for a, b in sums:
        values.append(values[a] + values[b])
    assert [sum(values[x] for x in own) for own in nodes] == plain
    assert len(sums) + sum(map(len, nodes)) < 0.5 * sum(map(len, queries))


def test_whole_table(spark, small):
    found = lexical.benchmark_matches(spark, small)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    docs, items = (list(map(tuple, spark.read.parquet(f"{small}/{t}.parquet").select(i, "text").collect())) for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 20)

"""Spelling variants against comparing all words, and the acceptor on its own."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from featurelab.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, own in near.items():
        best = min(own, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = []
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(4, 9))) for _ in range(250)] + ["aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa"]
    counted = [w for w in words for _ in range(draw.randint(1, 40))]
    draw.shuffle(counted)
    return [None, "", "12 34", " ".join(counted).upper(), *(", ".join(counted[i::7]) for i in range(7)), *["x" * 30_000 + " " + "x" * 30_001] * 3]


def test_variants_equal_the_plain_version(spark, texts):
    docs = spark.createDataFrame([(t, 1, 2) for t in texts], "text string, n long, word long").repartition(4)
    found = spelling.variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plain_variants(texts)
    assert spelling.variants(docs.limit(0)).count() == 0


def test_crowded_start_states_are_cut(spark):
    """Words with a long common beginning, so that halves are shared by all."""
    draw = random.Random(4)
    words = {"prefixprefix" + "".join(draw.choice("ab") for _ in range(draw.randint(5, 8))): draw.randint(1, 9) for _ in range(200)}
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    want = sorted((a, b, words[b]) for a in words for b in words if one_edit(a, b))
    for limit in (spelling.MACHINE_CHARS, 1000, 1):
        assert sorted(map(tuple, spelling.near_words(rows, limit).collect())) == want


def test_acceptor_pairs_come_once():
    draw = random.Random(5)
    for _ in range(50):
        words = sorted({"".join(draw.choice("abc") for _ in range(draw.randint(0, 6))) for _ in range(60)})
        pairs = [tuple(sorted((words[i], words[j]))) for i, j in spelling.Acceptor(words).near_pairs()]
        assert sorted(pairs) == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))


def test_roots_of_a_long_chain(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(40)] + [("v", "w7")], "word string, form string")
    assert {r.root for r in spelling.roots(forms).collect()} == {"w40"}
    assert spelling.roots(forms.limit(0)).count() == 0

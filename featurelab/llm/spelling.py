"""Group spelling variants: pairs of vocabulary words that are one edit apart, by composing finite-state machines.

The vocabulary is a minimal acyclic acceptor. Composed with a transducer that makes exactly one edit, and with the
acceptor again, it accepts the pairs of near words. One machine for a whole vocabulary fits no worker, so the
composition is cut by where it starts: one edit leaves either the first or the second half of a word as it is. Words that
share their first half start in one state, words that share their second half in another, and only the
characters between the shared parts go through a start state's own small machine. A start state with too many words is cut again
by the same rule, until one character is open.

A word's form is its most frequent near word, if that is at least ``ratio`` times as frequent. Roots follow forms
to the end by pointer doubling; counts at least double with every form, so a few steps do.

Defined cases: null and empty texts have no words; repeated rows count as often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.session import cut_lineage

RUN = re.compile("[a-zÀ-ÿ]+")
#: Words that a task counts before it passes their counts on; characters of the words in one machine.
COUNTED_WORDS, MACHINE_CHARS = 400_000, 1_000_000


def words_of(text: str | None) -> list[str]:
    """Runs of Latin letters, A-Z lower-cased."""
    return RUN.findall((text or "").encode().lower().decode())


def word_counts(docs: DataFrame, fewest: int = 3, shortest: int = 5) -> DataFrame:
    """(word, n) of the words that occur at least ``fewest`` times in all texts and have ``shortest`` characters or more."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            kept = {w: n for w, n in counts.items() if len(w) >= shortest}
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


class Acceptor:
    """Minimal acyclic acceptor of sorted, distinct words.

    ``edges[s]`` maps a character to (next state, words that sort before those behind it), so that adding up
    the second numbers along a path gives the place of its word in the list.
    """

    def __init__(self, words: list[str]):
        self.final: list[bool] = []
        self.edges: list[dict[str, tuple[int, int]]] = []
        self._words: list[int] = []
        self._known: dict[tuple, int] = {}
        path: list[tuple[bool, list]] = [("" in words[:1], [])]  # states of the last word that may still grow
        last = ""
        for word in words:
            shared = len(commonprefix((last, word)))
            self._close(path, last, shared)
            path.extend((False, []) for _ in word[shared:])
            path[-1] = (True, path[-1][1])
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list, word: str, keep: int) -> None:
        for at in range(len(path) - 1, keep, -1):
            state = self._state(*path.pop())
            path[-1][1].append((word[at - 1], state))

    def _state(self, final: bool, edges: list[tuple[str, int]]) -> int:
        """The state that accepts the same endings, made only once."""
        key = (final, *edges)
        state = self._known.get(key)
        if state is None:
            state = self._known[key] = len(self.final)
            before, out = int(final), {}
            for char, target in edges:
                out[char] = (target, before)
                before += self._words[target]
            self.final.append(final)
            self.edges.append(out)
            self._words.append(before)
        return state

    def _edited_here(self, state: int) -> list[tuple[int, int]]:
        """Pairs of endings from ``state`` that differ by one edit of their first character, by place; each pair comes once."""
        edges = self.edges[state]
        open_pairs = []  # (state, place) of either side, and the character that must not follow at once
        for char, (target, place) in edges.items():
            open_pairs.append((state, 0, target, place, char))  # inserted: behind it, another character, or it would fit one place later
            open_pairs.extend((target, place, *other, None) for c, other in edges.items() if c > char)
        found = []
        while open_pairs:
            p, i, q, j, barred = open_pairs.pop()
            if self.final[p] and self.final[q]:
                found.append((i, j))
            ahead = self.edges[q]
            for char, (target, place) in self.edges[p].items():
                if char != barred and char in ahead:
                    open_pairs.append((target, i + place, ahead[char][0], j + ahead[char][1], None))
        return found

    def near_pairs(self) -> Iterator[tuple[int, int]]:
        """Places of every two words that are one edit apart: acceptor, one-edit transducer and acceptor composed."""
        edited: dict[int, list[tuple[int, int]]] = {}
        unedited = [(self.start, 0)]
        while unedited:
            state, place = unedited.pop()
            if state not in edited:
                edited[state] = self._edited_here(state)
            for i, j in edited[state]:
                yield place + i, place + j
            unedited.extend((target, place + before) for target, before in self.edges[state].values())


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n) in both directions, from rows (start, word, n, size, head, tail, unlike) sorted by start."""
    out: list[tuple[str, str, int]] = []

    def compose(members: list[tuple]) -> None:
        _, _, size, head, tail, unlike = members[0]
        middles = sorted((w[head : len(w) - tail], w, n) for w, n, *_ in members)
        for i, j in Acceptor([m for m, _, _ in middles]).near_pairs():
            (_, a, a_n), (_, b, b_n) = middles[i], middles[j]
            if min(len(a), len(b)) == size and not (unlike and a[:unlike] == b[:unlike]):
                out.extend(((a, b, b_n), (b, a, a_n)))

    def rows() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                                           names=["word", "near", "near_n"])
        out.clear()
        return batch

    start, members = None, []
    for batch in batches:
        for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if key != start:
                if len(members) > 1:
                    compose(members)
                    if len(out) > 50_000:
                        yield rows()
                start, members = key, []
            members.append(row)
    if len(members) > 1:
        compose(members)
    yield rows()


def _halves(rows: DataFrame) -> DataFrame:
    """Cut start states in two: ``head`` first and ``tail`` last characters are shared, the edit lies between them.

    A pair that fits both halves belongs to the first; ``unlike`` is the number of first characters that pairs of the second must not share.
    """
    half = F.expr("(size - head - tail) div 2")
    first = F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail"), F.col("unlike").alias("unlike"))
    second = F.struct(F.col("head").alias("head"), (F.col("size") - F.col("head") - half).alias("tail"), (F.col("head") + half).alias("unlike"))
    return rows.withColumn("cut", F.explode(F.array(first, second))).select("word", "n", "size", "cut.*")


def _start() -> Column:
    """A start state's name: what its words share."""
    return F.concat_ws(" ", "size", "head", "tail", "unlike", F.expr("left(word, head)"), F.expr("right(word, tail)"))


def near_words(words: DataFrame, machine_chars: int = MACHINE_CHARS) -> DataFrame:
    """(word, near, near_n) for every two of ``words`` (word, n) that are exactly one edit apart, in both directions."""
    length = F.length("word")
    sizes = F.explode(F.array(length, length - 1)).alias("size")  # of the shorter word of a pair
    open_rows = _halves(words.select("word", "n", sizes).where("size > 0").withColumns({x: F.lit(0) for x in ("head", "tail", "unlike")}))
    done = None
    while True:
        named = open_rows.withColumn("start", _start())
        large = named.where("size - head - tail > 1").groupBy("start").agg(F.sum(length).alias("chars")).where(F.col("chars") > machine_chars).select("start")
        large = cut_lineage(large)
        if large.isEmpty():
            done = named if done is None else done.unionByName(named)
            break
        fine = named.join(large, "start", "left_anti")
        done = fine if done is None else done.unionByName(fine)
        open_rows = cut_lineage(_halves(named.join(large, "start", "left_semi")))
    placed = done.select("start", "word", "n", "size", "head", "tail", "unlike").repartition("start").sortWithinPartitions("start")
    return placed.mapInArrow(_near, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the last word that the forms lead to."""
    found = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = found.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved"))
        longer = cut_lineage(longer)
        if longer.where("moved").isEmpty():
            return longer.drop("moved")
        found = longer.drop("moved")


def variants(docs: DataFrame, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the vocabulary of ``docs`` (text)."""
    words = cut_lineage(word_counts(docs))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most"))
    counted = words.join(near, "word", "left").withColumn("form_n", F.when(-F.col("most.less") >= ratio * F.col("n"), -F.col("most.less")))
    counted = cut_lineage(counted.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n",
                                         F.when(F.col("form_n").isNotNull(), F.col("most.near")).alias("form")))
    return counted.join(roots(counted.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

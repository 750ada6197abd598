"""Encode texts piece by piece and remember the pieces met before.

Byte-level tokenizers split a text at every single blank that follows or precedes a
visible character, so the ids of a text are the ids of its blank-separated chunks in
turn. Words repeat, so most chunks are a dictionary look-up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: A blank between white space (or before the end) may stand inside one piece; such texts are not cut.
RUN_OF_BLANKS = re.compile(r" (?<=\s\s)(?:\s|\Z)")


MARKS = (",", ".")


class ChunkMemory:
    """Ids of texts as bytes, from ``encode``, which maps a list of strings to the bytes of their ids.

    ``encode_words`` may do the same faster for single chunks that start with a blank. At most ``limit`` chunks are remembered; then the memory starts anew. A new chunk that
    ends in a comma or full stop after letters, or that holds single line ends, is put together from its parts.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = 600_000,
                 encode_words: Callable[[list[str]], Iterable[bytes]] | None = None):
        self.encode, self.limit, self.encode_words = encode, limit, encode_words or encode
        self.known: dict[str, bytes] = {}  # chunks with the blank before them
        self.bare: dict[str, bytes] = {}  # chunks at the start of a text or line, and marks

    def forget(self) -> None:
        self.known, self.bare = {}, {}

    def _bare(self, part: str) -> bytes:
        ids = self.bare.get(part)
        if ids is None:
            if len(self.bare) > self.limit // 4:
                self.bare.clear()
            (ids,) = self.encode([part])
            self.bare[part] = ids
        return ids

    def _learn(self, words: Iterable[str]) -> None:
        """Add the ids of " " + word for every word."""
        known, parts, new = self.known, {}, {}
        for word in words:
            if word in known:
                continue
            first, *lines = word.split("\n")
            mark = first[-1:] if first[-1:] in MARKS and first[:-1].isalpha() else ""
            core = first[:-1] if mark else first
            if lines and not first or "" in lines:
                core, mark, lines = word, "", []
            parts[word] = core, mark, lines
            if core not in known:
                new[core] = None
        known.update(zip(new, self.encode_words([" " + w for w in new])))
        for word, (core, mark, lines) in parts.items():
            if core != word:
                ids = known[core] + (self._bare(mark) if mark else b"")
                known[word] = ids + b"".join(self._bare("\n") + self._bare(line) for line in lines)

    def __call__(self, texts: list[str]) -> list[bytes]:
        out = []
        for text in texts:
            if RUN_OF_BLANKS.search(text):
                out.extend(self.encode([text]))
                continue
            first, *rest = text.split(" ")
            try:
                ids = b"".join(map(self.known.__getitem__, rest))
            except KeyError:
                if len(self.known) > self.limit:
                    self.known.clear()
                self._learn(dict.fromkeys(rest))
                ids = b"".join(map(self.known.__getitem__, rest))
            out.append(self._bare(first) + ids if first else ids)
        return out

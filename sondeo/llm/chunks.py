"""A table of text chunks and their token ids.

Where a tokenizer never joins text across certain borders, each distinct chunk
between them needs encoding only once. Tasks keep such a table, look the chunks of a
text up in it and put the ids together by position. The table is bounded in bytes. Long chunks, such as
whole texts in a script without spaces, hardly repeat, so they are encoded each time and not kept.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


#: Characters of the longest chunk that is kept.
LONGEST = 64
#: Bytes that a kept chunk takes besides its characters and ids.
OVERHEAD = 150


class ChunkTable:
    def __init__(self, encode: Callable[[list[str]], list], most_bytes: int = 64 << 20):
        """``encode`` gives the ids of each chunk. Beyond ``most_bytes``, the table starts anew."""
        self.encode, self.most_bytes = encode, most_bytes
        self.clear()

    def clear(self) -> None:
        self.row: dict[str, int] = {}
        self.bytes = 0
        self.ids = np.zeros(0, np.int32)
        self.start = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)

    def look_up(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as chunks, one after another, and how many each text has."""
        if self.bytes > self.most_bytes:
            self.clear()
        new = {c for chunks in texts for c in chunks if c not in self.row}
        kept = [c for c in new if len(c) <= LONGEST]
        self.add(kept)
        n_ids, n_rows = len(self.ids), len(self.row)
        self.add([c for c in new if len(c) > LONGEST])
        chunks = np.fromiter((self.row[c] for chunks in texts for c in chunks), np.int64)
        size = self.size[chunks]
        before = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self.start[chunks] - before[:-1], size) + np.arange(before[-1])
        bounds = np.concatenate([[0], np.cumsum([len(c) for c in texts], dtype=np.int64)])
        found = self.ids[at], np.diff(before[bounds])
        for c in new:
            if len(c) > LONGEST:
                del self.row[c]
        self.ids, self.start, self.size = self.ids[:n_ids].copy(), self.start[:n_rows], self.size[:n_rows]
        self.bytes += 4 * sum(map(len, kept)) + OVERHEAD * len(kept)
        return found

    def add(self, chunks: list[str]) -> None:
        if not chunks:
            return
        found = self.encode(chunks)
        size = np.fromiter(map(len, found), np.int64, len(found))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, *(np.asarray(x, np.int32) for x in found)])
        self.row.update(zip(chunks, range(len(self.row), len(self.row) + len(chunks)), strict=True))

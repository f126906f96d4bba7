"""Tokenise each distinct chunk of text once and put the ids back by position.

Where a tokenizer never joins characters across certain cuts (white space), the ids
of a text are those of its chunks in turn. Natural text repeats its chunks, so a
table from chunk to ids saves most of the tokenizer's work.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from lossbook.llm import words as W


class ChunkTable:
    """Ids of the chunks seen so far, found by the chunk's 64-bit hash.

    ``encode`` turns a list of chunks (bytes) into their ids. The table starts anew
    once it holds more than ``limit`` ids, which bounds a worker's memory.
    """

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]], limit: int = 12_000_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _add(self, keys: np.ndarray, chunks: list[bytes]) -> None:
        found = self.encode(chunks)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, ids])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks data[starts[i]:ends[i]] behind one another, and the number of ids of each chunk."""
        if len(self.ids) > self.limit:
            self._clear()
        hashes = W.word_hashes(data, starts, ends)
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            new = first[~known]
            raw = data.tobytes()
            self._add(keys[~known], [raw[s:e] for s, e in zip(starts[new].tolist(), ends[new].tolist())])
            at = np.searchsorted(self.keys, keys)
        at = at[inverse]
        sizes, begin = self.sizes[at], self.starts[at]
        ends_out = np.cumsum(sizes)
        total = int(ends_out[-1]) if len(ends_out) else 0
        # Position of each output id in the table: the chunk's start plus the place within the chunk.
        take = np.arange(total) + np.repeat(begin - (ends_out - sizes), sizes)
        return self.ids[take], sizes


def ids_by_text(sizes: np.ndarray, first_chunk: np.ndarray) -> np.ndarray:
    """Offsets (n+1) of each text's ids, from the ids per chunk and each text's first chunk (n+1)."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    return total[first_chunk]

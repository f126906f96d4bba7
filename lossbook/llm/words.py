"""Words and word hashes of whole Arrow batches of texts, without per-word Python.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return; in UTF-8 these six bytes never occur inside a character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RNG = np.random.Generator(np.random.PCG64(20210))
#: One random odd 64-bit value per byte; the hash of a word is a polynomial over them.
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts behind one another and the n+1 offsets; null counts as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def count_bytes(data: np.ndarray, offsets: np.ndarray, tables: np.ndarray) -> list[np.ndarray]:
    """How many bytes of each text each of ``tables`` (one truth value per byte value) marks."""
    marked = np.flatnonzero(tables.any(axis=0)[data])
    values = data[marked]
    return [np.diff(np.searchsorted(marked[table[values]], offsets)) for table in tables]


def spellings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> pa.Array:
    """The bytes of some words; with ``lower``, A-Z count as a-z."""
    base = np.concatenate([[0], np.cumsum(ends - starts)])
    held = data[np.arange(base[-1]) + np.repeat(starts - base[:-1], ends - starts)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(base), pa.py_buffer(_LOWER[held] if lower else held)]).cast(pa.binary())


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and per text the index of its first word (n+1 values).

    Words end at the end of their text even where the next text starts without a space.
    """
    inside = ~_IS_SPACE[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = False
    before[1:] = inside
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    start_at = inside & ~before[:-1]
    start_at[cut] = inside[cut]
    after = np.append(inside, False)
    end_at = np.zeros(len(data) + 1, bool)
    end_at[1:] = inside & ~after[1:]
    end_at[cut] |= before[cut]
    starts, ends = np.flatnonzero(start_at), np.flatnonzero(end_at)
    return starts, ends, np.searchsorted(starts, offsets)


_powers = np.ones(1, np.uint64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    while len(_powers) < n:
        step = np.uint64(pow(_BASE, len(_powers), 2**64))
        _powers = np.concatenate([_powers, _powers * step])
    return _powers


#: Bytes hashed at once; bounds the working memory for very long batches.
_BLOCK = 1 << 20


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes; with ``lower``, A-Z count as a-z."""
    values = _BYTE_VALUE[_LOWER] if lower else _BYTE_VALUE
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK, side="right")))
        lo, hi = int(starts[first]), int(ends[last - 1])
        # Horner from the right: the value of a byte is weighted by its distance to the block's end,
        # and a word's weighted sum is brought to a common weight by one multiplication.
        powers = _power_table(hi - lo + 1)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * powers[:hi - lo], out=total[1:])
        s, e = starts[first:last] - lo, ends[first:last] - lo
        out[first:last] = (total[e] - total[s]) * powers[hi - lo - s]
        # The common weight depends on the block's length alone; divide it out.
        out[first:last] *= np.uint64(pow(_BASE, -(hi - lo), 2**64))
        first = last
    return mix(out + (ends - starts).astype(np.uint64))


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(_BASE) + b)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on, as far as the array reaches."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    # Runs of 1, 2, 4, ... words are built by joining halves; those in width's binary form are chained.
    out, at, size, left = None, 0, 1, width
    while left:
        if left & 1:
            part = words[at:at + n]
            out = part if out is None else _joined(out, part)
            at += size
        left >>= 1
        if left:
            words = _joined(words[:-size], words[size:])
            size *= 2
    return out


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """np.minimum or np.maximum over every ``width`` neighbouring values."""
    n, size = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:n], values[width - size:width - size + n])

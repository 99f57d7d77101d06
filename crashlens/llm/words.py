"""Words of Arrow text columns, hashed in bulk.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``. All words of
a block of texts are found and hashed with a few numpy passes over its UTF-8
bytes, so no Python string is made per word. Hashes are 64-bit polynomials over
random byte values: equal words always agree, and so do equal word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RNG.integers(1, 2**64, 256, dtype=np.uint64)
_LOWERED = _BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2^64."""
    global _powers
    if len(_powers[0]) >= n:
        return _powers
    made = []
    for factor in (_BASE, _INVERSE):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps, dtype=np.uint64))
    if n <= 2 * BLOCK_BYTES:
        _powers = (made[0], made[1])
    return made[0], made[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order and low bits look random."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[s:e]`` for every pair of ``starts`` and ``ends``."""
    power, inverse = _base_powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """The words of some consecutive texts: ``first[i]:first[i + 1]`` are those of text i.

    ``data`` holds the UTF-8 bytes of the texts, text i from ``bounds[i]`` on.
    """

    rows: slice
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def joined(self, keep: np.ndarray, begin: int, end: int) -> bytes:
        """The kept words of ``begin:end`` joined by one space, as UTF-8."""
        data = self.data.data
        return b" ".join([data[s:e] for s, e, k in zip(self.starts[begin:end].tolist(), self.ends[begin:end].tolist(), keep.tolist(), strict=True) if k])


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    values, out, at = _LOWERED if lower else _BYTE_VALUES, np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        base = starts[at]
        out[at:to] = span_hashes(values[data[base : ends[to - 1]]], starts[at:to] - base, ends[at:to] - base)
        at = to
    return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_blocks(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Words of all texts, about a megabyte of texts at a time (a longer text is one block).

    With ``lower``, A-Z hash like a-z.
    """
    everything, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        data = everything[offsets[row] : offsets[to]]
        bounds = offsets[row : to + 1] - offsets[row]
        inside = _IN_WORD[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[bounds[bounds < len(data)]] = False
        after[bounds[bounds > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        yield Words(slice(row, to), data, bounds, starts, ends, np.searchsorted(starts, bounds), _hash_words(data, starts, ends, lower))
        row = to

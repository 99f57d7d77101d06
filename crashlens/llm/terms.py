"""Search terms of Arrow text columns: runs of letters and digits, A-Z lower-cased.

Every character outside ASCII belongs to a term. Texts are folded byte by byte, so that a term is
a run of bytes between spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass
class TermBlock:
    """Some consecutive texts: ``data`` holds them folded, each between spaces, text i from ``bounds[i]`` on."""

    rows: slice
    data: bytes
    bounds: np.ndarray

    @cached_property
    def first(self) -> np.ndarray:
        """Number of terms before each text, and at last the number of all."""
        inside = np.frombuffer(self.data, np.uint8) != 32
        return np.searchsorted(np.flatnonzero(inside[1:] & ~inside[:-1]) + 1, self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        """The text, counted from 0, of each term."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.first))


def term_blocks(texts: pa.Array, max_texts: int = 1 << 16) -> Iterator[TermBlock]:
    """The texts in order, about a megabyte at a time (a longer text is one block); a null text is empty."""
    begin, parts, size = 0, [], 0
    for row, text in enumerate(texts, 1):
        parts.append((text.as_py() or "").encode())
        size += len(parts[-1]) + 1
        if size >= BLOCK_BYTES or len(parts) == max_texts or row == len(texts):
            bounds = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
            yield TermBlock(slice(begin, row), b" ".join([b"", *parts, b""]).translate(_FOLDED), bounds)
            begin, parts, size = row, [], 0

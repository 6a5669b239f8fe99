"""Whole-column word splitting and hashing of Arrow text with numpy.

Texts are read as the UTF-8 bytes of an Arrow column, so no Python string is
made per word.  Words are runs of bytes that are not separators; every word,
line or n-gram gets a 64-bit hash.  Callers that must be exact compare the
text itself where hashes agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts handled at once, in bytes; a longer text is handled alone.
SLICE_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits; bytes of other scripts belong to words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        full = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        full[0] = 1
        _powers[base] = np.multiply.accumulate(full)
    return _powers[base][:n]


@dataclass
class TextSlice:
    """Some consecutive texts of a column: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, fold: bool) -> np.ndarray:
        """Running hash over the bytes; `span_hash` reads the hash of any span from it."""
        codes = (_FOLDED if fold else _EXACT)[self.data]
        codes *= _power(_BASE, len(codes))
        out = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes, out=out[1:])
        return out

    def spans(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of bytes that are not separators, within its text."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~separators[self.data]
        starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cut = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        starts[cut] = inside[1:-1][cut]
        ends[cut - 1] = inside[1:-1][cut - 1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """The text, counted from 0 in this slice, that each position lies in."""
        return np.searchsorted(self.offsets, starts, side="right") - 1

    def total(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a per-byte flag over each text."""
        run = np.zeros(len(per_byte) + 1, np.int64)
        np.cumsum(per_byte, out=run[1:])
        return run[self.offsets[1:]] - run[self.offsets[:-1]]


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span, equal for equal bytes wherever they stand."""
    back = _power(pow(_BASE, -1, 1 << 64), len(running))
    return mix((running[ends] - running[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def ngram_hash(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each n consecutive words; one fewer than n at the end have none."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out = mix(out) + words[k : len(words) - n + 1 + k]
    return mix(out)


def text_slices(column: pa.Array) -> Iterator[TextSlice]:
    """Cut a column of texts into slices of bounded size; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last

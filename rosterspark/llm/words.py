"""Vectorised words of many texts at once.

Texts arrive as Arrow string columns. Their UTF-8 bytes lie one after another
in one buffer, so word borders, word hashes and window hashes of a whole slice
of texts are a few array operations instead of a Python loop over words.

Hashes are 64-bit and depend on the bytes alone, so they agree between
processes, machines and runs. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(2024).integers(1 << 62, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything but ASCII letters, digits and non-ASCII characters.
ASCII_PUNCTUATION = np.ones(256, bool)
ASCII_PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 0x20


@dataclass
class Slice:
    """Neighbouring texts of a column: their bytes and where each one begins."""

    first: int  # position of the first text in the column
    data: np.ndarray
    offsets: np.ndarray  # one more than there are texts

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice in order: byte borders, text number and hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # per text, the position of its first word; one more than there are texts


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes."""
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < n:
        end = int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1
        end = min(max(end, begin + 1), n)
        yield Slice(begin, data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin])
        begin = end


class _Powers:
    """Powers of the hash's base and of its inverse, made longer on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _ODD), ("down", _INVERSE)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each byte range; ``lower`` takes A-Z as a-z."""
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def find_words(part: Slice, separator: np.ndarray = ASCII_SPACE, lower: bool = False) -> Words:
    """Runs of bytes outside ``separator``, never across two texts."""
    inside = ~separator[part.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = part.offsets[:-1][part.offsets[:-1] < len(part.data)]
    begins[borders] |= inside[borders]
    borders = borders[borders > 0]
    ends[borders - 1] |= inside[borders - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, part.offsets)
    text = np.repeat(np.arange(len(part)), np.diff(first))
    return Words(start, end, text, span_hashes(part.data, start, end, lower), first)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` values; fewer values have none.

    Runs of powers of two are doubled, so a width costs its logarithm.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, run, length = None, 0, hashes, 1
    while True:
        if width & length:
            piece = run[done : done + n]
            out = piece if out is None else mix(out * _ODD + piece)
            done += length
        if done == width:
            return mix(out + np.uint64(width))
        run = mix(run[:-length] * _ODD + run[length:])
        length *= 2


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``width`` words within one text."""
    n = len(words.hash) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    whole = np.flatnonzero(words.text[:n] == words.text[width - 1 :])
    return whole, window_hashes(words.hash, width)[whole]

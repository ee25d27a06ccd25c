"""Vectorized hashing of byte ranges and words, for use inside Arrow batches.

Every hash here depends on the bytes alone, so equal texts get equal hashes on every
executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
#: Bytes of text that are hashed together; bounds the working arrays of a task.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits can be used."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def unit(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as numbers in (0, 1]."""
    return ((x >> U(11)).astype(np.float64) + 1.0) * 2.0 ** -53


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, U)
    out[0] = 1
    return np.cumprod(out, dtype=U)


class RangeHash:
    """Polynomial hashes of any byte range of a buffer, from one pass over it."""

    _letters = mix(np.arange(1, 257, dtype=U)) | U(1)
    _up = _powers(_BASE, SLICE_BYTES)
    _down = _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if n >= len(self._up):
            RangeHash._up = _powers(_BASE, 2 * n)
            RangeHash._down = _powers(pow(_BASE, -1, 1 << 64), 2 * n)
        self.sums = np.zeros(n + 1, U)
        np.cumsum(self._letters[data] * self._up[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the ranges [start, end)."""
        return mix((self.sums[end] - self.sums[start]) * self._down[start] + (end - start).astype(U))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of every window of ``size`` bytes."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:-size]) * self._down[:n])


@dataclass
class Words:
    """Words of consecutive texts; positions count bytes from the first text's start."""

    rows: slice            #: the texts of the batch that these words come from
    data: np.ndarray       #: their bytes
    edges: np.ndarray      #: start of each text, and the end of the last
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray       #: hash of each word
    first: np.ndarray      #: index of each text's first word, and the number of words


_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(97, 123), *range(65, 91), *range(128, 256)]] = True
_IS_VISIBLE = np.ones(256, bool)
_IS_VISIBLE[[*range(9, 14), 32]] = False
#: White space beyond ASCII in UTF-8, filled up to three bytes, and the first bytes of it.
_WIDE_SPACES = np.array([int.from_bytes(chr(c).encode().ljust(3, b"\0"), "big") for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)], np.int32)
_SPACE_LEAD = np.isin(np.arange(256), _WIDE_SPACES >> 16)


def slices(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of texts of about SLICE_BYTES with their bytes and edges; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and len(data) else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield slice(at, to), data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at]
        at = to


def _wide_spaces(data: np.ndarray) -> np.ndarray:
    """Positions of all bytes of white space beyond ASCII."""
    at = np.flatnonzero(_SPACE_LEAD[data])
    at = at[at + np.where(data[at] == 0xC2, 1, 2) < len(data)]
    code = data[at].astype(np.int32) << 16 | data[at + 1].astype(np.int32) << 8
    three = data[at] != 0xC2
    code[three] |= data[at[three] + 2]
    found = np.isin(code, _WIDE_SPACES)
    at, three = at[found], three[found]
    return np.concatenate([at, at + 1, at[three] + 2])


def _found_words(column: pa.Array, between_spaces: bool) -> Iterator[Words]:
    table = _IS_VISIBLE if between_spaces else _IS_WORD
    for rows, data, edges in slices(column):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = table[data]
        if between_spaces:
            inside[_wide_spaces(data)] = False
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        cut = np.zeros(len(data) + 1, bool)
        cut[edges] = True
        start = np.flatnonzero(inside & (~before | cut))
        end = np.flatnonzero(before & (~inside | cut))
        yield Words(rows, data, edges, start, end, RangeHash(data).of(start, end),
                    np.searchsorted(start, edges))


def words(column: pa.Array) -> Iterator[Words]:
    """Lower-case words (runs of letters, digits and non-ASCII characters) of an Arrow column."""
    return _found_words(pc.utf8_lower(column), False)


def spaced_words(column: pa.Array) -> Iterator[Words]:
    """Everything between white space in an Arrow column, in the case that it has."""
    return _found_words(column, True)


def text_codes(w: Words) -> np.ndarray:
    """A hash of each text's word sequence; 0 for texts without words."""
    size = np.diff(w.first)
    place = np.arange(len(w.code)) - np.repeat(w.first[:-1], size)
    out = np.zeros(len(size), U)
    if len(w.code):
        out[size > 0] = np.add.reduceat(mix(w.code + place.astype(U)), w.first[:-1][size > 0])
    return np.where(size > 0, mix(out + size.astype(U)) | U(1), U(0))


def word_runs(w: Words, codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and the text each belongs to.

    A text of fewer words has one run of all its words, whose hash is its text code.
    """
    size = np.diff(w.first)
    text = np.repeat(np.arange(len(size)), size)
    n = max(0, len(w.code) - length + 1)
    found = np.zeros(n, U)
    for j in range(length):
        found = mix(found + w.code[j: j + n])
    inside = text[:n] == text[length - 1:] if n else np.zeros(0, bool)
    short = np.flatnonzero((size > 0) & (size < length))
    return np.concatenate([found[inside], codes[short]]), np.concatenate([text[:n][inside], short])


def by_text(item: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct items of each text in ascending order: items, how often each occurs, and their texts."""
    order = np.argsort(item)
    few = len(text) and text.max() < 1 << 16  # short integers are sorted by radix
    order = order[np.argsort(text[order].astype(np.uint16) if few else text[order], kind="stable")]
    item, text = item[order], text[order]
    new = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (text[1:] != text[:-1])]) if len(item) else order
    return item[new], np.diff(np.r_[new, len(item)]), text[new]

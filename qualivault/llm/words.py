"""Words of many texts at once, as offsets into their UTF-8 bytes.

Executors call these helpers on Arrow batches.  A batch is worked through in
slices of about a megabyte, so the arrays that describe its bytes stay small
however many rows the batch has.  A word is a maximal run of bytes of a class;
every byte of a non-ASCII character belongs to words in all classes used here,
so byte runs and character runs are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_WORDS = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

BYTES = np.arange(256)
#: Runs of anything but space, tab and the other ASCII line and column breaks.
SPACED = ~((BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D)))
_IS_LETTER_A_Z = (BYTES >= 0x41) & (BYTES <= 0x5A)
#: Runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = (BYTES >= 0x80) | ((BYTES >= 0x30) & (BYTES <= 0x39)) | _IS_LETTER_A_Z | ((BYTES >= 0x61) & (BYTES <= 0x7A))
#: Every byte with A-Z in lower case.
LOWER = np.where(_IS_LETTER_A_Z, BYTES + 32, BYTES).astype(np.uint8)


class Texts(NamedTuple):
    """Some consecutive rows of a batch: their bytes, and where each row begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte range and row of each word, and for each row the range of its words."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    of_row: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's rows in order, in slices of about so many bytes; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        last = min(last, len(column))
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def split_words(texts: Texts, is_word: np.ndarray) -> Words:
    """The words of each row; no word spans two rows."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(len(offsets), np.int64))
    inside = is_word[data]
    joined = np.zeros(len(data) + 1, bool)  # position i continues the word of position i - 1
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    start = np.flatnonzero(inside & ~joined[:-1])
    end = np.flatnonzero(inside & ~joined[1:]) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, row, np.searchsorted(start, offsets))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number and of its inverse, modulo 2**64."""
    found = _powers.get(int(base))
    if found is None or len(found[0]) < n:
        size = max(n, 1 << 16)
        both = []
        for b in (int(base), pow(int(base), -1, 2**64)):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        found = both[0], both[1]
        if size <= 4 * SLICE_BYTES:  # keep what ordinary slices need
            _powers[int(base)] = found
    return found[0][:n], found[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers that spreads every input bit over all output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def word_hashes(texts: Texts, words: Words, fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``fold`` maps bytes first, as ``LOWER`` does."""
    values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
    power, inverse = _powers_of(_ODD, len(texts.data) + 1)
    sums = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum(values[texts.data] * power[:-1], out=sums[1:])
    return mixed((sums[words.end] - sums[words.start]) * inverse[words.start])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words; entry i begins at word i.

    Windows that run over the end of a row are among them: callers keep those that fit.
    """
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64)
    power, inverse = _powers_of(_ODD_WORDS, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * power[:n], out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * inverse[:n + 1 - width])


def fitting(words: Words, width: int) -> np.ndarray:
    """Which of the windows that ``window_hashes`` returns lie within one row."""
    n = len(words.row)
    return words.row[width - 1:] == words.row[:n - width + 1] if n >= width else np.zeros(0, bool)

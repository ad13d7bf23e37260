"""Words of text columns as numpy arrays: where they lie and a 64-bit hash of each.

The functions work on the UTF-8 bytes of an Arrow string column, a few rows at a time, so
memory stays bounded by the piece size and the longest single text. A hash stands for a word
or a run of words: among a billion different words the chance of one clash is below 4%, and a
clash matters only where the two meet in the same comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_RANDOM = np.random.default_rng(20240607)
_STEPS = _RANDOM.integers(1 << 62, 1 << 63, size=64, dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class WordClass:
    """Which bytes belong to words, and the number that each byte adds to a hash."""

    inside: np.ndarray
    value: np.ndarray


def word_class(is_word: Callable[[int], bool], lower: bool = True) -> WordClass:
    """Words are runs of bytes for which ``is_word`` holds, judged after A-Z became a-z."""
    codes = [b + 32 if lower and 65 <= b <= 90 else b for b in range(256)]
    values = np.random.default_rng(7).integers(1, 1 << 63, size=256, dtype=np.uint64)
    inside = np.array([is_word(c) for c in codes])
    return WordClass(inside, np.where(inside, values[codes], np.uint64(0)))


#: Runs without blanks: the words of shingles and repetition rules.
BLANK_SEPARATED = word_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: The same, with upper and lower case told apart.
CASED_WORDS = word_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D, lower=False)
#: Lines, without the empty ones.
LINES = word_class(lambda b: b != 0x0A, lower=False)
#: Runs of letters and digits; every byte from 0x80 on counts as a letter.
LETTERS_DIGITS = word_class(lambda b: b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A)


@dataclass(frozen=True)
class Piece:
    """Some rows of a column: ``data`` are their bytes, row i has data[bounds[i]:bounds[i+1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Words:
    """Words of a piece in order. ``spans[i]:spans[i+1]`` are the words of row i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    spans: np.ndarray


def pieces(column: pa.Array | pa.ChunkedArray, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string column into pieces of about ``size`` bytes; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield Piece(row, text[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        steps = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            steps.append(np.cumprod(table, dtype=np.uint64))
        if size > 8 * PIECE_BYTES:  # a huge text: don't keep tables of its size
            return steps[0][:n], steps[1][:n]
        _POWERS[:] = steps
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def split_words(piece: Piece, kind: WordClass) -> Words:
    """Find and hash the words of every row; a word never runs over the end of its row."""
    n = len(piece.data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = kind.inside[piece.data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[piece.bounds] = inside[piece.bounds]
    starts = np.flatnonzero(opens)
    closes = inside[:-1] & ~inside[1:]
    last = piece.bounds[1:] - 1
    last = last[last >= 0]
    closes[last] = inside[last]
    ends = np.flatnonzero(closes) + 1
    forward, back = _powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(kind.value[piece.data] * forward[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * back[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, piece.bounds))


def runs(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every k consecutive words that lie in one row.

    Returns the hashes, and for each row where its runs begin, with the total at the end.
    """
    counts = np.maximum(np.diff(words.spans) - (k - 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    n = len(words.hashes) - k + 1
    if n <= 0 or not bounds[-1]:
        return np.zeros(0, np.uint64), bounds
    total = words.hashes[:n] * _STEPS[0]
    for j in range(1, k):
        total += words.hashes[j : j + n] * _STEPS[j]
    at = np.arange(bounds[-1]) + np.repeat(words.spans[:-1] - bounds[:-1], counts)
    return mix(total[at] + np.uint64(k)), bounds

"""Vectorised word hashing for Arrow batches of text.

Words are found and hashed on the raw UTF-8 bytes of a whole chunk of rows at
once, so no Python object is made per word.  A word's hash depends only on its
own bytes: equal words have equal hashes on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(
    1, np.iinfo(np.uint64).max, size=256, dtype=np.uint64
)
_SHINGLE_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(
    1, np.iinfo(np.uint64).max, size=64, dtype=np.uint64
) | np.uint64(1)

# Letters and digits of ASCII, and every byte of a longer UTF-8 sequence.
ALPHANUMERIC = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
ALPHANUMERIC[0x80:] = True
# Everything but the ASCII white space characters.
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` for i below n; kept for the next chunk."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offset of each row in them (n + 1 values)."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """The words of a chunk of rows, in order."""

    hashes: np.ndarray  # one per word
    row_starts: np.ndarray  # rows + 1 values: where each row's words begin
    begins: np.ndarray  # first byte of each word in the chunk
    ends: np.ndarray  # byte after each word

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.row_starts) - 1), np.diff(self.row_starts))


def span_hashes(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [begin, end) of a chunk."""
    forward, backward = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * forward[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * backward[begins])


def find_words(texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC, lower: bool = True) -> Words:
    """Maximal runs of ``word_bytes`` in every row, lower-cased first if asked."""
    raw, at = utf8(pc.utf8_lower(texts.cast(pa.string())) if lower else texts)
    inside = word_bytes[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    # A row's edge ends a word even where the next row goes on with a letter.
    starts = at[:-1][at[:-1] < at[1:]]
    first[starts] = inside[starts]
    last[starts[1:] - 1] = inside[starts[1:] - 1]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(span_hashes(raw, begins, ends), np.searchsorted(begins, at), begins, ends)


def window_hashes(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at ``offsets`` from each position that has room for them."""
    n = len(hashes) - max(offsets)
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, offset in enumerate(offsets):
        total += hashes[offset : offset + n] * _SHINGLE_FACTORS[k]
    return mixed(total)


def windows_in_rows(row_starts: np.ndarray, width: int) -> np.ndarray:
    """Positions whose window of ``width`` words stays within one row."""
    n = int(row_starts[-1])
    fits = np.ones(max(n - width + 1, 0), bool)
    for back in range(1, width):
        cut = row_starts[1:-1] - back
        fits[cut[(cut >= 0) & (cut < len(fits))]] = False
    # Rows shorter than the window clear positions of rows before them as well.
    return np.flatnonzero(fits)


def shingles(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word shingle; a shorter text is one shingle of all its words."""
    at = windows_in_rows(words.row_starts, width)
    rows = np.searchsorted(words.row_starts, at, side="right") - 1
    hashes = window_hashes(words.hashes, tuple(range(width)))[at]
    counts = np.diff(words.row_starts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = counts[short] > k
            whole[has] += words.hashes[words.row_starts[short[has]] + k] * _SHINGLE_FACTORS[k]
        rows = np.concatenate([rows, short])
        hashes = np.concatenate([hashes, mixed(whole + np.uint64(1))])
    return rows, hashes


def counted_shingles(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, 48-bit hash) with how often each occurs, ordered by row.

    Row and hash share one sortable 64-bit value, so a chunk holds at most 65,536 rows.
    """
    rows, hashes = shingles(words, width)
    keys = np.sort((rows.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    found = keys[at]
    return (
        (found >> np.uint64(48)).astype(np.int64),
        found & np.uint64((1 << 48) - 1),
        np.diff(np.append(at, len(keys))),
    )


def chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``max_bytes`` of text; a longer text stands alone.

    A slice holds at most 50,000 rows.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if i > start and (held + size > max_bytes or i - start == 50_000):
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)

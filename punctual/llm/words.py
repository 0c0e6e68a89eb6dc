"""Words of whole texts as numpy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Each word gets a 64-bit hash that is the
same in every task, so words and runs of words can be compared, counted and
shuffled as numbers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

# Texts are worked on together up to this many bytes; a longer text is alone.
BLOCK_BYTES = 1 << 21

# Ranges of at least this many bytes are hashed one by one.
LONG_BYTES = 256

ODD = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (an invertible mix)."""
    h = values.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


# A random-looking number for each byte, none for white space.
BYTE_VALUES = np.where(WHITE, np.uint64(0), mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1))


EVERY_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


class Powers:
    """Powers of an odd base modulo 2**64, and of its inverse."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, size, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self.inverse, size, 1 << 64))])


WORD_POWERS = Powers(ODD)
RUN_POWERS = Powers(0xBF58476D1CE4E5B9)


@dataclass
class Texts:
    """Some rows' texts: UTF-8 `data`, where each text begins and ends."""

    rows: range
    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray


@dataclass
class Words:
    """Words in order: their byte ranges, hashes, and for text i its words
    first[i] up to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_blocks(column: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column, block by block; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most_bytes, "right")) - 1)
        base = offsets[i]
        yield Texts(range(i, j), data[base : offsets[j]], offsets[i:j] - base, offsets[i + 1 : j + 1] - base)
        i = j


def words_of(texts: Texts) -> Words:
    data = texts.data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~WHITE[data]
    start = inside[1:] & ~inside[:-1]
    end = inside[:-1] & ~inside[1:]
    # A text's border also parts words.
    border = texts.begin[(texts.begin > 0) & (texts.begin < len(data))]
    both = border[inside[border] & inside[border + 1]]
    start[both] = True
    end[both] = True
    start, end = np.flatnonzero(start), np.flatnonzero(end)
    first = np.searchsorted(start, np.append(texts.begin, len(data)))
    return Words(start, end, word_hashes(data, start, end), first)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of words; white space between them counts for nothing."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(start, start[i] + BLOCK_BYTES // 4)))
        base, top = start[i], end[j - 1]
        WORD_POWERS.reach(top - base)
        values = BYTE_VALUES[data[base:top]]
        values *= WORD_POWERS.up[: top - base]
        at = start[i:j] - base
        out[i:j] = np.add.reduceat(values, at) * WORD_POWERS.down[at]
        i = j
    return with_long_ranges(mixed(out + (end - start).astype(np.uint64)), data, start, end)


def with_long_ranges(hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """`hashes` of byte ranges, with long ranges hashed anew by BLAKE2b: sums
    of powers can be equal for long texts that follow certain patterns."""
    for i in np.flatnonzero(end - start >= LONG_BYTES).tolist():
        hashes[i] = int.from_bytes(blake2b(data[start[i] : end[i]], digest_size=8).digest(), "little")
    return hashes


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of any byte ranges, equal for equal bytes."""
    return with_long_ranges(run_hashes(EVERY_BYTE[data], start, end), data, start, end)


def run_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs hashes[start:end], equal for equal runs."""
    RUN_POWERS.reach(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * RUN_POWERS.up[: len(hashes)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * RUN_POWERS.down[start] + (end - start).astype(np.uint64))


def spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions start, start + 1, ... of every range, in a row."""
    after = np.cumsum(length)
    total = int(after[-1]) if len(after) else 0
    return np.arange(total) + np.repeat(start - after + length, length)

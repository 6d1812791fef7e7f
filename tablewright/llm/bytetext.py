"""Vectorised helpers for texts that lie one after another in a byte buffer.

Arrow hands a text column to Python as one UTF-8 buffer with offsets. These helpers find
words and lines in that buffer and hash them with NumPy, for all texts of a slice at once.
ASCII letters, digits and white space are single bytes in UTF-8, and every other character
consists of bytes from 0x80, so byte classes and character classes agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_table(members: bytes) -> np.ndarray:
    """A table of 256 booleans, true at the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


WHITE = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
CONTINUATION = (np.arange(256) & 0xC0) == 0x80


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``most`` bytes, one row at least."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and n + 1 offsets; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses from one text to the next."""
    if not len(mask):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    opens, closes = mask.copy(), mask.copy()
    opens[1:] &= ~mask[:-1]
    closes[:-1] &= ~mask[1:]
    bounds = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(mask))]
    opens[bounds] = mask[bounds]
    closes[bounds - 1] = mask[bounds - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def owners(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the text that each position lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, max(16, int(n).bit_length()))[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = _SYMBOLS) -> np.ndarray:
    """64-bit hashes of the byte spans; equal spans get equal hashes wherever they lie.

    A running sum of byte values times powers of an odd base gives each span's polynomial
    by one subtraction, and the inverse power moves it to a common origin.
    """
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(_BASE, len(data)), out=total[1:])
    inverse = powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` bytes from each place on, for all places that have so many."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SYMBOLS[data] * powers(_BASE, len(data)), out=total[1:])
    n = max(len(data) - width + 1, 0)
    return mix((total[width:] - total[:n]) * powers(pow(_BASE, -1, 1 << 64), n))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``width`` neighbouring values, one for each start that has so many."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)


def counts_between(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether an equal one stands at another place, and whether an earlier one does."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return shared, later

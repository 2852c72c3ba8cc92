"""Words of whole Arrow text columns, found and hashed with numpy inside Spark tasks.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes depend on the word's bytes alone, so equal
words hash alike in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\x0b\x0c\r"
# Bytes of text handled at once; keeps a task's working memory near 40 times this size.
SLICE_BYTES = 1_000_000

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SEPARATORS)] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** size modulo 2**64, kept for the next batch."""
    table = _powers.get(base)
    if table is None or len(table) <= size:
        factors = np.full(max(size, SLICE_BYTES) + 1, base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per range ``[start, end)`` of ``values``, the same wherever the range stands."""
    size = len(values)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, size)[:size], out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 2**64), size)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Words:
    """Words of a few texts: byte ranges, hashes and the row each word belongs to.

    ``first[i] : first[i + 1]`` are the words of row ``i``; a null text has none. ``fold``
    may replace the bytes by equally many others, and ``cut`` returns places where a word
    ends although no space follows.
    """

    def __init__(self, texts: pa.Array, fold: Callable[[np.ndarray], np.ndarray] | None = None,
                 cut: Callable[[np.ndarray], np.ndarray] | None = None):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.bytes = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        if fold:
            self.bytes = fold(self.bytes)
        inside = np.zeros(len(self.bytes) + 1, bool)
        inside[:-1] = ~IS_SPACE[self.bytes]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = ~inside
        closes[1:] &= inside[:-1]
        closes[0] = False
        edges = self.offsets[1:-1] if cut is None else np.append(self.offsets[1:-1], cut(self.bytes))
        edges = edges[(edges > 0) & (edges < len(self.bytes))]
        opens[edges] = inside[edges]
        closes[edges] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.hashes = range_hashes(_BYTE_VALUES[self.bytes], self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows of ``size`` words within one text, and the windows' hashes."""
        if len(self) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.arange(len(self) - size + 1)
        at = at[self.row[at] == self.row[at + size - 1]]
        return at, range_hashes(self.hashes, at, at + size)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each; no row is split."""
    sizes = np.array(pc.binary_length(batch.column(column)).fill_null(0), np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
    for low, high in zip(bounds, bounds[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def covered(length: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``length`` positions lie in a window of ``size`` that begins at one of ``starts``."""
    steps = np.zeros(length + size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps)[:length] > 0

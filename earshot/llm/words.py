"""Words of Arrow text columns as numpy arrays, with 64-bit hashes of word runs.

Texts are read straight from the Arrow string buffers: no Python string is made per
word, and the hash of any run of bytes or words comes from one running sum, so the cost
per word does not depend on the length of the run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = 0x9E3779B97F4A7C15
_UP, _DOWN = np.ones(1, np.uint64), np.ones(1, np.uint64)

# Bytes of a word when white space (0x20 and 0x09 to 0x0D) separates words.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Bytes of a word made of ASCII digits, ASCII letters and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

# Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2^64."""
    global _UP, _DOWN
    if len(_UP) < n:
        both = []
        for factor in (_ODD, pow(_ODD, -1, 2**64)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _UP, _DOWN = both
    return _UP[:n], _DOWN[:n]


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for each pair; equal runs have equal hashes anywhere."""
    up, down = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets where they begin and end; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def text_blocks(batches: Iterable[pa.RecordBatch], most: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``most`` bytes in ``text``; one row stays whole.

    At the end, memory that Arrow keeps for later goes back to the system, as the worker process
    may stay idle beside those of the next stage.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds, row = utf8(batch.column("text"))[1], 0
        while row < batch.num_rows:
            to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1)
            yield batch.slice(row, to - row)
            row = to
    pa.default_memory_pool().release_unused()


def byte_runs(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of ``inside`` bytes; no run crosses a text's end."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins, ends = bounds[:-1][np.diff(bounds) > 0], bounds[1:][np.diff(bounds) > 0] - 1
    first[begins], last[ends] = inside[begins], inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class Words:
    """The words of a column of texts.

    ``start`` and ``end`` are the words' places in ``data``, ``hash`` their hashes.  Texts
    begin at byte ``text_bounds[i]`` and word ``bounds[i]``; the last entry is the end.
    """

    def __init__(self, column: pa.Array, letters: np.ndarray = NOT_SPACE, fold: np.ndarray | None = None):
        self.data, bounds = utf8(column)
        if fold is not None:
            self.data = fold[self.data]
        self.start, self.end = byte_runs(self.data, bounds, letters[self.data])
        self.hash = run_hashes(BYTE_VALUES[self.data], self.start, self.end)
        self.text_bounds = bounds
        self.bounds = np.searchsorted(self.start, bounds)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.bounds)

    @property
    def text(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        left = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))
        first = np.flatnonzero(left >= size)
        return first, run_hashes(self.hash, first, first + size)

    def joined(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last`` (not included), separated by one space."""
        places = zip(self.start[first:last].tolist(), self.end[first:last].tolist())
        return b" ".join([self.data[a:b].tobytes() for a, b in places])


def lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column whose rows take ``counts`` consecutive values each."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))


def whole_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Regroups batches that are sorted by ``keys`` so that no group of equal keys is cut in two."""
    waiting = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            other = np.zeros(len(table), bool)
            for key in keys:
                values = table[key].to_numpy()
                other |= values != values[-1]
            last = np.flatnonzero(other)
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield table.slice(0, cut)
            waiting = table.slice(cut)
    if waiting is not None:
        yield waiting

"""Word shingles of many texts at once, as 64-bit hashes in flat arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space is a space and the control characters from tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
MULTIPLIER = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that each bit of the input moves all bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _letters() -> np.ndarray:
    """A random number for each byte; A-Z have those of a-z, white space has 0."""
    code = np.arange(256)
    code[ord("A"):ord("Z") + 1] += 32
    letters = mix((code + 1).astype(np.uint64) * np.uint64(MULTIPLIER))
    letters[SPACE] = 0
    return letters


LETTERS = _letters()


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, MULTIPLIER, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and where each text's begin (and the last end)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    limits = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if limits[-1] == limits[0]:
        return np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[limits[0]:limits[-1]]
    limits = limits - limits[0]
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = limits[:-1][limits[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, limits)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    runs = np.diff(np.append(starts, len(data)))
    within = np.arange(starts[0], len(data)) - np.repeat(starts, runs)
    weighed = LETTERS[data[starts[0]:]] * _powers(int(runs.max()))[within]
    return mix(np.add.reduceat(weighed, starts - starts[0])), bounds


def shingle_sets(column: pa.Array, size: int, chunk_bytes: int = 1 << 19) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, sorted, for runs of rows of about ``chunk_bytes``.

    Yields the rows, the hashes of their shingles and where each row's begin. A
    shingle is ``size`` consecutive words; a text with fewer words is one
    shingle, one without words has none.
    """
    lengths = np.asarray(pc.binary_length(column.cast(pa.large_binary())).fill_null(0))
    parts = np.cumsum(lengths) // chunk_bytes
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(column)]
    factors = _powers(size + 1)[1:]
    for first, last in zip(cuts, cuts[1:]):
        if first == last:
            continue
        words, bounds = word_hashes(column.slice(first, last - first))
        counts = np.diff(bounds)
        rows = np.repeat(np.arange(len(counts)), counts)
        shingles = np.zeros(len(words), dtype=np.uint64)
        for n in range(size):
            shingles[:max(0, len(words) - n)] += words[n:] * factors[n]
        whole = np.arange(len(words)) + size <= bounds[1:][rows]
        for row in np.flatnonzero((counts > 0) & (counts < size)):
            at = bounds[row]
            shingles[at] = (words[at:bounds[row + 1]] * factors[:counts[row]]).sum() + np.uint64(counts[row])
            whole[at] = True
        shingles, rows = mix(shingles[whole]), rows[whole]
        limits = np.searchsorted(rows, np.arange(len(counts) + 1))
        for begin, end in zip(limits, limits[1:]):
            shingles[begin:end].sort()
        fresh = np.ones(len(shingles), dtype=bool)
        fresh[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
        yield slice(first, last), shingles[fresh], np.searchsorted(rows[fresh], np.arange(len(counts) + 1))

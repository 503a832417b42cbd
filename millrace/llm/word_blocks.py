"""Texts turned into word numbers, many texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_WORDS = 2_000_000


class Numbered(dict):
    """Numbers new keys in the order in which they are looked up."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


class WordBlock(NamedTuple):
    """Some texts: their rows' other columns, how many words each has, all words' numbers, and the words by number."""
    rows: pa.Table
    lengths: np.ndarray
    numbers: np.ndarray
    words: list[bytes]


def word_blocks(batches: Iterator[pa.RecordBatch], split: Callable[[bytes], list[bytes]],
                first: tuple[bytes, ...] = (), block_words: int = BLOCK_WORDS) -> Iterator[WordBlock]:
    """Blocks of about ``block_words`` words from batches whose last column is the text, as binary.

    Words are numbered within each block, those in ``first`` before all others. A
    text is never divided; a null text has no words.
    """
    known, rows, numbers, gathered = Numbered(), [], [], 0

    def block() -> WordBlock:
        return WordBlock(pa.Table.from_batches(rows), np.array([len(n) for n in numbers]),
                         np.concatenate(numbers), list(known))

    for batch in batches:
        begin, others = 0, batch.select(batch.schema.names[:-1])
        for at, text in enumerate(batch.column(batch.num_columns - 1).to_pylist(), 1):
            if not known:
                known.update(zip(first, range(len(first))))
            words = split(text or b"")
            numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            gathered += len(words)
            if gathered >= block_words:
                rows.append(others.slice(begin, at - begin))
                yield block()
                known, rows, numbers, gathered, begin = Numbered(), [], [], 0, at
        if begin < batch.num_rows:
            rows.append(others.slice(begin))
    if numbers:
        yield block()

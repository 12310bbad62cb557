"""Small helpers for operators over text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

WORD_TABLE_SIZE = 400_000
ROWS = 1000


class WordTable(dict):
    """Packed values of words; those of new words are worked out together.

    A new word is given an empty cell, which ``settle`` fills: look words up first,
    settle, then join what was found. When half of the table is full, its words
    become the older half, which is forgotten the next time unless a word is met
    again. A worker process keeps one table at most: it is given up when another
    one comes into use.
    """

    in_use: WordTable | None = None

    def __init__(self):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.new: defaultdict[str, bytearray] = defaultdict(bytearray)

    def clear(self) -> None:
        super().clear()
        self.older = {}

    def values_of(self, words: list[str]) -> Iterable[bytes]:
        raise NotImplementedError

    def __missing__(self, word: str) -> bytes | bytearray:
        value = self.older.pop(word, None)
        if value is None:
            return self.new[word]
        self[word] = value
        return value

    def settle(self) -> None:
        """Works out the values of all new words and fills their cells."""
        if WordTable.in_use is not self:
            if WordTable.in_use is not None:
                WordTable.in_use.clear()
            WordTable.in_use = self
        if len(self) >= WORD_TABLE_SIZE // 2:
            self.older = {}  # free it before the copy is made
            older = dict(self)
            self.clear()
            self.older = older
        new, self.new = self.new, defaultdict(bytearray)
        for (word, cell), value in zip(new.items(), self.values_of(list(new))):
            cell[:] = self[word] = value

    @staticmethod
    def release() -> None:
        """Gives up the worker's table, for work that needs none."""
        WordTable.in_use = None

    @classmethod
    def made_from(cls, source: object) -> Self:
        """The worker's table if it was made from this very object, else a new one."""
        table = WordTable.in_use
        if type(table) is not cls or table.source is not source:
            WordTable.in_use = None  # free it before the new one is made
            table = WordTable.in_use = cls(source)
            table.source = source
        return table


SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
PUNCTUATION = SPACE | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 2**64))
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(count: int) -> list[np.ndarray]:
    """Powers of the hash's factor and of its inverse, as many as the longest text so far has needed."""
    if len(_POWERS[0]) < count:
        for i, factor in enumerate((_FACTOR, _INVERSE)):
            _POWERS[i] = np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * count, factor)])
    return _POWERS


def word_hashes(text: str | None, borders: np.ndarray = SPACE) -> np.ndarray:
    """64-bit hashes of a text's words, in order; ``borders`` says which bytes lie between words."""
    return cut_word_hashes(text, borders, [None])[0]


def cut_word_hashes(text: str | None, borders: np.ndarray, sizes: Sequence[int | None]) -> list[np.ndarray]:
    """The hashes of a text's words cut to a number of bytes, for each of ``sizes``; None leaves them whole.

    A running sum of bytes times powers gives the hash of every word as a difference,
    which its start's inverse power makes independent of its place.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.diff(~borders[data], prepend=False, append=False).nonzero()[0]
    if not len(edges):
        return [np.empty(0, np.uint64) for _ in sizes]
    powers, inverses = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    starts, ends = edges[::2], edges[1::2]
    before, inverse, found = sums[starts], inverses[starts], []
    for size in sizes:
        hashes = (sums[ends if size is None else np.minimum(ends, starts + size)] - before) * inverse
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
        found.append(hashes ^ (hashes >> np.uint64(32)))
    return found


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; empty if there are fewer."""
    count = max(0, len(words) - length + 1)
    runs = words[:count].copy()
    for k in range(1, length):
        runs *= _MIX
        runs += words[k:k + count]
    return (runs ^ (runs >> np.uint64(32))) * _FACTOR


def small_batches() -> None:
    """Sends texts to Python in batches of ROWS rows, unless the session has a size of its own."""
    spark, key = SparkSession.getActiveSession(), "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark and spark.conf.get(key) == "10000":
        spark.conf.set(key, ROWS)


def text_function(make: Callable[[], Callable], kind: str):
    """A column function that applies ``make()`` to each value, a few rows at a time to save memory."""
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        function = make()
        for batch in batches:
            yield batch.map(function)

    small_batches()
    return F.pandas_udf(apply, kind)


def texts_function(make: Callable[[], Callable[[Iterable], Iterable]], kind: str):
    """Like ``text_function``, for a function that takes the values of several rows and gives as many results."""
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        function = make()
        for batch in batches:
            yield pd.Series(list(function(batch)), dtype=object)

    small_batches()
    return F.pandas_udf(apply, kind)

"""Words of raw UTF-8 text, shared by the operators of this package.

Texts reach Python as binary columns. A word is a run of bytes without ASCII
white space, so splitting needs no decoding and no regular expression, and
``bytes.lower`` changes the letters A to Z alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows that Spark hands to a Python worker at once; both sides hold the whole batch in memory.
BATCH_ROWS = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Let the session send texts to workers in small batches, unless it has a number of its own.

    Texts are long, so Spark's default of 10,000 rows takes some 150 MB more for each
    core and gains no speed. It stays set, as Spark reads it when the result is computed.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def utf8(column: str) -> Column:
    """The text column as UTF-8 bytes; null stays null."""
    return F.col(column).cast("string").cast("binary")


def each(column: pa.Array) -> Iterator[bytes | None]:
    """The values of an Arrow column one after the other, so that a batch of long texts is never held twice."""
    return (value.as_py() for value in column)


def words(text: bytes | None, lower: bool = True) -> list[bytes]:
    if not text:
        return []
    return (text.lower() if lower else text).split()


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    LIMIT = 1 << 18

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))


HASHES = WordHashes()
MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order; empty when there are fewer."""
    if len(hashes) < size:
        return hashes[:0]
    last = len(hashes) - size + 1
    out = hashes[:last].copy()
    for step in range(1, size):
        out *= MIX
        out ^= out >> np.uint64(29)
        out += hashes[step : step + last]
    out *= MIX
    out ^= out >> np.uint64(32)
    return out


def spare_name(frame: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of the frame has that name in any case."""
    taken = {name.lower() for name in frame.columns}
    while base.lower() in taken:
        base += "_"
    return base

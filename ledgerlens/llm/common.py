"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import shared_dir

SEGMENT_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder and continue from there.

    What was shuffled on the way isn't needed again, so it leaves the executors' disks at once.
    """
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    shared_dir(spark)
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def unused(docs: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores added until no column of ``docs`` is called so."""
    taken = {column.lower() for column in docs.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> list[np.ndarray]:
    """UTF-8 bytes of each text as a view of the Arrow buffer; NULL counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return [whole[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


class Words:
    """Hashes words and lines of UTF-8 text with numpy, one 64-bit value each.

    A running sum of byte codes times powers of an odd base gives the value of
    any stretch from two subtractions, so no word becomes a Python object.
    Long texts are worked through in segments that end at a blank, which bounds
    memory whatever the length of a text.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, fold_case: bool):
        codes = mix(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            codes[65:91] = codes[97:123]
        self.codes = codes
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self.powers):
            size = max(size, 1 << 16, min(2 * len(self.powers), SEGMENT_BYTES + 1))
            for name, base in (("powers", self.BASE), ("inverses", pow(self.BASE, -1, 1 << 64))):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))

    def _stretches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.codes[data] * self.powers[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])

    def words(self, data: np.ndarray) -> np.ndarray:
        """One value per word: a run of bytes other than space and 09 to 0D."""
        return self.placed(data)[0]

    def placed(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The values of all words, and where each starts and ends."""
        found, at = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
        for part in segments(data, _SPACE):
            edge = np.zeros(len(part) + 2, dtype=np.int8)
            edge[1:-1] = ~_SPACE[part]
            turns = np.flatnonzero(np.diff(edge))
            if len(turns):
                found.append((self._stretches(part, turns[::2], turns[1::2]), at + turns[::2], at + turns[1::2]))
            at += len(part)
        return tuple(np.concatenate(column) for column in zip(*found)) if len(found) > 2 else found[-1]

    def lines(self, data: np.ndarray) -> np.ndarray:
        """One value per line that holds a word; lines end at a line feed."""
        found = []
        for part in segments(data, _LINE_FEED):
            breaks = np.flatnonzero(part == 10)
            starts, ends = np.append(0, breaks + 1), np.append(breaks, len(part))
            filled = np.zeros(len(part) + 1, dtype=np.int64)
            np.cumsum(~_SPACE[part], out=filled[1:])
            worded = filled[ends] > filled[starts]
            found.append(self._stretches(part, starts[worded], ends[worded]))
        return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


_LINE_FEED = np.zeros(256, dtype=bool)
_LINE_FEED[10] = True


def segments(data: np.ndarray, breaks: np.ndarray):
    """Cut ``data`` after a byte of ``breaks`` into parts of about a segment's size."""
    start = 0
    while start < len(data):
        end = start + SEGMENT_BYTES
        if end < len(data):
            inside = np.flatnonzero(breaks[data[start:end]])
            if len(inside):
                end = start + int(inside[-1]) + 1
            else:
                while end < len(data) and not breaks[data[end - 1]]:
                    beyond = np.flatnonzero(breaks[data[end:end + SEGMENT_BYTES]])
                    end = end + int(beyond[0]) + 1 if len(beyond) else end + SEGMENT_BYTES
        yield data[start:min(end, len(data))]
        start = end


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """One value per run of ``size`` words; a shorter text is one run, no words none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = mix(total) + words[k:len(words) - size + 1 + k]
    return mix(total)

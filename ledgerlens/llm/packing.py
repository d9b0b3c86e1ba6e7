"""Training sequences of fixed length, packed online from tokenised documents."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.common import Words, read_table, text_bytes

_PLAIN = re.compile(r"([A-Za-z]+)([,.]?)")
TOGETHER = 4 << 20


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    For a tokenizer that drops white space and never merges across it, the ids of a text are those
    of its words in turn; another one is refused. Words are known by a 64-bit hash, so most are
    looked up without becoming Python objects. The ids of a word are computed once
    and kept until ``memory_words`` words are known.
    """

    def __init__(self, definition: str, memory_words: int = 2_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.memory_words = memory_words
        self.words = Words(fold_case=False)
        self._forget()
        apart = [self._encode([part])[0] for part in ("one", "Two,")]
        if self._encode([" one\n Two, "])[0] != apart[0] + apart[1]:
            raise ValueError("the tokenizer does not drop white space")
        self.marks = {"": [], **dict(zip(",.", self._encode([",", "."])))}

    def _forget(self) -> None:
        self.hashes, self.starts, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, "<u4")
        self.lengths = np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Compute the ids of words not met before. A word of plain letters only needs lower case and merges."""
        found, rest = [None] * len(texts), []
        for k, word in enumerate(texts):
            if plain := _PLAIN.fullmatch(word):
                found[k] = [t.id for t in self.tokenizer.model.tokenize(plain[1].lower())] + self.marks[plain[2]]
            else:
                rest.append(k)
        for k, ids in zip(rest, self._encode([texts[k] for k in rest])):
            found[k] = ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), "<u4", lengths.sum()))
        self.lengths, self.hashes = np.append(self.lengths, lengths), np.append(self.hashes, hashes)
        order = np.argsort(self.hashes)
        self.hashes, self.starts, self.lengths = self.hashes[order], self.starts[order], self.lengths[order]

    def all_ids(self, texts: list[np.ndarray], end: int) -> list[np.ndarray]:
        """For each UTF-8 text its ids and then ``end``."""
        # One long text with blanks between, so that words are found and looked up together.
        data = np.full(sum(map(len, texts)) + len(texts), 0x20, dtype=np.uint8)
        closes = np.cumsum([len(text) + 1 for text in texts]) - 1
        for text, close in zip(texts, closes):
            data[close - len(text):close] = text
        hashes, starts, ends = self.words.placed(data)
        different, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(different) > self.memory_words:
            self._forget()
        new = np.flatnonzero(~np.isin(different, self.hashes, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            self._learn(different[new], [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        at = np.searchsorted(self.hashes, different)[which]
        lengths = self.lengths[at]
        upto = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(self.starts[at] - upto[:-1], lengths) + np.arange(upto[-1])]
        cuts = upto[np.searchsorted(starts, np.append(0, closes))]
        return [np.append(ids[a:b], np.uint32(end)).astype("<u4", copy=False) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


class Packer:
    """Places pieces online so that the squared counts of equally full windows stay small.

    ``open`` lists the partly filled windows of each fill level and ``counts`` is
    the array of their numbers. A piece goes where the sum of squares grows
    least, which keeps many different gaps on offer. When the input ends, or over
    ``most_open`` windows wait, the emptiest windows fill up the fullest ones.
    """

    def __init__(self, size: int, first_id: int, most_open: int = 1024):
        self.size, self.next_id, self.most_open = size, first_id, most_open
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[list]] = {}
        self.waiting = 0

    def add(self, piece: tuple) -> list[tuple[int, list]]:
        """Place a piece ``(document, start, ids)``; returns windows now full."""
        length = len(piece[2])
        if length == self.size:
            return [self._close([piece])]
        level = self.best_level(length)
        window = self._take(level) if level else []
        window.append(piece)
        if level + length == self.size:
            return [self._close(window)]
        self._put(level + length, window)
        return self.finish(keep=self.most_open // 2) if self.waiting > self.most_open else []

    def best_level(self, length: int) -> int:
        """The fill level at which a piece of ``length`` raises the sum of squared counts least; 0 is a new window.

        A window that moves on from level h lowers the count there and raises that of the level it reaches,
        unless it is full then. Among equals the lowest level counts.
        """
        levels = np.flatnonzero(self.counts[:self.size - length + 1])
        if not len(levels):
            return 0
        change = 2 * (self.counts[levels + length] - self.counts[levels] + 1)
        if levels[-1] + length == self.size:
            change[-1] = 1 - 2 * self.counts[levels[-1]]
        best = int(change.argmin())
        return int(levels[best]) if change[best] < 2 * self.counts[length] + 1 else 0

    def finish(self, keep: int = 0) -> list[tuple[int, list]]:
        """Cut the pieces of the emptiest windows to fill the fullest, until ``keep`` are open."""
        done = []
        levels = sorted(self.open)
        while self.waiting > max(keep, 1):
            low, high = min(self.open), max(self.open)
            source = self._take(low)
            window, level = self._take(high), high
            while level < self.size and source:
                document, start, ids = source.pop()
                cut = min(self.size - level, len(ids))
                window.append((document, start, ids[:cut]))
                level += cut
                if cut < len(ids):
                    source.append((document, start + cut, ids[cut:]))
            if level == self.size:
                done.append(self._close(window))
            else:
                self._put(level, window)
            if source:
                self._put(sum(len(p[2]) for p in source), source)
        if not keep and levels:
            done += [self._close(self._take(level)) for level in list(self.open)]
        return done

    def _take(self, level: int) -> list:
        self.counts[level] -= 1
        self.waiting -= 1
        window = self.open[level].pop()
        if not self.open[level]:
            del self.open[level]
        return window

    def _put(self, level: int, window: list) -> None:
        self.counts[level] += 1
        self.waiting += 1
        self.open.setdefault(level, []).append(window)

    def _close(self, window: list) -> tuple[int, list]:
        self.next_id += 1
        return self.next_id - 1, window


def pack(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 2,
         key: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``size`` tokens.

    Each task tokenises its rows in their order and packs them online, without
    a shuffle. A document of ``size`` tokens or more fills whole sequences first;
    what is left goes to the window chosen by the packer. Only the last
    sequence of a task can be partly filled.

    NULL and empty text give ``end_id`` alone. The tokenizer must drop white space,
    as ``WordTokenizer`` says. Returns a row per piece: the key, ``start`` and
    ``length`` within the document's ids, ``ids_crc32`` and, on request, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` (unique, with
    gaps between tasks) and ``offset`` in the sequence.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(docs[key].alias("_key"), docs[text].alias("_text"))
    shape = (f"start long, length long, ids_crc32 long, {'ids binary, ' if with_ids else ''}"
             "doc_tokens long, sequence_id long, offset long")
    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _pack(batches, definition, size, end_id, with_ids),
                           f"_key {kind}, {shape}").withColumnRenamed("_key", key)


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _pack(batches: Iterator[pa.RecordBatch], definition: str, size: int, end_id: int,
          with_ids: bool) -> Iterator[pa.RecordBatch]:
    tokenizer = _TOKENIZERS.get(hash(definition))
    if tokenizer is None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = _TOKENIZERS[hash(definition)] = WordTokenizer(definition)
    packer = Packer(size, TaskContext.get().partitionId() << 36)
    keys = None
    for batch in batches:
        keys, full = batch.column(0).type, []
        numbers, texts = batch.column(0).to_pylist(), text_bytes(batch.column(1))
        # About as many texts at a time as ``TOGETHER`` holds bytes of.
        parts = np.cumsum([len(text) for text in texts]) // TOGETHER
        for part in np.unique(parts):
            low, high = np.searchsorted(parts, [part, part + 1])
            for key, ids in zip(numbers[low:high], tokenizer.all_ids(texts[low:high], end_id)):
                for start in range(0, len(ids), size):
                    full += packer.add(((key, len(ids)), start, ids[start:start + size]))
        if full:
            yield _pieces(full, keys, with_ids)
    if keys is not None and (full := packer.finish()):
        yield _pieces(full, keys, with_ids)


def _pieces(windows: list, keys: pa.DataType, with_ids: bool) -> pa.RecordBatch:
    rows = []
    for sequence, window in windows:
        offset = 0
        for (key, tokens), start, ids in window:
            rows.append((key, start, len(ids), zlib.crc32(ids), ids.tobytes() if with_ids else None, tokens, sequence, offset))
            offset += len(ids)
    names = ("_key", "start", "length", "ids_crc32", "ids", "doc_tokens", "sequence_id", "offset")
    kinds = {"_key": keys, "ids": pa.binary()}
    return pa.record_batch({name: pa.array(column, kinds.get(name, pa.int64()))
                            for name, column in zip(names, zip(*rows)) if with_ids or name != "ids"})


def run_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens of the word-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, folder, "documents"), path, with_ids=False)

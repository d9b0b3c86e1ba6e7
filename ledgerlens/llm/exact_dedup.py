"""Exact deduplication of texts with compressed radix (Patricia) tries."""

from __future__ import annotations

import hashlib
import struct
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, unused

BLANKS = r"[\x20\x09-\x0D]+"
_ENTRY = struct.Struct("<?qqi")


class Trie:
    """A compressed radix trie of byte strings with the smallest id and count of each.

    A node is ``[edge, children, id, count]``; a count above zero marks the end
    of a string. ``size`` estimates the memory in use.
    """

    NODE_BYTES = 200

    def __init__(self):
        self.root = [b"", {}, None, 0]
        self.weights: dict[int, int] = {}
        self.size = 0

    def insert(self, string: bytes, owner: int | None, count: int = 1) -> None:
        """Add ``count`` rows of ``string``, the smallest of whose ids is ``owner``."""
        node, at, added = self.root, 0, 0
        while at < len(string):
            child = node[1].get(string[at])
            if child is None:
                node[1][string[at]] = child = [string[at:], {}, None, 0]
                added, at = len(string) - at + self.NODE_BYTES, len(string)
            elif string.startswith(child[0], at):
                at += len(child[0])
            else:
                edge, same = child[0], _common(child[0], string, at)
                child[0] = edge[same:]
                node[1][string[at]] = child = [edge[:same], {edge[same]: child}, None, 0]
                added, at = self.NODE_BYTES, at + same
                self._grow(string[0], added)
                added = 0
            node = child
        if owner is not None and (node[2] is None or owner < node[2]):
            node[2] = owner
        node[3] += count
        if added:
            self._grow(string[0], added)

    def _grow(self, branch: int, size: int) -> None:
        self.weights[branch] = self.weights.get(branch, 0) + size
        self.size += size

    def heaviest(self) -> int:
        """First byte of the top-level subtree that takes the most memory."""
        return max(self.weights, key=self.weights.get)

    def release(self, branch: int) -> Iterator[tuple[bytes, int | None, int]]:
        """Remove a top-level subtree and yield its strings in byte order."""
        self.size -= self.weights.pop(branch, 0)
        waiting = [(b"", self.root[1].pop(branch))] if branch in self.root[1] else []
        while waiting:
            before, (edge, children, owner, count) = waiting.pop()
            string = before + edge
            if count:
                yield string, owner, count
            waiting.extend((string, children[k]) for k in sorted(children, reverse=True))


def _common(edge: bytes, string: bytes, at: int) -> int:
    """Length of the common prefix of ``edge`` and ``string[at:]``, by bisection."""
    low, high = 0, min(len(edge), len(string) - at)
    while low < high:
        half = (low + high + 1) // 2
        if string.startswith(edge[:half], at):
            low = half
        else:
            high = half - 1
    return low


def merged(entries: Iterator[tuple], memory_bytes: int) -> Iterator[tuple[bytes, int | None, int]]:
    """Each string once, with its smallest id and the sum of its counts, in bounded memory.

    A trie over ``memory_bytes`` writes its heaviest subtree to a temporary file. At the end each file is
    merged in the same way, from where its strings begin to differ, so a subtree that is too large
    itself goes to files by its own subtrees.
    """
    trie, files = Trie(), {}
    try:
        for string, owner, copies in entries:
            trie.insert(string, owner, copies)
            if trie.size > memory_bytes:
                branch = trie.heaviest()
                files.setdefault(branch, Spill()).write(trie.release(branch))
        if trie.root[3]:
            yield b"", trie.root[2], trie.root[3]
        for branch in sorted({*trie.root[1], *files}):
            if branch not in files:
                yield from trie.release(branch)
                continue
            spill = files.pop(branch)
            spill.write(trie.release(branch))
            with spill.file:
                for string, owner, copies in merged(spill.read(), memory_bytes):
                    yield spill.common + string, owner, copies
    finally:
        for spill in files.values():
            spill.file.close()


class Spill:
    """Entries in a temporary file, and the beginning that all their strings share."""

    def __init__(self):
        self.file, self.common = tempfile.TemporaryFile(), None

    def write(self, entries: Iterator[tuple]) -> None:
        for string, owner, copies in entries:
            if self.common is None:
                self.common = string
            elif not string.startswith(self.common):
                self.common = self.common[:_common(self.common, string, 0)]
            self.file.write(_ENTRY.pack(owner is not None, owner or 0, copies, len(string)) + string)

    def read(self) -> Iterator[tuple]:
        """All entries, without the shared beginning."""
        self.file.seek(0)
        while head := self.file.read(_ENTRY.size):
            known, owner, copies, size = _ENTRY.unpack(head)
            yield self.file.read(size)[len(self.common):], owner if known else None, copies


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                memory_bytes: int = 64 << 20) -> DataFrame:
    """Find texts that are equal once each run of blanks is read as one space.

    Every task first puts its own rows into a trie, so a text that many rows
    share leaves the task once. Those texts are dealt out by length and content
    hash, and the trie of each partition compares them byte for byte; its end
    nodes keep the smallest id and the number of rows. A trie over
    ``memory_bytes`` hands on its heaviest subtree: to the shuffle in the first
    step, to a temporary file in the second. Rows then join their text's owner
    by length and hash.

    NULL text counts as empty. Rows that repeat the smallest id all stay, since
    they are one document. A NULL id never wins against another id. Returns all
    columns of ``docs`` and ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``; a column of ``docs`` with one of these names is replaced.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    body = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, " ")
    size, = unused(docs, "size")
    rows = docs.select(body.cast("binary").alias("body"), F.col(key).alias("owner"), F.lit(1).cast("long").alias("copies"))
    distinct = rows.mapInArrow(lambda batches: _combine(batches, memory_bytes), "body binary, owner long, copies long")
    owners = (distinct.repartition(F.length("body"), F.xxhash64("body"))
              .mapInArrow(lambda batches: _owners(merged(_entries(batches), memory_bytes)),
                          "text_sha256 string, size int, owner long, copies long")
              .select("text_sha256", F.col("size").alias(size), F.col("owner").alias("keep_id"), F.col("copies").alias("group_size")))
    marked = docs.withColumns({"text_sha256": F.sha2(body, 256), size: F.octet_length(body)})
    return (marked.join(owners, ["text_sha256", size], "left")
            .select(*docs.columns, "keep_id", "group_size",
                    F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(k).to_pylist() for k in range(3)))


def _combine(batches: Iterator[pa.RecordBatch], memory_bytes: int) -> Iterator[pa.RecordBatch]:
    """Equal texts of one task together; a text may leave more than once."""
    trie = Trie()
    for string, owner, copies in _entries(batches):
        trie.insert(string, owner, copies)
        if trie.size > memory_bytes:
            yield from _texts(trie.release(trie.heaviest()))
    if trie.root[3]:
        yield from _texts([(b"", trie.root[2], trie.root[3])])
    for branch in sorted(trie.root[1]):
        yield from _texts(trie.release(branch))


def _texts(entries) -> Iterator[pa.RecordBatch]:
    """Entries as batches of about 8 MB."""
    rows, size = [], 0
    for entry in entries:
        rows.append(entry)
        size += len(entry[0])
        if size > 8 << 20:
            yield _batch(rows, ("body", "owner", "copies"), (pa.binary(), pa.int64(), pa.int64()))
            rows, size = [], 0
    if rows:
        yield _batch(rows, ("body", "owner", "copies"), (pa.binary(), pa.int64(), pa.int64()))


def _owners(entries, together: int = 20_000) -> Iterator[pa.RecordBatch]:
    rows = []
    names, kinds = ("text_sha256", "size", "owner", "copies"), (pa.string(), pa.int32(), pa.int64(), pa.int64())
    for string, owner, copies in entries:
        rows.append((hashlib.sha256(string).hexdigest(), len(string), owner, copies))
        if len(rows) == together:
            yield _batch(rows, names, kinds)
            rows = []
    if rows:
        yield _batch(rows, names, kinds)


def _batch(rows, names, kinds) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=list(names))


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

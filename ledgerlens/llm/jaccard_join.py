"""Similarity self-join of texts on word n-grams, by parity sketches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import Words, cut, mix, read_table, shingles, text_bytes
from ledgerlens.operators.graph import connected_components

WIDTH = 64


class Bands:
    """Bands of set sizes, each with the largest difference of a link whose smaller set is in it."""

    def __init__(self, percent: int):
        self.percent = percent
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
        self.edges = np.array(edges)

    def of(self, size: int) -> list[tuple[int, int]]:
        """Bands a set has join keys for, as ``(band, largest difference)``: its own, and those that a smaller linked set can be in."""
        first, own = (int(np.searchsorted(self.edges, n, side="right")) - 1 for n in (-(-size * self.percent // 100), size))
        return [(band, int((self.edges[band + 1] - 1) * (100 - self.percent) // self.percent)) for band in range(first, own + 1)]


def join_keys(items: np.ndarray, bands: Bands) -> np.ndarray:
    """Join keys of a set: any two linked sets share at least one.

    Items are dealt to blocks of 64 bits, where each flips one bit. An item that only one of two sets
    has changes one block, so sets that differ in ``most`` items agree in all blocks but ``most``.
    Three blocks each form a row, and every pair of blocks in a row is a key. It takes two changed blocks
    to leave a row without a pair that agrees, so one of ``most // 2 + 1`` rows has such a pair. A pair
    covers more items than a block of its own could, and unlike texts rarely share it.
    """
    found = []
    for band, most in bands.of(len(items)):
        rows = most // 2 + 1
        place = ((items >> np.uint64(32)) * np.uint64(3 * rows)) >> np.uint64(32)
        parity = np.zeros(3 * rows, dtype=np.uint64)
        np.bitwise_xor.at(parity, place.astype(np.int64), np.uint64(1) << (items & np.uint64(WIDTH - 1)))
        blocks = mix(parity ^ mix(np.arange(3 * rows, dtype=np.uint64) + np.uint64(band << 40))).reshape(-1, 3)
        found.append(mix(blocks + mix(np.roll(blocks, 1, axis=1))).ravel())
    return np.concatenate(found)


def parity_sketch(items: np.ndarray) -> np.ndarray:
    """The parity of the items that hash to each bit, with one to two bits an item.

    An item that only one of two sets has flips one bit, so sketches never differ in more bits
    than the sets do in items. The two halves of a sketch, one laid over the other, are the sketch of half the length.
    """
    words = max(2, 1 << int(len(items) - 1).bit_length() >> 6)
    place = mix(items) >> np.uint64(8)
    sketch = np.zeros(words, dtype=np.uint64)
    np.bitwise_xor.at(sketch, ((place >> np.uint64(6)) & np.uint64(words - 1)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return sketch


def near_links(sizes: np.ndarray, sketches: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that span all sets whose sketches are as near as those of linked sets can be.

    Starting from the first set, each one reached is compared with all not yet reached, so sets that
    are much alike cost about one comparison each. Linked sets are always reached from each other.
    """
    length = min(map(len, sketches))
    folded = np.empty((len(sketches), length), dtype=np.uint64)
    for row, sketch in zip(folded, sketches):
        row[:] = np.bitwise_xor.reduce(sketch.reshape(-1, length), axis=0)
    links, left = [], np.arange(len(sketches))
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            own = waiting.pop()
            differ, total = np.bitwise_count(folded[left] ^ folded[own]).sum(axis=1, dtype=np.int64), sizes[left] + sizes[own]
            near = 100 * (total - differ) >= percent * (total + differ)
            reached, left = left[near], left[~near]
            links.extend((own, other) for other in reached)
            waiting.extend(reached)
    return links


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Size, two digests and the sketch of each text's set."""
    words = Words(fold_case=True)
    for batch in batches:
        sums, sketches = np.zeros((batch.num_rows, 3), dtype=np.uint64), []
        for row, data in enumerate(text_bytes(batch.column(1))):
            items = np.unique(shingles(words.words(data), size))
            sums[row] = len(items), mix(items).sum(), mix(~items).sum()
            sketches.append(parity_sketch(items).tobytes() if len(items) else None)
        yield pa.record_batch([batch.column(0), *(pa.array(column.view(np.int64)) for column in np.ascontiguousarray(sums.T)),
                               pa.array(sketches, pa.binary())], names=["id", "items", "digest", "check", "sketch"])


def _keyed(batches: Iterator[pa.RecordBatch], size: int, percent: int, most: int = 200_000) -> Iterator[pa.RecordBatch]:
    """A row per set and join key. Texts with the same set, of which there may be very many, leave a task once.

    A text has hundreds of keys, so they leave in batches of little over ``most``, however many texts come at once.
    """
    words, bands, seen = Words(fold_case=True), Bands(percent), set()
    keys, owners, waiting = [], [], 0

    def rows():
        return pa.record_batch([pa.array(np.concatenate(column).view(np.int64)) for column in (keys, owners)], names=["key", "digest"])

    for batch in batches:
        for data in text_bytes(batch.column(1)):
            items = np.unique(shingles(words.words(data), size))
            digest = int(mix(items).sum())
            if len(items) and digest not in seen:
                seen.add(digest)
                keys.append(join_keys(items, bands))
                owners.append(np.full(len(keys[-1]), digest, dtype=np.uint64))
                waiting += len(keys[-1])
            if waiting > most:
                yield rows()
                keys, owners, waiting = [], [], 0
    if keys:
        yield rows()


def _groups(batches: Iterator[pa.RecordBatch], key: int) -> Iterator[pa.RecordBatch]:
    """Rows of one group at a time, where those with equal first ``key`` columns follow each other."""
    waiting, group = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.stack([batch.column(k).to_numpy() for k in range(key)])
        turns = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *turns.tolist()], [*turns.tolist(), batch.num_rows]):
            own = marks[:, start].tolist()
            if own != group and waiting:
                yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                waiting = []
            group = own
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def _near(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    found, waiting = [], 0
    for rows in _groups(batches, 4):
        if rows.num_rows > 1:
            sketches = [np.frombuffer(value.as_buffer(), np.uint64) for value in rows.column(6)]
            links = near_links(rows.column(5).to_numpy(), sketches, percent)
            if links:
                found.append(rows.column(4).to_numpy()[np.array(links)])
                waiting += len(links)
        if waiting > 100_000:
            yield _pairs(found)
            found, waiting = [], 0
    if found:
        yield _pairs(found)


def _pairs(found: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
    return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label each set with the first set that it reaches over links; exact.

    Sets are compared by what sets them apart from the items that most of them
    have. That leaves near copies only their few edits, and differences between
    two sets are the same as before.
    """
    count, sizes = len(sets), np.array([len(s) for s in sets])
    labels = np.arange(count)
    items, inverse, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = 2 * often > count
    apart, at = [], 0
    for size in sizes:
        own = inverse[at:at + size]
        at += size
        missing = common.copy()
        missing[own] = False
        apart.append(np.concatenate([own[~common[own]], np.flatnonzero(missing)]))
    weights = np.array([len(a) for a in apart])
    holders = np.repeat(np.arange(count), weights)
    flat = np.concatenate(apart)
    order = np.argsort(flat, kind="stable")
    holders, starts = holders[order], np.searchsorted(flat[order], np.arange(len(items) + 1))
    for row in range(count - 1):
        low, high = starts[apart[row]], starts[apart[row] + 1]
        lengths = high - low
        spots = np.repeat(low - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        shared = np.bincount(holders[spots], minlength=count)[row + 1:]
        total, differ = sizes[row] + sizes[row + 1:], weights[row] + weights[row + 1:] - 2 * shared
        near = row + 1 + np.flatnonzero(100 * (total - differ) >= percent * (total + differ))
        roots = np.unique(labels[np.append(near, row)])
        if len(roots) > 1:
            labels[np.isin(labels, roots)] = roots[0]
    return labels


def _verify(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each group exactly; rows come sorted by group."""
    words, group, ids, sets = Words(fold_case=True), None, [], []

    def links():
        if len(ids) > 1:
            labels = linked_groups(sets, percent)
            numbers = np.array(ids, dtype=np.int64)
            apart = labels != np.arange(len(ids))
            yield pa.record_batch([pa.array(numbers[labels[apart]]), pa.array(numbers[apart])], names=["src", "dst"])

    for batch in batches:
        keys = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
        for key, number, data in zip(keys, batch.column(3).to_pylist(), text_bytes(batch.column(4))):
            if key != group:
                yield from links()
                group, ids, sets = key, [], []
            ids.append(number)
            sets.append(np.unique(shingles(words.words(data), size)))
    yield from links()


def _in_blocks(members: DataFrame, member: str, *columns: str) -> DataFrame:
    """Deal the rows of each group to its ``parts``, and give every pair of parts a block: ``low`` and ``high``."""
    part = F.pmod(F.xxhash64(member), F.col("parts")).cast("int")
    return (members.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select(*columns, member, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))


def candidate_links(keyed: DataFrame, sets: DataFrame, percent: int, part_rows: int) -> DataFrame:
    """Pairs of digests that join all sets which may be linked, over others if need be.

    Sets that share a join key are compared by their sketches, which say whether they can be linked
    at all. Keys whose sets begin and end with the same ones, as those of near copies do, are taken
    together. A group of over ``part_rows`` sets is compared in pairs of parts.
    """
    of_key, group = Window.partitionBy("key"), ["first", "last"]
    groups = cut(keyed.select("digest", F.min("digest").over(of_key).alias("first"), F.max("digest").over(of_key).alias("last"))
                 .where("first < last").distinct())
    parts = groups.groupBy(group).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
    block = [*group, "low", "high"]
    compared = (_in_blocks(groups.join(parts, group), "digest", *group).join(sets.select("digest", "items", "sketch"), "digest")
                .select(*block, "digest", "items", "sketch").repartition(*block).sortWithinPartitions(*block, "digest"))
    return compared.mapInArrow(lambda batches: _near(batches, percent), "src long, dst long").distinct()


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80,
                  part_items: int = 2_000_000, part_rows: int = 20_000) -> DataFrame:
    """Link texts whose sets of ``size``-word runs overlap by ``percent`` or more.

    Texts are read in lower case (A to Z). Equal join keys put sets side by side, and those whose
    sketches are near enough form groups that hold all their links. Each group is then compared
    exactly, text by text. A group of over ``part_items`` items is compared in pairs of parts, so no task
    holds more than two of them. Only a spanning set of links leaves a comparison, never all
    pairs. Equal sets are compared once.

    Texts without a word have no links, and neither have rows without a key. Keys
    are whole numbers. Returns the key, ``n_shingles`` and ``component_id``, the smallest
    key that links reach.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = cut(rows.mapInArrow(lambda batches: _describe(batches, size), "id long, items long, digest long, check long, sketch binary"))
    same = ["items", "digest", "check"]
    sets = cut(described.where("items > 0 AND id IS NOT NULL").groupBy(same).agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")))
    keyed = rows.where("id IS NOT NULL").mapInArrow(lambda batches: _keyed(batches, size, percent), "key long, digest long")
    candidates = connected_components(cut(candidate_links(keyed, sets, percent, part_rows)))

    members = cut(candidates.join(sets, F.col("node") == F.col("digest")).select("id", F.col("component").alias("group"), "items"))
    parts = members.groupBy("group").agg(F.ceil(F.sum("items") / part_items).cast("int").alias("parts"))
    block = ["group", "low", "high"]
    links = (rows.join(_in_blocks(members.join(parts, "group"), "id", "group"), "id")
             .select(*block, "id", "text").repartition(*block).sortWithinPartitions(*block, "id")
             .mapInArrow(lambda batches: _verify(batches, size, percent), "src long, dst long"))
    found = connected_components(cut(links))

    firsts = sets.select(*same, F.col("id").alias("first"))
    return (described.join(firsts, same, "left").join(found, F.col("first") == F.col("node"), "left")
            .select(F.col("id").alias(key), F.col("items").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id")))


def run_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word runs."""
    return similar_texts(read_table(spark, folder, "documents"), size=3, percent=90)

"""Exact k-means clusters of vectors, with distance bounds that loosen by geometry."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import cut, read_table

# Below this length, dot products of whole numbers are exact in double precision.
EXACT_LENGTH = 1 << 25
SLACK = 1e-9


def finite(vector: Column) -> Column:
    """True for a vector without NULL, NaN or infinite entries."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def exact_kind(*tables: np.ndarray) -> type:
    """The faster of the number types in which distances between these whole vectors are exact."""
    longest = max(float(np.abs(table).max(initial=0)) for table in tables) * tables[0].shape[1] ** 0.5
    if longest >= 1 << 30:
        raise ValueError("vector entries are too large for exact distances")
    return np.float64 if longest < EXACT_LENGTH else np.int64


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of every vector to every centroid."""
    return ((vectors * vectors).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids * centroids).sum(axis=1)).astype(np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much the vectors of each cluster can at most have come closer to another centroid.

    All vectors of a cluster lie in a sphere about its old centroid. Let a centroid move from p to q.
    For a vector x, its distances to both differ by at most ``|pq| cos(a)``, where ``a`` is the angle at the
    middle of pq between q and x: the squares differ by ``2 |pq| |mx| cos(a)``, and the distances add up to
    ``2 |mx|`` or more. In the plane through p, q and the sphere's centre the least angle to the sphere is the
    centre's angle less that of a tangent. Only a sphere that lies ahead in the direction of the move thus
    costs the full drift, and one that lies behind costs nothing.
    """
    moves = (new - old).astype(np.float64)
    drift = np.sqrt((moves ** 2).sum(axis=1))
    middle = (new.astype(np.float64) + old) / 2
    gap = old[:, None].astype(np.float64) - middle[None]
    away = np.sqrt((gap ** 2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        centre = np.arccos(np.clip((gap * moves).sum(axis=2) / (away * drift), -1, 1))
        tangent = np.arcsin(np.clip(radius[:, None] / away, 0, 1))
        angle = np.where(radius[:, None] < away, np.maximum(centre - tangent, 0), 0)
    found = np.where(drift > 0, drift * np.maximum(np.cos(angle) + SLACK, 0), 0)
    np.fill_diagonal(found, 0)
    return found.max(axis=1)


@dataclass
class Round:
    """Centroids of a round, and by how much each cluster's lower bounds loosen since the last one."""

    centroids: np.ndarray
    loosen: np.ndarray | None = None


def assign(vectors: np.ndarray, owners: np.ndarray, lowers: np.ndarray, at: Round) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector, a lower bound for its distance to any other, and its squared distance.

    A vector that is closer to its last centroid than any other can be stays there. All others
    are compared with every centroid, and of equally near ones the first counts. The last
    value is the number of vectors compared.
    """
    kind = exact_kind(vectors, at.centroids)
    vectors, centroids = vectors.astype(kind), at.centroids.astype(kind)
    if at.loosen is None:
        open_, own = np.ones(len(vectors), dtype=bool), np.zeros(len(vectors), dtype=np.int64)
    else:
        gap = vectors - centroids[owners]
        own = (gap * gap).sum(axis=1).astype(np.int64)
        lowers = (lowers - at.loosen[owners]) * (1 - SLACK) - SLACK
        open_ = ~(np.sqrt(own) < lowers)
    if open_.any():
        every = squared_distances(vectors[open_], centroids)
        rows, nearest = np.arange(len(every)), every.argmin(axis=1)
        owners, lowers = owners.copy(), lowers.copy()
        owners[open_], own[open_] = nearest, every[rows, nearest]
        every[rows, nearest] = np.iinfo(np.int64).max
        lowers[open_] = np.sqrt(every.min(axis=1))
    return owners, lowers, own, int(open_.sum())


@dataclass
class Block:
    """Vectors of one batch, their clusters and lower bounds; one row of the working table."""

    ids: pa.Array
    vectors: np.ndarray
    owners: np.ndarray
    lowers: np.ndarray

    FIELDS = "vectors binary, owners binary, lowers binary, sums array<long>"

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Block]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = [np.frombuffer(batch.column(k)[row].as_buffer(), kind) for k, kind in ((1, "<i4"), (2, "<i4"), (3, "<f8"))]
                yield cls(batch.column(0)[row].values, data[0].reshape(-1, size), *data[1:])

    def written(self, at: Round) -> pa.RecordBatch:
        """The block after a round, with sums for the next one.

        ``sums`` has for each cluster its number of vectors, their sum and the largest squared distance.
        """
        owners, lowers, own, _ = assign(self.vectors, self.owners, self.lowers, at)
        count, size = at.centroids.shape
        member = owners[:, None] == np.arange(count)
        sums = np.zeros((count, size + 2), dtype=np.int64)
        sums[:, 0] = member.sum(axis=0)
        # Whole numbers below 2 to the 53rd, so nothing is rounded.
        sums[:, 1:-1] = member.T.astype(np.float64) @ self.vectors.astype(np.float64)
        sums[:, -1] = np.where(member, own[:, None], 0).max(axis=0, initial=0)
        packed = [pa.array([data.tobytes()], pa.binary()) for data in (
            self.vectors.astype("<i4"), owners.astype("<i4"), lowers.astype("<f8"))]
        ids = pa.ListArray.from_arrays(pa.array([0, len(self.ids)], pa.int32()), self.ids)
        return pa.record_batch([ids, *packed, pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))],
                               names=["ids", "vectors", "owners", "lowers", "sums"])


def _first(batches: Iterator[pa.RecordBatch], size: int, scale: float, at: Round) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = whole_vectors(batch.column(1), size, scale)
            exact_kind(vectors)
            yield Block(batch.column(0), vectors, np.zeros(len(vectors), np.int64), np.zeros(len(vectors))).written(at)


def whole_vectors(column: pa.Array, size: int, scale: float) -> np.ndarray:
    """Entries times ``scale``, rounded down, a row for each vector."""
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(-1, size)


def _again(batches: Iterator[pa.RecordBatch], at: Round) -> Iterator[pa.RecordBatch]:
    for block in Block.read(batches, at.centroids.shape[1]):
        yield block.written(at)


def _rows(batches: Iterator[pa.RecordBatch], at: Round) -> Iterator[pa.RecordBatch]:
    for block in Block.read(batches, at.centroids.shape[1]):
        owners, _, own, _ = assign(block.vectors, block.owners, block.lowers, at)
        yield pa.record_batch([block.ids, pa.array(owners, pa.int32()), pa.array(own, pa.int64())], names=["id", "cluster", "distance"])


def _next(blocks: DataFrame, at: Round) -> Round:
    """Move every centroid to the mean of its vectors, rounded down; one without vectors stays."""
    count, size = at.centroids.shape
    # One row for each number in ``sums``, which the parameters fix.
    totals = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col"), F.max("col")).collect()
    table = np.zeros((2, count * (size + 2)), dtype=np.int64)
    for place, total, most in totals:
        table[:, place] = total, most
    sums, most = table.reshape(2, count, size + 2)
    moved = np.where(sums[:, :1] > 0, sums[:, 1:-1] // np.maximum(sums[:, :1], 1), at.centroids)
    return Round(moved, loosening(at.centroids, moved, np.sqrt(most[:, -1]) * (1 + SLACK)))


def cluster(vectors: DataFrame, count: int, rounds: int, size: int, key: str = "vec_id", vector: str = "embedding",
            scale: float = 1024.0, seed: str = "0") -> DataFrame:
    """Group vectors around ``count`` centroids by ``rounds`` rounds of k-means, exactly and repeatably.

    Entries are multiplied by ``scale`` and rounded down, and all that follows is done in whole
    numbers, so neither the order of rows nor their partitions change the result. Centroids start as
    the vectors whose key, after ``seed`` and a colon, has the lowest SHA-256. In each round every
    vector goes to the nearest centroid and every centroid to the mean of its vectors.

    Each vector remembers a lower bound for its distance to all but its own centroid. After a round the
    bounds of a cluster loosen by what ``loosening`` gives, and only vectors whose own distance reaches
    their bound are compared with all centroids. The vectors stay in the executors' memory, or on their
    disks, from round to round; what a lost executor held is worked out again from the input, since the
    centroids of all rounds are part of the plan. Per round the driver gets one sum per centroid and entry.

    Vectors that are NULL, of another length than ``size`` or hold an entry that is NULL or not finite are left
    out. Equal keys and equal vectors count as often as they occur. With fewer than ``count`` vectors each
    is a centroid, and without any the result is empty. Returns the key, ``cluster``, ``distance`` (squared, in
    scaled units), ``cluster_inertia`` and ``inertia``, its sum over the cluster and over all, and ``centroid``.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where((F.size("vector") == size) & finite(F.col("vector")))
    kind = rows.schema["id"].dataType.simpleString()
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(place.asc_nulls_last(), "vector").limit(count).select("vector").toArrow().column(0).combine_chunks()
    shape = f"id {kind}, cluster int, distance long"
    if len(first):
        at = Round(whole_vectors(first, size, scale).astype(np.int64))
        shape_of_block = f"ids array<{kind}>, {Block.FIELDS}"
        blocks = rows.mapInArrow(lambda batches, at=at: _first(batches, size, scale, at), shape_of_block).persist()
        last = None
        for number in range(rounds):
            at = _next(blocks, at)
            if last is not None:
                last.unpersist()
            if number + 1 < rounds:
                last, blocks = blocks, blocks.mapInArrow(lambda batches, at=at: _again(batches, at), shape_of_block).persist()
        placed = cut(blocks.mapInArrow(lambda batches, at=at: _rows(batches, at), shape))
        blocks.unpersist()
        centroids = at.centroids.tolist()
    else:
        placed, centroids = rows.sparkSession.createDataFrame([], shape), []
    spread = {row["cluster"]: row["spread"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    found = placed.sparkSession.createDataFrame(
        [(k, total, sum(spread.values()), centroids[k]) for k, total in spread.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(found), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def run_vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings of 64 entries, after ten rounds."""
    placed = cluster(read_table(spark, folder, "embeddings"), count=8, rounds=10, size=64, seed="3")
    return placed.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")

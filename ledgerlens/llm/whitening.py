"""Whitening of embeddings on their principal components, found by contour integration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.centroid_clusters import finite
from ledgerlens.llm.common import cut, read_table

NODES = 8
PER_INTERVAL = 8
# An interval reaches down to this share of its upper end at most, so that small eigenvalues stay apart.
REACH = 0.1
# Beyond an interval by this share of its width, the projection leaves next to nothing.
MARGIN = 0.15
# An eigenvalue below this share of the largest can't be told from zero.
ROUNDING = 1e-11


def count_above(matrix: np.ndarray, level: float) -> int:
    """Eigenvalues of a symmetric matrix above ``level``, by Sylvester's law of inertia.

    Elimination turns ``matrix - level`` into a diagonal with as many positive entries. Rows and
    columns are swapped to bring the largest diagonal entry up, and where all that is left of the
    diagonal is small, two are eliminated at once; such a pair always has one entry of each sign.
    """
    rest, found = matrix - level * np.eye(len(matrix)), 0
    while len(rest):
        k = int(np.abs(np.diag(rest)).argmax())
        largest = np.abs(rest).max()
        if largest == 0:
            return found
        if abs(rest[k, k]) >= 0.6 * largest:
            found += int(rest[k, k] > 0)
            picked = [k]
        else:
            picked = list(np.unravel_index(np.abs(rest).argmax(), rest.shape))
            found += 1
        others = np.setdiff1d(np.arange(len(rest)), picked)
        across = rest[np.ix_(others, picked)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(picked, picked)], across.T)
        rest = (rest + rest.T) / 2
    return found


def eigenvalue(matrix: np.ndarray, number: int, low: float, high: float, close: float) -> float:
    """A level just below the ``number``-th largest eigenvalue, by bisection between two levels around it."""
    while high - low > close and low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
    return low


def cut_below(matrix: np.ndarray, number: int, low: float, high: float, close: float) -> tuple[float, int]:
    """A level well inside the gap below the ``number``-th eigenvalue and those equal to it, and how many lie above."""
    top = eigenvalue(matrix, number, low, high, close)
    above, clear = count_above(matrix, top), top
    while top - clear < clear - low and clear - low > close:
        middle = (low + clear) / 2
        low, clear = (low, middle) if count_above(matrix, middle) == above else (middle, clear)
    return (top + clear) / 2, above


def in_interval(matrix: np.ndarray, low: float, high: float, count: int, rng: np.random.Generator,
                most_rounds: int = 60) -> np.ndarray:
    """Orthonormal vectors that span the eigenvectors of all ``count`` eigenvalues in an interval.

    The integral of the resolvent ``(z - matrix)^-1`` along a circle through both ends projects onto those
    eigenvectors. It is taken at a few complex points of the upper half, as the lower half mirrors it.
    A Rayleigh-Ritz step on what the projection leaves gives the pairs, and both repeat until they settle.
    Eigenvalues just outside pass in part, so there is room for them as well.
    """
    size, margin = len(matrix), MARGIN * (high - low)
    near = count_above(matrix, low - margin) - count_above(matrix, high + margin)
    basis = np.linalg.qr(rng.normal(size=(size, min(size, near + 2))))[0]
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(NODES) + 0.5) / NODES)
    scale = np.abs(matrix).sum(axis=1).max()
    best, least = None, np.inf
    for _ in range(most_rounds):
        projected = np.zeros_like(basis)
        for turn in turns:
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis.astype(complex))
            projected += (radius * turn * solved).real / NODES
        basis = np.linalg.qr(projected)[0]
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mixed
        inside = np.argsort(np.maximum(low - values, values - high), kind="stable")[:count]
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max()
        if error < least / 2:
            best, least = basis[:, inside], error
        elif least < 1e-10 * scale:
            break
    return best


def largest_components(matrix: np.ndarray, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their eigenvectors as columns.

    The spectrum is cut into intervals of a few eigenvalues each by counting those above a level. Every
    interval must yield as many as it holds, or an error is raised, so none is missed. Values that
    can't be told from zero are left out.
    """
    top = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-6)
    if not top:
        return np.zeros(0), np.zeros((len(matrix), 0))
    rng, floor = np.random.default_rng(seed), top * ROUNDING
    count = min(count, count_above(matrix, floor))
    high, above, found, close = top, 0, [], 1e-13 * top
    while above < count:
        high = min(high, 2 * eigenvalue(matrix, above + 1, floor, high, close))
        last = min(above + PER_INTERVAL, count, max(count_above(matrix, REACH * high), above + 1))
        low, upto = cut_below(matrix, last, floor, high, close)
        found.append(in_interval(matrix, low, high, upto - above, rng))
        high, above = low, upto
    # Vectors of neighbouring intervals are made orthogonal together.
    basis = np.linalg.qr(np.concatenate(found, axis=1))[0]
    values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
    vectors = basis @ mixed
    error = np.abs(matrix @ vectors - vectors * values).max()
    if basis.shape[1] != above or count_above(matrix, values[0] - max(10 * error, floor)) < above or error > 1e-9 * top:
        raise ArithmeticError("the contour integrals missed an eigenvalue")
    return values[::-1][:count], vectors[:, ::-1][:, :count]


@dataclass
class Whitening:
    """What turns a vector into its whitened components."""

    rows: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``n x - S`` in whole numbers, which may wrap around but end right if the result fits."""
        return vectors * np.int64(self.rows) - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        middle = self.sums / self.rows
        # The whole part of the mean is taken off exactly.
        whole = np.floor(middle).astype(np.int64)
        left = (self.sums - whole * self.rows) / self.rows
        return ((vectors - whole) - left) @ self.vectors / np.sqrt(self.values)


def steps(column: pa.Array, scale: float, offset: int) -> np.ndarray:
    """Entries times ``scale``, rounded down, plus ``offset``; a row for each vector."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(flat * scale).astype(np.int64) + offset).reshape(len(column), -1)


def _total(table: DataFrame, work, kind: str = "<f8") -> np.ndarray:
    """The sum over all batches of the arrays that ``work`` makes of their packed vectors.

    Every task adds up its own batches, a few tasks add up what those found, and the
    driver gets one array from each of the few.
    """
    def added(batches: Iterator[pa.RecordBatch], read) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = read([row.as_buffer() for row in batch.column(0)])
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array([total.astype(kind).tobytes()], pa.binary())], names=["part"])

    first = table.mapInArrow(lambda batches: added(batches, lambda rows: work(np.stack([np.frombuffer(row, "<i8") for row in rows]))),
                             "part binary")
    few = first.repartition(8).mapInArrow(lambda batches: added(batches, lambda rows: sum(np.frombuffer(row, kind) for row in rows)),
                                          "part binary")
    return sum(np.frombuffer(row["part"], kind) for row in few.collect())


def _outer(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows


def fit(distinct: DataFrame, count: int) -> tuple[Whitening, float]:
    """Fit to a table of packed vectors; also returns how far the whitened covariance is from the identity."""
    sums = _total(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "<i8")
    rows, sums = int(sums[-1]), sums[:-1]
    size = len(sums)
    plain = Whitening(rows, sums, np.ones(size), np.eye(size), 0.0)
    covariance = _total(distinct, lambda x: _outer(plain.apply(x))).reshape(size, size) / rows
    values, vectors = largest_components((covariance + covariance.T) / 2, count)
    model = Whitening(rows, sums, values, vectors, float(np.trace(covariance)))
    if not len(values):
        return model, 0.0
    # A constant column beside the components gives their means in the same pass.
    moments = _total(distinct, lambda x: _outer(np.pad(model.apply(x), ((0, 0), (0, 1)), constant_values=1.0))).reshape(len(values) + 1, -1) / rows
    spread = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return model, float(np.abs(spread - np.eye(len(values))).max())


def whiten(vectors: DataFrame, count: int = 16, key: str = "vec_id", vector: str = "embedding", scale: float = 64.0,
           offset: int = 1_000_000) -> DataFrame:
    """Project vectors on their ``count`` strongest principal components, each scaled to variance one.

    Entries become whole numbers, ``scale`` times the entry rounded down plus ``offset``. Mean and covariance
    are those of the different vectors, each once, so copies have no weight. Sums and covariance are worked
    out by the tasks, and the driver solves for the components of one matrix of the vectors' length, as
    ``largest_components`` says.

    Vectors that are NULL or hold an entry that is NULL or not finite are left out, and so are those of another
    length than most. Repeated rows are all returned. Components without any variance are left out; if all
    vectors are equal, or there are none, the result is empty.

    Returns a row per vector and component: the key, ``component`` from 1, ``n`` (different vectors), ``deviation``
    (the squared length of ``n x - S``, with S the sum of the different vectors, or NULL beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``, the largest entry of the whitened
    covariance less the identity.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where(finite(F.col("vector")))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kind = rows.schema["id"].dataType.simpleString()
    shape = f"id {kind}, component int, deviation long, whitened double, explained double"
    model, error = None, 0.0
    if usual is not None and usual["size"]:
        rows = rows.where(F.size("vector") == usual["size"])
        distinct = cut(rows.select("vector").mapInArrow(lambda batches: _packed(batches, scale, offset), "packed binary").distinct())
        model, error = fit(distinct, count)
    if model is None or not len(model.values):
        found = rows.sparkSession.createDataFrame([], shape)
    else:
        found = rows.mapInArrow(lambda batches: _components(batches, model, scale, offset), shape)
    return found.select(F.col("id").alias(key), "component", F.lit(model.rows if model else 0).cast("long").alias("n"), "deviation",
                        "whitened", "explained", F.lit(error).alias("identity_error"))


def _packed(batches: Iterator[pa.RecordBatch], scale: float, offset: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.record_batch([pa.array([row.tobytes() for row in steps(batch.column(0), scale, offset)], pa.binary())], names=["packed"])


def _components(batches: Iterator[pa.RecordBatch], model: Whitening, scale: float, offset: int) -> Iterator[pa.RecordBatch]:
    count = len(model.values)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = steps(batch.column(1), scale, offset)
        centred = model.centred(rows)
        fits = ((rows - model.sums / model.rows) ** 2).sum(axis=1) * float(model.rows) ** 2 < 2.0 ** 63 * (1 - 1e-9)
        again = np.repeat(np.arange(len(rows)), count)
        yield pa.record_batch({
            "id": batch.column(0).take(pa.array(again)), "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
            "deviation": pa.array((centred * centred).sum(axis=1)[again], mask=~fits[again]), "whitened": pa.array(model.apply(rows).ravel()),
            "explained": pa.array(np.tile(model.values / model.total, len(rows)))})


def run_whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their sixteen strongest components."""
    return whiten(read_table(spark, folder, "embeddings"), count=16)

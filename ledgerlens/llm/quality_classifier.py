"""Text quality by a naive Bayes support vector machine."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import Words, read_table, text_bytes

LETTERS, SHAPES, REPEATS = 3, 5, 3
PART = 1 << 20

# The shape of a text: one sign for any run of capitals, small letters, digits or blanks.
_SHAPE = np.full(256, ord("a"), dtype=np.uint8)
_SHAPE[:128] = np.arange(128)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[48:58] = ord("A"), ord("a"), ord("0")
_SHAPE[[0x09, 0x0B, 0x0C, 0x0D]] = 0x20


class Grams:
    """Which n-grams a text holds, as sorted slot numbers; how often does not count.

    Besides the bytes themselves, n-grams are taken of the text's shape and of two rows of
    marks: whether each word equals the one before it, and whether each line came before.
    Texts are read to their end, in parts that bound memory.
    """

    def __init__(self, slots: int):
        self.slots, self.words = slots, Words(fold_case=False)

    def _add(self, codes: np.ndarray, kind: int, longest: int, found: np.ndarray) -> None:
        """Mark the n-grams of up to ``longest`` codes; each ``kind`` of codes has n-grams of its own."""
        shift = np.uint32(33 - self.slots.bit_length())
        for start in range(0, len(codes), PART):
            part = codes[start:start + PART + longest - 1].astype(np.uint32)
            gram = part + np.uint32(1000 * (kind + 1))
            found[gram * np.uint32(2654435761) >> shift] = True
            for n in range(1, longest):
                gram = gram[:-1] * np.uint32(257) + part[n:]
                found[gram * np.uint32(2654435761) >> shift] = True

    def of(self, data: np.ndarray) -> np.ndarray:
        found = np.zeros(self.slots, dtype=bool)
        if len(data):
            self._add(data, 0, LETTERS, found)
            shape = _SHAPE[data]
            turns = np.ones(len(shape), dtype=bool)
            turns[1:] = shape[1:] != shape[:-1]
            self._add(shape[turns], 1, SHAPES, found)
            words, lines = self.words.words(data), self.words.lines(data)
            self._add(1 + (words[1:] == words[:-1]), 2, REPEATS, found)
            again = np.full(len(lines), 2)
            again[np.unique(lines, return_index=True)[1]] = 1
            self._add(again, 3, REPEATS, found)
        return np.flatnonzero(found)


@dataclass
class QualityModel:
    """A weight per slot on top of the slot's log-count ratio, and what turns margins into probabilities."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 0.0
    shift: float = 0.0

    def margin(self, grams: np.ndarray) -> float:
        scaled = _scaled(self.ratios, grams)
        return float(self.weights[grams] @ scaled + self.bias)

    def chance(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -500, 500)))


def _scaled(ratios: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The log-count ratios of a text's n-grams, as a vector of length below one."""
    own = ratios[grams]
    return own / np.sqrt(own @ own + 1)


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray, slots: int, smoothing: float = 1.0) -> np.ndarray:
    """For each slot, the log of its share in good texts over its share in bad ones."""
    shares = []
    for wanted in (True, False):
        own = [texts[k] for k in np.flatnonzero(good == wanted)]
        counts = smoothing + np.bincount(np.concatenate([*own, np.zeros(0, np.int64)]), minlength=slots)
        shares.append(np.log(counts / counts.sum()))
    return shares[0] - shares[1]


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, slots: int, cost: float = 1.0,
              passes: int = 20, close: float = 1e-3, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias of least hinge loss and length, by dual coordinate descent.

    Each step solves the dual problem for one text exactly: its multiplier moves to the best
    place between 0 and ``cost``, and the weights follow. It ends once no multiplier's
    gradient exceeds ``close`` in a pass.
    """
    weights, bias, multipliers = np.zeros(slots), 0.0, np.zeros(len(rows))
    sides, lengths = np.where(good, 1.0, -1.0), [value @ value + 1 for value in values]
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        worst = 0.0
        for k in rng.permutation(len(rows)):
            slope = sides[k] * (weights[rows[k]] @ values[k] + bias) - 1
            moved = min(max(multipliers[k] - slope / lengths[k], 0.0), cost)
            step = moved - multipliers[k]
            if step:
                worst = max(worst, abs(step) * lengths[k])
                multipliers[k] = moved
                weights[rows[k]] += step * sides[k] * values[k]
                bias += step * sides[k]
        if worst < close:
            break
    return weights, bias


def fit(texts: list[np.ndarray], good: np.ndarray, slots: int, share: float | None = None, seed: int = 0) -> QualityModel:
    """Fit a model to the n-grams of labelled texts, in any order.

    In turn a quarter of each label is held out, to learn how sure a margin is; then all texts are used.
    ``share`` is the share of good texts at large, if these are not a plain sample. Without two
    texts of each label, every score is that share.
    """
    count = np.array([(~good).sum(), good.sum()])
    share = (count[1] + 1) / (count.sum() + 2) if share is None else share
    odds = float(np.log(share / (1 - share)))
    if count.min() < 2:
        return QualityModel(np.zeros(slots), np.zeros(slots), 0.0, 0.0, odds)
    order = np.random.default_rng(seed).permutation(len(texts))
    part = np.zeros(len(texts), dtype=np.int64)
    for wanted in (True, False):
        own = order[good[order] == wanted]
        part[own] = np.arange(len(own)) % min(4, count.min())

    def model(used: np.ndarray) -> QualityModel:
        rows = [texts[k] for k in used]
        ratios = log_count_ratios(rows, good[used], slots)
        return QualityModel(ratios, *fit_hinge(rows, [_scaled(ratios, row) for row in rows], good[used], slots, seed=seed))

    margins = np.zeros(len(texts))
    for number in range(part.max() + 1):
        trial = model(np.flatnonzero(part != number))
        for k in np.flatnonzero(part == number):
            margins[k] = trial.margin(texts[k])
    final = model(np.arange(len(texts)))
    final.slope, final.shift = calibrate(margins, good)
    # The sample has its own odds, which are put right.
    final.shift += odds - float(np.log(count[1] / count[0]))
    return final


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits held-out labels best, by Newton steps."""
    count = np.array([(~good).sum(), good.sum()])
    goal = np.where(good, (count[1] + 1) / (count[1] + 2), 1 / (count[0] + 2))
    inputs, found = np.stack([margins, np.ones(len(margins))], axis=1), np.zeros(2)

    def loss(at: np.ndarray) -> float:
        return float((np.logaddexp(0, inputs @ at) - goal * (inputs @ at)).sum() + 1e-3 * at @ at)

    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ found))
        slope = inputs.T @ (chance - goal) + 2e-3 * found
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 2e-3 * np.eye(2)
        step, size = np.linalg.solve(bend, slope), 1.0
        while size > 1e-6 and loss(found - size * step) > loss(found):
            size /= 2
        found = found - size * step
        if np.abs(size * step).max() < 1e-9:
            break
    return float(found[0]), float(found[1])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          per_label: int = 2000, slots: int = 1 << 16) -> QualityModel:
    """Fit a model on a bounded sample: of each label, 1 and 0, the ``per_label`` rows whose key hashes lowest.

    The n-grams of the sample are worked out by the tasks that read it and reach the driver as
    ``slots`` bits a text. Labels are NULL, repeated or without a document at no harm: NULL
    ones are left out, and of several labels of one key the lowest counts.
    """
    known = (labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
             .groupBy(F.col(key).alias("id")).agg(F.min(label).alias("good")))
    counts = {row["good"]: row["count"] for row in known.groupBy("good").count().collect()}
    place, chosen = F.xxhash64("id"), None
    for good, count in counts.items():
        # Far fewer rows than there are compete for the lowest places.
        reach = min(4 * per_label / count, 1.0)
        low = known.where((F.col("good") == good) & (place <= int(-(1 << 63) + reach * ((1 << 64) - 1025))))
        low = low.orderBy(place, "id").limit(per_label)
        chosen = low if chosen is None else chosen.unionByName(low)
    if chosen is None:
        return fit([], np.zeros(0, dtype=bool), slots)
    # At most twice ``per_label`` rows of a key and a label.
    sample = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    rows = sample.select("id", "good", "text").mapInArrow(lambda batches: _bits(batches, slots), "id string, good int, bits binary").collect()
    rows.sort(key=lambda row: (row["id"], row["good"], bytes(row["bits"])))
    texts = [np.flatnonzero(np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8))) for row in rows]
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    return fit(texts, np.array([row["good"] == 1 for row in rows], dtype=bool), slots, share)


def _bits(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    grams = Grams(slots)
    for batch in batches:
        rows = []
        for data in text_bytes(batch.column(2)):
            found = np.zeros(slots, dtype=bool)
            found[grams.of(data)] = True
            rows.append(np.packbits(found).tobytes())
        yield pa.record_batch([batch.column(0).cast(pa.string()), batch.column(1).cast(pa.int32()), pa.array(rows, pa.binary())],
                              names=["id", "good", "bits"])


def score(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every row and ``score``, the chance that its whole text is good.

    NULL counts as empty text, which has a score like any other. Equal texts score alike, and
    an empty table gives an empty result. Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _score(batches, model), f"id {kind}, score double").withColumnRenamed("id", key)


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    grams = Grams(len(model.weights))
    for batch in batches:
        margins = np.array([model.margin(grams.of(data)) for data in text_bytes(batch.column(1))])
        yield pa.record_batch([batch.column(0), pa.array(model.chance(margins), pa.float64())], names=["id", "score"])


def run_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the documents is held out of the training. From 0.3 on a text counts as good."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    scored = score(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

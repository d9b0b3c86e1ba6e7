"""Language identification with a string kernel."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, text_bytes, unused

UNDETERMINED = "und"
LENGTHS = (1, 2, 3, 4)
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = 32  # digits, punctuation and blanks all part words
_LETTER = r"\p{L}"


def presence(data: np.ndarray, slots: int) -> np.ndarray:
    """Which slots the byte n-grams of a whole text hash to, as booleans.

    This is the blended-spectrum map of the kernel: n-grams of all ``LENGTHS``,
    each counted once however often it occurs.
    """
    found = np.zeros(slots, dtype=bool)
    shift = np.uint32(32 - slots.bit_length() + 1)
    for start in range(0, len(data), 1 << 20):
        codes = _FOLD[data[start:start + (1 << 20) + max(LENGTHS) - 1]]
        gram = codes.copy()
        for n in LENGTHS:
            if n > 1:
                gram = gram[:-1] * np.uint32(257) + codes[n - 1:]
            if not len(gram):
                break
            found[(gram + np.uint32(n)) * np.uint32(2654435761) >> shift] = True
    return found


@dataclass
class LanguageModel:
    """One weight per slot and language; ``scale`` turns scores into probabilities.

    A text whose best score is below ``least`` fits none of the languages.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    scale: float = 1.0
    least: float = -np.inf

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Scores of a batch of texts, a row of booleans each, in one matrix product."""
        norms = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        return present.astype(np.float32) @ self.weights / norms + self.bias

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        scores = scores * self.scale
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit(present: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 1e-3, seed: int = 0) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on Nystroem landmarks.

    The kernel of two texts is the number of n-grams they share over the root of
    the product of theirs. Texts are described by their kernel values with the
    landmarks, whitened by the landmarks' own kernel. As the kernel is a product
    of presence vectors, the fitted weights fold back into one per slot. There are as many
    landmarks as languages at least.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(present))
    names = sorted(set(labels))
    present, landmarks = present[order], max(landmarks, len(names))
    wanted = np.array([names.index(labels[k]) for k in order])
    unit = lambda rows: rows.astype(np.float32) / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    # Landmarks in turn from every language, so that a rare one has its share.
    rank = np.zeros(len(order), dtype=np.int64)
    for k in range(len(names)):
        rank[wanted == k] = np.arange((wanted == k).sum())
    marks = unit(present[np.argsort(rank, kind="stable")[:landmarks]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    strong = values > 1e-6 * values.max()
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    features = np.concatenate([unit(present[a:a + 512]) @ marks.T for a in range(0, len(present), 512)]) @ whiten

    def solve(rows):
        known, target = features[rows], np.where(wanted[rows, None] == np.arange(len(names)), 1.0, -1.0)
        middle, level = known.mean(axis=0), target.mean(axis=0)
        gram = (known - middle).T @ (known - middle) + ridge * len(rows) * np.eye(known.shape[1])
        weights = np.linalg.solve(gram, (known - middle).T @ (target - level))
        return weights, level - middle @ weights

    # A fifth of the rows sets how sure a score is; the final weights use all rows.
    split = max(1, len(order) // 5)
    weights, bias = solve(np.arange(split, len(order)) if len(order) > 1 else np.arange(1))
    held = features[:split] @ weights + bias

    def loss(scale):
        odds = held * scale - (held * scale).max(axis=1, keepdims=True)
        return (np.log(np.exp(odds).sum(axis=1)) - odds[np.arange(split), wanted[:split]]).mean()

    scale = min((1.0, 2.0, 4.0, 8.0), key=loss)
    # Nearly all held-out texts fit their language at least this well.
    least = float(np.quantile(held.max(axis=1), 0.002)) - 0.1
    weights, bias = solve(np.arange(len(order)))
    return LanguageModel(names, (marks.T @ (whiten @ weights)).astype(np.float32), bias.astype(np.float32), scale, least)


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
          per_language: int = 400, slots: int = 1 << 14) -> LanguageModel:
    """Fit a model on a bounded sample: ``per_language`` labelled rows of each language.

    The sample takes the rows whose key hashes lowest, and every language has its rows in it.
    Rows without a label or text are left out. The tasks that read the sample work out its
    n-grams, and a text reaches the driver as ``slots`` bits.
    """
    labelled = (docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
                .select(F.xxhash64(key).alias("place"), F.col(key).cast("string").alias("id"), F.col(label).alias("label"), F.col(text).alias("text")))
    # Of a common language only the lowest places compete, four times as many as are taken.
    reach = (-float(1 << 63) + F.least(F.lit(4.0 * per_language) / F.col("count"), F.lit(1.0)) * float(1 << 64))
    counts = labelled.groupBy("label").count().select("label", reach.alias("reach"))
    low = labelled.join(F.broadcast(counts), "label").where(F.col("place") <= F.col("reach"))
    ranked = low.select("label", "place", "id").withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("place", "id")))
    chosen = ranked.where(F.col("rank") <= per_language).select("label", "place", "id").distinct()
    rows = (low.join(F.broadcast(chosen), ["label", "place", "id"]).select("label", "id", "text")
            .mapInArrow(lambda batches: _bits(batches, slots), "label string, id string, bits binary").collect())
    if not rows:
        return LanguageModel([UNDETERMINED], np.zeros((slots, 1), np.float32), np.zeros(1, np.float32))
    rows.sort(key=lambda row: (row["id"], row["label"], bytes(row["bits"])))
    present = np.unpackbits(np.frombuffer(b"".join(row["bits"] for row in rows), dtype=np.uint8)).reshape(len(rows), slots).astype(bool)
    return fit(present, [row["label"] for row in rows])


def _bits(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [np.packbits(presence(data, slots)).tobytes() for data in text_bytes(batch.column(2))]
        yield pa.record_batch([batch.column(0).cast(pa.string()), batch.column(1), pa.array(bits, pa.binary())], names=["label", "id", "bits"])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", reject: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, to all columns of ``docs``.

    Whole texts are read. NULL text and text without a letter give ``und`` and 0, and with
    ``reject`` so does a text that fits none of the languages.
    Existing columns of these names are replaced. A text is sent to Python once, with a flag for its letters.
    """
    docs = docs.drop("lang_pred", "score")
    columns = docs.withColumn(*unused(docs, "letters"), F.col(text).rlike(_LETTER))
    shape = docs.schema.add("lang_pred", "string").add("score", "double")
    place = [name.lower() for name in docs.columns].index(text.lower())
    return columns.mapInArrow(lambda batches: _identify(batches, model, reject, place), shape)


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel, reject: bool, place: int,
              together: int = 128) -> Iterator[pa.RecordBatch]:
    slots = len(model.weights)
    for batch in batches:
        found, sure = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows)
        known = batch.column(batch.num_columns - 1).fill_null(False).to_numpy(zero_copy_only=False).copy()
        data = text_bytes(batch.column(place))
        for start in range(0, len(data), together):
            part = slice(start, start + together)
            scores = model.scores(np.stack([presence(d, slots) for d in data[part]]))
            chances = model.probabilities(scores)
            found[part], sure[part] = chances.argmax(axis=1), chances.max(axis=1)
            if reject:
                known[part] &= scores.max(axis=1) >= model.least
        names = np.array([*model.languages, UNDETERMINED], dtype=object)[np.where(known, found, -1)]
        yield pa.record_batch([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(np.where(known, sure, 0.0))],
                              names=[*batch.schema.names[:-1], "lang_pred", "score"])


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of the training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")

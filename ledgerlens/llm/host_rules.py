"""Quality rules per document and per host."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import Words, cut, read_table, shingles, text_bytes

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(docs: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """Counts over each whole text, beside the columns named in ``keep``.

    ``n_words`` and ``word_chars`` count words and their characters,
    ``n_symbols`` the characters of ``SYMBOLS``, ``n_dup_lines`` lines with a
    word that equal an earlier line, and ``n_repeat_words`` words inside a run of
    three that the text holds twice or more. NULL text has no words.
    """
    columns = docs.select(*keep, F.col(text).alias("_text"))
    shape = columns.drop("_text").schema
    for name in COUNTS:
        shape = shape.add(name, "long")
    return columns.mapInArrow(_count, shape)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = Words(fold_case=False)
    byte = np.arange(256)
    begins = ((byte & 0xC0) != 0x80) & (byte != 0x20) & ~((byte >= 0x09) & (byte <= 0x0D))
    symbols = np.isin(byte, list(SYMBOLS))
    for batch in batches:
        rows = np.zeros((batch.num_rows, len(COUNTS)), dtype=np.int64)
        for row, data in zip(rows, text_bytes(batch.column(batch.num_columns - 1))):
            if len(data):
                seen = np.bincount(data, minlength=256)
                found, lines = words.words(data), words.lines(data)
                row[:] = (len(found), seen[begins].sum(), seen[symbols].sum(),
                          len(lines) - len(np.unique(lines)), _repeated(found))
        yield pa.record_batch([*batch.columns[:-1], *(pa.array(column) for column in rows.T)],
                              names=[*batch.schema.names[:-1], *COUNTS])


def _repeated(words: np.ndarray) -> int:
    if len(words) < 4:
        return 0
    runs = shingles(words, 3)
    order = np.argsort(runs)
    same = np.zeros(len(runs) + 1, dtype=bool)
    same[1:-1] = runs[order[1:]] == runs[order[:-1]]
    twice = np.zeros(len(runs), dtype=bool)
    twice[order] = same[1:] | same[:-1]
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[k:k + len(runs)] |= twice
    return int(covered.sum())


def judge_by_host(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                  min_words: int = 50, max_repeat_percent: int = 50, max_host_rate: float = 0.5) -> DataFrame:
    """Fail documents by rule, and whole hosts whose documents fail too often.

    A document fails with under ``min_words`` words, or with more than
    ``max_repeat_percent`` of them in repeated runs. A host's failure rate is drawn
    towards the mean of all hosts by a beta prior fitted to the spread between
    them, so a host with few pages is not judged by them alone. Documents of
    hosts whose drawn rate exceeds ``max_host_rate`` go too.

    Rows without a host are judged by the rules alone. Returns the key, the
    counts, ``base_failed``, ``host_rate`` (NULL without a host) and ``kept``.
    """
    counted = text_counts(docs.select(F.col(key), F.col(host).alias("_host"), F.col(text)), key, "_host", text=text)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = cut(counted.withColumn("base_failed", failed))
    hosts = (judged.where("_host IS NOT NULL").groupBy("_host")
             .agg(F.count("*").alias("pages"), F.sum(F.col("base_failed").cast("long")).alias("fails")))
    fails, pages = _prior(hosts)
    hosts = hosts.select("_host", ((F.col("fails") + fails) / (F.col("pages") + pages)).alias("host_rate"))
    return (judged.join(hosts, "_host", "left")
            .select(key, *COUNTS, "base_failed", "host_rate",
                    (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)).alias("kept")))


def _prior(hosts: DataFrame) -> tuple[float, float]:
    """Failures and pages that the fitted beta prior adds to every host.

    The spread of rates beyond what chance gives hosts of these sizes sets the
    strength: the less hosts truly differ, the more pages the prior counts for.
    """
    rate = F.col("fails") / F.col("pages")
    mean, spread, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("pages"))).first()
    if mean is None:
        return 0.5, 1.0
    mean = min(max(mean, 1e-6), 1 - 1e-6)
    noise = mean * (1 - mean)
    excess = max(spread - noise * chance, noise * 1e-4)
    pages = max(noise / excess - 1, 1.0)
    return mean * pages, pages


def run_host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdicts for all documents; their source is the host."""
    return judge_by_host(read_table(spark, folder, "documents")).drop("host_rate")

"""Streaming sources and a replay-safe result table for running totals.

A running total is a stateful streaming aggregation in update mode: each
micro-batch emits the current value of every key it touched. The result
table keeps those emissions as one Parquet folder per micro-batch, published
by a commit marker created once; the current value of a key is its emission
from the latest published batch. A micro-batch replayed after a failure finds
its marker and writes nothing, so no row is counted twice, and nothing is
ever deleted or overwritten.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import run_id
from ledgerlens.sources import storage

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table as they arrive.

    ``path`` is a folder of part files, or a single file (then its folder is
    watched for that file name only).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not storage.is_dir(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def state_folder(spark: SparkSession, base: str, source: str) -> str:
    """Folder under ``base`` for the state that fits the files of ``source``.

    A file stream never reads a path twice. When a file that was already read has
    been replaced, its old rows can't be taken back out of the totals, so a new
    folder is started and all files are read again. The files seen are kept
    beside the state as a table; new files only add to it.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "modificationTime", "length")
    started = [name for name in storage.list_dirs(spark, base) if name.startswith("start=")]
    if started and storage.exists(spark, f"{base}/{started[-1]}/files/_SUCCESS"):
        latest = f"{base}/{started[-1]}"
        seen = spark.read.parquet(f"{latest}/files")
        before = seen.select("path", F.col("modificationTime").alias("_time"), F.col("length").alias("_length"))
        replaced = files.join(before, "path").where("modificationTime <> _time OR length <> _length")
        if replaced.isEmpty():
            new = files.join(seen, "path", "left_anti")
            if not new.isEmpty():
                new.write.mode("append").parquet(f"{latest}/files")
            return latest
    fresh = f"{base}/start={len(started):06d}"
    files.write.parquet(f"{fresh}/files")
    return fresh


class RunningTotalTable:
    """Result table of a running total, keyed by ``keys``.

    Layout under ``path``: ``batch=<id>/attempt=<run>/`` holds one
    micro-batch's emissions and ``batch=<id>/_COMMITTED`` names the attempt
    that counts; ``snapshot=<id>/...`` is a compaction of everything up to
    batch ``id``, published the same way. Every row carries the batch that
    emitted it, so the current value of a key is its row with the highest
    batch, found by one aggregation over one read.

    An ``additive`` table takes plain rows instead of running values: each batch
    is summed per key before it is written, and a key's value is the sum over
    all batches.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType,
                 compact_every: int = 50, additive: bool = False):
        self.additive = additive
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: publish one micro-batch's emissions once.

        Every ``compact_every`` batches the table is compacted as well, so a
        long-running stream keeps its reads short.
        """
        rows = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        self._publish(f"{self.path}/batch={batch_id:012d}", self._summed(rows) if self.additive else rows)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def _publish(self, folder: str, rows: DataFrame) -> None:
        if storage.exists(self.spark, f"{folder}/_COMMITTED"):
            return
        attempt = f"attempt={run_id()}"
        rows.write.mode("errorifexists").parquet(f"{folder}/{attempt}")
        storage.create_once(self.spark, f"{folder}/_COMMITTED", attempt)

    def _published(self, name: str) -> str | None:
        attempt = storage.read_text(self.spark, f"{self.path}/{name}/_COMMITTED")
        return f"{self.path}/{name}/{attempt.strip()}" if attempt else None

    def _sources(self) -> tuple[list[str], int, int]:
        """The latest snapshot and the batches after it; older markers are not read."""
        names = storage.list_dirs(self.spark, self.path)
        upto, paths = -1, []
        for name in reversed([n for n in names if n.startswith("snapshot=")]):
            if path := self._published(name):
                upto, paths = int(name.split("=", 1)[1]), [path]
                break
        last, pending = upto, 0
        for name in names:
            if name.startswith("batch=") and int(name.split("=", 1)[1]) > upto and (path := self._published(name)):
                last, pending = int(name.split("=", 1)[1]), pending + 1
                paths.append(path)
        return paths, pending, last

    def _summed(self, rows: DataFrame) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        return rows.groupBy(*self.keys).agg(*[F.sum(v).alias(v) for v in values], F.max("_batch").alias("_batch"))

    def _latest(self, schema: T.StructType, paths: list[str]) -> DataFrame:
        stored = T.StructType(schema.fields + [T.StructField("_batch", T.LongType())])
        rows = self.spark.read.schema(stored).parquet(*paths)
        if self.additive:
            return self._summed(rows)
        values = [c for c in schema.fieldNames() if c not in self.keys]
        return rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values, "_batch"), F.col("_batch")).alias("_v")).select(
            *self.keys, *[F.col(f"_v.{v}").alias(v) for v in values + ["_batch"]])

    def current(self) -> DataFrame:
        """The latest published value of every key."""
        paths, _, _ = self._sources()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self._latest(self.schema, paths).select(*self.schema.fieldNames())

    def compact(self, force: bool = False) -> None:
        """Fold the batches since the last snapshot into a new snapshot.

        Runs when at least ``compact_every`` batches have accumulated (or
        when forced); older folders stay in place and are simply no longer
        read.
        """
        paths, pending, last = self._sources()
        if pending == 0 or (pending < self.compact_every and not force):
            return
        self._publish(f"{self.path}/snapshot={last:012d}", self._latest(self.schema, paths))


def start_running_total(spark: SparkSession, totals: DataFrame, table: RunningTotalTable,
                        checkpoint: str, name: str, available_now: bool = True,
                        processing_time: str = "1 minute") -> StreamingQuery:
    """Start a running total into ``table``.

    With ``available_now`` the query processes the files present and stops;
    otherwise it keeps running on a ``processing_time`` trigger. The RocksDB
    state store keeps per-key state off the JVM heap, so state can grow with
    the number of keys.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = (totals.writeStream.outputMode("update").queryName(name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(table.write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


@dataclass
class RunningTotal:
    """A running total over one streamed table and the table it keeps current."""

    spark: SparkSession
    name: str
    totals: DataFrame
    table: RunningTotalTable
    checkpoint: str
    finish: Callable[[DataFrame], DataFrame] | None = None

    def start(self, processing_time: str = "1 minute") -> StreamingQuery:
        """Keep the total running on a processing-time trigger."""
        return start_running_total(self.spark, self.totals, self.table, self.checkpoint, self.name,
                                   available_now=False, processing_time=processing_time)

    def run_once(self) -> DataFrame:
        """Process the files present, compact if due, and return the current values."""
        start_running_total(self.spark, self.totals, self.table, self.checkpoint, self.name).awaitTermination()
        self.table.compact()
        return self.current()

    def current(self) -> DataFrame:
        rows = self.table.current()
        return self.finish(rows) if self.finish else rows

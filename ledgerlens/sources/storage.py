"""Small file-system helpers on the Hadoop API the session already uses.

They work on any file system Spark can read (local, HDFS, object stores),
and only ever create files: results are written to fresh attempt folders
and published by a commit marker created once, so reruns and resumed runs
never delete or overwrite anything.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> str:
    """Create ``path`` holding ``text`` unless it exists; return its contents.

    When two runs race, the first to create the file wins and both return
    its text.
    """
    fs, p = _fs_path(spark, path)
    try:
        out = fs.create(p, False)
    except Exception:
        existing = read_text(spark, path)
        if existing is None:
            raise
        return existing
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return text


def published(spark: SparkSession, base: str) -> str | None:
    """The folder under ``base`` that its commit marker names, or None while there is none."""
    attempt = read_text(spark, f"{base}/_COMMITTED")
    return f"{base}/{attempt.strip()}" if attempt else None


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def data_files(spark: SparkSession, source: str) -> list[tuple[str, int, int]]:
    """(path, size, change time) of the data files under ``source``.

    One recursive listing (the file system returns sizes and times with the
    names), skipping hidden and marker files as Spark's readers do.
    """
    fs, p = _fs_path(spark, source)
    out = []
    files = fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        if st.getPath().getName().startswith(("_", ".")):
            continue
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def fingerprint(spark: SparkSession, source: str, salt: str = "") -> str:
    """Identity of the data files under ``source``: paths, sizes and change times."""
    h = hashlib.sha256(salt.encode("utf-8"))
    for path, size, changed in data_files(spark, source):
        h.update(f"{path}|{size}|{changed}\n".encode("utf-8"))
    return h.hexdigest()[:16]


def files_lacking(spark: SparkSession, files: list[str], columns: list[str]) -> list[tuple[str, list[str]]]:
    """Parquet files that lack some of ``columns``, with the names that are missing.

    Tasks read the footers, so a folder of very many files is checked as fast as the cluster
    reads them, and only faulty files reach the driver. Where Arrow does not know the file
    system, Spark infers the schema of each file instead.
    """
    try:
        pyarrow.fs.FileSystem.from_uri(_uri(files[0]))
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        found = ((path, set(spark.read.parquet(path).columns)) for path in files)
        return [(path, [c for c in columns if c not in names]) for path, names in found if not names.issuperset(columns)]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            faulty = []
            for path in batch.column(0).to_pylist():
                system, name = pyarrow.fs.FileSystem.from_uri(_uri(path))
                with system.open_input_file(name) as file:
                    names = pyarrow.parquet.ParquetFile(file).schema_arrow.names
                missing = [c for c in columns if c not in names]
                if missing:
                    faulty.append((path, missing))
            if faulty:
                yield pa.record_batch([pa.array(column) for column in zip(*faulty)], names=["path", "missing"])

    tasks = min(len(files), max(spark.sparkContext.defaultParallelism, len(files) // 100))
    listed = spark.createDataFrame([(path,) for path in files], "path string").repartition(tasks)
    return sorted((row["path"], row["missing"]) for row in listed.mapInArrow(check, "path string, missing array<string>").collect())


def _uri(path: str) -> str:
    """A Hadoop path as a URI; Hadoop writes local ones with a single slash."""
    return re.sub(r"^file:/(?!/)", "file:///", path)


def path_key(path: str) -> str:
    """Short stable key of a path, for naming state that belongs to one source."""
    return hashlib.sha256(path.encode("utf-8")).hexdigest()[:12]

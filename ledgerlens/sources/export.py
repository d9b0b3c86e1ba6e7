"""Labelled extracts for hand-over, and reading them back.

Extracts are CSV files with display labels as headers. Blank and padded text
is written as stored: Spark's CSV writer trims by default, so trimming is
switched off. NULL is written as nothing at all and empty text as ``""``, so that a
round trip returns exactly what was written. Executors write the part files in
parallel; nothing passes through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Text may hold line breaks, so only a line feed outside quotes ends a row.
    "lineSep": "\n",
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}


def labelled(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Rename columns to their display labels; unlabelled columns keep their name."""
    return df.withColumnsRenamed({k: v for k, v in labels.items() if k in df.columns})


def write_extract(df: DataFrame, path: str, labels: Mapping[str, str] | None = None,
                  fmt: str = "csv") -> None:
    """Write ``df`` under display labels to a new folder ``path``.

    The folder must not exist; every run writes a fresh one.
    """
    out = labelled(df, labels or {})
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**_CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported extract format {fmt!r}")


def read_extract(spark: SparkSession, path: str, schema: T.StructType,
                 labels: Mapping[str, str] | None = None, fmt: str = "csv") -> DataFrame:
    """Read an extract back under its original column names and types."""
    labels = dict(labels or {})
    file_schema = T.StructType([
        T.StructField(labels.get(f.name, f.name), f.dataType, True) for f in schema.fields])
    if fmt == "csv":
        # The reader puts this word where a field has nothing, so it must not occur as text.
        df = (spark.read.schema(file_schema).options(**_CSV_OPTIONS).option("nullValue", uuid.uuid4().hex)
              .option("mode", "FAILFAST").csv(path))
    elif fmt == "parquet":
        df = spark.read.schema(file_schema).parquet(path)
    else:
        raise ValueError(f"unsupported extract format {fmt!r}")
    back = {labels.get(f.name, f.name): f.name for f in schema.fields}
    return df.withColumnsRenamed(back)

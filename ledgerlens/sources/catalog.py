"""Lazy catalog of ERP tables.

A catalog maps table names to DataFrames. Tables are read on first use with
their declared schema, from ``<root>/<name>.parquet`` (a file or a folder of
part files), from a database of the session catalog, or taken from
DataFrames supplied by the caller. Reports only
ever see the catalog, so the same report runs over files, managed tables or
rows built in a test.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import SCHEMAS, schema_mismatches


class Catalog:
    """Name-to-DataFrame lookup with declared schemas."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 suffix: str = ".parquet", database: str | None = None,
                 check_schema: bool = False):
        self.spark = spark
        self.check_schema = check_schema
        self.root = root.rstrip("/") if root else None
        self.suffix = suffix
        self.database = database
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> "Catalog":
        """Tables registered in the session catalog under ``database``.

        Bucketed or partitioned managed tables keep their layout, so joins on
        the bucket columns need no shuffle and partition filters prune files.
        """
        return cls(spark, None, None, database=database)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Catalog":
        return cls(spark, None, frames)

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} was not supplied and the catalog has no root")
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        """The table as a DataFrame; read lazily with its declared schema."""
        if name not in self._frames and self.database is not None:
            self._frames[name] = self.spark.table(f"{self.database}.{name}")
        if name not in self._frames:
            reader = self.spark.read
            if name in SCHEMAS:
                if self.check_schema:
                    self._check(name)
                reader = reader.schema(SCHEMAS[name])
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    __getitem__ = table

    def _check(self, name: str) -> None:
        """Fail when the files lack a declared column or store it with another type.

        Reading with a declared schema would otherwise turn a missing column
        into NULLs, and every flag test would quietly drop all rows. Extra
        columns in the files are fine. The check reads file footers, so it is
        opt-in for jobs that run many reports over the same folder.
        """
        found = self.spark.read.parquet(self.path(name)).schema
        problems = [p for p in schema_mismatches(found, SCHEMAS[name])
                    if not p.startswith("unexpected column")]
        if problems:
            raise ValueError(f"table {name} at {self.path(name)}: " + "; ".join(problems))

    def with_table(self, name: str, df: DataFrame) -> "Catalog":
        """A copy of the catalog in which ``name`` is replaced by ``df``."""
        frames = dict(self._frames)
        frames[name] = df
        return Catalog(self.spark, self.root, frames, self.suffix, self.database, self.check_schema)

    def register_views(self, names: list[str] | None = None) -> None:
        """Expose tables as temporary views under their own names."""
        for name in names or list(SCHEMAS):
            self.table(name).createOrReplaceTempView(name)

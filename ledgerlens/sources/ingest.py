"""Loading raw extracts into clean tables.

Each load reads the extract with its declared schema and rejects files that
do not match it, splits unusable rows into a quarantine table with a reason,
collapses re-sent copies, and writes the results as Parquet tables.

A load is keyed by a fingerprint of its input files. Results go to a fresh
attempt folder and are published by a commit marker naming that attempt, so
running the same load again returns the published tables without writing,
and a load stopped half-way is simply run again: the unfinished attempt is
never published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import run_id, shared_dir
from ledgerlens.sources import layout, storage
from ledgerlens.sources.schemas import schema_mismatches, schema_of


class SchemaMismatch(ValueError):
    """The extract files do not have the declared schema."""


class ValidationFailed(ValueError):
    """The extract breaks a rule the load enforces; nothing was written."""


@dataclass
class LoadResult:
    clean: DataFrame
    quarantine: DataFrame | None
    location: str

    def store(self, database: str, table: str, buckets: int | None = None) -> DataFrame:
        """Also keep the clean rows in a database, in the layout of ``table``; once per load."""
        return layout.store(self.clean, database, table, buckets, source=self.location)


def checked_read(spark: SparkSession, table: str, source: str) -> DataFrame:
    """Read an extract with its declared schema after checking the files.

    The file schemas are merged (Spark reads the footers in parallel for
    large folders), so a type conflict or an unexpected column rejects the
    load; then every file's footer is checked for all declared columns, since
    a column missing from one file would otherwise read as NULLs.
    """
    declared = schema_of(table)
    files = [path for path, _, _ in storage.data_files(spark, source)]
    if not files:
        raise SchemaMismatch(f"{table}: no data files at {source}")
    for path, missing in storage.files_lacking(spark, files, declared.fieldNames()):
        raise SchemaMismatch(f"{table}: file {path} lacks columns {', '.join(sorted(missing))}")
    try:
        found = spark.read.option("mergeSchema", "true").parquet(source).schema
    except Exception as err:
        raise SchemaMismatch(f"{table}: files at {source} have conflicting schemas: {err}") from err
    problems = schema_mismatches(found, declared)
    if problems:
        raise SchemaMismatch(f"{table}: files at {source} do not match the declared schema: "
                             + "; ".join(problems))
    return spark.read.schema(declared).parquet(source)


def _load(spark: SparkSession, table: str, source: str, target_root: str,
          reason: tuple[Column, Column] | None, validate=None, sort_by: str | None = None) -> LoadResult:
    """Load ``table`` from ``source`` once per input fingerprint.

    ``reason`` is (test for an unusable row, its reason text). Both tests are
    plain NULL tests, so they reach the Parquet scan: the quarantine pass
    skips row groups without NULLs, and the clean pass skips nothing it needs.
    """
    raw = checked_read(spark, table, source)
    key = storage.fingerprint(spark, source, salt=table)
    base = f"{target_root.rstrip('/')}/{table}/{key}"
    done = storage.published(spark, base)
    if done is None:
        if validate is not None:
            validate(raw)
        attempt = f"attempt-{run_id()}"
        out = f"{base}/{attempt}"
        if reason is not None:
            unusable, reason_text = reason
            (raw.where(unusable).withColumn("reason", reason_text)
             .write.mode("errorifexists").parquet(f"{out}/quarantine"))
            usable = raw.where(~unusable)
        else:
            usable = raw
        clean = usable.dropDuplicates() if reason is not None else usable
        if sort_by:
            clean = clean.sortWithinPartitions(sort_by)
        clean.write.mode("errorifexists").parquet(f"{out}/clean")
        storage.create_once(spark, f"{base}/_COMMITTED", attempt)
        done = storage.published(spark, base)
    declared = schema_of(table)
    clean_df = spark.read.schema(declared).parquet(f"{done}/clean")
    quarantine_df = None
    if reason is not None:
        quarantine_df = spark.read.parquet(f"{done}/quarantine")
    return LoadResult(clean_df, quarantine_df, done)


def load_order_lines(spark: SparkSession, source: str, target_root: str) -> LoadResult:
    """Load order lines; rows without an item or a quantity are quarantined.

    The reason is ``no_item`` (also when both are missing) or ``no_qty``.
    Usable rows keep one copy of each exact repeat.
    """
    unusable = F.col("inv_mast_uid").isNull() | F.col("qty_ordered").isNull()
    reason = F.when(F.col("inv_mast_uid").isNull(), F.lit("no_item")).otherwise(F.lit("no_qty"))
    return _load(spark, "oe_line", source, target_root, (unusable, reason))


def load_payments(spark: SparkSession, source: str, target_root: str) -> LoadResult:
    """Load payments; rows without a bank are quarantined as ``no_bank``."""
    return _load(spark, "payments", source, target_root, (F.col("bank_no").isNull(), F.lit("no_bank")))


def _validate_item_master(raw: DataFrame) -> None:
    """Fail unless every row has a uid and an item id and each uid occurs once.

    One aggregation by uid (combined before the shuffle) answers all three.
    """
    per_uid = raw.groupBy("inv_mast_uid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("item_id").isNull(), F.lit(1))).alias("no_item_id"))
    row = per_uid.agg(
        F.sum(F.when(F.col("inv_mast_uid").isNull(), F.col("n")).otherwise(0)).alias("no_uid"),
        F.sum(F.when(F.col("inv_mast_uid").isNotNull() & (F.col("n") > 1), 1).otherwise(0))
        .alias("repeated_uids"),
        F.sum("no_item_id").alias("no_item_id")).first()
    problems = [f"{row[k]} {label}" for k, label in
                (("no_uid", "rows without inv_mast_uid"), ("repeated_uids", "repeated inv_mast_uid values"),
                 ("no_item_id", "rows without item_id")) if row[k]]
    if problems:
        raise ValidationFailed("inv_mast: " + ", ".join(problems))


def load_item_master(spark: SparkSession, source: str, target_root: str) -> LoadResult:
    """Load the item master as a table keyed by uid; fail on a bad key.

    Rows are kept exactly as stored; the load writes nothing if any row lacks
    a uid or an item id, or a uid repeats.
    """
    return _load(spark, "inv_mast", source, target_root, None, _validate_item_master,
                 sort_by="inv_mast_uid")


def _source(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def run_ingest_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Load the order lines under ``root`` into the shared table folder."""
    return load_order_lines(spark, _source(root, "oe_line"), shared_dir(spark, "tables")).clean


def run_ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    """Load the payments under ``root`` into the shared table folder."""
    return load_payments(spark, _source(root, "payments"), shared_dir(spark, "tables")).clean


def run_ingest_item_master(spark: SparkSession, root: str) -> DataFrame:
    """Load the item master under ``root`` into the shared table folder."""
    loaded = load_item_master(spark, _source(root, "inv_mast"), shared_dir(spark, "tables"))
    return loaded.clean.select("inv_mast_uid", "item_id", "item_desc", "delete_flag", "discontinued_date")

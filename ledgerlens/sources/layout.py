"""Tables stored for the joins and filters that reports make most.

Files as extracted are in no useful order: every join of order lines with their
headers shuffles both, and a search for an item id reads all items. ``store`` writes a table
once in the layout that saves this, into a database of the session catalog:

* order lines and headers are bucketed and sorted by order number, so they join without a shuffle;
* text that is matched regardless of case and trailing spaces gets a column with its matching
  form, by which the table is sorted, so a search is pushed to the scan and skips most row groups.

``Catalog.from_database`` then runs every report over the stored tables. Each call writes a new
version of a table and moves a view of the table's name to it, so readers see the old version or the
new one and never a part. Older versions stay until someone drops them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import key_column, text_key
from ledgerlens.session import run_id
from ledgerlens.sources.catalog import Catalog


@dataclass(frozen=True)
class Layout:
    """``bucket_by`` names the join key, ``matched`` a text column that searches match loosely."""

    bucket_by: str | None = None
    matched: str | None = None


LAYOUTS = {
    "oe_line": Layout(bucket_by="order_no"),
    "oe_hdr": Layout(bucket_by="order_no"),
    "inv_mast": Layout(matched="item_id"),
}


def store(df: DataFrame, database: str, table: str, buckets: int | None = None, source: str | None = None) -> DataFrame:
    """Write ``df`` as the current version of ``database.table`` and return the stored table.

    Tables that join each other need the same number of ``buckets``; by default it is the session's
    number of shuffle partitions. With ``source``, a mark of what the rows were made from, nothing is written
    if the current version has the same mark.
    """
    spark, name, layout = df.sparkSession, f"`{database}`.`{table}`", LAYOUTS.get(table, Layout())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if source is None or _source(spark, name) != source:
        version = f"{table}_{run_id()}"
        if layout.matched:
            key = key_column(layout.matched)
            df = df.withColumn(key, text_key(layout.matched)).repartitionByRange(key).sortWithinPartitions(key)
        writer = df.write
        if layout.bucket_by:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            # Dealt out as the buckets are, so each bucket is one file.
            writer = df.repartition(buckets, layout.bucket_by).write.bucketBy(buckets, layout.bucket_by).sortBy(layout.bucket_by)
        writer.format("parquet").saveAsTable(f"{database}.{version}")
        mark = (source or version).replace("'", "")
        spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('made_from' = '{mark}') AS SELECT * FROM `{database}`.`{version}`")
    return spark.table(name)


def _source(spark: SparkSession, name: str) -> str | None:
    """What the current version of a stored table was made from."""
    if not spark.catalog.tableExists(name.replace("`", "")):
        return None
    found = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return found.get("made_from")


def store_all(t: Catalog, database: str, tables: list[str], buckets: int | None = None) -> Catalog:
    """Store several tables of a catalog and return a catalog over the stored ones."""
    for table in tables:
        store(t[table], database, table, buckets)
    return Catalog.from_database(t.spark, database)

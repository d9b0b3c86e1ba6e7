"""A sales mart for analytics tools: one fact table and its dimensions.

The fact table has a row per order line. Its item, customer and contact keys always lead to
a row of the dimension: what the master data doesn't know becomes the unknown member, with
key -1, so no line drops out of a report that joins them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import exact_product, flag_not
from ledgerlens.session import run_id, shared_dir
from ledgerlens.sources import storage
from ledgerlens.sources.catalog import Catalog

UNKNOWN = -1
# Dimension: its table, the table's key, and the columns it shows.
DIMENSIONS = {
    "item": ("inv_mast", "inv_mast_uid", ["item_id", "item_desc", "product_type", "class_id2", "class_id3", "class_id4", "class_id5",
                                          "default_sales_discount_group", "date_created", "discontinued_date", "delete_flag"]),
    "customer": ("address", "id", ["name", "mail_city", "mail_state", "mail_postal_code", "delete_flag"]),
    "contact": ("contacts", "id", ["address_id", "first_name", "last_name", "email_address", "delete_flag"]),
}


@dataclass
class SalesMart:
    """The fact table ``sales`` and the dimensions ``item``, ``customer`` and ``contact``."""

    sales: DataFrame
    item: DataFrame
    customer: DataFrame
    contact: DataFrame


def dimension(t: Catalog, name: str) -> DataFrame:
    """Rows of one dimension, deleted ones too, and the unknown member. The key is called like the dimension."""
    table, key, columns = DIMENSIONS[name]
    known = (t[table].where(F.col(key).isNotNull() & (F.col(key) != UNKNOWN))
             .select(F.col(key).alias(name), *columns).dropDuplicates([name]))
    missing = [F.lit(None).cast(t[table].schema[c].dataType).alias(c) for c in columns]
    return known.unionByName(t.spark.range(1).select(F.lit(UNKNOWN).cast("bigint").alias(name), *missing))


def sales_lines(t: Catalog) -> DataFrame:
    """The fact table: every order line once, with its value and whether it is live.

    A line counts as live if neither it, its order nor its item is deleted or cancelled; where that
    isn't known it doesn't. Lines are joined to their order before anything else, and the lookups
    bring only keys and flags.
    """
    def lookup(name: str, flag: Column) -> DataFrame:
        table, key, _ = DIMENSIONS[name]
        return (t[table].where(F.col(key) != UNKNOWN).select(F.col(key).alias(f"{name}_known"), flag.alias(f"{name}_live"))
                .dropDuplicates([f"{name}_known"]))

    lines = t["oe_line"].dropDuplicates(["order_no", "line_no"]).select(
        "order_no", "line_no", "inv_mast_uid", "qty_ordered", "unit_price",
        (flag_not("delete_flag") & flag_not("cancel_flag") & flag_not("disposition", "C")).alias("line_live"))
    orders = t["oe_hdr"].select("order_no", "customer_id", "contact_id", F.to_date("date_created").alias("entered"),
                                (flag_not("delete_flag") & flag_not("cancel_flag")).alias("order_live"))
    found = (lines.join(orders, "order_no", "left")
             .join(lookup("item", flag_not("delete_flag")), F.col("inv_mast_uid") == F.col("item_known"), "left")
             .join(lookup("customer", F.lit(True)), F.col("customer_id") == F.col("customer_known"), "left")
             .join(lookup("contact", F.lit(True)), F.col("contact_id") == F.col("contact_known"), "left"))
    key = lambda name, column: F.coalesce(f"{name}_known", F.lit(UNKNOWN)).cast("bigint").alias(column)
    return found.select(
        "order_no", "line_no", key("item", "inv_mast_uid"), key("customer", "customer_id"), key("contact", "contact_id"), "entered",
        "qty_ordered", "unit_price", exact_product(F.col("qty_ordered"), F.col("unit_price")).alias("value"),
        F.coalesce(F.col("line_live") & F.col("order_live") & F.col("item_live"), F.lit(False)).alias("live"))


def load_sales_mart(t: Catalog, target_root: str, source: str) -> SalesMart:
    """Write the mart under ``target_root`` and return its tables.

    ``source`` stands for the state of the input. A mart that was written for it before is returned
    as it is; one that was left half-way is written anew and only shows once it is whole.
    """
    base = f"{target_root.rstrip('/')}/sales_mart/{source}"
    done = storage.published(t.spark, base)
    if done is None:
        attempt = f"attempt-{run_id()}"
        for name in DIMENSIONS:
            dimension(t, name).write.parquet(f"{base}/{attempt}/{name}")
        sales_lines(t).write.parquet(f"{base}/{attempt}/sales")
        storage.create_once(t.spark, f"{base}/_COMMITTED", attempt)
        done = storage.published(t.spark, base)
    return SalesMart(*(t.spark.read.parquet(f"{done}/{name}") for name in ("sales", *DIMENSIONS)))


def run_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Load the mart from the tables under ``root`` into the shared folder; returns the fact table."""
    t = Catalog(spark, root)
    tables = ["oe_line", "oe_hdr", *(table for table, *_ in DIMENSIONS.values())]
    source = storage.path_key("".join(storage.fingerprint(spark, t.path(table)) for table in tables))
    return load_sales_mart(t, shared_dir(spark, "tables"), source).sales

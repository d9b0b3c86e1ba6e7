"""Running totals kept up to date as extract files arrive.

Each total reads one table as a file stream and keeps its aggregation state
in the stream's checkpoint, so a restarted job resumes from the last
completed micro-batch. No watermark is set: late rows (payments dated years
back, orders entered long after their date) still update their totals, and
state holds one small row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import flag_not
from ledgerlens.session import shared_dir
from ledgerlens.sources.catalog import Catalog
from ledgerlens.sources.schemas import schema_of
from ledgerlens.sources.storage import path_key
from ledgerlens.streaming.tables import RunningTotal, RunningTotalTable, file_stream, state_folder

LINE_COUNTS_SCHEMA = T.StructType([
    T.StructField("order_no", T.LongType()),
    T.StructField("inv_mast_uid", T.LongType()),
    T.StructField("live_lines", T.LongType()),
])
VENDOR_TOTALS_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("payment_count", T.LongType()),
    T.StructField("amount", T.DecimalType(29, 4)),
])
CONTACT_MONTH_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("contact_id", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("orders", T.LongType()),
])


def live_line_counts(lines: DataFrame) -> DataFrame:
    """Streamed order lines that pass the line tests, to be counted per order and item."""
    live = lines.where(flag_not("cancel_flag") & flag_not("delete_flag") & flag_not("disposition", "C"))
    return live.select("order_no", "inv_mast_uid", F.lit(1).cast("bigint").alias("live_lines"))


def live_item_totals(counts: DataFrame, t: Catalog) -> DataFrame:
    """Latest live entry time and live line count per item, from counts per order and item.

    Headers and items are looked up when the table is read, so a header that
    arrives after its lines, or is cancelled later, counts as it stands now.
    """
    headers = (t["oe_hdr"].where(flag_not("delete_flag") & flag_not("cancel_flag"))
               .select("order_no", "date_created"))
    items = t["inv_mast"].where(flag_not("delete_flag")).select("inv_mast_uid")
    return (counts.join(headers, "order_no").groupBy("inv_mast_uid")
            .agg(F.max("date_created").alias("last_order_created"), F.sum("live_lines").alias("live_lines"))
            .join(items, "inv_mast_uid", "left_semi"))


def vendor_cleared_totals(payments: DataFrame) -> DataFrame:
    """Streaming cleared payment count and amount per vendor and year."""
    return (payments.where(F.col("cleared_bank") == F.lit("Y"))
            .groupBy("vendor_id", F.year("check_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("check_amount").cast("decimal(29,4)").alias("amount")))


def contact_order_counts_by_month(headers: DataFrame) -> DataFrame:
    """Streaming non-projected order counts per customer, contact and month."""
    return (headers.where(flag_not("projected_order") & F.col("contact_id").isNotNull()
                          & F.col("order_date").isNotNull())
            .groupBy("customer_id", "contact_id", F.trunc("order_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders")))


# Version of the state and result-table layout. A new version starts fresh
# state, because a checkpoint cannot be resumed by a changed query plan.
STATE_LAYOUT = "v3"


def _locations(spark: SparkSession, name: str, source: str, state_root: str | None):
    root = state_root or shared_dir(spark, "streams")
    base = state_folder(spark, f"{root.rstrip('/')}/{name}/{STATE_LAYOUT}-{path_key(source)}", source)
    return f"{base}/checkpoint", f"{base}/table"


def item_latest_live_order_job(spark: SparkSession, root: str, state_root: str | None = None,
                               source: str | None = None,
                               max_files_per_trigger: int | None = None) -> RunningTotal:
    """Per-item live order total over the order-line files under ``root`` (or ``source``)."""
    source = source or f"{root.rstrip('/')}/oe_line.parquet"
    checkpoint, path = _locations(spark, "item_latest_live_order", source, state_root)
    table = RunningTotalTable(spark, path, ["order_no", "inv_mast_uid"], LINE_COUNTS_SCHEMA, additive=True)
    lines = file_stream(spark, source, schema_of("oe_line"), max_files_per_trigger)
    catalog = Catalog(spark, root)
    return RunningTotal(spark, f"item_latest_live_order_{path_key(source)}",
                        live_line_counts(lines), table, checkpoint,
                        lambda rows: live_item_totals(rows, catalog))


def vendor_cleared_totals_job(spark: SparkSession, root: str, state_root: str | None = None,
                              source: str | None = None,
                              max_files_per_trigger: int | None = None) -> RunningTotal:
    """Cleared payment totals over the payment files under ``root`` (or ``source``)."""
    source = source or f"{root.rstrip('/')}/payments.parquet"
    checkpoint, path = _locations(spark, "vendor_cleared_totals", source, state_root)
    table = RunningTotalTable(spark, path, ["vendor_id", "year"], VENDOR_TOTALS_SCHEMA)
    payments = file_stream(spark, source, schema_of("payments"), max_files_per_trigger)
    return RunningTotal(spark, f"vendor_cleared_totals_{path_key(source)}",
                        vendor_cleared_totals(payments), table, checkpoint)


def contact_order_counts_job(spark: SparkSession, root: str, state_root: str | None = None,
                             source: str | None = None,
                             max_files_per_trigger: int | None = None) -> RunningTotal:
    """Monthly contact order counts over the header files under ``root`` (or ``source``)."""
    source = source or f"{root.rstrip('/')}/oe_hdr.parquet"
    checkpoint, path = _locations(spark, "contact_order_counts", source, state_root)
    table = RunningTotalTable(spark, path, ["customer_id", "contact_id", "month"], CONTACT_MONTH_SCHEMA)
    headers = file_stream(spark, source, schema_of("oe_hdr"), max_files_per_trigger)
    return RunningTotal(spark, f"contact_order_counts_{path_key(source)}",
                        contact_order_counts_by_month(headers), table, checkpoint)


def follow_item_latest_live_order(spark: SparkSession, root: str, state_root: str | None = None,
                                  source: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the per-item live order total up to date with the files present; return it."""
    return item_latest_live_order_job(spark, root, state_root, source, max_files_per_trigger).run_once()


def follow_vendor_cleared_totals(spark: SparkSession, root: str, state_root: str | None = None,
                                 source: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the cleared payment totals up to date with the files present; return them."""
    return vendor_cleared_totals_job(spark, root, state_root, source, max_files_per_trigger).run_once()


def follow_contact_order_counts(spark: SparkSession, root: str, state_root: str | None = None,
                                source: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the monthly contact order counts up to date with the files present; return them."""
    return contact_order_counts_job(spark, root, state_root, source, max_files_per_trigger).run_once()


def run_stream_item_latest_live_order(spark: SparkSession, root: str) -> DataFrame:
    return follow_item_latest_live_order(spark, root)


def run_stream_vendor_cleared_totals(spark: SparkSession, root: str) -> DataFrame:
    return follow_vendor_cleared_totals(spark, root)


def run_stream_contact_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return follow_contact_order_counts(spark, root)

"""Stock-count accuracy: how accurate were the counts at a location?

Each accuracy row of a count reports the items counted and the items whose
count had to be edited. A row's accuracy is ``100 - edited / counted * 100``;
the period total is the same formula over the sums of both columns (a ratio
of sums, not an average of the row percentages). Division by zero gives
NULL. The rows are kept in the shared folder while the total is taken from them
and attached to each, so every table is read once and no window over all rows is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import on_days, percent_complement
from ledgerlens.operators.relational import attach_total
from ledgerlens.session import shared_dir
from ledgerlens.sources.catalog import Catalog

# Parameters of the standard run.
START_DATE, END_DATE, LOCATION_ID = "2025-12-1", "2025-12-31", 5

# Display labels of the accuracy report.
ACCURACY_LABELS = {
    "adjustment_date": "Adjustment Date",
    "cycle_count_number": "Cycle Count Number",
    "adjustment_number": "Adjustment Number",
    "items_counted": "Number of Items Counted",
    "items_edited": "Number of Items Edited",
    "accuracy_pct": "Accuracy Percentage",
    "total_accuracy_pct": "Total Accuracy Percentage",
}


def _counts_in_scope(t: Catalog, start_date, end_date, location_id: int) -> DataFrame:
    results = (t["cycle_count_accuracy"]
               .where(on_days("date_created", start_date, end_date))
               .select("cycle_count_hdr_uid", "adjustment_number", "items_on_count",
                       "edited_items_on_count"))
    headers = t["cycle_count_hdr"].select("cycle_count_hdr_uid", "cycle_count_no",
                                          "cycle_count_loc_criteria_uid",
                                          F.col("date_created").alias("hdr_date_created"))
    criteria = (t["cycle_count_loc_criteria"].where(F.col("location_id") == F.lit(location_id))
                .select("cycle_count_loc_criteria_uid"))
    return (results.join(headers, "cycle_count_hdr_uid", "inner")
            .join(criteria, "cycle_count_loc_criteria_uid", "left_semi"))


def weighted_accuracy_total(counts: DataFrame, edited: str = "edited_items_on_count",
                            counted: str = "items_on_count") -> DataFrame:
    """One row: the accuracy of the summed counts, rounded to two places."""
    sums = counts.agg(F.sum(edited).alias("_edited"), F.sum(counted).alias("_counted"))
    return sums.select(F.round(percent_complement("_edited", "_counted"), 2).alias("total_accuracy_pct"))


def cycle_count_accuracy(t: Catalog, start_date, end_date, location_id: int) -> DataFrame:
    """Accuracy of each count result in the date range at a location, with the period total.

    The range applies to the result row's own creation day, both ends
    included; the date shown is the count header's. A missing adjustment
    number shows as ``Approved``.
    """
    shared_dir(t.spark)
    rows = _counts_in_scope(t, start_date, end_date, location_id).checkpoint(eager=True)
    total = weighted_accuracy_total(rows)
    return attach_total(rows, total).select(
        F.col("hdr_date_created").alias("adjustment_date"),
        F.col("cycle_count_no").alias("cycle_count_number"),
        F.coalesce(F.col("adjustment_number").cast("string"), F.lit("Approved")).alias("adjustment_number"),
        F.col("items_on_count").alias("items_counted"),
        F.col("edited_items_on_count").alias("items_edited"),
        F.round(percent_complement("edited_items_on_count", "items_on_count"), 2).alias("accuracy_pct"),
        "total_accuracy_pct")


def run_cycle_count_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the counts at location 5 in December 2025."""
    return cycle_count_accuracy(Catalog(spark, root), START_DATE, END_DATE, LOCATION_ID)

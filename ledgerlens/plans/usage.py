"""Item usage from sales orders: live lines, stale items and usage totals.

A *live* order line joins its order header and its item, and passes six
status tests: item, order and line are not deleted, order and line are not
cancelled, and the line's disposition is not ``C``. A NULL in any tested flag
fails the test, because the tests are written as ``flag <> value``.

Item-level reports aggregate the line-and-header join per item first and only
then join the item master. Partial aggregation before the shuffle collapses
the hot item (about a tenth of all lines) to one row per task, and the item
join runs on aggregated rows instead of raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import entry_window, exact_product, flag_not, trailing_year, where_text
from ledgerlens.operators.relational import top_n_per_group
from ledgerlens.session import run_id, shared_dir
from ledgerlens.sources.catalog import Catalog
from ledgerlens.sources.export import read_extract, write_extract

# Parameters of the standard usage run: the window starts on 1 January 2024
# and the reports are evaluated as of the start of 2027.
SINCE = "2024-01-01 00:00:00"
AS_OF = "2027-01-01 00:00:00"


def live_items(t: Catalog) -> DataFrame:
    """Undeleted items, renamed so they can join order data without clashes."""
    return (t["inv_mast"].where(flag_not("delete_flag"))
            .select("inv_mast_uid", "item_id",
                    F.col("date_created").alias("item_date_created"),
                    "product_type"))


def live_line_facts(t: Catalog) -> DataFrame:
    """Order lines joined to their header, with the five order and line tests.

    The item test is left to the caller, which applies it after aggregating
    where it can. Repeated input lines stay repeated. Only the headers, one row
    an order, are held in memory by the join; the lines aren't sorted for it.
    """
    lines = (t["oe_line"]
             .where(flag_not("cancel_flag") & flag_not("delete_flag") & flag_not("disposition", "C"))
             .select("order_no", "line_no", "inv_mast_uid", "qty_ordered", "unit_price", "disposition"))
    headers = (t["oe_hdr"]
               .where(flag_not("delete_flag") & flag_not("cancel_flag"))
               .select("order_no", "customer_id", "contact_id", "order_date", "date_created",
                       "projected_order"))
    return lines.join(headers.hint("shuffle_hash"), "order_no", "inner")


def live_item_line_facts(t: Catalog, parts: int = 4) -> DataFrame:
    """Live line facts of undeleted items, with the lines of an item side by side.

    Sums per item need room for the few items of a task only, not for nearly all
    items. Each item's lines are dealt to ``parts`` places by order, so that a hot
    item doesn't fill one task. The join holds the keys of items and sorts no lines.
    """
    part = F.pmod("order_no", F.lit(parts)).cast("int").alias("part")
    items = live_items(t).select("inv_mast_uid", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    return (live_line_facts(t).select("*", part)
            .join(items.hint("shuffle_hash"), ["inv_mast_uid", "part"], "left_semi").drop("part"))


def live_order_lines(t: Catalog) -> DataFrame:
    """Every live order line with its item id and order dates."""
    items = live_items(t).select("inv_mast_uid", "item_id")
    return (live_line_facts(t).join(items, "inv_mast_uid", "inner")
            .select("order_no", "line_no", "inv_mast_uid", "item_id", "customer_id",
                    "order_date", "date_created", "qty_ordered", "disposition"))


def _with_live_item(per_item: DataFrame, t: Catalog) -> DataFrame:
    """Join per-item aggregates to undeleted items (drops unknown items)."""
    return per_item.join(live_items(t), "inv_mast_uid", "inner")


def _item_usage(t: Catalog, since, as_of, projected_only: bool = False) -> DataFrame:
    """Per item with live lines: latest entry time and whether it was used."""
    facts = live_line_facts(t)
    use = entry_window("date_created", since, as_of)
    if projected_only:
        use = use & (F.col("projected_order") == F.lit("Y"))
    per_item = facts.groupBy("inv_mast_uid").agg(
        F.max("date_created").alias("latest_created"),
        F.bool_or(F.coalesce(use, F.lit(False))).alias("used"))
    return _with_live_item(per_item, t)


def items_used_in_window(t: Catalog, since=SINCE, as_of=None) -> DataFrame:
    """Distinct items with at least one live line entered in the window."""
    used = (live_line_facts(t).where(entry_window("date_created", since, as_of))
            .select("inv_mast_uid").distinct())
    return _with_live_item(used, t).select("inv_mast_uid", "item_id")


def stale_items_report(t: Catalog, since=SINCE, as_of=None,
                       projected_only: bool = False) -> DataFrame:
    """Items with live lines but no use in the window, latest order first.

    Items never ordered are absent. With ``projected_only`` only projected
    orders inside the window count as use.
    """
    usage = _item_usage(t, since, as_of, projected_only)
    return (usage.where(~F.col("used"))
            .select("inv_mast_uid", "item_id",
                    F.to_date("item_date_created").alias("date_created"),
                    "product_type",
                    F.to_date("latest_created").alias("latest_order"))
            .orderBy(F.desc_nulls_last("latest_order"), F.asc("inv_mast_uid")))


def stale_items_projected_only(t: Catalog, since=SINCE, as_of=None) -> DataFrame:
    """Stale items when only projected orders inside the window count as use."""
    return stale_items_report(t, since, as_of, projected_only=True)


# Display labels of the stale-item extract.
STALE_ITEM_LABELS = {
    "inv_mast_uid": "inv_mast_uid",
    "item_id": "item_id",
    "date_created": "Date Created",
    "product_type": "Product Type",
    "latest_order": "Latest Order",
}


def stale_items_on_hand(t: Catalog, since=SINCE, as_of=None) -> DataFrame:
    """Stale items that still hold stock, per location, with the quantity on hand.

    The stale items of ``stale_items_report`` joined to their undeleted stock
    rows with a positive quantity: what item cleanup has to sell off or move.
    """
    stale = (_item_usage(t, since, as_of).where(~F.col("used"))
             .select("inv_mast_uid", "item_id", F.to_date("latest_created").alias("latest_order")))
    stock = (t["inv_loc"].where(flag_not("delete_flag") & (F.col("qty_on_hand") > F.lit(0)))
             .select("inv_mast_uid", "location_id", "qty_on_hand"))
    return (stale.join(stock, "inv_mast_uid", "inner")
            .select("inv_mast_uid", "item_id", "location_id", "qty_on_hand", "latest_order"))


def stale_items_with_used_substitutes(t: Catalog, since=SINCE, as_of=None) -> DataFrame:
    """Stale items that have an undeleted substitute link to an item used in the window.

    Such items can be retired in favour of the substitute the customers
    already buy. One row per stale item and used substitute (repeated links
    count once). The usage per item is worked out once, for both sides of the link.
    """
    shared_dir(t.spark)
    usage = _item_usage(t, since, as_of).checkpoint(eager=True)
    stale = (usage.where(~F.col("used"))
             .select("inv_mast_uid", "item_id", F.to_date("latest_created").alias("latest_order")))
    used = usage.where(F.col("used")).select(F.col("inv_mast_uid").alias("sub_inv_mast_uid"),
                                            F.col("item_id").alias("sub_item_id"))
    links = (t["inv_sub"].where(flag_not("delete_flag"))
             .select("inv_mast_uid", "sub_inv_mast_uid").distinct())
    return (stale.join(links, "inv_mast_uid", "inner").join(used, "sub_inv_mast_uid", "inner")
            .select("inv_mast_uid", "item_id", "latest_order", "sub_inv_mast_uid", "sub_item_id"))


def item_usage_status(t: Catalog, since=SINCE, as_of=None) -> DataFrame:
    """Every undeleted item marked ``used``, ``stale`` or ``never``."""
    facts = live_line_facts(t)
    per_item = facts.groupBy("inv_mast_uid").agg(
        F.max("date_created").alias("latest_created"),
        F.bool_or(F.coalesce(entry_window("date_created", since, as_of), F.lit(False))).alias("used"))
    joined = live_items(t).join(per_item, "inv_mast_uid", "left")
    status = (F.when(F.col("used"), F.lit("used"))
               .when(F.col("used").isNotNull(), F.lit("stale"))
               .otherwise(F.lit("never")))
    return joined.select("inv_mast_uid", "item_id", status.alias("status"),
                         F.to_date("latest_created").alias("latest_order"))


def items_never_ordered(t: Catalog) -> DataFrame:
    """Undeleted items without any live line."""
    ordered = live_line_facts(t).select("inv_mast_uid").distinct()
    return (live_items(t).join(ordered, "inv_mast_uid", "left_anti")
            .select("inv_mast_uid", "item_id",
                    F.to_date("item_date_created").alias("date_created"), "product_type"))


def item_quantity_ordered(t: Catalog, since=SINCE, as_of=None, stale: bool = False) -> DataFrame:
    """Ordered quantity per item over its live lines in the window.

    With ``stale`` the report turns to the stale items instead: their
    quantity over all live lines, since none fall in the window.
    """
    facts = live_line_facts(t)
    if stale:
        usage = _item_usage(t, since, as_of).where(~F.col("used")).select("inv_mast_uid")
        per_item = (facts.join(usage, "inv_mast_uid", "left_semi").groupBy("inv_mast_uid")
                    .agg(F.sum("qty_ordered").alias("qty_ordered")))
    else:
        per_item = (facts.where(entry_window("date_created", since, as_of))
                    .groupBy("inv_mast_uid").agg(F.sum("qty_ordered").alias("qty_ordered")))
    return _with_live_item(per_item, t).select("inv_mast_uid", "item_id", "qty_ordered")


def item_last_live_order(t: Catalog) -> DataFrame:
    """Latest live order entry time and live line count per item."""
    per_item = live_line_facts(t).groupBy("inv_mast_uid").agg(
        F.max("date_created").alias("last_order_created"),
        F.count(F.lit(1)).alias("live_lines"))
    return _with_live_item(per_item, t).select("inv_mast_uid", "item_id", "last_order_created",
                                               "live_lines")


def item_usage_by_year(t: Catalog) -> DataFrame:
    """Live line count and ordered quantity per item and year of entry."""
    per_item_year = live_line_facts(t).groupBy(
        "inv_mast_uid", F.year("date_created").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty_ordered").alias("qty_ordered"))
    items = live_items(t).select("inv_mast_uid")
    return (per_item_year.join(items, "inv_mast_uid", "left_semi")
            .select("inv_mast_uid", "year", "lines", "qty_ordered"))


def order_line_value_by_month(t: Catalog) -> DataFrame:
    """Live lines, quantity and exact ordered value per month of entry.

    Lines are summed by month alone once their items are known to be live, so a task
    keeps one row a month. Decimal sums add up exactly in any order.
    """
    value = exact_product(F.col("qty_ordered"), F.col("unit_price"))
    return live_item_line_facts(t).groupBy(F.trunc("date_created", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty_ordered").cast("decimal(29,4)").alias("qty_ordered"),
        F.sum(value).cast("decimal(38,8)").alias("value"))


def approx_distinct_customers_per_item(t: Catalog, rsd: float | None = None) -> DataFrame:
    """Distinct customers buying each item on live lines.

    By default the count is exact, in two balanced steps: (item, customer)
    pairs are made distinct with a shuffle on both keys, so a hot item is
    spread over many tasks, then counted per item with map-side combining.
    Spark's HyperLogLog++ keeps a dense register array per group, so with
    many items per task the sketch buffers outweigh the pairs they stand for,
    and its error bound only holds in probability. Pass ``rsd`` to use the
    sketch anyway (few items with very many customers each).
    """
    facts = live_line_facts(t)
    if rsd is None:
        pairs = facts.select("inv_mast_uid", "customer_id").distinct()
        per_item = pairs.groupBy("inv_mast_uid").agg(F.count("customer_id").alias("customers"))
    else:
        per_item = facts.groupBy("inv_mast_uid").agg(
            F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))
    items = live_items(t).select("inv_mast_uid")
    return per_item.join(items, "inv_mast_uid", "left_semi")


def approx_order_quantity_quantiles(t: Catalog, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of ordered quantity per item.

    Greenwald-Khanna summaries per item, merged across tasks; the rank error
    is at most ``n / accuracy``, a tenth of the 1% of ``n`` a report reader
    tolerates, while each summary stays small enough to keep one per item in
    every task. ``n`` counts the non-NULL quantities exactly.
    """
    facts = live_line_facts(t).where(F.col("qty_ordered").isNotNull())
    qty = F.col("qty_ordered").cast("double")
    per_item = facts.groupBy("inv_mast_uid").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(qty, [0.5, 0.9], accuracy).alias("_q"))
    items = live_items(t).select("inv_mast_uid")
    return (per_item.join(items, "inv_mast_uid", "left_semi")
            .select("inv_mast_uid", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_heavy_hitter_items(t: Catalog, min_share: float = 0.01) -> DataFrame:
    """Items carrying at least ``min_share`` of all live lines, with the share.

    Counts per item are combined before the shuffle and checkpointed to the
    shared folder (one row per item), so the order lines are read once: the
    grand total is a scalar subquery over the checkpointed counts, computed
    once and inlined, and the shares are taken from the same counts.
    """
    per_item = live_line_facts(t).groupBy("inv_mast_uid").agg(F.count(F.lit(1)).alias("lines"))
    items = live_items(t).select("inv_mast_uid")
    shared_dir(per_item.sparkSession)
    live = per_item.join(items, "inv_mast_uid", "left_semi").checkpoint(eager=True)
    total = live.agg(F.sum("lines")).scalar()
    shares = live.select("inv_mast_uid", (F.col("lines") / total).alias("share"))
    return shares.where(F.col("share") >= F.lit(min_share))


def items_sold_below_cost(t: Catalog, since=SINCE, as_of=None) -> DataFrame:
    """Items sold below their lowest supplier cost on live lines entered in the window.

    The lowest cost over an item's undeleted supplier links is one row per
    item. Live lines in the window with a quantity are first summed per item
    and unit price (combined in each task before the shuffle, so the hot item
    reaches the join as a few rows); a price below the item's lowest cost
    marks those lines. Per undeleted item with such lines: the lowest cost,
    the lines, their quantity and the margin lost, the sum of
    ``(lowest cost - unit price) * quantity`` (returns count with their sign).
    """
    costs = (t["inventory_supplier"].where(flag_not("delete_flag") & F.col("cost").isNotNull())
             .groupBy("inv_mast_uid").agg(F.min("cost").alias("lowest_cost")))
    per_price = (live_line_facts(t)
                 .where(entry_window("date_created", since, as_of) & F.col("qty_ordered").isNotNull()
                        & F.col("unit_price").isNotNull())
                 .groupBy("inv_mast_uid", "unit_price")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum("qty_ordered").cast("decimal(29,4)").alias("qty_ordered")))
    below = (per_price.join(costs, "inv_mast_uid", "inner")
             .where(F.col("unit_price") < F.col("lowest_cost")))
    lost = exact_product(F.col("qty_ordered"), (F.col("lowest_cost") - F.col("unit_price")))
    per_item = below.groupBy("inv_mast_uid", "lowest_cost").agg(
        F.sum("lines").alias("lines"),
        F.sum("qty_ordered").cast("decimal(29,4)").alias("qty_ordered"),
        F.sum(lost).cast("decimal(38,8)").alias("lost_margin"))
    return _with_live_item(per_item, t).select("inv_mast_uid", "item_id", "lowest_cost", "lines",
                                               "qty_ordered", "lost_margin")


def customer_top_items(t: Catalog, as_of=None, n: int = 5) -> DataFrame:
    """Each customer's ``n`` items with the largest live ordered quantity in the year up to ``as_of``."""
    per_pair = (live_line_facts(t).where(trailing_year("order_date", as_of))
                .groupBy("customer_id", "inv_mast_uid").agg(F.sum("qty_ordered").alias("qty"))
                .where(F.col("qty").isNotNull()))
    items = live_items(t).select("inv_mast_uid", "item_id")
    ranked = top_n_per_group(per_pair.join(items, "inv_mast_uid", "inner"), ["customer_id"],
                             [F.desc("qty"), F.asc("inv_mast_uid")], n, "item_rank")
    return ranked.select("customer_id", "inv_mast_uid", "item_id", "qty", "item_rank")


def item_order_history(t: Catalog, item_id: str = "ACMX HOTFLOW-100") -> DataFrame:
    """Every order line of one item with its status flags, for spot checks.

    The item id matches ignoring case and trailing spaces. No status filter
    applies; lines without a header are absent.
    """
    items = where_text(t["inv_mast"], "item_id", item_id).select("inv_mast_uid")
    lines = (t["oe_line"].join(items, "inv_mast_uid", "left_semi")
             .select("order_no", F.col("cancel_flag").alias("line_cancel_flag"),
                     F.col("delete_flag").alias("line_delete_flag"), "disposition"))
    headers = t["oe_hdr"].select("order_no", "customer_id", "date_created",
                                 F.col("delete_flag").alias("hdr_delete_flag"),
                                 F.col("cancel_flag").alias("hdr_cancel_flag"))
    return (lines.join(headers, "order_no", "inner")
            .select("order_no", "customer_id", "date_created", "hdr_delete_flag", "hdr_cancel_flag",
                    "line_cancel_flag", "line_delete_flag", "disposition"))


# Jobs over a folder of extract tables, with the standard parameters.

def run_stale_items_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the stale-item extract with display labels and return its rows.

    The extract goes to a fresh folder under the shared folder; the rows
    returned are read back from it, in report order.
    """
    report = stale_items_report(Catalog(spark, root), as_of=AS_OF)
    out = shared_dir(spark, "extracts", "stale_items", run_id())
    write_extract(report, out, STALE_ITEM_LABELS)
    return (read_extract(spark, out, report.schema, STALE_ITEM_LABELS)
            .orderBy(F.desc_nulls_last("latest_order"), F.asc("inv_mast_uid")))


def run_stale_items_on_hand(spark: SparkSession, root: str) -> DataFrame:
    return stale_items_on_hand(Catalog(spark, root), as_of=AS_OF)


def run_stale_items_with_used_substitutes(spark: SparkSession, root: str) -> DataFrame:
    return stale_items_with_used_substitutes(Catalog(spark, root), as_of=AS_OF)


def run_live_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return live_order_lines(Catalog(spark, root))


def run_items_used_in_window(spark: SparkSession, root: str) -> DataFrame:
    return items_used_in_window(Catalog(spark, root), as_of=AS_OF)


def run_stale_items_projected_only(spark: SparkSession, root: str) -> DataFrame:
    return stale_items_projected_only(Catalog(spark, root), as_of=AS_OF)


def run_item_usage_status(spark: SparkSession, root: str) -> DataFrame:
    return item_usage_status(Catalog(spark, root), as_of=AS_OF)


def run_items_never_ordered(spark: SparkSession, root: str) -> DataFrame:
    return items_never_ordered(Catalog(spark, root))


def run_item_quantity_ordered(spark: SparkSession, root: str) -> DataFrame:
    return item_quantity_ordered(Catalog(spark, root), as_of=AS_OF)


def run_item_last_live_order(spark: SparkSession, root: str) -> DataFrame:
    return item_last_live_order(Catalog(spark, root))


def run_item_usage_by_year(spark: SparkSession, root: str) -> DataFrame:
    return item_usage_by_year(Catalog(spark, root))


def run_order_line_value_by_month(spark: SparkSession, root: str) -> DataFrame:
    return order_line_value_by_month(Catalog(spark, root))


def run_approx_distinct_customers_per_item(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_per_item(Catalog(spark, root))


def run_approx_order_quantity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_order_quantity_quantiles(Catalog(spark, root))


def run_approx_heavy_hitter_items(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_hitter_items(Catalog(spark, root))


def run_items_sold_below_cost(spark: SparkSession, root: str) -> DataFrame:
    return items_sold_below_cost(Catalog(spark, root), as_of=AS_OF)


def run_customer_top_items(spark: SparkSession, root: str) -> DataFrame:
    return customer_top_items(Catalog(spark, root), as_of="2026-07-01 00:00:00")


def run_item_order_history(spark: SparkSession, root: str) -> DataFrame:
    return item_order_history(Catalog(spark, root))

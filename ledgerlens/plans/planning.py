"""Worklists for purchasing, sales and item upkeep.

These reports say what to do next: which items matter most, which can be
deleted, what replaces a discontinued one, how much to expect, who has stopped
reordering, and which stock to move before buying more.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import entry_window, exact_product, flag_not, in_year, moment, still_current
from ledgerlens.operators.graph import nearest_targets
from ledgerlens.operators.relational import sum_before
from ledgerlens.plans.usage import live_item_line_facts, live_items, live_line_facts
from ledgerlens.session import shared_dir
from ledgerlens.sources.catalog import Catalog


def item_abcd_class(t: Catalog, year: int) -> DataFrame:
    """Class of every undeleted item by its live ordered value in ``year``.

    Items are ranked by value. ``A`` items start within the first 80% of the
    total, ``B`` items within 95%, other items with a value are ``C``, and
    items without one (or with more returned than sold) are ``D``.
    """
    value = exact_product(F.col("qty_ordered"), F.col("unit_price"))
    per_item = (live_line_facts(t).where(in_year("date_created", year))
                .groupBy("inv_mast_uid").agg(F.sum(value).alias("value")))
    valued = (live_items(t).select("inv_mast_uid", "item_id").join(per_item, "inv_mast_uid", "left")
              .withColumn("value", F.coalesce("value", F.lit(Decimal(0))).cast("decimal(38,8)")))
    weighted = valued.withColumn("weight", F.greatest("value", F.lit(Decimal(0))).cast("decimal(34,8)"))
    ranked = sum_before(weighted, [F.desc("value"), F.asc("inv_mast_uid")], "weight")
    within = lambda part, whole: F.col("before") * F.lit(Decimal(whole)) < F.col("total") * F.lit(Decimal(part))
    grade = (F.when(F.col("value") <= 0, "D").when(within(4, 5), "A").when(within(19, 20), "B").otherwise("C"))
    return ranked.select("inv_mast_uid", "item_id", "value", grade.alias("abcd_class"))


def item_cleanup_plan(t: Catalog, since, as_of) -> DataFrame:
    """Items without use in the window, and what keeps each from being deleted.

    New items, created since the window began, are left out. An item can go
    when no location holds stock of it and no item in use names it as a substitute.
    """
    per_item = live_line_facts(t).groupBy("inv_mast_uid").agg(
        F.max("date_created").alias("latest"),
        F.bool_or(F.coalesce(entry_window("date_created", since, as_of), F.lit(False))).alias("used"))
    shared_dir(t.spark)
    items = live_items(t).join(per_item, "inv_mast_uid", "left").checkpoint(eager=True)
    stocked = (t["inv_loc"].where(flag_not("delete_flag") & (F.col("qty_on_hand") > 0))
               .groupBy("inv_mast_uid").agg(F.countDistinct("location_id").alias("stocked_locations")))
    in_use = items.where("used").select("inv_mast_uid")
    named = (t["inv_sub"].where(flag_not("delete_flag")).join(in_use, "inv_mast_uid", "left_semi")
             .groupBy(F.col("sub_inv_mast_uid").alias("inv_mast_uid"))
             .agg(F.countDistinct("inv_mast_uid").alias("substitute_for")))
    old = F.col("item_date_created").isNull() | (F.col("item_date_created") < moment(since))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("stocked_locations", "substitute_for")]
    return (items.where(~F.coalesce("used", F.lit(False)) & old)
            .join(stocked, "inv_mast_uid", "left").join(named, "inv_mast_uid", "left")
            .select("inv_mast_uid", "item_id", F.to_date("latest").alias("latest_order"), *counts)
            .withColumn("deletable", F.expr("stocked_locations = 0 AND substitute_for = 0")))


def item_successors(t: Catalog, as_of) -> DataFrame:
    """For each discontinued item, the nearest current item along its substitute links.

    The item fewest links away wins, then the lowest uid. Items on the way may
    themselves be discontinued, deleted or unknown.
    """
    items = t["inv_mast"].where(flag_not("delete_flag")).select("inv_mast_uid", "item_id", "discontinued_date")
    current = still_current("discontinued_date", as_of)
    links = t["inv_sub"].where(flag_not("delete_flag"))
    nearest = nearest_targets(links, items.where(current), "inv_mast_uid", "sub_inv_mast_uid", "inv_mast_uid")
    names = items.select(F.col("inv_mast_uid").alias("target"), F.col("item_id").alias("successor_item_id"))
    found = (nearest.join(names, "target")
             .select(F.col("node").alias("inv_mast_uid"), F.col("target").alias("successor_uid"),
                     "successor_item_id", "hops"))
    return (items.where(~current).join(found, "inv_mast_uid", "left")
            .select("inv_mast_uid", "item_id", "successor_uid", "successor_item_id", "hops"))


def item_demand_forecast(t: Catalog, cutoff, months: int = 6) -> DataFrame:
    """Quantity each item is expected to sell in the ``months`` from ``cutoff`` on.

    The forecast is a share of the item's mean over its latest periods. How many
    periods and which share is decided on the last period before ``cutoff``: the
    pair that would have forecast it with the smallest total error is taken.
    """
    spans, shares = (1, 2, 3, 4), (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
    edges = [F.timestamp_add("MONTH", F.lit(-months * k), moment(cutoff)) for k in range(max(spans) + 2)]
    entered = F.col("date_created")
    sold = [F.coalesce(F.sum(F.when((entered >= edges[k + 1]) & (entered < edges[k]), F.col("qty_ordered"))),
                       F.lit(0)).cast("double").alias(f"sold_{k}") for k in range(max(spans) + 1)]
    shared_dir(t.spark)
    history = live_item_line_facts(t).where(entered < edges[0]).groupBy("inv_mast_uid").agg(*sold).checkpoint(eager=True)

    def forecast(latest: int, span: int, share: float) -> Column:
        total = sum((F.col(f"sold_{k}") for k in range(latest, latest + span)), F.lit(0.0))
        return F.greatest(total * F.lit(share / span), F.lit(0.0))

    choices = [(span, share) for span in spans for share in shares]
    errors = history.agg(*[F.sum(F.abs(forecast(1, *choice) - F.col("sold_0"))) for choice in choices]).first()
    best = min(zip(choices, errors), key=lambda pair: pair[1] or 0.0)[0]
    return history.select("inv_mast_uid", forecast(0, *best).alias("forecast"))


def overdue_reorders(t: Catalog, as_of, min_purchases: int = 4) -> DataFrame:
    """Items a customer bought regularly but not for over twice the usual interval.

    Purchases are days with a live order of a positive quantity, of items that
    are not discontinued.
    """
    day = F.to_date("order_date").alias("day")
    bought = (live_line_facts(t).where((F.col("qty_ordered") > 0) & (F.col("order_date") <= moment(as_of)))
              .select("customer_id", "inv_mast_uid", day).distinct())
    items = t["inv_mast"].where(flag_not("delete_flag") & still_current("discontinued_date", as_of))
    regular = (bought.groupBy("customer_id", "inv_mast_uid")
               .agg(F.count("*").alias("purchases"), F.min("day").alias("first"), F.max("day").alias("last_purchase"))
               .where(F.col("purchases") >= min_purchases)
               .join(items.select("inv_mast_uid"), "inv_mast_uid", "left_semi")
               .withColumn("between", F.date_diff("last_purchase", "first"))
               .withColumn("days_since", F.date_diff(F.to_date(moment(as_of)), "last_purchase")))
    return (regular.where("days_since * (purchases - 1) > 2 * between")
            .select("customer_id", "inv_mast_uid", "purchases", "last_purchase",
                    F.expr("between / (purchases - 1)").alias("avg_interval_days"), "days_since"))


def stock_transfer_plan(t: Catalog) -> DataFrame:
    """Moves of stock above its maximum to locations that are below their minimum.

    Within an item, sending and receiving locations are lined up in the order of
    their ids, each as long as its quantity; where a sender and a receiver lie
    side by side, that length moves. Stock rows that contradict each other or
    have a minimum above the maximum are left out.
    """
    columns = ["stockable", "discontinued", "inv_min", "inv_max", "qty_on_hand", "delete_flag"]
    stock = (t["inv_loc"].distinct().groupBy("inv_mast_uid", "location_id")
             .agg(F.count("*").alias("versions"), *[F.first(c).alias(c) for c in columns])
             .where((F.col("versions") == 1) & flag_not("delete_flag") & (F.col("inv_min") <= F.col("inv_max"))))
    sends = F.col("qty_on_hand") > F.col("inv_max")
    receives = (F.col("stockable") == "Y") & flag_not("discontinued")
    amount = F.when(sends, F.expr("qty_on_hand - inv_max")).when(receives, F.expr("inv_min - qty_on_hand"))
    sides = (stock.select("inv_mast_uid", "location_id", sends.alias("sends"), amount.alias("amount"))
             .where("amount > 0").join(live_items(t).select("inv_mast_uid", "item_id"), "inv_mast_uid"))
    side = Window.partitionBy("inv_mast_uid", "sends").orderBy("location_id")
    line = Window.partitionBy("inv_mast_uid").orderBy("upto", "sends")
    ahead = line.rowsBetween(0, Window.unboundedFollowing)
    end = lambda sends: F.first(F.when(F.col("sends") == sends, F.col("location_id")), ignorenulls=True).over(ahead)
    return (sides.withColumn("upto", F.sum("amount").over(side).cast("decimal(28,4)"))
            .select("inv_mast_uid", "item_id", end(True).alias("from_location_id"), end(False).alias("to_location_id"),
                    (F.col("upto") - F.coalesce(F.lag("upto").over(line), F.lit(Decimal(0)))).cast("decimal(29,4)").alias("qty"))
            .where("qty > 0 AND from_location_id IS NOT NULL AND to_location_id IS NOT NULL"))


# Jobs over a folder of extract tables, with the standard parameters.

def run_item_abcd_class(spark: SparkSession, root: str) -> DataFrame:
    return item_abcd_class(Catalog(spark, root), 2026)


def run_item_cleanup_plan(spark: SparkSession, root: str) -> DataFrame:
    return item_cleanup_plan(Catalog(spark, root), "2024-01-01", "2027-01-01")


def run_item_successors(spark: SparkSession, root: str) -> DataFrame:
    return item_successors(Catalog(spark, root), "2027-01-01")


def run_item_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return item_demand_forecast(Catalog(spark, root), "2026-07-01")


def run_overdue_reorders(spark: SparkSession, root: str) -> DataFrame:
    return overdue_reorders(Catalog(spark, root), "2027-01-01")


def run_stock_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    return stock_transfer_plan(Catalog(spark, root))

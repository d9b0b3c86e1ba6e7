"""Reports on how items relate: same product, second sources, bought together, odd prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import exact_product, flag_not, in_year, still_current
from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.relational import top_n_per_group
from ledgerlens.plans.usage import live_items, live_line_facts
from ledgerlens.session import shared_dir
from ledgerlens.sources.catalog import Catalog

# Pairs of items that one task forms and counts in memory.
PAIRS_PER_TASK = 1_000_000


def item_merge_plan(t: Catalog) -> DataFrame:
    """Items that stand for the same product, and the one of each group to keep.

    Items are the same if their ids are equal but for case and outer spaces, or if a supplier lists
    them under the same part number; groups follow chains of such pairs. The item with the most
    order lines stays. Each row says what hangs on an item: its order lines and the locations
    that still have stock of it.
    """
    plain = lambda c: F.upper(F.trim(F.col(c)))
    items = t["inv_mast"].where(flag_not("delete_flag")).select("inv_mast_uid", "item_id")
    parts = (t["inventory_supplier"].where(flag_not("delete_flag") & (F.trim("supplier_part_no") != ""))
             .join(items, "inv_mast_uid", "left_semi")
             .select(F.col("supplier_id").alias("supplier"), plain("supplier_part_no").alias("name"), "inv_mast_uid"))
    names = items.select(F.lit(None).cast("bigint").alias("supplier"), plain("item_id").alias("name"), "inv_mast_uid").unionByName(parts)
    # Each item is tied to the first of its name only, so a common name costs one link an item.
    firsts = names.groupBy("supplier", "name").agg(F.min("inv_mast_uid").alias("first"), F.max("inv_mast_uid").alias("last")).where("first < last")
    links = (names.join(firsts, names["supplier"].eqNullSafe(firsts["supplier"]) & (names["name"] == firsts["name"]))
             .where("inv_mast_uid <> first").select("first", "inv_mast_uid").distinct())
    groups = connected_components(links, "first", "inv_mast_uid").withColumnRenamed("node", "inv_mast_uid")

    counted = lambda rows, key, name: (rows.join(groups, "inv_mast_uid", "left_semi").select("inv_mast_uid", *key).distinct()
                                       .groupBy("inv_mast_uid").agg(F.count("*").alias(name)))
    lines = counted(t["oe_line"], ["order_no", "line_no"], "order_lines")
    stocked = counted(t["inv_loc"].where(flag_not("delete_flag") & (F.col("qty_on_hand") > 0)), ["location_id"], "stocked_locations")
    shared_dir(t.spark)
    members = (items.join(groups, "inv_mast_uid").join(lines, "inv_mast_uid", "left").join(stocked, "inv_mast_uid", "left")
               .na.fill(0, ["order_lines", "stocked_locations"]).checkpoint(eager=True))
    kept = members.groupBy("component").agg(F.min(F.struct(-F.col("order_lines"), "inv_mast_uid"))["inv_mast_uid"].alias("keep_uid"))
    return members.join(kept, "component").select("inv_mast_uid", "item_id", "keep_uid", "order_lines", "stocked_locations")


def supplier_outage_impact(t: Catalog, year: int, as_of=None) -> DataFrame:
    """What each supplier's failure would leave without cover: items, and a year of their sales.

    A current item with no other supplier is exposed, unless a direct substitute is current and
    comes from someone else. ``exposed_value`` is the value ordered of the exposed items in ``year``.
    """
    current = (t["inv_mast"].where(flag_not("delete_flag") & still_current("discontinued_date", as_of)).select("inv_mast_uid"))
    supplied = (t["inventory_supplier"].where(flag_not("delete_flag")).join(current, "inv_mast_uid", "left_semi")
                .select("inv_mast_uid", "supplier_id").distinct())
    # With both ends of the supplier ids, any other supplier shows without a list of them.
    shared_dir(t.spark)
    spread = (supplied.groupBy("inv_mast_uid").agg(F.min("supplier_id").alias("low"), F.max("supplier_id").alias("high"))
              .checkpoint(eager=True))
    sole = spread.where("low = high").select("inv_mast_uid", F.col("low").alias("supplier_id"))
    others = spread.select(F.col("inv_mast_uid").alias("sub_inv_mast_uid"), "low", "high")
    covered = (t["inv_sub"].where(flag_not("delete_flag")).select("inv_mast_uid", "sub_inv_mast_uid").distinct()
               .join(others, "sub_inv_mast_uid").join(sole, "inv_mast_uid").where("low <> supplier_id OR high <> supplier_id")
               .select("inv_mast_uid").distinct())
    value = exact_product(F.col("qty_ordered"), F.col("unit_price"))
    sold = (live_line_facts(t).where(in_year("date_created", year)).groupBy("inv_mast_uid")
            .agg(F.sum(value).cast("decimal(38,8)").alias("value")))
    exposed = (sole.join(covered, "inv_mast_uid", "left_anti").join(sold, "inv_mast_uid", "left")
               .select("inv_mast_uid", F.lit(1).alias("exposed"), "value"))
    items = (supplied.join(spread, "inv_mast_uid").join(exposed, "inv_mast_uid", "left")
             .select("supplier_id", (F.col("low") == F.col("high")).cast("int").alias("sole"), "exposed", "value"))
    return items.groupBy("supplier_id").agg(
        F.count("*").alias("items"), F.sum("sole").alias("sole_source_items"), F.count("exposed").alias("exposed_items"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,8)").alias("exposed_value"))


def items_ordered_together(t: Catalog, as_of=None, n: int = 5, least: int = 5) -> DataFrame:
    """The ``n`` items most typical of orders that have a given item.

    Lift says how much more often two items share an order than if customers chose them
    independently. Pairs need ``least`` common orders, so items with fewer orders are left out
    before pairs are formed, and each pair is counted once for both of its items. Orders are dealt
    to as many tasks as their pairs need, since most pairs of a task differ and stay in its memory.
    """
    shared_dir(t.spark)
    baskets = (live_line_facts(t).join(live_items(t), "inv_mast_uid", "left_semi")
               .select("order_no", "inv_mast_uid").distinct().checkpoint(eager=True))
    orders = baskets.select("order_no").distinct().count()
    sizes = baskets.groupBy("inv_mast_uid").agg(F.count("*").alias("orders")).where(F.col("orders") >= least)
    usual = baskets.join(sizes.hint("shuffle_hash"), "inv_mast_uid", "left_semi").checkpoint(eager=True)
    formed = usual.groupBy("order_no").agg(F.count("*").alias("n")).agg(F.sum(F.expr("n * (n - 1) DIV 2"))).first()[0] or 0
    usual = usual.repartition(formed // PAIRS_PER_TASK + 1, "order_no")
    pairs = (usual.join(usual.withColumnRenamed("inv_mast_uid", "other_uid"), "order_no").where("inv_mast_uid < other_uid")
             .groupBy("inv_mast_uid", "other_uid").agg(F.count("*").alias("orders_together")).where(F.col("orders_together") >= least))
    shared_dir(t.spark)
    pairs = pairs.checkpoint(eager=True)
    both = pairs.unionByName(pairs.select(F.col("other_uid").alias("inv_mast_uid"), F.col("inv_mast_uid").alias("other_uid"), "orders_together"))
    offered = t["inv_mast"].where(still_current("discontinued_date", as_of)).select(F.col("inv_mast_uid").alias("other_uid"))
    named = (both.join(offered, "other_uid", "left_semi")
             .join(sizes.select(F.col("inv_mast_uid").alias("other_uid"), F.col("orders").alias("other_orders")), "other_uid")
             .join(sizes, "inv_mast_uid"))
    # For one item the order by lift is that by the share of the other's orders; as a decimal, equal shares are equal.
    share = F.expr("CAST(orders_together AS decimal(19,0)) / CAST(other_orders AS decimal(19,0))")
    ranked = top_n_per_group(named.withColumn("share", share), ["inv_mast_uid"], [F.desc("share"), F.asc("other_uid")], n)
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders").cast("double") * F.col("other_orders"))
    return ranked.select("inv_mast_uid", F.col("rank").cast("int").alias("rank"), "other_uid", "orders_together", lift.alias("lift"))


def misplaced_price_points(t: Catalog, times: int = 10, min_lines: int = 10) -> DataFrame:
    """Live order lines priced at ``times`` the item's usual price or more, or at that fraction of it or less.

    The usual price is the exact median over the item's lines. It is taken from the number of
    lines at each price, so an item on very many lines moves only its different prices.
    """
    items = live_items(t).select("inv_mast_uid", "item_id")
    lines = (live_line_facts(t).where(F.col("unit_price") > 0)
             .select("order_no", "line_no", "customer_id", "inv_mast_uid", "unit_price"))
    once = top_n_per_group(lines, ["order_no", "line_no"], [F.asc("inv_mast_uid"), F.asc("unit_price")], 1)
    prices = once.groupBy("inv_mast_uid", "unit_price").agg(F.count("*").alias("lines"))
    item = Window.partitionBy("inv_mast_uid")
    placed = (prices.withColumn("upto", F.sum("lines").over(item.orderBy("unit_price")))
              .withColumn("total", F.sum("lines").over(item)).where(F.col("total") >= min_lines))
    # The two middle lines, which are the same one if their number is odd.
    middle = lambda place: F.min(F.when(F.col("upto") >= F.expr(place), F.col("unit_price"))).over(item)
    usual = (placed.withColumn("low", middle("(total + 1) DIV 2")).withColumn("high", middle("total DIV 2 + 1"))
             .select("inv_mast_uid", "unit_price", F.expr("CAST((low + high) * 0.5 AS decimal(20,5))").alias("usual_price")))
    odd = (F.col("unit_price") >= F.col("usual_price") * times) | (F.col("unit_price") * times <= F.col("usual_price"))
    # Lines meet the odd prices only, on item and price, so that an item on very many lines is spread over tasks.
    found = lines.join(usual.where(odd).hint("shuffle_hash"), ["inv_mast_uid", "unit_price"])
    return (found.dropDuplicates(["order_no", "line_no"]).join(items, "inv_mast_uid")
            .select("order_no", "line_no", "customer_id", "inv_mast_uid", "item_id", "unit_price", "usual_price"))


# Jobs over a folder of extract tables, with the standard parameters.

def run_item_merge_plan(spark: SparkSession, root: str) -> DataFrame:
    return item_merge_plan(Catalog(spark, root))


def run_supplier_outage_impact(spark: SparkSession, root: str) -> DataFrame:
    return supplier_outage_impact(Catalog(spark, root), 2026, "2027-01-01")


def run_items_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    return items_ordered_together(Catalog(spark, root), "2027-01-01")


def run_misplaced_price_points(spark: SparkSession, root: str) -> DataFrame:
    return misplaced_price_points(Catalog(spark, root))

"""Sourcing and stock reports: primary suppliers, price sheets, discount
groups, substitutes, serialized items and assortment summaries.

*Primary sourcing* ties an item to a location and its primary supplier: an
undeleted item, its undeleted stock row at the location, an undeleted
supplier link of the item, and that link's location row at the same location
marked ``Y``. Links are joined to their location rows on the link uid first,
then to stock rows on both item and location, so no join runs on location
alone (which would pair every item at a location with every other).
Duplicates in any input multiply the output rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (exact_product, flag_not, starts_with_any_ci, starts_with_ci,
                                          still_current, where_text)
from ledgerlens.operators.relational import count_flag, distinct_counts, first_match
from ledgerlens.sources.catalog import Catalog

# Parameters of the standard sourcing run. Location 13 is the hub
# (distribution centre).
HUB = 13
AS_OF = "2027-01-01 00:00:00"
SUPPLIER_ID = 200000
ITEM_ID = "ACMX HOTFLOW-100"
PRODUCT_GROUPS = ["0000", "311", "NEW", "9999"]


def _sourcing(t: Catalog, supplier_id: int | None = None, location_id: int | None = None,
              item_id: str | None = None) -> DataFrame:
    """Primary sourcing rows with the stock row's attributes.

    The item side is joined first, so an item filter shrinks every later join,
    whether or not the table stores the form by which ids match.
    """
    links = (t["inventory_supplier"].where(flag_not("delete_flag"))
             .select("inventory_supplier_uid", "inv_mast_uid", "supplier_id"))
    places = (t["inventory_supplier_x_loc"].where(F.col("primary_supplier") == F.lit("Y"))
              .select("inventory_supplier_uid", "location_id"))
    stock = (t["inv_loc"].where(flag_not("delete_flag"))
             .select("inv_mast_uid", "location_id", "sales_discount_group", "stockable",
                     "inv_min", "inv_max"))
    items = t["inv_mast"] if item_id is None else where_text(t["inv_mast"], "item_id", item_id)
    items = items.where(flag_not("delete_flag")).select("inv_mast_uid", "item_id", "discontinued_date")
    if supplier_id is not None:
        links = links.where(F.col("supplier_id") == F.lit(supplier_id))
    if location_id is not None:
        places = places.where(F.col("location_id") == F.lit(location_id))
        stock = stock.where(F.col("location_id") == F.lit(location_id))
    return (items.join(links, "inv_mast_uid", "inner")
            .join(places, "inventory_supplier_uid", "inner")
            .join(stock.hint("shuffle_hash"), ["inv_mast_uid", "location_id"], "inner"))


def primary_sourcing(t: Catalog) -> DataFrame:
    """Every item, location and primary supplier with nothing deleted."""
    return _sourcing(t).select("inv_mast_uid", "item_id", "location_id", "supplier_id",
                               "inventory_supplier_uid", "sales_discount_group", "discontinued_date")


def _current_discount_groups(t: Catalog, as_of, supplier_id=None, location_id=None,
                             item_id=None) -> DataFrame:
    return (_sourcing(t, supplier_id, location_id, item_id)
            .where(still_current("discontinued_date", as_of)))


def discount_groups_by_item(t: Catalog, item_id: str = ITEM_ID, as_of=None, limit: int = 100) -> DataFrame:
    """Primary supplier and stock discount group of one item per location.

    The item id matches ignoring case and trailing spaces, not leading ones.
    The first ``limit`` rows by item, location and supplier are kept.
    """
    rows = (_current_discount_groups(t, as_of, item_id=item_id)
            .select("item_id", "supplier_id", "sales_discount_group", "location_id"))
    return rows.orderBy("item_id", "location_id", "supplier_id",
                        F.asc_nulls_first("sales_discount_group")).limit(limit)


def discount_groups_by_location_supplier(t: Catalog, location_id: int = HUB,
                                         supplier_id: int = SUPPLIER_ID, as_of=None) -> DataFrame:
    """Discount groups of a supplier's current primary-sourced items at a location."""
    rows = (_current_discount_groups(t, as_of, supplier_id, location_id)
            .select("supplier_id", "sales_discount_group", "item_id"))
    return rows.orderBy("item_id", F.asc_nulls_first("sales_discount_group"))


def discount_groups_all_items(t: Catalog, as_of=None) -> DataFrame:
    """Discount group and primary supplier of every current item everywhere."""
    return (_current_discount_groups(t, as_of)
            .select("item_id", "supplier_id", "sales_discount_group", "location_id"))


def hub_item_status(t: Catalog, hub: int = HUB) -> DataFrame:
    """Live primary links at the hub with the hub stock row's discontinued flag.

    A link is live here only when its delete flag is exactly ``N``. Each hub
    stock row of the item gives a row; without one, ``discontinued`` is NULL.
    """
    links = (t["inventory_supplier"].where(F.col("delete_flag") == F.lit("N"))
             .select("inventory_supplier_uid", "inv_mast_uid", "supplier_id"))
    places = (t["inventory_supplier_x_loc"]
              .where((F.col("location_id") == F.lit(hub)) & (F.col("primary_supplier") == F.lit("Y")))
              .select("inventory_supplier_uid", "primary_supplier"))
    hub_stock = (t["inv_loc"].where(F.col("location_id") == F.lit(hub))
                 .select("inv_mast_uid", "discontinued"))
    return (links.join(places, "inventory_supplier_uid", "inner")
            .join(hub_stock, "inv_mast_uid", "left")
            .select("inv_mast_uid", "supplier_id", "primary_supplier", "discontinued"))


SHEET_COLUMNS = ["item_id", "item_desc", "supplier_part_no", "product_type", "price1", "price2",
                 "price3", "price4", "extended_desc", "default_sales_discount_group", "stockable",
                 "supplier_id", "delete_flag", "discontinued"]


CLASS_COLUMNS = ["class_id2", "class_id3", "class_id4", "class_id5"]


def _sheet_rows(t: Catalog, supplier_id: int | None, location_id: int | None, hub: int) -> DataFrame:
    """Rows of price sheets. Narrow stock rows are hashed, so that the wide rows needn't be sorted to meet them."""
    items = (t["inv_mast"].where(flag_not("delete_flag"))
             .select("inv_mast_uid", "item_id", "item_desc", "product_type", "extended_desc",
                     "default_sales_discount_group", *CLASS_COLUMNS,
                     *[F.col(f"price{i}").cast("double").alias(f"price{i}") for i in range(1, 5)]))
    links = t["inventory_supplier"].select("inventory_supplier_uid", "inv_mast_uid", "supplier_id",
                                           "supplier_part_no")
    places = (t["inventory_supplier_x_loc"].where(flag_not("primary_supplier", "N"))
              .select("inventory_supplier_uid", "location_id"))
    stock = t["inv_loc"].select("inv_mast_uid", "location_id", "stockable", "delete_flag")
    if supplier_id is not None:
        links = links.where(F.col("supplier_id") == F.lit(supplier_id))
    if location_id is not None:
        places = places.where(F.col("location_id") == F.lit(location_id))
        stock = stock.where(F.col("location_id") == F.lit(location_id))
    hub_status = hub_item_status(t, hub).select("inv_mast_uid", "discontinued")
    return (items.join(links, "inv_mast_uid", "inner")
            .join(places, "inventory_supplier_uid", "inner")
            .join(stock.hint("shuffle_hash"), ["inv_mast_uid", "location_id"], "left")
            .join(hub_status.hint("shuffle_hash"), "inv_mast_uid", "left")
            .withColumn("supplier_part_no", F.trim(F.coalesce(F.col("supplier_part_no"), F.lit("")))))


def items_per_location_sheet(t: Catalog, supplier_id: int = SUPPLIER_ID, location_id: int = 5,
                             hub: int = HUB) -> DataFrame:
    """Price and attribute sheet of a supplier's items at a location.

    Deleted supplier links and deleted stock rows are kept; the primary flag
    must only differ from ``N``. ``discontinued`` comes from the hub. Rows of
    one item are ordered by their remaining columns, so the order is fully
    determined and range partitioning of the sort never piles one item up.
    """
    return (_sheet_rows(t, supplier_id, location_id, hub).select(*SHEET_COLUMNS)
            .orderBy("item_id", *[F.asc_nulls_first(c) for c in SHEET_COLUMNS[1:]]))


def items_per_location_all_pairs(t: Catalog, hub: int = HUB) -> DataFrame:
    """The price sheets of every supplier and location pair, in one pass.

    The same rows as the one-pair sheet, for all pairs, with the location id
    in front and the item's classes at the end; filtering on ``supplier_id`` and ``location_id`` gives any one
    sheet.
    """
    return _sheet_rows(t, None, None, hub).select("location_id", *SHEET_COLUMNS, *CLASS_COLUMNS)


def _substitutes(t: Catalog, supplier_id: int | None, location_id: int) -> DataFrame:
    sourcing = _sourcing(t, supplier_id, location_id)
    links = (t["inv_sub"].where(flag_not("delete_flag"))
             .select("inv_mast_uid", "sub_inv_mast_uid", "sub_desc"))
    targets = t["inv_mast"].select(F.col("inv_mast_uid").alias("sub_inv_mast_uid"),
                                   F.col("item_id").alias("sub_item_id"))
    return (sourcing.join(links, "inv_mast_uid", "inner")
            .join(targets, "sub_inv_mast_uid", "left")
            .withColumnRenamed("item_id", "primary_item_id"))


SUBSTITUTE_COLUMNS = ["primary_item_id", "sub_item_id", "sub_desc", "stockable", "inv_min", "inv_max"]

# Display labels of the substitute report.
SUBSTITUTE_LABELS = {
    "primary_item_id": "Primary Item ID", "sub_item_id": "Sub Item ID", "sub_desc": "Sub Desc",
    "stockable": "stockable", "inv_min": "MIN", "inv_max": "MAX",
}


def item_substitutes_report(t: Catalog, supplier_id: int = SUPPLIER_ID, location_id: int = HUB) -> DataFrame:
    """Substitutes and local stock limits of a supplier's primary-sourced items.

    Links are directed and followed one hop; a link to an unknown item shows
    a NULL substitute id. Sorted by the primary item id.
    """
    return (_substitutes(t, supplier_id, location_id).select(*SUBSTITUTE_COLUMNS)
            .orderBy("primary_item_id", *[F.asc_nulls_first(c) for c in SUBSTITUTE_COLUMNS[1:]]))


def item_substitutes_all_suppliers(t: Catalog, location_id: int = HUB) -> DataFrame:
    """Substitutes and stock limits of primary-sourced items for every supplier."""
    return _substitutes(t, None, location_id).select("supplier_id", *SUBSTITUTE_COLUMNS)


SERIALIZED_COLUMNS = ["location_id", "item_id", "item_desc", "serialized", "product_group_id"]


def _serialized_items(t: Catalog) -> DataFrame:
    return (t["inv_mast"].where(flag_not("delete_flag") & (F.col("serialized") == F.lit("Y")))
            .select("inv_mast_uid", "item_id", "item_desc", "serialized"))


def serialized_items_report(t: Catalog, prefix: str = "ACMX",
                            product_groups: Sequence[str] = PRODUCT_GROUPS) -> DataFrame:
    """Serialized items with an id prefix, per location in the listed groups.

    The prefix ignores case; deleted stock rows are kept; rows are distinct.
    """
    items = _serialized_items(t).where(starts_with_ci("item_id", prefix))
    stock = (t["inv_loc"].where(F.col("product_group_id").isin(list(product_groups)))
             .select("inv_mast_uid", "location_id", "product_group_id"))
    return (items.join(stock, "inv_mast_uid", "inner").select(*SERIALIZED_COLUMNS).distinct()
            .orderBy(*SERIALIZED_COLUMNS))


def serialized_items_outside_groups(t: Catalog, prefixes: Sequence[str] = ("ACMX", "KORV"),
                                    product_groups: Sequence[str] = PRODUCT_GROUPS) -> DataFrame:
    """Serialized items with any prefix, per location outside the listed groups.

    Stock rows without a product group are left out.
    """
    items = _serialized_items(t).where(starts_with_any_ci("item_id", prefixes))
    stock = (t["inv_loc"].where(F.col("product_group_id").isNotNull()
                                & ~F.col("product_group_id").isin(list(product_groups)))
             .select("inv_mast_uid", "location_id", "product_group_id"))
    return (items.join(stock, "inv_mast_uid", "inner").select(*SERIALIZED_COLUMNS).distinct()
            .orderBy(*SERIALIZED_COLUMNS))


def location_assortment_summary(t: Catalog) -> DataFrame:
    """Stock rows, distinct items and flagged rows per location.

    The hub holds most stock rows, so rows are first counted per location
    and item (spread over many tasks by item), then per location, where the
    number of non-NULL item groups is the number of distinct items: one pass
    over the stock rows, combined before each shuffle.
    """
    per_item = t["inv_loc"].groupBy("location_id", "inv_mast_uid").agg(
        F.count(F.lit(1)).alias("_rows"),
        count_flag("stockable").alias("_stockable"),
        count_flag("delete_flag").alias("_deleted"),
        count_flag("discontinued").alias("_discontinued"))
    return per_item.groupBy("location_id").agg(
        F.sum("_rows").cast("bigint").alias("stock_rows"),
        F.count("inv_mast_uid").alias("items"),
        F.sum("_stockable").cast("bigint").alias("stockable"),
        F.sum("_deleted").cast("bigint").alias("deleted"),
        F.sum("_discontinued").cast("bigint").alias("discontinued"))


def supplier_item_coverage(t: Catalog) -> DataFrame:
    """Items linked, items primarily sourced and primary locations per supplier.

    One supplier holds about a twelfth of all links, so every distinct count
    runs in two balanced steps. Linked and primary items come from one
    aggregate per supplier and item that carries whether any of the links is
    primary somewhere; primary locations are distinct (supplier, location)
    pairs of the primary links.
    """
    links = (t["inventory_supplier"].where(flag_not("delete_flag"))
             .select("inventory_supplier_uid", "inv_mast_uid", "supplier_id"))
    places = (t["inventory_supplier_x_loc"].where(F.col("primary_supplier") == F.lit("Y"))
              .select("inventory_supplier_uid", "location_id"))
    primary_links = places.select("inventory_supplier_uid").distinct().withColumn("_primary", F.lit(True))
    per_item = (links.join(primary_links, "inventory_supplier_uid", "left")
                .groupBy("supplier_id", "inv_mast_uid")
                .agg(F.bool_or(F.coalesce("_primary", F.lit(False))).alias("_primary")))
    items = per_item.groupBy("supplier_id").agg(
        F.count("inv_mast_uid").alias("linked_items"),
        F.count(F.when(F.col("_primary"), F.col("inv_mast_uid"))).alias("primary_items"))
    primary_locations = distinct_counts(links.join(places, "inventory_supplier_uid", "inner"),
                                        ["supplier_id"], "location_id", "primary_locations")
    return (items.join(primary_locations, "supplier_id", "left")
            .select("supplier_id", "linked_items", "primary_items",
                    F.coalesce("primary_locations", F.lit(0)).cast("bigint").alias("primary_locations")))


def stock_value_by_location(t: Catalog) -> DataFrame:
    """On-hand quantity and its value at primary-supplier cost, per location.

    Each undeleted stock row is valued at the cost of its item's undeleted
    primary link at the same location; with several primary links the one
    with the lowest link uid counts, so no stock row is valued twice. Rows
    without such a link or without a quantity are counted but not valued.
    """
    links = (t["inventory_supplier"].where(flag_not("delete_flag"))
             .select("inventory_supplier_uid", "inv_mast_uid", "cost"))
    places = (t["inventory_supplier_x_loc"].where(F.col("primary_supplier") == F.lit("Y"))
              .select("inventory_supplier_uid", "location_id"))
    primary_cost = first_match(links.join(places, "inventory_supplier_uid", "inner"),
                               ["inv_mast_uid", "location_id"], "inventory_supplier_uid", ["cost"])
    stock = (t["inv_loc"].where(flag_not("delete_flag"))
             .select("inv_mast_uid", "location_id", "qty_on_hand"))
    valued = stock.join(primary_cost, ["inv_mast_uid", "location_id"], "left")
    value = exact_product(F.col("qty_on_hand"), F.col("cost"))
    return valued.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.sum("qty_on_hand").alias("on_hand"),
        F.count(value).alias("valued_rows"),
        F.sum(value).cast("decimal(38,8)").alias("value"))


def _first_primary_link(t: Catalog) -> DataFrame:
    """Supplier and cost of the lowest-uid undeleted primary link per item and location."""
    links = (t["inventory_supplier"].where(flag_not("delete_flag"))
             .select("inventory_supplier_uid", "inv_mast_uid", "supplier_id", "cost"))
    places = (t["inventory_supplier_x_loc"].where(F.col("primary_supplier") == F.lit("Y"))
              .select("inventory_supplier_uid", "location_id"))
    return first_match(links.join(places, "inventory_supplier_uid", "inner"),
                       ["inv_mast_uid", "location_id"], "inventory_supplier_uid", ["supplier_id", "cost"])


def stock_below_minimum(t: Catalog) -> DataFrame:
    """Stock rows below their minimum, with the quantity to reorder and its cost.

    Undeleted, stockable (``Y``) and not discontinued stock rows of undeleted
    items whose quantity on hand is below ``inv_min``; a NULL flag, quantity
    or minimum leaves the row out. The reorder quantity brings the row up to
    the larger of its two limits, since some rows have the minimum above the
    maximum. The supplier is the item's undeleted primary link at that
    location with the lowest link uid, reduced to one row per item and
    location before the join; without one, supplier, cost and value are NULL.
    Each stock row gives one row, repeated stock rows included.
    """
    primary = _first_primary_link(t)
    short = (t["inv_loc"]
             .where(flag_not("delete_flag") & (F.col("stockable") == F.lit("Y"))
                    & flag_not("discontinued") & (F.col("qty_on_hand") < F.col("inv_min")))
             .select("inv_mast_uid", "location_id", "qty_on_hand", "inv_min", "inv_max"))
    items = t["inv_mast"].where(flag_not("delete_flag")).select("inv_mast_uid", "item_id")
    target = F.greatest("inv_min", F.coalesce("inv_max", "inv_min"))
    rows = (short.join(items, "inv_mast_uid", "inner")
            .join(primary, ["inv_mast_uid", "location_id"], "left")
            .withColumn("reorder_qty", (target - F.col("qty_on_hand")).cast("decimal(20,4)")))
    return rows.select("location_id", "inv_mast_uid", "item_id", "qty_on_hand", "inv_min", "inv_max",
                       "reorder_qty", "supplier_id", "cost",
                       exact_product(F.col("reorder_qty"), F.col("cost")).alias("reorder_value"))


def stock_above_maximum(t: Catalog) -> DataFrame:
    """Stock rows holding more than their maximum, with the excess and its value.

    Undeleted stock rows of undeleted items whose quantity on hand exceeds
    ``inv_max``; a NULL quantity or maximum leaves the row out. The excess is
    valued at the cost of the item's lowest-uid undeleted primary link at that
    location (NULL without one), to plan transfers to short locations or
    clearance; the stock row's discontinued flag is shown beside it. Each
    stock row gives one row, repeated stock rows included.
    """
    over = (t["inv_loc"]
            .where(flag_not("delete_flag") & (F.col("qty_on_hand") > F.col("inv_max")))
            .select("inv_mast_uid", "location_id", "discontinued", "qty_on_hand", "inv_max"))
    items = t["inv_mast"].where(flag_not("delete_flag")).select("inv_mast_uid", "item_id")
    rows = (over.join(items, "inv_mast_uid", "inner")
            .join(_first_primary_link(t), ["inv_mast_uid", "location_id"], "left")
            .withColumn("excess_qty", (F.col("qty_on_hand") - F.col("inv_max")).cast("decimal(20,4)")))
    return rows.select("location_id", "inv_mast_uid", "item_id", "discontinued", "qty_on_hand", "inv_max",
                       "excess_qty", "supplier_id", "cost",
                       exact_product(F.col("excess_qty"), F.col("cost")).alias("excess_value"))


def run_stock_above_maximum(spark: SparkSession, root: str) -> DataFrame:
    return stock_above_maximum(Catalog(spark, root))


def reorder_by_supplier(t: Catalog) -> DataFrame:
    """Reorder totals per location and primary supplier: one purchase order each.

    The rows of ``stock_below_minimum`` summed per location and supplier:
    stock rows, distinct items, reorder quantity and value. Rows without a
    primary supplier at their location form the group with a NULL supplier
    and a NULL value, so purchasing sees what needs a supplier first. Sums
    are combined in each task before the shuffle, so a supplier holding many
    links never meets its rows in one task.
    """
    rows = stock_below_minimum(t)
    return rows.groupBy("location_id", "supplier_id").agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.countDistinct("inv_mast_uid").alias("items"),
        F.sum("reorder_qty").cast("decimal(30,4)").alias("reorder_qty"),
        F.sum("reorder_value").cast("decimal(38,8)").alias("reorder_value"))


def run_reorder_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    return reorder_by_supplier(Catalog(spark, root))


def run_stock_below_minimum(spark: SparkSession, root: str) -> DataFrame:
    return stock_below_minimum(Catalog(spark, root))


def item_supplier_cost_spread(t: Catalog) -> DataFrame:
    """Spread of supplier costs per item, with the cheapest link.

    Per undeleted item with two or more undeleted supplier links that carry a
    cost: the number of such links and of distinct suppliers, the lowest and
    highest cost, their difference, and the cheapest link (lowest cost, then
    lowest link uid) with its supplier. Links are reduced to one row per item
    with partial aggregation before the shuffle, and only then meet the item
    master.
    """
    links = (t["inventory_supplier"].where(flag_not("delete_flag") & F.col("cost").isNotNull())
             .select("inventory_supplier_uid", "inv_mast_uid", "supplier_id", "cost"))
    per_item = (links.groupBy("inv_mast_uid").agg(
        F.count(F.lit(1)).alias("links"),
        F.countDistinct("supplier_id").alias("suppliers"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        F.min(F.struct("cost", "inventory_supplier_uid", "supplier_id")).alias("_cheapest"))
        .where(F.col("links") >= F.lit(2)))
    items = t["inv_mast"].where(flag_not("delete_flag")).select("inv_mast_uid", "item_id")
    return (per_item.join(items, "inv_mast_uid", "inner")
            .select("inv_mast_uid", "item_id", "links", "suppliers", "min_cost", "max_cost",
                    (F.col("max_cost") - F.col("min_cost")).alias("spread"),
                    F.col("_cheapest.inventory_supplier_uid").alias("cheapest_link"),
                    F.col("_cheapest.supplier_id").alias("cheapest_supplier")))


def run_item_supplier_cost_spread(spark: SparkSession, root: str) -> DataFrame:
    return item_supplier_cost_spread(Catalog(spark, root))


def supplier_concentration(t: Catalog) -> DataFrame:
    """How much of each location's primary sourcing rests on its largest supplier.

    Over primary sourcing rows (nothing deleted): per location, the distinct
    items and suppliers, the supplier primary for the most distinct items
    there (ties go to the lowest supplier id), its item count and its share
    of the location's items. An item with several primary suppliers counts
    once for the location and once for each of them.

    One chain, so the sourcing join runs once: distinct (location, supplier,
    item) triples, shuffled on all three keys so the hub (most stock rows) is
    spread over many tasks; each item's first supplier at a location marked
    by a window over (location, item), whose partitions hold one row per
    supplier of the item; counts per location and supplier, combined before
    the shuffle; and one aggregate per location that also picks the top
    supplier, so no location's rows are gathered or joined back.
    """
    triples = _sourcing(t).select("location_id", "supplier_id", "inv_mast_uid").distinct()
    by_item = Window.partitionBy("location_id", "inv_mast_uid").orderBy("supplier_id")
    marked = triples.withColumn("_first", F.row_number().over(by_item) == F.lit(1))
    per_supplier = marked.groupBy("location_id", "supplier_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("_first"), F.lit(1))).alias("_first_items"))
    per_location = per_supplier.groupBy("location_id").agg(
        F.sum("_first_items").alias("items"),
        F.count(F.lit(1)).alias("suppliers"),
        F.min(F.struct((-F.col("items")).alias("less_items"), F.col("supplier_id"))).alias("_top"))
    top_items = -F.col("_top.less_items")
    return per_location.select("location_id", "items", "suppliers",
                               F.col("_top.supplier_id").alias("top_supplier_id"),
                               top_items.alias("top_supplier_items"),
                               (top_items / F.col("items")).alias("top_supplier_share"))


def run_supplier_concentration(spark: SparkSession, root: str) -> DataFrame:
    return supplier_concentration(Catalog(spark, root))


def discount_group_sizes(t: Catalog, as_of=None) -> DataFrame:
    """Per location and stock discount group: current primary-sourced items and their suppliers.

    Counts distinct items and suppliers over the same rows the discount-group
    reports list, to size each group before a price change.
    """
    rows = _current_discount_groups(t, as_of)
    return rows.groupBy("location_id", "sales_discount_group").agg(
        F.countDistinct("inv_mast_uid").alias("items"),
        F.countDistinct("supplier_id").alias("suppliers"),
        F.count(F.lit(1)).alias("sourcing_rows"))


def run_discount_group_sizes(spark: SparkSession, root: str) -> DataFrame:
    return discount_group_sizes(Catalog(spark, root), as_of=AS_OF)


def item_substitute_stock_gaps(t: Catalog) -> DataFrame:
    """Primary-sourced items whose substitute has no undeleted stock row at the same location.

    Sourcing rows (as in the discount-group reports, any location and
    supplier) paired with the item's undeleted substitute links; a pair is a
    gap when the substitute is not stocked there, so it cannot be offered in
    place of the item. Repeated sourcing rows and links count once.
    """
    sourced = _sourcing(t).select("inv_mast_uid", "item_id", "location_id").distinct()
    links = (t["inv_sub"].where(flag_not("delete_flag") & F.col("sub_inv_mast_uid").isNotNull())
             .select("inv_mast_uid", "sub_inv_mast_uid").distinct())
    stocked = (t["inv_loc"].where(flag_not("delete_flag"))
               .select(F.col("inv_mast_uid").alias("sub_inv_mast_uid"), "location_id").distinct())
    return (sourced.join(links, "inv_mast_uid", "inner")
            .join(stocked, ["sub_inv_mast_uid", "location_id"], "left_anti")
            .select("location_id", "inv_mast_uid", "item_id", "sub_inv_mast_uid"))


def run_item_substitute_stock_gaps(spark: SparkSession, root: str) -> DataFrame:
    return item_substitute_stock_gaps(Catalog(spark, root))


def run_stock_value_by_location(spark: SparkSession, root: str) -> DataFrame:
    return stock_value_by_location(Catalog(spark, root))


def run_primary_sourcing(spark: SparkSession, root: str) -> DataFrame:
    return primary_sourcing(Catalog(spark, root))


def run_hub_item_status(spark: SparkSession, root: str) -> DataFrame:
    return hub_item_status(Catalog(spark, root))


def run_items_per_location_sheet(spark: SparkSession, root: str) -> DataFrame:
    return items_per_location_sheet(Catalog(spark, root))


def run_items_per_location_all_pairs(spark: SparkSession, root: str) -> DataFrame:
    return items_per_location_all_pairs(Catalog(spark, root))


def run_item_substitutes_report(spark: SparkSession, root: str) -> DataFrame:
    return item_substitutes_report(Catalog(spark, root))


def run_item_substitutes_all_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return item_substitutes_all_suppliers(Catalog(spark, root))


def run_discount_groups_by_item(spark: SparkSession, root: str) -> DataFrame:
    return discount_groups_by_item(Catalog(spark, root), as_of=AS_OF)


def run_discount_groups_by_location_supplier(spark: SparkSession, root: str) -> DataFrame:
    return discount_groups_by_location_supplier(Catalog(spark, root), as_of=AS_OF)


def run_discount_groups_all_items(spark: SparkSession, root: str) -> DataFrame:
    return discount_groups_all_items(Catalog(spark, root), as_of=AS_OF)


def run_serialized_items_report(spark: SparkSession, root: str) -> DataFrame:
    return serialized_items_report(Catalog(spark, root))


def run_serialized_items_outside_groups(spark: SparkSession, root: str) -> DataFrame:
    return serialized_items_outside_groups(Catalog(spark, root))


def run_location_assortment_summary(spark: SparkSession, root: str) -> DataFrame:
    return location_assortment_summary(Catalog(spark, root))


def run_supplier_item_coverage(spark: SparkSession, root: str) -> DataFrame:
    return supplier_item_coverage(Catalog(spark, root))

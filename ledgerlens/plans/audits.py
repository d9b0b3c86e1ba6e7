"""Data-quality audits of the ERP extracts.

Each audit isolates one kind of dirt that changes report results: dangling
links, repeated rows, blank or padded text, conflicting stock rows, unusual
flag values. Where the audit reports per key, the large side is aggregated
to one row per key before it meets the lookup table, so a hot key is reduced
before the shuffle and the anti- or semi-join runs on aggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import flag_not, non_blank, text_equals
from ledgerlens.operators.relational import distinct_counts
from ledgerlens.sources.catalog import Catalog
from ledgerlens.sources.schemas import SCHEMAS


def order_lines_without_order(t: Catalog) -> DataFrame:
    """Order numbers on lines that have no header, with line and item counts.

    One pass over the lines: orphan lines are counted per order and item
    (combined before the shuffle), then per order, where the number of
    non-NULL item groups is the number of distinct items.
    """
    headers = t["oe_hdr"].select("order_no")
    orphans = t["oe_line"].select("order_no", "inv_mast_uid").join(headers, "order_no", "left_anti")
    per_item = orphans.groupBy("order_no", "inv_mast_uid").agg(F.count(F.lit(1)).alias("_n"))
    return per_item.groupBy("order_no").agg(F.sum("_n").cast("bigint").alias("lines"),
                                            F.count("inv_mast_uid").alias("items"))


def orders_without_lines(t: Catalog) -> DataFrame:
    """Order headers that no order line refers to.

    Line order numbers are made distinct first (combined map-side), so the
    anti-join shuffles one key per order instead of one per line, on the
    partitioning the join needs anyway.
    """
    referenced = t["oe_line"].select("order_no").distinct()
    return (t["oe_hdr"].join(referenced, "order_no", "left_anti")
            .select("order_no", "customer_id", "order_date", "date_created", "cancel_flag",
                    "delete_flag"))


def _copies(df: DataFrame, narrow: list[str]) -> DataFrame:
    """Distinct rows occurring at least twice, with their multiplicity.

    Copies agree on every column, so they agree on the ``narrow`` columns
    too: a first, cheap aggregation over those columns finds the candidate
    groups, and only their rows are grouped on all columns. The wide rows of
    the rest of the table are never shuffled. The ``narrow`` columns are never NULL; in
    all others, NULLs count as equal.
    """
    candidates = (df.groupBy(*narrow).agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") >= F.lit(2)).drop("_n"))
    repeated = df.join(candidates, narrow, "left_semi")
    return (repeated.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= F.lit(2)))


def duplicate_order_lines(t: Catalog) -> DataFrame:
    """Order lines present more than once, identical in all columns."""
    return _copies(t["oe_line"], ["order_no", "line_no"]).select("order_no", "line_no", "copies")


def duplicate_payments(t: Catalog) -> DataFrame:
    """Payments present more than once, identical in all ten columns."""
    payments = t["payments"].select(*SCHEMAS["payments"].fieldNames())
    return _copies(payments, ["check_no", "vendor_id", "check_date", "check_amount"])


# Where item uids are referenced, as (source label, table, column).
ITEM_REFERENCES = [
    ("oe_line", "oe_line", "inv_mast_uid"),
    ("inv_loc", "inv_loc", "inv_mast_uid"),
    ("inventory_supplier", "inventory_supplier", "inv_mast_uid"),
    ("inv_sub", "inv_sub", "inv_mast_uid"),
    ("inv_sub.sub", "inv_sub", "sub_inv_mast_uid"),
]


def dangling_item_references(t: Catalog) -> DataFrame:
    """Item uids referenced somewhere but missing from the item master."""
    counted = [
        t[table].where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("inv_mast_uid")).agg(F.count(F.lit(1)).alias("refs"))
        .select(F.lit(source).alias("source"), "inv_mast_uid", "refs")
        for source, table, column in ITEM_REFERENCES
    ]
    refs = reduce(DataFrame.unionByName, counted)
    return refs.join(t["inv_mast"].select("inv_mast_uid"), "inv_mast_uid", "left_anti") \
               .select("source", "inv_mast_uid", "refs")


def dangling_substitutes(t: Catalog) -> DataFrame:
    """Undeleted substitute links whose target is missing or NULL."""
    items = t["inv_mast"].select("inv_mast_uid", "item_id")
    targets = items.select(F.col("inv_mast_uid").alias("sub_inv_mast_uid"))
    links = t["inv_sub"].where(flag_not("delete_flag"))
    return (links.join(targets, "sub_inv_mast_uid", "left_anti")
            .join(items, "inv_mast_uid", "left")
            .select("inv_mast_uid", "item_id", "sub_inv_mast_uid", "sub_desc"))


def multiple_primary_suppliers(t: Catalog) -> DataFrame:
    """Item and location pairs with two or more primary supplier links.

    Links flagged deleted are ignored; links with a NULL flag count.
    """
    places = (t["inventory_supplier_x_loc"].where(F.col("primary_supplier") == F.lit("Y"))
              .select("inventory_supplier_uid", "location_id"))
    links = (t["inventory_supplier"].where(F.coalesce(flag_not("delete_flag"), F.lit(True)))
             .select("inventory_supplier_uid", "inv_mast_uid", "supplier_id"))
    return (places.join(links, "inventory_supplier_uid", "inner")
            .groupBy("inv_mast_uid", "location_id")
            .agg(F.countDistinct("inventory_supplier_uid").alias("primary_links"),
                 F.countDistinct("supplier_id").alias("suppliers"))
            .where(F.col("primary_links") >= F.lit(2)))


def stock_without_primary_supplier(t: Catalog) -> DataFrame:
    """Undeleted stock rows whose item has no live primary link at that location."""
    stock = t["inv_loc"].where(flag_not("delete_flag")).select("inv_mast_uid", "location_id").distinct()
    links = (t["inventory_supplier"].where(flag_not("delete_flag"))
             .select("inventory_supplier_uid", "inv_mast_uid"))
    places = (t["inventory_supplier_x_loc"].where(F.col("primary_supplier") == F.lit("Y"))
              .select("inventory_supplier_uid", "location_id"))
    primary = (links.join(places, "inventory_supplier_uid", "inner")
               .select("inv_mast_uid", "location_id").distinct())
    return stock.join(primary, ["inv_mast_uid", "location_id"], "left_anti")


def blank_supplier_part_numbers(t: Catalog) -> DataFrame:
    """Supplier links whose part number is NULL, empty, blank or padded."""
    part = F.col("supplier_part_no")
    trimmed = F.trim(part)
    issue = (F.when(part.isNull(), F.lit("null"))
              .when(trimmed == F.lit(""), F.lit("empty"))
              .when(trimmed != part, F.lit("padded")))
    return (t["inventory_supplier"]
            .select("inventory_supplier_uid", "inv_mast_uid", "supplier_id", "supplier_part_no",
                    issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def item_id_collisions(t: Catalog) -> DataFrame:
    """Item ids that coincide once outer spaces and case are ignored."""
    norm = F.upper(F.trim(F.col("item_id")))
    return (t["inv_mast"].groupBy(norm.alias("norm_item_id"))
            .agg(F.count(F.lit(1)).alias("items"), F.countDistinct("item_id").alias("variants"))
            .where(F.col("items") >= F.lit(2)))


# Status flag columns profiled per table.
FLAG_COLUMNS = {
    "inv_mast": ["delete_flag", "serialized", "product_type"],
    "inv_loc": ["delete_flag", "stockable", "discontinued"],
    "inventory_supplier": ["delete_flag"],
    "inventory_supplier_x_loc": ["primary_supplier"],
    "inv_sub": ["delete_flag"],
    "oe_hdr": ["delete_flag", "projected_order", "cancel_flag"],
    "oe_line": ["delete_flag", "cancel_flag", "disposition"],
    "contacts": ["delete_flag"],
    "address": ["delete_flag"],
    "vendor": ["delete_flag", "class_1id"],
    "payments": ["cleared_bank", "void"],
}


def flag_values(t: Catalog) -> DataFrame:
    """Every stored value of every status flag column, with its row count.

    Each table is scanned once: its flag columns are unpivoted into
    (column, value) pairs and counted together.
    """
    profiles = []
    for table, columns in FLAG_COLUMNS.items():
        long = t[table].select(*columns).unpivot([], columns, "column_name", "value")
        profiles.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
                        .select(F.lit(table).alias("table_name"), "column_name", "value", "rows"))
    return reduce(DataFrame.unionByName, profiles)


def vendor_address_gaps(t: Catalog) -> DataFrame:
    """Vendors without an address row, or whose address has no usable street line."""
    addresses = (t["address"].select(F.col("id").alias("vendor_id"), "mail_address1", "mail_address2")
                 .withColumn("_found", F.lit(True)))
    rows = t["vendor"].select("vendor_id", "class_1id").join(addresses, "vendor_id", "left")
    issue = (F.when(F.col("_found").isNull(), F.lit("no_address"))
              .when(~F.coalesce(non_blank("mail_address1"), F.lit(False))
                    & ~F.coalesce(non_blank("mail_address2"), F.lit(False)), F.lit("no_street")))
    return rows.select("vendor_id", "class_1id", issue.alias("issue")).where(F.col("issue").isNotNull())


def ach_vendors_without_contacts(t: Catalog) -> DataFrame:
    """ACH vendors without any ACH contact row."""
    return (t["vendor"].where(text_equals("class_1id", "ACH"))
            .join(t["vendor_ach_contacts"].select("vendor_id"), "vendor_id", "left_anti")
            .select("vendor_id", "company_id", "class_1id"))


def dangling_ach_contacts(t: Catalog) -> DataFrame:
    """ACH contact pairs naming an unknown contact, an unknown vendor, or both."""
    pairs = t["vendor_ach_contacts"].groupBy("vendor_id", "contact_id").agg(
        F.count(F.lit(1)).alias("copies"))
    contacts = t["contacts"].select(F.col("id").alias("contact_id"), F.lit(True).alias("_contact"))
    vendors = t["vendor"].select("vendor_id", F.lit(True).alias("_vendor"))
    rows = pairs.join(contacts, "contact_id", "left").join(vendors, "vendor_id", "left")
    missing = (F.when(F.col("_contact").isNull() & F.col("_vendor").isNull(), F.lit("both"))
                .when(F.col("_contact").isNull(), F.lit("contact"))
                .when(F.col("_vendor").isNull(), F.lit("vendor")))
    return (rows.select("vendor_id", "contact_id", missing.alias("missing"), "copies")
            .where(F.col("missing").isNotNull()))


def contacts_without_address(t: Catalog) -> DataFrame:
    """Contacts whose owner address is NULL or unknown."""
    owners = t["address"].select(F.col("id").alias("address_id"))
    return (t["contacts"].join(owners, "address_id", "left_anti")
            .select("id", "address_id", "first_name", "last_name"))


def payments_unknown_vendor(t: Catalog) -> DataFrame:
    """Payment totals per vendor id that has no vendor row."""
    per_vendor = t["payments"].groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("check_amount").alias("amount"),
        F.min("check_date").alias("first_date"), F.max("check_date").alias("last_date"))
    return per_vendor.join(t["vendor"].select("vendor_id"), "vendor_id", "left_anti")


def late_entered_orders(t: Catalog, days: int = 30) -> DataFrame:
    """Orders entered more than ``days`` whole days after their order date."""
    late = F.col("date_created") > F.timestamp_add("DAY", F.lit(days), F.col("order_date"))
    return (t["oe_hdr"].where(F.col("order_date").isNotNull() & late)
            .select("order_no", "customer_id", "order_date", "date_created",
                    F.datediff(F.to_date("date_created"), F.to_date("order_date")).alias("lag_days")))


def min_max_inverted(t: Catalog) -> DataFrame:
    """Stock rows whose minimum exceeds their maximum."""
    return (t["inv_loc"].where(F.col("inv_min") > F.col("inv_max"))
            .select("inv_mast_uid", "location_id", "inv_min", "inv_max", "delete_flag"))


def discount_group_mismatch(t: Catalog) -> DataFrame:
    """Stock rows whose discount group differs from the item's default."""
    items = t["inv_mast"].select("inv_mast_uid", "default_sales_discount_group")
    return (t["inv_loc"].select("inv_mast_uid", "location_id", "sales_discount_group")
            .join(items, "inv_mast_uid", "inner")
            .where(F.col("sales_discount_group") != F.col("default_sales_discount_group"))
            .distinct())


def items_priced_below_cost(t: Catalog) -> DataFrame:
    """Undeleted items whose first price is below the cost of a primary supplier link.

    One row per item and undeleted supplier link that is primary (``Y``) at
    one location at least, where the link's cost exceeds the item's
    ``price1``: price, cost, the (negative) margin and the number of distinct
    locations where the link is primary. Items without a price and links
    without a cost are left out. Location rows are counted per link in two
    balanced steps before they meet the links, so a supplier holding many
    links is never gathered in one task.
    """
    places = (t["inventory_supplier_x_loc"].where(F.col("primary_supplier") == F.lit("Y"))
              .select("inventory_supplier_uid", "location_id"))
    primary_at = distinct_counts(places, ["inventory_supplier_uid"], "location_id", "primary_locations")
    links = (t["inventory_supplier"].where(flag_not("delete_flag") & F.col("cost").isNotNull())
             .select("inventory_supplier_uid", "inv_mast_uid", "supplier_id", "cost"))
    items = (t["inv_mast"].where(flag_not("delete_flag") & F.col("price1").isNotNull())
             .select("inv_mast_uid", "item_id", "price1"))
    return (items.join(links, "inv_mast_uid", "inner")
            .where(F.col("cost") > F.col("price1"))
            .join(primary_at, "inventory_supplier_uid", "inner")
            .select("inv_mast_uid", "item_id", "inventory_supplier_uid", "supplier_id", "price1", "cost",
                    (F.col("price1") - F.col("cost")).alias("margin"), "primary_locations"))


def conflicting_stock_rows(t: Catalog) -> DataFrame:
    """Item and location pairs stored more than once with differing values.

    Pairs stored once are dropped by a narrow count first; only the stock
    rows of repeated pairs are grouped on all ten columns.
    """
    stock = t["inv_loc"].select(*SCHEMAS["inv_loc"].fieldNames())
    repeated_pairs = (stock.groupBy("inv_mast_uid", "location_id").agg(F.count(F.lit(1)).alias("_n"))
                      .where(F.col("_n") >= F.lit(2)).select("inv_mast_uid", "location_id"))
    repeated = stock.join(repeated_pairs, ["inv_mast_uid", "location_id"], "left_semi")
    versions = repeated.groupBy(*stock.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("inv_mast_uid", "location_id")
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= F.lit(2)))


def orders_unknown_customer(t: Catalog) -> DataFrame:
    """Customer ids on orders without an address row, with order counts and span."""
    per_customer = t["oe_hdr"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("date_created").alias("first_order"),
        F.max("date_created").alias("last_order"))
    return per_customer.join(t["address"].select(F.col("id").alias("customer_id")),
                             "customer_id", "left_anti")


def orders_foreign_contact(t: Catalog) -> DataFrame:
    """Orders whose contact is missing or belongs to another customer."""
    contacts = t["contacts"].select(F.col("id").alias("contact_id"),
                                    F.col("address_id").alias("contact_owner"),
                                    F.lit(True).alias("_found"))
    rows = (t["oe_hdr"].where(F.col("contact_id").isNotNull())
            .select("order_no", "customer_id", "contact_id")
            .join(contacts, "contact_id", "left"))
    issue = (F.when(F.col("_found").isNull(), F.lit("missing"))
              .when(F.col("contact_owner").isNull()
                    | (F.col("contact_owner") != F.col("customer_id")), F.lit("foreign")))
    return (rows.select("order_no", "customer_id", "contact_id", issue.alias("issue"), "contact_owner")
            .where(F.col("issue").isNotNull()))


def _job(audit):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return audit(Catalog(spark, root))
    run.__name__ = f"run_{audit.__name__}"
    run.__doc__ = audit.__doc__
    return run


run_order_lines_without_order = _job(order_lines_without_order)
run_orders_without_lines = _job(orders_without_lines)
run_duplicate_order_lines = _job(duplicate_order_lines)
run_duplicate_payments = _job(duplicate_payments)
run_dangling_item_references = _job(dangling_item_references)
run_dangling_substitutes = _job(dangling_substitutes)
run_multiple_primary_suppliers = _job(multiple_primary_suppliers)
run_stock_without_primary_supplier = _job(stock_without_primary_supplier)
run_blank_supplier_part_numbers = _job(blank_supplier_part_numbers)
run_item_id_collisions = _job(item_id_collisions)
run_flag_values = _job(flag_values)
run_vendor_address_gaps = _job(vendor_address_gaps)
run_ach_vendors_without_contacts = _job(ach_vendors_without_contacts)
run_dangling_ach_contacts = _job(dangling_ach_contacts)
run_contacts_without_address = _job(contacts_without_address)
run_payments_unknown_vendor = _job(payments_unknown_vendor)
run_late_entered_orders = _job(late_entered_orders)
run_min_max_inverted = _job(min_max_inverted)
run_discount_group_mismatch = _job(discount_group_mismatch)
run_items_priced_below_cost = _job(items_priced_below_cost)
run_conflicting_stock_rows = _job(conflicting_stock_rows)
run_orders_unknown_customer = _job(orders_unknown_customer)
run_orders_foreign_contact = _job(orders_foreign_contact)

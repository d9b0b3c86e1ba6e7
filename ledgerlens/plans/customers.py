"""Customer contacts and order activity.

Orders count for a contact when the order is not projected, lies in the
year up to ``as_of`` (by default now) and names a contact that exists and is not deleted,
whose owner address exists and is not deleted. Cancelled and deleted orders
still count. Orders are counted per
(customer, contact) before the contact and address lookups, so the joins run
on one row per pair instead of one per order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import flag_not, listed_ids, parse_id_list, trailing_year
from ledgerlens.operators.relational import top_n_per_group
from ledgerlens.sources.catalog import Catalog

# Parameters of the standard contact run.
AS_OF = "2026-07-01 00:00:00"
CUSTOMERS = "1000000, 1000001,1000002,1000002"
TOP_N = 5


# Display labels of the contact ranking.
TOP_CONTACT_LABELS = {
    "customer_id": "customer_id", "name": "name", "contact_id": "contact_id", "first_name": "first_name",
    "last_name": "last_name", "order_count": "OrderCount", "contact_rank": "ContactRank",
}


def _of_customers(orders: DataFrame, customers: str | Iterable[int] | DataFrame | None) -> DataFrame:
    """Orders of the listed customers; a short list reaches the scan, a table of ids is joined."""
    if customers is None:
        return orders
    if isinstance(customers, DataFrame):
        ids = listed_ids(customers).withColumnRenamed("id", "customer_id")
        return orders.join(ids, "customer_id", "left_semi")
    ids = parse_id_list(customers) if isinstance(customers, str) else list(dict.fromkeys(int(c) for c in customers))
    return orders.where(F.col("customer_id").isin(ids))


def contact_order_counts(t: Catalog, customers: str | Iterable[int] | DataFrame | None = CUSTOMERS,
                         as_of=None) -> DataFrame:
    """Non-projected orders per customer and contact in the year up to ``as_of``.

    ``customers`` is comma-separated text (spaces removed, empty tokens
    dropped, repeats ignored), a sequence of ids, or for long lists a DataFrame whose
    first column holds ids or such text; ``None`` means all customers.
    """
    orders = t["oe_hdr"].where(trailing_year("order_date", as_of) & flag_not("projected_order"))
    orders = _of_customers(orders, customers)
    per_pair = orders.groupBy("customer_id", "contact_id").agg(F.count("order_no").alias("order_count"))
    contacts = (t["contacts"].where(flag_not("delete_flag"))
                .select(F.col("id").alias("contact_id"), "address_id", "first_name", "last_name"))
    owners = (t["address"].where(flag_not("delete_flag"))
              .select(F.col("id").alias("address_id"), "name"))
    return (per_pair.join(contacts, "contact_id", "inner").join(owners, "address_id", "inner")
            .select("customer_id", "contact_id", "first_name", "last_name", "name", "order_count"))


def top_contacts(t: Catalog, customers: str | Iterable[int] | DataFrame | None = CUSTOMERS, as_of=None,
                 n: int = TOP_N) -> DataFrame:
    """Each customer's ``n`` contacts with the most counted orders.

    Ties go to the lower contact id. Sorted by customer, then rank.
    """
    counts = contact_order_counts(t, customers, as_of)
    ranked = top_n_per_group(counts, ["customer_id"],
                             [F.desc("order_count"), F.asc("contact_id")], n, "contact_rank")
    return (ranked.select("customer_id", "name", "contact_id", "first_name", "last_name",
                          "order_count", "contact_rank")
            .orderBy("customer_id", "contact_rank"))


def top_contacts_all_customers(t: Catalog, as_of=None, n: int = TOP_N) -> DataFrame:
    """Top contacts of every customer."""
    return top_contacts(t, None, as_of, n)


def customer_order_activity(t: Catalog, as_of=None) -> DataFrame:
    """Orders, projected orders, distinct contacts and last order per customer."""
    orders = t["oe_hdr"].where(trailing_year("order_date", as_of) & flag_not("delete_flag"))
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("projected_order") == F.lit("Y"), F.lit(1))).alias("projected"),
        F.countDistinct("contact_id").alias("contacts"),
        F.max("order_date").alias("last_order_date"))


def run_contact_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return contact_order_counts(Catalog(spark, root), "1000000,1000001, 1000002", as_of=AS_OF)


def run_top_contacts_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return top_contacts(Catalog(spark, root), as_of=AS_OF)


def run_top_contacts_all_customers(spark: SparkSession, root: str) -> DataFrame:
    return top_contacts_all_customers(Catalog(spark, root), as_of=AS_OF)


def run_customer_order_activity(spark: SparkSession, root: str) -> DataFrame:
    return customer_order_activity(Catalog(spark, root), as_of=AS_OF)

"""Invariants over the sample tables: ranks without gaps, partition independence, no empty reports."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ledgerlens.plans import customers, payables, sourcing, usage
from ledgerlens.sources.catalog import Catalog


def test_ranks_run_from_one_without_gaps(spark, sf001):
    t = Catalog(spark, sf001)
    for df, key, rank in [(customers.top_contacts_all_customers(t), "customer_id", "contact_rank"),
                          (usage.customer_top_items(t), "customer_id", "item_rank")]:
        ranks = defaultdict(list)
        for r in df.collect():
            ranks[r[key]].append(r[rank])
        assert ranks and all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5 for v in ranks.values())


@pytest.mark.parametrize("report", [
    lambda t: customers.top_contacts_all_customers(t),
    lambda t: payables.vendor_payables_extract(t),
    lambda t: sourcing.items_per_location_sheet(t),
    lambda t: usage.stale_items_report(t),
])
def test_input_partitioning_does_not_change_results(spark, sf001, report):
    t = Catalog(spark, sf001)
    scattered = t
    for name in ("oe_hdr", "oe_line", "payments", "inv_loc", "inventory_supplier", "address"):
        scattered = scattered.with_table(name, t[name].repartition(7))
    assert report(scattered).collect() == report(t).collect()


def test_sorted_reports_are_in_order(spark, sf001):
    t = Catalog(spark, sf001)
    rows = sourcing.discount_groups_by_item(t).collect()
    keys = [(r.item_id, r.location_id, r.supplier_id) for r in rows]
    assert keys == sorted(keys)
    vendors = [r.vendor_id for r in payables.vendor_payables_extract(t).collect()]
    assert vendors == sorted(vendors) and len(vendors) == len(set(vendors))
    top = [(r.customer_id, r.contact_rank) for r in customers.top_contacts(t).collect()]
    assert top == sorted(top)

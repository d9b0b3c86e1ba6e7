"""Reports and audits on hand-made rows with the output written out."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from builders import catalog, live_header, live_item, live_line, money, ts
from ledgerlens.plans import audits, customers, payables, sourcing, usage

AS_OF = "2026-07-01"


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def orders(spark):
    """Items 1 to 3 are live, 4 is deleted; order 3 is cancelled and order 9 has no header."""
    return catalog(
        spark,
        inv_mast=[live_item(1, "A "), live_item(2, "B"), live_item(3, "C"), live_item(4, "D", delete_flag="Y")],
        oe_hdr=[live_header(1, "2026-05-01 10:00:00", customer_id=7), live_header(2, "2025-12-31", customer_id=7, contact_id=11, projected_order="Y"),
                live_header(3, "2026-05-03", customer_id=8, cancel_flag="Y"), live_header(4, "2020-01-01", customer_id=8),
                live_header(5, "2026-06-01", customer_id=9, delete_flag="Y")],
        oe_line=[live_line(1, 1, 1, 3), live_line(1, 1, 1, 3), live_line(1, 2, 2, "-1.5"), live_line(2, 1, 1, 2), live_line(2, 4, 2, 9),
                 live_line(3, 2, 1, 5), live_line(4, 3, 1, 4), live_line(4, 2, 2, None and 0 or 0, unit_price=None), live_line(9, 1, 1), live_line(9, None, 2)],
        inv_loc=[{"inv_mast_uid": 3, "location_id": 1, "qty_on_hand": money(2), "delete_flag": "N"},
                 {"inv_mast_uid": 3, "location_id": 2, "qty_on_hand": money(0), "delete_flag": "N"},
                 {"inv_mast_uid": 1, "location_id": 1, "qty_on_hand": money(8), "delete_flag": "N"}],
        inv_sub=[{"inv_mast_uid": 3, "sub_inv_mast_uid": 1, "delete_flag": "N"}, {"inv_mast_uid": 3, "sub_inv_mast_uid": 1, "delete_flag": "N"},
                 {"inv_mast_uid": 3, "sub_inv_mast_uid": 4, "delete_flag": "N"}])


def test_usage_by_year(orders):
    assert rows(usage.item_usage_by_year(orders)) == [
        (1, 2025, 1, money(2)), (1, 2026, 2, money(6)), (2, 2020, 1, money(0)), (2, 2026, 1, money("-1.5")), (3, 2020, 1, money(4))]


def test_value_by_month(orders):
    got = {r.month: tuple(r)[1:] for r in usage.order_line_value_by_month(orders).collect()}
    assert got == {date(2026, 5, 1): (3, money("4.5"), Decimal("9")), date(2025, 12, 1): (1, money(2), Decimal("4")),
                   date(2020, 1, 1): (2, money(4), Decimal("8"))}


def test_top_items_of_customers(orders):
    assert rows(usage.customer_top_items(orders, AS_OF)) == [(7, 1, "A ", money(8), 1), (7, 2, "B", money("-1.5"), 2)]
    assert rows(usage.customer_top_items(orders, AS_OF, n=1)) == [(7, 1, "A ", money(8), 1)]


def test_history_shows_every_line_of_an_item(orders):
    assert rows(usage.item_order_history(orders, "b")) == [
        (1, 7, ts("2026-05-01 10:00:00"), "N", "N", "N", "N", "B"), (3, 8, ts("2026-05-03"), "N", "Y", "N", "N", "B"),
        (4, 8, ts("2020-01-01"), "N", "N", "N", "N", "B")]


def test_quantity_in_the_window_and_of_stale_items(orders):
    assert rows(usage.item_quantity_ordered(orders, "2026-1-1", AS_OF)) == [(1, "A ", money(6)), (2, "B", money("-1.5"))]
    assert rows(usage.item_quantity_ordered(orders, "2026-1-1", AS_OF, stale=True)) == [(3, "C", money(4))]


def test_stale_stock_and_its_substitutes(orders):
    assert rows(usage.stale_items_on_hand(orders, "2024-01-01", AS_OF)) == [(3, "C", 1, money(2), date(2020, 1, 1))]
    assert rows(usage.stale_items_with_used_substitutes(orders, "2024-01-01", AS_OF)) == [(3, "C", date(2020, 1, 1), 1, "A ")]


def test_activity_counts_all_but_deleted_orders(orders):
    assert rows(customers.customer_order_activity(orders, AS_OF)) == [
        (7, 2, 1, 2, ts("2026-05-01 10:00:00")), (8, 1, 0, 1, ts("2026-05-03"))]


@pytest.fixture(scope="module")
def stock(spark):
    """Supplier 70 is primary for item 1 at the hub and at 5, supplier 80 for item 2 at 5."""
    link = lambda uid, item, supplier, **extra: {"inventory_supplier_uid": uid, "inv_mast_uid": item, "supplier_id": supplier,
                                                 "supplier_part_no": f"P{uid}", "cost": money(uid), "delete_flag": "N", **extra}
    at = lambda uid, location, flag="Y": {"inventory_supplier_uid": uid, "location_id": location, "primary_supplier": flag}
    kept = lambda item, location, **extra: {"inv_mast_uid": item, "location_id": location, "sales_discount_group": "G", "stockable": "Y",
                                            "discontinued": "N", "qty_on_hand": money(10), "inv_min": money(1), "inv_max": money(5),
                                            "delete_flag": "N", **extra}
    return catalog(
        spark,
        inv_mast=[live_item(1, "A", class_id2="X", price1=money(3), default_sales_discount_group="G"), live_item(2, "b", default_sales_discount_group="H"),
                  live_item(3, "B ", delete_flag="Y", default_sales_discount_group="G")],
        inventory_supplier=[link(1, 1, 70, supplier_part_no=" P1"), link(2, 1, 70), link(3, 2, 80, supplier_part_no=" "), link(4, 2, 70, delete_flag="Y"),
                            link(5, 9, 70, supplier_part_no=None), link(6, 2, 90, supplier_part_no="", delete_flag=None)],
        inventory_supplier_x_loc=[at(1, 13), at(1, 5), at(2, 5), at(3, 5), at(4, 5), at(6, 5), at(3, 13, "N")],
        inv_loc=[kept(1, 13, discontinued="Y"), kept(1, 5), kept(2, 5, sales_discount_group="G"), kept(2, 5, sales_discount_group=None, qty_on_hand=None),
                 kept(2, 13, delete_flag="Y"), kept(3, 5, stockable=None), kept(9, 13)],
        inv_sub=[{"inv_mast_uid": 1, "sub_inv_mast_uid": 2, "sub_desc": "s", "delete_flag": "N"},
                 {"inv_mast_uid": 1, "sub_inv_mast_uid": 77, "sub_desc": None, "delete_flag": "N"},
                 {"inv_mast_uid": 2, "sub_inv_mast_uid": None, "sub_desc": "n", "delete_flag": "N"},
                 {"inv_mast_uid": 2, "sub_inv_mast_uid": 78, "sub_desc": "x", "delete_flag": None}])


def test_price_sheets_of_all_pairs_have_the_classes(stock):
    got = {(r.location_id, r.supplier_id, r.supplier_part_no): (r.item_id, r.price1, r.stockable, r.delete_flag, r.discontinued, r.class_id2, r.class_id3)
           for r in sourcing.items_per_location_all_pairs(stock).collect()}
    first, second = ("A", 3.0, "Y", "N", "Y", "X", None), ("b", None, "Y", "N", None, None, None)
    assert got == {(13, 70, "P1"): first, (5, 70, "P1"): first, (5, 70, "P2"): first, (5, 80, ""): second, (5, 70, "P4"): second, (5, 90, ""): second}


def test_substitutes_at_the_hub(stock):
    limits = ("Y", money(1), money(5))
    assert rows(sourcing.item_substitutes_all_suppliers(stock)) == [(70, "A", "b", "s", *limits), (70, "A", None, None, *limits)]


def test_assortment_and_coverage(stock):
    assert rows(sourcing.location_assortment_summary(stock)) == [(13, 3, 3, 3, 1, 1), (5, 4, 3, 3, 0, 0)]
    assert rows(sourcing.supplier_item_coverage(stock)) == [(70, 2, 1, 2), (80, 1, 1, 1)]


def test_stock_is_valued_once_at_the_first_primary_cost(stock):
    got = {r.location_id: tuple(r)[1:] for r in sourcing.stock_value_by_location(stock).collect()}
    assert got == {13: (2, money(20), 1, Decimal("10")), 5: (4, money(30), 2, Decimal("40"))}


def test_discount_groups_are_counted_by_item_and_supplier(stock):
    assert rows(sourcing.discount_group_sizes(stock, AS_OF)) == [(13, "G", 1, 1, 1), (5, "G", 2, 2, 3), (5, None, 1, 1, 1)]


def test_substitutes_that_are_not_stocked_where_needed(stock):
    assert rows(sourcing.item_substitute_stock_gaps(stock)) == [(13, 1, "A", 2), (13, 1, "A", 77), (5, 1, "A", 77)]


@pytest.fixture(scope="module")
def vendors(spark):
    """Vendor 1 pays by ACH through contact 10, 2 has no contact, 3 an unknown one, and 4 is paid by card."""
    paid = lambda no, vendor, amount, at="2025-03-01", **extra: {
        "check_no": no, "vendor_id": vendor, "check_amount": money(amount), "check_date": ts(at), "cleared_bank": "Y", "void": "N", **extra}
    return catalog(
        spark,
        vendor=[{"vendor_id": k, "company_id": "1", "class_1id": method, "delete_flag": "N"}
                for k, method in enumerate(["ACH", "ach ", "ACH", "CREDITC", None, "ACH", "ACH"], 1)],
        address=[{"id": k, "name": f"V{k}", "mail_address1": street, "mail_address2": None, "delete_flag": "N"}
                 for k, street in ((1, "S"), (2, " "), (3, "S"), (4, "\t"), (6, "S"), (7, "S"), (20, None))],
        contacts=[{"id": 10, "address_id": 1, "last_name": "Doe"}, {"id": 11, "address_id": 99, "last_name": "Roe"}, {"id": 12, "address_id": 20, "last_name": "Poe"},
                  {"id": 13, "address_id": None, "first_name": "J", "last_name": "Loe"}],
        vendor_ach_contacts=[{"vendor_id": v, "contact_id": c} for v, c in ((1, 10), (1, 11), (3, 98), (6, 11), (7, 12))],
        payments=[paid(1, 1, 5), paid(1, 1, 5), paid(2, 1, 7, "2024-12-31 23:59:59"), paid(3, 4, 2), paid(4, 4, 1, cleared_bank=None), paid(5, 77, 3), paid(6, 5, 4)])


def test_payments_by_year_and_method(vendors):
    assert rows(payables.vendor_payment_totals_by_year(vendors)) == [
        (1, 2024, 1, money(7)), (1, 2025, 2, money(10)), (4, 2025, 1, money(2)), (5, 2025, 1, money(4)), (77, 2025, 1, money(3))]
    assert rows(payables.vendor_payment_method_summary(vendors, 2025)) == [("ACH", 1, 2, money(10)), ("CARD", 1, 1, money(2)), (None, 1, 1, money(4))]


def test_readiness_names_the_first_thing_missing(vendors):
    got = {r.vendor_id: (r.contact_id, r.address_id, r.status) for r in payables.vendor_ach_readiness(vendors).collect()}
    assert got == {1: (10, 1, "ready"), 2: (None, None, "no_contact"), 3: (98, None, "unknown_contact"), 6: (11, 99, "no_address"),
                   7: (12, 20, "no_street")}


def test_audits_of_orders(orders):
    assert rows(audits.order_lines_without_order(orders)) == [(9, 2, 1)]
    assert rows(audits.orders_without_lines(orders)) == [(5, 9, ts("2026-06-01"), ts("2026-06-01"), "N", "Y")]
    assert rows(audits.duplicate_order_lines(orders)) == [(1, 1, 2)]


def test_audits_of_references(stock):
    assert rows(audits.dangling_item_references(stock)) == [
        ("inv_loc", 9, 1), ("inv_sub.sub", 77, 1), ("inv_sub.sub", 78, 1), ("inventory_supplier", 9, 1)]
    assert rows(audits.dangling_substitutes(stock)) == [(1, "A", 77, None), (2, "b", None, "n")]


def test_audits_of_sourcing(stock):
    assert rows(audits.multiple_primary_suppliers(stock)) == [(1, 5, 2, 1), (2, 5, 2, 2)]
    assert rows(audits.stock_without_primary_supplier(stock)) == [(3, 5), (9, 13)]
    assert rows(audits.blank_supplier_part_numbers(stock)) == [
        (1, 1, 70, " P1", "padded"), (3, 2, 80, " ", "empty"), (5, 9, 70, None, "null"), (6, 2, 90, "", "empty")]
    assert rows(audits.item_id_collisions(stock)) == [("B", 2, 2)]
    assert rows(audits.discount_group_mismatch(stock)) == [(2, 5, "G", "H"), (2, 13, "G", "H")] or \
        rows(audits.discount_group_mismatch(stock)) == [(2, 13, "G", "H"), (2, 5, "G", "H")]


def test_audit_of_flags_counts_every_value(stock):
    got = {(r.table_name, r.column_name, r.value): r.rows for r in audits.flag_values(stock).collect()}
    assert got == {
        ("inv_mast", "delete_flag", "N"): 2, ("inv_mast", "delete_flag", "Y"): 1, ("inv_mast", "serialized", None): 3, ("inv_mast", "product_type", "R"): 3,
        ("inv_loc", "delete_flag", "N"): 6, ("inv_loc", "delete_flag", "Y"): 1, ("inv_loc", "stockable", "Y"): 6, ("inv_loc", "stockable", None): 1,
        ("inv_loc", "discontinued", "N"): 6, ("inv_loc", "discontinued", "Y"): 1, ("inventory_supplier", "delete_flag", "N"): 4,
        ("inventory_supplier", "delete_flag", "Y"): 1, ("inventory_supplier", "delete_flag", None): 1,
        ("inventory_supplier_x_loc", "primary_supplier", "Y"): 6, ("inventory_supplier_x_loc", "primary_supplier", "N"): 1,
        ("inv_sub", "delete_flag", "N"): 3, ("inv_sub", "delete_flag", None): 1}


def test_audits_of_vendors(vendors):
    assert rows(audits.vendor_address_gaps(vendors)) == [(2, "ach ", "no_street"), (5, None, "no_address")]
    assert rows(audits.ach_vendors_without_contacts(vendors)) == [(2, "1", "ach ")]
    assert rows(audits.contacts_without_address(vendors)) == [(11, 99, None, "Roe"), (13, None, "J", "Loe")]

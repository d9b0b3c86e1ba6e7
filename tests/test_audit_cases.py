"""Hand-made cases for audits whose dirt the sample tables rarely or never contain."""

from __future__ import annotations

from ledgerlens.plans import audits

from builders import catalog, money, ts


def test_orders_of_unknown_customers_are_totalled(spark):
    t = catalog(spark,
                oe_hdr=[{"order_no": 1, "customer_id": 7, "date_created": ts("2020-01-01 00:00:00")},
                        {"order_no": 2, "customer_id": 7, "date_created": ts("2021-01-01 00:00:00")},
                        {"order_no": 3, "customer_id": 8, "date_created": ts("2021-01-01 00:00:00")}],
                address=[{"id": 8, "name": "A"}])
    got = [tuple(r) for r in audits.orders_unknown_customer(t).collect()]
    assert got == [(7, 2, ts("2020-01-01 00:00:00"), ts("2021-01-01 00:00:00"))]


def test_foreign_and_missing_contacts(spark):
    t = catalog(spark,
                oe_hdr=[{"order_no": 1, "customer_id": 1, "contact_id": 10},
                        {"order_no": 2, "customer_id": 1, "contact_id": 11},
                        {"order_no": 3, "customer_id": 1, "contact_id": 12},
                        {"order_no": 4, "customer_id": 1, "contact_id": 99},
                        {"order_no": 5, "customer_id": 1, "contact_id": None}],
                contacts=[{"id": 10, "address_id": 1, "last_name": "a"},
                          {"id": 11, "address_id": 2, "last_name": "b"},
                          {"id": 12, "address_id": None, "last_name": "c"}])
    got = sorted((r.order_no, r.issue, r.contact_owner) for r in audits.orders_foreign_contact(t).collect())
    assert got == [(2, "foreign", 2), (3, "foreign", None), (4, "missing", None)]


def test_dangling_ach_contact_pairs_name_what_is_missing(spark):
    t = catalog(spark,
                vendor_ach_contacts=[{"vendor_id": 1, "contact_id": 10}, {"vendor_id": 1, "contact_id": 99},
                                     {"vendor_id": 9, "contact_id": 10}, {"vendor_id": 9, "contact_id": 98},
                                     {"vendor_id": 9, "contact_id": 98}],
                vendor=[{"vendor_id": 1}], contacts=[{"id": 10, "last_name": "x"}])
    got = sorted(tuple(r) for r in audits.dangling_ach_contacts(t).collect())
    assert got == [(1, 99, "contact", 1), (9, 10, "vendor", 1), (9, 98, "both", 2)]


def test_payments_of_unknown_vendors_and_repeated_payments(spark):
    row = {"check_no": 5, "vendor_id": 3, "company_no": "1", "bank_no": 1,
           "check_date": ts("2025-01-02 00:00:00"), "check_amount": money(-4), "cleared_bank": "Y"}
    t = catalog(spark, payments=[row, dict(row), dict(row, check_no=6, check_amount=money(10))],
                vendor=[{"vendor_id": 1}])
    unknown = [tuple(r) for r in audits.payments_unknown_vendor(t).collect()]
    assert unknown == [(3, 3, money(2), ts("2025-01-02 00:00:00"), ts("2025-01-02 00:00:00"))]
    repeated = audits.duplicate_payments(t).collect()
    assert [(r.check_no, r.copies) for r in repeated] == [(5, 2)]


def test_conflicting_and_inverted_stock_rows(spark):
    a = {"inv_mast_uid": 1, "location_id": 2, "inv_min": money(5), "inv_max": money(3), "delete_flag": None}
    t = catalog(spark, inv_loc=[a, dict(a), dict(a, stockable="Y"), dict(a, location_id=3, inv_max=None)])
    assert [tuple(r) for r in audits.conflicting_stock_rows(t).collect()] == [(1, 2, 3, 2)]
    assert len(audits.min_max_inverted(t).collect()) == 3


def test_late_orders_use_whole_days(spark):
    t = catalog(spark, oe_hdr=[
        {"order_no": 1, "order_date": ts("2020-01-01 12:00:00"), "date_created": ts("2020-01-31 12:00:00")},
        {"order_no": 2, "order_date": ts("2020-01-01 12:00:00"), "date_created": ts("2020-01-31 12:00:01")},
        {"order_no": 3, "order_date": None, "date_created": ts("2020-06-01 00:00:00")}])
    got = [(r.order_no, r.lag_days) for r in audits.late_entered_orders(t, 30).collect()]
    assert got == [(2, 30)]


def test_items_priced_below_cost_need_a_primary_link_and_count_its_locations(spark):
    items = [{"inv_mast_uid": 1, "item_id": "A", "price1": money(10), "delete_flag": "N"},
             {"inv_mast_uid": 2, "item_id": "B", "price1": None, "delete_flag": "N"},
             {"inv_mast_uid": 3, "item_id": "C", "price1": money(1), "delete_flag": None}]
    links = [{"inventory_supplier_uid": 10, "inv_mast_uid": 1, "supplier_id": 7, "cost": money(12),
              "delete_flag": "N"},
             # Cost equal to the price, a link primary nowhere, a deleted link.
             {"inventory_supplier_uid": 11, "inv_mast_uid": 1, "supplier_id": 8, "cost": money(10),
              "delete_flag": "N"},
             {"inventory_supplier_uid": 12, "inv_mast_uid": 1, "supplier_id": 9, "cost": money(20),
              "delete_flag": "N"},
             {"inventory_supplier_uid": 13, "inv_mast_uid": 1, "supplier_id": 6, "cost": money(20),
              "delete_flag": "Y"},
             {"inventory_supplier_uid": 20, "inv_mast_uid": 2, "supplier_id": 7, "cost": money(5),
              "delete_flag": "N"},
             {"inventory_supplier_uid": 30, "inv_mast_uid": 3, "supplier_id": 7, "cost": money(5),
              "delete_flag": "N"}]
    places = [{"inventory_supplier_uid": uid, "location_id": loc, "primary_supplier": flag}
              for uid, loc, flag in [(10, 1, "Y"), (10, 2, "Y"), (10, 2, "Y"), (10, 3, "N"),
                                     (11, 1, "Y"), (12, 1, "X"), (13, 1, "Y"), (20, 1, "Y"), (30, 1, "Y")]]
    t = catalog(spark, inv_mast=items, inventory_supplier=links, inventory_supplier_x_loc=places)
    got = [tuple(r) for r in audits.items_priced_below_cost(t).collect()]
    assert got == [(1, "A", 10, 7, money(10), money(12), money(-2), 2)]

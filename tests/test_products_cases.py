"""Sales mart and item relation reports on hand-made rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from builders import catalog, live_header, live_item, live_line, money, ts
from ledgerlens.plans import mart, products
from ledgerlens.sources import storage


def _supply(uid, item, supplier, part=None, **extra):
    return {"inventory_supplier_uid": uid, "inv_mast_uid": item, "supplier_id": supplier, "supplier_part_no": part, "delete_flag": "N", **extra}


def test_no_line_is_lost_to_missing_master_data(spark, scratch):
    t = catalog(spark, inv_mast=[live_item(1), live_item(2, delete_flag="Y"), live_item(-1)],
                address=[{"id": 1, "name": "A", "delete_flag": "Y"}], contacts=[{"id": 10, "last_name": "Doe"}],
                oe_hdr=[live_header(1, "2026-05-01 23:00:00"), live_header(2, "2026-05-02", customer_id=9, contact_id=None)],
                oe_line=[live_line(1, 1, 1, "1.5", unit_price=money("0.0003")), live_line(1, 1, 1, "1.5", unit_price=money("0.0003")),
                         live_line(1, 2, 2), live_line(2, 7, 1), live_line(3, None, 1, unit_price=None), live_line(2, -1, 2),
                         live_line(2, 1, 3, disposition=None)])
    loaded = mart.load_sales_mart(t, scratch, "first")
    got = {(r.order_no, r.line_no): tuple(r)[2:6] + (r.value, r.live) for r in loaded.sales.collect()}
    day, two = date(2026, 5, 1), Decimal("2.00000000")
    assert got == {
        (1, 1): (1, 1, 10, day, Decimal("0.00045000"), True), (1, 2): (2, 1, 10, day, two, False),
        (2, 1): (-1, -1, -1, date(2026, 5, 2), two, False), (2, 2): (-1, -1, -1, date(2026, 5, 2), two, False),
        (2, 3): (1, -1, -1, date(2026, 5, 2), two, False), (3, 1): (-1, -1, -1, None, None, False)}
    assert loaded.sales.count() == 6
    for name, key in (("item", "inv_mast_uid"), ("customer", "customer_id"), ("contact", "contact_id")):
        members = [r[0] for r in getattr(loaded, name).select(name).collect()]
        assert len(members) == len(set(members)) and -1 in members
        assert {r[0] for r in loaded.sales.select(key).collect()} <= set(members)


def test_a_mart_is_written_once_and_a_broken_load_never_shows(spark, scratch):
    t = catalog(spark, oe_line=[live_line(1, 1)])
    t["oe_line"].write.parquet(f"{scratch}/sales_mart/x/attempt-broken/sales")
    first = mart.load_sales_mart(t, scratch, "x")
    again = mart.load_sales_mart(catalog(spark), scratch, "x")
    assert first.sales.collect() == again.sales.collect() != []
    assert len(storage.list_dirs(spark, f"{scratch}/sales_mart/x")) == 2


def test_same_products_are_grouped_along_chains(spark):
    stock = {"inv_mast_uid": 3, "qty_on_hand": money(1), "delete_flag": "N"}
    t = catalog(spark,
                inv_mast=[live_item(1, "ab"), live_item(2, " AB "), live_item(3, "c"), live_item(4, "d"), live_item(5, "AB", delete_flag=None),
                          live_item(6, "e"), live_item(7, "f")],
                inventory_supplier=[_supply(1, 2, 7, "p1 "), _supply(2, 3, 7, " P1"), _supply(3, 4, 8, "P1"), _supply(4, 6, 7, " "), _supply(5, 7, 7, ""),
                                    _supply(6, 4, 7, "P1", delete_flag="Y")],
                oe_line=[live_line(1, 2), live_line(1, 2), live_line(2, 3), live_line(2, 3, 2, cancel_flag="Y"), live_line(3, 1), live_line(4, 1)],
                inv_loc=[{**stock, "location_id": 1}, {**stock, "location_id": 1}, {**stock, "location_id": 2}, {**stock, "location_id": 3, "qty_on_hand": money(0)}])
    assert sorted(tuple(r) for r in products.item_merge_plan(t).collect()) == [(1, "ab", 1, 2, 0), (2, " AB ", 1, 1, 0), (3, "c", 1, 2, 2)]


def test_exposed_items_have_neither_another_supplier_nor_a_substitute(spark):
    link = lambda a, b, flag="N": {"inv_mast_uid": a, "sub_inv_mast_uid": b, "delete_flag": flag}
    t = catalog(spark, inv_mast=[*[live_item(k) for k in (1, 2, 3, 4, 5)], live_item(6, discontinued_date=ts("2020-01-01"))],
                inventory_supplier=[_supply(1, 1, 7), _supply(2, 1, 7), _supply(3, 2, 7), _supply(4, 2, 8), _supply(5, 3, 7), _supply(6, 4, 7),
                                    _supply(7, 5, 7), _supply(8, 5, 9, delete_flag="Y"), _supply(9, 6, 8)],
                # Item 3 is covered by item 2; 4 only by one of the same supplier, 5 only by a discontinued one.
                inv_sub=[link(3, 2), link(4, 1), link(5, 6), link(1, 2, "Y")],
                oe_hdr=[live_header(1, "2026-05-01"), live_header(2, "2025-05-01")],
                oe_line=[live_line(1, 1, qty=3), live_line(1, 1, qty=3), live_line(2, 1), live_line(1, 4, 2, unit_price=None), live_line(1, 3, 3)])
    got = {r.supplier_id: tuple(r)[1:] for r in products.supplier_outage_impact(t, 2026, "2027-01-01").collect()}
    assert got == {7: (5, 4, 3, Decimal("12.00000000")), 8: (1, 0, 0, Decimal("0E-8"))}


def test_partners_are_ranked_by_how_typical_they_are(spark):
    orders = {k: [1, 2] + [3] * (k < 6) + [4] * (k < 5) for k in range(8)} | {k: [2] for k in range(8, 20)}
    t = catalog(spark, inv_mast=[live_item(1), live_item(2), live_item(3), live_item(4, discontinued_date=ts("2020-01-01"))],
                oe_hdr=[live_header(k, "2026-05-01") for k in orders],
                oe_line=[live_line(k, uid, line) for k, uids in orders.items() for line, uid in enumerate([*uids, uids[0]])])
    got = sorted(tuple(r) for r in products.items_ordered_together(t, "2027-01-01").collect())
    assert got == [(1, 1, 3, 6, 2.5), (1, 2, 2, 8, 1.0), (2, 1, 1, 8, 1.0), (2, 2, 3, 6, 1.0), (3, 1, 1, 6, 2.5), (3, 2, 2, 6, 1.0),
                   (4, 1, 3, 5, 20 / 6), (4, 2, 1, 5, 2.5), (4, 3, 2, 5, 1.0)]


def test_orders_are_dealt_to_as_many_tasks_as_their_pairs_need(spark, monkeypatch):
    frame, dealt = type(spark.range(0)), []
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, *by: dealt.append(by) or repartition(df, *by))
    monkeypatch.setattr(products, "PAIRS_PER_TASK", 4, raising=False)
    t = catalog(spark, inv_mast=[live_item(k) for k in (1, 2, 3)], oe_hdr=[live_header(k, "2026-05-01") for k in range(6)],
                oe_line=[live_line(k, uid, uid) for k in range(6) for uid in (1, 2, 3)])
    assert products.items_ordered_together(t, "2027-01-01").count() == 6
    assert dealt == [(5, "order_no")]  # 6 orders of 3 pairs


def test_misplaced_points_are_found_on_both_sides_of_the_median(spark):
    prices = [2, 2, 2, 2, 3, 4, 4, 4, 35, "0.35", 0, None, -1]
    lines = [live_line(1, 1, k, unit_price=price if price is None else money(price)) for k, price in enumerate(prices)]
    few = [live_line(1, 2, 50 + k, unit_price=money(price)) for k, price in enumerate([1] * 8 + [100])]
    t = catalog(spark, inv_mast=[live_item(1), live_item(2)], oe_hdr=[live_header(1, "2026-05-01", customer_id=5)],
                oe_line=lines + few + [live_line(1, 1, 8, unit_price=money(35))])
    got = {r.line_no: tuple(r) for r in products.misplaced_price_points(t).collect()}
    assert got == {8: (1, 8, 5, 1, "ITEM-1", money(35), Decimal("2.50000"))}
    got = products.misplaced_price_points(t, times=7).collect()
    assert sorted(r.line_no for r in got) == [8, 9]
    odd = t.with_table("oe_line", t["oe_line"].where("line_no <> 9"))
    assert products.misplaced_price_points(odd, min_lines=9).first().usual_price == Decimal("3.00000")

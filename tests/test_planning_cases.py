"""Worklists on small hand-made tables, and on the test tables by their laws."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

from ledgerlens.plans import payables, planning
from ledgerlens.sources.catalog import Catalog

from builders import catalog, live_header, live_item, live_line, money, ts


def test_classes_follow_the_value_sold_before_an_item(spark):
    values = {1: 50, 2: 30, 3: 15, 4: 5, 5: 0, 6: -4}
    lines = [live_line(1, uid, qty=value, unit_price=money(1)) for uid, value in values.items() if value]
    t = catalog(spark, inv_mast=[live_item(uid) for uid in values] + [live_item(9, delete_flag=None)],
                oe_hdr=[live_header(1, "2026-05-01")], oe_line=lines + [live_line(1, 3, unit_price=None)])
    got = {r.inv_mast_uid: (int(r.value), r.abcd_class) for r in planning.item_abcd_class(t, 2026).collect()}
    assert got == {1: (50, "A"), 2: (30, "A"), 3: (15, "B"), 4: (5, "C"), 5: (0, "D"), 6: (-4, "D")}


def test_cleanup_names_what_keeps_an_item(spark):
    stock = {"location_id": 3, "qty_on_hand": money(1), "delete_flag": "N"}
    t = catalog(spark, inv_mast=[live_item(1), live_item(2), live_item(3), live_item(4, date_created=ts("2025-01-01")), live_item(5)],
                oe_hdr=[live_header(1, "2025-05-01"), live_header(2, "2020-05-01")], oe_line=[live_line(1, 1), live_line(2, 2)],
                inv_loc=[{"inv_mast_uid": 2, **stock}, {"inv_mast_uid": 2, **stock}, {"inv_mast_uid": 5, **stock, "delete_flag": None}],
                inv_sub=[{"inv_mast_uid": 1, "sub_inv_mast_uid": 3, "delete_flag": "N"}, {"inv_mast_uid": 2, "sub_inv_mast_uid": 5, "delete_flag": "N"}])
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in planning.item_cleanup_plan(t, "2024-01-01", "2027-01-01").collect())
    assert got == [(2, date(2020, 5, 1), 1, 0, False), (3, None, 0, 1, False), (5, None, 0, 0, True)]


def test_successor_is_the_nearest_current_item(spark):
    gone = {"discontinued_date": ts("2020-01-01")}
    links = [(1, 2), (2, 1), (2, 99), (99, 8), (2, 7), (3, 3), (7, 5), (1, None)]
    t = catalog(spark, inv_mast=[live_item(1, **gone), live_item(2, **gone), live_item(3, **gone), live_item(5),
                                 live_item(7, delete_flag="Y"), live_item(8, discontinued_date=ts("2030-01-01"))],
                inv_sub=[{"inv_mast_uid": a, "sub_inv_mast_uid": b, "delete_flag": "N"} for a, b in links])
    got = sorted(tuple(r) for r in planning.item_successors(t, "2027-01-01").collect())
    assert got == [(1, "ITEM-1", 5, "ITEM-5", 3), (2, "ITEM-2", 5, "ITEM-5", 2), (3, "ITEM-3", None, None, None)]


def test_forecast_beats_repeating_the_last_half_year(spark, sf001):
    t = Catalog(spark, sf001)
    forecast = {r.inv_mast_uid: r.forecast for r in planning.item_demand_forecast(t, "2026-07-01").collect()}
    actual, previous = defaultdict(float), defaultdict(float)
    for line in planning.live_line_facts(t).where("qty_ordered IS NOT NULL").select("inv_mast_uid", "date_created", "qty_ordered").collect():
        if ts("2026-01-01") <= line.date_created < ts("2026-07-01"):
            previous[line.inv_mast_uid] += float(line.qty_ordered)
        elif ts("2026-07-01") <= line.date_created < ts("2027-01-01"):
            actual[line.inv_mast_uid] += float(line.qty_ordered)
    assert min(forecast.values()) >= 0
    missed = lambda guess: sum(abs(guess[uid] - actual[uid]) for uid in forecast)
    assert missed(forecast) <= 0.95 * missed(previous)


def test_overdue_after_twice_the_usual_interval(spark):
    days = {1: ["2026-01-01", "2026-01-11", "2026-01-21", "2026-01-31"], 2: ["2026-01-01", "2026-05-01", "2026-09-01", "2026-12-01"],
            3: ["2026-01-01", "2026-01-01", "2026-01-11", "2026-01-21"]}
    orders = [(10 * uid + k, uid, day) for uid, dates in days.items() for k, day in enumerate(dates)]
    t = catalog(spark, inv_mast=[live_item(uid) for uid in days], oe_hdr=[live_header(no, day) for no, _, day in orders],
                oe_line=[live_line(no, uid) for no, uid, _ in orders])
    got = [tuple(r) for r in planning.overdue_reorders(t, "2027-01-01").collect()]
    assert got == [(1, 1, 4, date(2026, 1, 31), 10.0, 335)]


def test_transfers_line_up_senders_and_receivers(spark):
    def stock(place, on_hand, low=10, high=20, **extra):
        return {"inv_mast_uid": 1, "location_id": place, "qty_on_hand": money(on_hand), "inv_min": money(low), "inv_max": money(high),
                "stockable": "Y", "discontinued": "N", "delete_flag": "N"} | extra
    t = catalog(spark, inv_mast=[live_item(1)], inv_loc=[
        stock(1, 25), stock(2, 7), stock(2, 7), stock(3, 23), stock(4, 5), stock(5, 0), stock(6, 90), stock(6, 91),
        stock(7, 0, stockable=None), stock(8, None or 0, delete_flag=None)])
    got = sorted((r.from_location_id, r.to_location_id, int(r.qty)) for r in planning.stock_transfer_plan(t).collect())
    assert got == [(1, 2, 3), (1, 4, 2), (3, 4, 3)]


def test_repeated_payments_name_the_one_before(spark):
    def pay(no, day, amount=5, **extra):
        return {"vendor_id": 1, "check_no": no, "check_date": ts(day), "check_amount": money(amount), "void": "N"} | extra
    t = catalog(spark, payments=[pay(1, "2024-01-05"), pay(1, "2024-01-05", bank_no=3), pay(2, "2024-01-09"), pay(3, "2024-03-01"),
                                 pay(4, "2025-03-01"), pay(5, "2025-03-01 00:00:01", amount=6), pay(6, "2026-03-02"), pay(7, "2024-01-06", void=None)])
    got = sorted((r.check_no, r.previous_check_no) for r in payables.possible_duplicate_payments(t).collect())
    assert got == [(2, 1), (3, 2), (4, 3)]

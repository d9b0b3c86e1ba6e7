"""Hand-made cases for the item usage reports."""

from __future__ import annotations

from ledgerlens.plans import usage

from builders import catalog, live_header, live_item, live_line, money, ts

AS_OF = "2026-06-15 10:00:00"
SINCE = "2024-01-01 00:00:00"


def stale(spark, **tables):
    rows = usage.stale_items_report(catalog(spark, **tables), SINCE, AS_OF).collect()
    return [(r.inv_mast_uid, r.latest_order) for r in rows]


def test_never_ordered_and_cancelled_only_items_are_absent(spark):
    t = dict(
        inv_mast=[live_item(1), live_item(2)],
        oe_hdr=[live_header(100, "2015-03-01 09:00:00")],
        oe_line=[live_line(100, 2, cancel_flag="Y")],
    )
    assert stale(spark, **t) == []
    status = {r.inv_mast_uid: r.status for r in
              usage.item_usage_status(catalog(spark, **t), SINCE, AS_OF).collect()}
    assert status == {1: "never", 2: "never"}


def test_recent_line_with_null_disposition_is_not_use(spark):
    t = dict(
        inv_mast=[live_item(1)],
        oe_hdr=[live_header(100, "2015-03-01 09:00:00"), live_header(101, "2026-01-05 09:00:00")],
        oe_line=[live_line(100, 1), live_line(101, 1, disposition=None)],
    )
    assert stale(spark, **t) == [(1, ts("2015-03-01 00:00:00").date())]


def test_window_ends_at_midnight_after_as_of_inclusive(spark):
    t = dict(
        inv_mast=[live_item(1), live_item(2)],
        oe_hdr=[live_header(100, "2026-06-16 00:00:00"), live_header(101, "2026-06-16 00:00:01")],
        oe_line=[live_line(100, 1), live_line(101, 2)],
    )
    assert stale(spark, **t) == [(2, ts("2026-06-16 00:00:00").date())]


def test_null_entry_date_is_stale_and_sorted_last(spark):
    t = dict(
        inv_mast=[live_item(1), live_item(2)],
        oe_hdr=[live_header(100, "2015-03-01 09:00:00"),
                dict(live_header(101, "2015-03-01 09:00:00"), date_created=None)],
        oe_line=[live_line(100, 1), live_line(101, 2)],
    )
    assert stale(spark, **t) == [(1, ts("2015-03-01 00:00:00").date()), (2, None)]


def test_projected_only_counts_projected_orders_as_use(spark):
    t = dict(
        inv_mast=[live_item(1), live_item(2)],
        oe_hdr=[live_header(100, "2025-03-01 09:00:00", projected_order="Y"),
                live_header(101, "2025-03-01 09:00:00", projected_order="N")],
        oe_line=[live_line(100, 1), live_line(101, 2)],
    )
    rows = usage.stale_items_projected_only(catalog(spark, **t), SINCE, AS_OF).collect()
    assert [r.inv_mast_uid for r in rows] == [2]


def test_used_stale_and_never_partition_the_live_items(spark, sf001):
    from ledgerlens.sources.catalog import Catalog
    t = Catalog(spark, sf001)
    status = usage.item_usage_status(t)
    used = {r[0] for r in usage.items_used_in_window(t).select("inv_mast_uid").collect()}
    stale_ids = {r[0] for r in usage.stale_items_report(t).select("inv_mast_uid").collect()}
    never = {r[0] for r in usage.items_never_ordered(t).select("inv_mast_uid").collect()}
    by_status = {}
    for r in status.collect():
        by_status.setdefault(r.status, set()).add(r.inv_mast_uid)
    assert by_status["used"] == used and by_status["stale"] == stale_ids and by_status["never"] == never
    assert not (used & stale_ids) and not (used & never) and not (stale_ids & never)


def test_stale_report_is_sorted_by_latest_order_descending(spark, sf001):
    from ledgerlens.sources.catalog import Catalog
    rows = usage.stale_items_report(Catalog(spark, sf001)).collect()
    dates = [r.latest_order for r in rows]
    present = [d for d in dates if d is not None]
    assert present == sorted(present, reverse=True)
    assert all(d is None for d in dates[len(present):])


def test_repartitioned_input_gives_the_same_result(spark, sf001):
    from ledgerlens.sources.catalog import Catalog
    t = Catalog(spark, sf001)
    shuffled = t.with_table("oe_line", t["oe_line"].repartition(13))
    a = sorted(usage.item_last_live_order(t).collect())
    b = sorted(usage.item_last_live_order(shuffled).collect())
    assert a == b


def test_heavy_hitters_match_exact_shares(spark, sf001):
    from ledgerlens.sources.catalog import Catalog
    t = Catalog(spark, sf001)
    lines = usage.live_order_lines(t)
    total = lines.count()
    exact = {r.inv_mast_uid: r["count"] / total for r in lines.groupBy("inv_mast_uid").count().collect()}
    got = {r.inv_mast_uid: r.share for r in usage.approx_heavy_hitter_items(t).collect()}
    assert {k for k, v in exact.items() if v >= 0.01} <= set(got)
    assert all(exact[k] >= 0.009 and abs(exact[k] - v) <= 0.001 for k, v in got.items())


def test_distinct_customer_estimates_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F
    from ledgerlens.sources.catalog import Catalog
    t = Catalog(spark, sf001)
    exact = {r[0]: r[1] for r in usage.live_order_lines(t).groupBy("inv_mast_uid")
             .agg(F.countDistinct("customer_id")).collect()}
    got = {r.inv_mast_uid: r.customers for r in usage.approx_distinct_customers_per_item(t).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= round(0.05 * exact[k]) for k in exact)


def test_quantiles_fall_within_the_rank_tolerance(spark, odd):
    import math
    from ledgerlens.sources.catalog import Catalog
    t = Catalog(spark, odd)
    values = {}
    for r in usage.live_order_lines(t).where("qty_ordered IS NOT NULL").select(
            "inv_mast_uid", "qty_ordered").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    got = usage.approx_order_quantity_quantiles(t).collect()
    assert {r.inv_mast_uid for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.inv_mast_uid])
        n = len(xs)
        assert r.n == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_distinct_customer_sketch_stays_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F
    from ledgerlens.sources.catalog import Catalog
    t = Catalog(spark, sf001)
    exact = {r[0]: r[1] for r in usage.live_order_lines(t).groupBy("inv_mast_uid")
             .agg(F.countDistinct("customer_id")).collect()}
    got = {r.inv_mast_uid: r.customers
           for r in usage.approx_distinct_customers_per_item(t, rsd=0.01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= round(0.05 * exact[k]) for k in exact)


def test_items_sold_below_cost_use_the_lowest_undeleted_cost_and_net_returns(spark):
    links = [{"inventory_supplier_uid": 10, "inv_mast_uid": 1, "supplier_id": 7, "cost": money(5),
              "delete_flag": "N"},
             {"inventory_supplier_uid": 11, "inv_mast_uid": 1, "supplier_id": 8, "cost": money(4),
              "delete_flag": "N"},
             # A deleted cheaper link and a link without a cost do not count.
             {"inventory_supplier_uid": 12, "inv_mast_uid": 1, "supplier_id": 9, "cost": money(1),
              "delete_flag": "Y"},
             {"inventory_supplier_uid": 13, "inv_mast_uid": 1, "supplier_id": 6, "cost": None,
              "delete_flag": "N"},
             {"inventory_supplier_uid": 20, "inv_mast_uid": 2, "supplier_id": 7, "cost": money(1),
              "delete_flag": "N"}]
    headers = [live_header(1, "2025-03-01 10:00:00"), live_header(2, "2020-03-01 10:00:00")]
    lines = [live_line(1, 1, line_no=1, qty=3, unit_price=money("2.5")),
             live_line(1, 1, line_no=1, qty=3, unit_price=money("2.5")),
             live_line(1, 1, line_no=2, qty=-1, unit_price=money(3)),
             live_line(1, 1, line_no=3, qty=1, unit_price=money(4)),
             live_line(1, 1, line_no=4, qty=2, unit_price=None),
             # Outside the window, and an item sold above its cost.
             live_line(2, 1, line_no=1, qty=9, unit_price=money(1)),
             live_line(1, 2, line_no=5, qty=1, unit_price=money(2))]
    t = catalog(spark, inv_mast=[live_item(1), live_item(2)], inventory_supplier=links,
                oe_hdr=headers, oe_line=lines)
    got = [tuple(r) for r in usage.items_sold_below_cost(t).collect()]
    # Two repeated lines of 3 at 2.50 lose 9; the return of 1 at 3.00 gives back 1.
    assert got == [(1, "ITEM-1", money(4), 3, money(5), money(8))]

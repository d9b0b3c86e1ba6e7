"""Hand-made cases for the sourcing, discount and serialized-item reports."""

from __future__ import annotations

from ledgerlens.plans import sourcing

from builders import catalog, money, ts


def item(uid, item_id, **extra):
    row = {"inv_mast_uid": uid, "item_id": item_id, "delete_flag": "N", "serialized": "Y",
           "item_desc": f"desc {uid}"}
    row.update(extra)
    return row


def sourced(uid, location, supplier=7, link_uid=None, stock_extra=None, link_extra=None):
    link_uid = link_uid or uid * 10 + supplier
    stock = {"inv_mast_uid": uid, "location_id": location, "delete_flag": "N", "stockable": "Y",
             "sales_discount_group": f"DG{location}", "inv_min": money(1), "inv_max": money(5)}
    stock.update(stock_extra or {})
    link = {"inventory_supplier_uid": link_uid, "inv_mast_uid": uid, "supplier_id": supplier,
            "delete_flag": "N"}
    link.update(link_extra or {})
    place = {"inventory_supplier_uid": link_uid, "location_id": location, "primary_supplier": "Y"}
    return stock, link, place


def tables(items, sourcing_rows, **extra):
    out = {"inv_mast": items, "inv_loc": [], "inventory_supplier": [], "inventory_supplier_x_loc": []}
    seen_links = set()
    for stock, link, place in sourcing_rows:
        if stock:
            out["inv_loc"].append(stock)
        if link["inventory_supplier_uid"] not in seen_links:
            out["inventory_supplier"].append(link)
            seen_links.add(link["inventory_supplier_uid"])
        out["inventory_supplier_x_loc"].append(place)
    out.update(extra)
    return out


def test_discount_groups_by_item_keeps_the_first_hundred_locations(spark):
    rows = [sourced(1, loc) for loc in range(1, 102)]
    t = catalog(spark, **tables([item(1, "A")], rows))
    got = sourcing.discount_groups_by_item(t, "A", "2027-01-01 00:00:00", 100).collect()
    assert [r.location_id for r in got] == list(range(1, 101))


def test_item_id_match_ignores_case_and_trailing_but_not_leading_spaces(spark):
    t = catalog(spark, **tables([item(1, " A"), item(2, "A")], [sourced(1, 3), sourced(2, 3)]))
    got = sourcing.discount_groups_by_item(t, " a ", "2027-01-01 00:00:00").collect()
    assert [r.item_id for r in got] == [" A"]


def test_discontinued_exactly_at_as_of_is_not_current(spark):
    as_of = "2027-01-01 00:00:00"
    items = [item(1, "A", discontinued_date=ts(as_of)),
             item(2, "B", discontinued_date=ts("2027-01-01 00:00:01")),
             item(3, "C", discontinued_date=None)]
    t = catalog(spark, **tables(items, [sourced(u, 13) for u in (1, 2, 3)]))
    got = sourcing.discount_groups_by_location_supplier(t, 13, 7, as_of).collect()
    assert [r.item_id for r in got] == ["B", "C"]


def test_sheet_part_numbers_deleted_rows_and_hub_status(spark):
    items = [item(1, "A"), item(2, "B"), item(3, "C")]
    rows = [
        sourced(1, 5, link_extra={"supplier_part_no": None, "delete_flag": "Y"},
                stock_extra={"delete_flag": "Y"}),
        sourced(2, 5, link_extra={"supplier_part_no": " "}),
        sourced(3, 5, link_extra={"supplier_part_no": " A "}),
    ]
    # Item 2 has two live primary links at the hub; item 3 is discontinued at
    # the hub but has no primary link there.
    hub = [
        (None, {"inventory_supplier_uid": 901, "inv_mast_uid": 2, "supplier_id": 8, "delete_flag": "N"},
         {"inventory_supplier_uid": 901, "location_id": 13, "primary_supplier": "Y"}),
        (None, {"inventory_supplier_uid": 902, "inv_mast_uid": 2, "supplier_id": 9, "delete_flag": "N"},
         {"inventory_supplier_uid": 902, "location_id": 13, "primary_supplier": "Y"}),
    ]
    t_rows = tables(items, rows + hub)
    t_rows["inv_loc"] += [{"inv_mast_uid": 2, "location_id": 13, "discontinued": "N"},
                          {"inv_mast_uid": 3, "location_id": 13, "discontinued": "Y"}]
    got = sourcing.items_per_location_sheet(catalog(spark, **t_rows), 7, 5, 13).collect()
    assert [(r.item_id, r.supplier_part_no, r.delete_flag, r.discontinued) for r in got] == [
        ("A", "", "Y", None), ("B", "", "N", "N"), ("B", "", "N", "N"), ("C", "A", "N", None)]


def test_substitute_of_a_deleted_item_is_not_followed(spark):
    items = [item(1, "A"), item(2, "B", delete_flag="Y"), item(3, "C")]
    rows = [sourced(u, 13) for u in (1, 2, 3)]
    subs = [{"inv_mast_uid": 1, "sub_inv_mast_uid": 2, "sub_desc": "alt", "delete_flag": "N"},
            {"inv_mast_uid": 2, "sub_inv_mast_uid": 3, "sub_desc": "alt", "delete_flag": "N"},
            {"inv_mast_uid": 3, "sub_inv_mast_uid": 99, "sub_desc": "gone", "delete_flag": "N"}]
    t = catalog(spark, **tables(items, rows, inv_sub=subs))
    got = sourcing.item_substitutes_report(t, 7, 13).collect()
    assert [(r.primary_item_id, r.sub_item_id) for r in got] == [("A", "B"), ("C", None)]


def test_serialized_items_keep_deleted_stock_and_drop_null_groups(spark):
    items = [item(1, "acmx-1"), item(2, "ACMX-2"), item(3, " ACMX-3")]
    stock = [{"inv_mast_uid": 1, "location_id": 4, "product_group_id": "9999", "delete_flag": "Y"},
             {"inv_mast_uid": 2, "location_id": 4, "product_group_id": None},
             {"inv_mast_uid": 3, "location_id": 4, "product_group_id": "311"}]
    t = catalog(spark, inv_mast=items, inv_loc=stock)
    got = sourcing.serialized_items_report(t, "ACMX", ["0000", "311", "NEW", "9999"]).collect()
    assert [(r.item_id, r.product_group_id) for r in got] == [("acmx-1", "9999")]
    outside = sourcing.serialized_items_outside_groups(t, ["ACMX"], ["311"]).collect()
    assert [(r.item_id, r.product_group_id) for r in outside] == [("acmx-1", "9999")]


def test_stock_below_minimum_orders_up_to_the_larger_limit_from_the_first_primary_link(spark):
    rows = [
        # Short by 3 against a maximum of 5; two primary links, the lower uid wins.
        sourced(1, 3, supplier=7, link_uid=70, stock_extra={"qty_on_hand": money(1), "inv_min": money(2)},
                link_extra={"cost": money("1.25")}),
        (None, {"inventory_supplier_uid": 71, "inv_mast_uid": 1, "supplier_id": 8, "delete_flag": "N",
                "cost": money(9)},
         {"inventory_supplier_uid": 71, "location_id": 3, "primary_supplier": "Y"}),
        # Minimum above maximum: order up to the minimum.
        sourced(2, 3, stock_extra={"qty_on_hand": money(0), "inv_min": money(6), "inv_max": money(4)},
                link_extra={"cost": money(2)}),
        # NULL maximum: order up to the minimum; no primary link here, so no supplier.
        ({"inv_mast_uid": 3, "location_id": 4, "delete_flag": "N", "stockable": "Y", "discontinued": "N",
          "qty_on_hand": money("-1.5"), "inv_min": money(1), "inv_max": None},
         {"inventory_supplier_uid": 30, "inv_mast_uid": 3, "supplier_id": 7, "delete_flag": "N"},
         {"inventory_supplier_uid": 30, "location_id": 5, "primary_supplier": "Y"}),
        # Left out: at the minimum, not stockable, NULL discontinued flag, NULL quantity.
        sourced(4, 3, stock_extra={"qty_on_hand": money(1), "inv_min": money(1)}),
        sourced(5, 3, stock_extra={"qty_on_hand": money(0), "stockable": "N"}),
        sourced(6, 3, stock_extra={"qty_on_hand": money(0), "discontinued": None}),
        sourced(7, 3, stock_extra={"qty_on_hand": None}),
    ]
    for stock, _, _ in rows:
        if stock is not None:
            stock.setdefault("discontinued", "N")
    items = [item(uid, f"I{uid}") for uid in range(1, 8)]
    data = tables(items, rows)
    # The same short stock row extracted twice is listed twice.
    data["inv_loc"].append(dict(data["inv_loc"][0]))
    got = sorted(tuple(r) for r in sourcing.stock_below_minimum(catalog(spark, **data)).collect())
    one = (3, 1, "I1", money(1), money(2), money(5), money(4), 7, money("1.25"), money(5))
    assert got == sorted([
        one, one,
        (3, 2, "I2", money(0), money(6), money(4), money(6), 7, money(2), money(12)),
        (4, 3, "I3", money("-1.5"), money(1), None, money("2.5"), None, None, None),
    ])


def test_reorder_totals_per_supplier_keep_unsourced_rows_apart(spark):
    rows = [sourced(1, 3, supplier=7, stock_extra={"qty_on_hand": money(0)}, link_extra={"cost": money(2)}),
            sourced(2, 3, supplier=7, stock_extra={"qty_on_hand": money(4)}, link_extra={"cost": money(1)}),
            sourced(3, 3, supplier=8, stock_extra={"qty_on_hand": money(0)}, link_extra={"cost": None}),
            ({"inv_mast_uid": 4, "location_id": 3, "delete_flag": "N", "stockable": "Y",
              "qty_on_hand": money(0), "inv_min": money(2), "inv_max": money(3)},
             {"inventory_supplier_uid": 40, "inv_mast_uid": 4, "supplier_id": 7, "delete_flag": "Y"},
             {"inventory_supplier_uid": 40, "location_id": 3, "primary_supplier": "Y"})]
    for stock, _, _ in rows:
        stock["discontinued"] = "N"
        stock["inv_min"] = money(5) if stock["inv_mast_uid"] < 4 else stock["inv_min"]
    data = tables([item(uid, f"I{uid}") for uid in range(1, 5)], rows)
    # Item 1 stored twice at the location: two stock rows, one item.
    data["inv_loc"].append(dict(data["inv_loc"][0]))
    got = sorted(tuple(r) for r in sourcing.reorder_by_supplier(catalog(spark, **data)).collect()
                 if r.supplier_id is not None)
    unsourced = [tuple(r) for r in sourcing.reorder_by_supplier(catalog(spark, **data)).collect()
                 if r.supplier_id is None]
    assert got == [(3, 7, 3, 2, money(11), money(21)), (3, 8, 1, 1, money(5), None)]
    assert unsourced == [(3, None, 1, 1, money(3), None)]


def test_cost_spread_breaks_cost_ties_by_link_uid_and_needs_two_costed_links(spark):
    def link(uid, item_uid, supplier, cost, delete_flag="N"):
        return {"inventory_supplier_uid": uid, "inv_mast_uid": item_uid, "supplier_id": supplier,
                "cost": None if cost is None else money(cost), "delete_flag": delete_flag}
    links = [link(12, 1, 8, 3), link(11, 1, 7, 3), link(13, 1, 7, 9),
             # One costed link only: a NULL cost and a deleted link do not count.
             link(21, 2, 7, 1), link(22, 2, 8, None), link(23, 2, 9, 5, delete_flag="Y"),
             # A deleted item.
             link(31, 3, 7, 1), link(32, 3, 8, 2)]
    items = [item(1, "A"), item(2, "B"), item(3, "C", delete_flag="Y")]
    t = catalog(spark, inv_mast=items, inventory_supplier=links)
    got = [tuple(r) for r in sourcing.item_supplier_cost_spread(t).collect()]
    assert got == [(1, "A", 3, 2, money(3), money(9), money(6), 11, 7)]


def test_stock_above_maximum_values_the_excess_at_the_first_primary_link(spark):
    rows = [sourced(1, 3, link_uid=70, stock_extra={"qty_on_hand": money(8), "discontinued": "Y"},
                    link_extra={"cost": money("0.5")}),
            (None, {"inventory_supplier_uid": 71, "inv_mast_uid": 1, "supplier_id": 8, "delete_flag": "N",
                    "cost": money(9)},
             {"inventory_supplier_uid": 71, "location_id": 3, "primary_supplier": "Y"}),
            # At the maximum, NULL maximum, deleted stock row: left out.
            sourced(2, 3, stock_extra={"qty_on_hand": money(5)}),
            sourced(3, 3, stock_extra={"qty_on_hand": money(50), "inv_max": None}),
            sourced(4, 3, stock_extra={"qty_on_hand": money(50), "delete_flag": "Y"}),
            # Above the maximum where the item has no primary link.
            ({"inv_mast_uid": 5, "location_id": 4, "delete_flag": "N", "qty_on_hand": money("5.25"),
              "inv_max": money(5)},
             {"inventory_supplier_uid": 50, "inv_mast_uid": 5, "supplier_id": 7, "delete_flag": "N"},
             {"inventory_supplier_uid": 50, "location_id": 9, "primary_supplier": "Y"})]
    data = tables([item(uid, f"I{uid}") for uid in range(1, 6)], rows)
    got = sorted(tuple(r) for r in sourcing.stock_above_maximum(catalog(spark, **data)).collect())
    assert got == [(3, 1, "I1", "Y", money(8), money(5), money(3), 7, money("0.5"), money("1.5")),
                   (4, 5, "I5", None, money("5.25"), money(5), money("0.25"), None, None, None)]


def test_supplier_concentration_counts_items_once_and_breaks_ties_by_supplier_id(spark):
    rows = [sourced(1, 3, supplier=8), sourced(2, 3, supplier=7),
            # Item 3 has two primary suppliers at location 3, and its stock row is repeated.
            sourced(3, 3, supplier=7, link_uid=37), sourced(3, 3, supplier=8, link_uid=38),
            sourced(4, 3, supplier=9, stock_extra={"delete_flag": "Y"}),
            sourced(5, 4, supplier=9)]
    data = tables([item(uid, f"I{uid}") for uid in range(1, 6)], rows)
    got = sorted(tuple(r) for r in sourcing.supplier_concentration(catalog(spark, **data)).collect())
    assert got == [(3, 3, 2, 7, 2, 2 / 3), (4, 1, 1, 9, 1, 1.0)]

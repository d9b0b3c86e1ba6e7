"""Reports against plain-Python versions on random small tables with odd values.

The tables are made up for the test: flags drawn from Y, N, other letters
and NULL, dangling keys, repeated rows and NULL dates.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from ledgerlens.plans import customers, sourcing, usage

from builders import catalog, money

FLAGS = ["Y", "N", "N", "N", None, "X"]
DISPOSITIONS = ["B", "D", "S", "C", None]


def _ts(rng, start=2014, end=2027):
    if rng.random() < 0.05:
        return None
    year = rng.randrange(start, end)
    return dt.datetime(year, rng.randrange(1, 13), rng.randrange(1, 28), rng.randrange(24))


def _tables(seed):
    rng = random.Random(seed)
    items = [{"inv_mast_uid": u, "item_id": f"I{u}", "delete_flag": rng.choice(FLAGS),
              "date_created": dt.datetime(2010, 1, 1), "product_type": "R",
              "discontinued_date": rng.choice([None, dt.datetime(2026, 1, 1), dt.datetime(2028, 1, 1)])}
             for u in range(1, 16)]
    headers = []
    for o in range(1, 61):
        created = _ts(rng) or dt.datetime(2020, 1, 1)
        headers.append({"order_no": o, "customer_id": rng.randrange(1, 4), "contact_id": rng.choice([None, 10, 11, 12, 13, 99]),
                        "order_date": _ts(rng, 2025, 2027), "date_created": created,
                        "projected_order": rng.choice(FLAGS), "cancel_flag": rng.choice(FLAGS),
                        "delete_flag": rng.choice(FLAGS)})
    lines = []
    for _ in range(200):
        row = {"order_no": rng.randrange(1, 70), "line_no": rng.randrange(1, 5),
               "inv_mast_uid": rng.randrange(1, 18), "qty_ordered": money(rng.randrange(-2, 9)),
               "unit_price": money(1), "disposition": rng.choice(DISPOSITIONS),
               "cancel_flag": rng.choice(FLAGS), "delete_flag": rng.choice(FLAGS)}
        lines.append(row)
        if rng.random() < 0.1:
            lines.append(dict(row))
    contacts = [{"id": c, "address_id": rng.choice([1, 2, 3, 7]), "first_name": "F", "last_name": f"L{c}",
                 "delete_flag": rng.choice(FLAGS)} for c in (10, 11, 12, 13)]
    addresses = [{"id": a, "name": f"A{a}", "delete_flag": rng.choice(FLAGS)} for a in (1, 2, 3)]
    stock, links, places = [], [], []
    for u in range(1, 18):
        for loc in (5, 13):
            if rng.random() < 0.7:
                stock.append({"inv_mast_uid": u, "location_id": loc, "delete_flag": rng.choice(FLAGS),
                              "sales_discount_group": rng.choice(["G1", "G2", None])})
        for s in range(rng.randrange(0, 3)):
            uid = u * 10 + s
            links.append({"inventory_supplier_uid": uid, "inv_mast_uid": u, "supplier_id": rng.randrange(1, 4),
                          "delete_flag": rng.choice(FLAGS)})
            for loc in (5, 13):
                if rng.random() < 0.6:
                    places.append({"inventory_supplier_uid": uid, "location_id": loc,
                                   "primary_supplier": rng.choice(FLAGS)})
    return dict(inv_mast=items, oe_hdr=headers, oe_line=lines, contacts=contacts, address=addresses,
                inv_loc=stock, inventory_supplier=links, inventory_supplier_x_loc=places)


def _ne(value, flag="Y"):
    return value is not None and value != flag


def _live_lines(t):
    items = {i["inv_mast_uid"]: i for i in t["inv_mast"] if _ne(i["delete_flag"])}
    headers = {h["order_no"]: h for h in t["oe_hdr"] if _ne(h["delete_flag"]) and _ne(h["cancel_flag"])}
    for line in t["oe_line"]:
        if not (_ne(line["cancel_flag"]) and _ne(line["delete_flag"]) and _ne(line["disposition"], "C")):
            continue
        if line["order_no"] in headers and line["inv_mast_uid"] in items:
            yield line, headers[line["order_no"]], items[line["inv_mast_uid"]]


SINCE, AS_OF = dt.datetime(2024, 1, 1), dt.datetime(2026, 6, 15, 10)


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_usage_status_matches_python(spark, seed):
    t = _tables(seed)
    upper = dt.datetime(2026, 6, 16)
    latest, used = {}, defaultdict(bool)
    for line, header, item in _live_lines(t):
        u = item["inv_mast_uid"]
        created = header["date_created"]
        latest[u] = max(latest.get(u) or created, created)
        used[u] |= SINCE <= created <= upper
    want = {}
    for item in t["inv_mast"]:
        if not _ne(item["delete_flag"]):
            continue
        u = item["inv_mast_uid"]
        status = "used" if used.get(u) else ("stale" if u in latest else "never")
        want[u] = (status, latest[u].date() if u in latest else None)
    got = {r.inv_mast_uid: (r.status, r.latest_order)
           for r in usage.item_usage_status(catalog(spark, **t), SINCE, AS_OF).collect()}
    assert got == want


@pytest.mark.parametrize("seed", [21, 22])
def test_top_contacts_match_python(spark, seed):
    t = _tables(seed)
    contacts = {c["id"]: c for c in t["contacts"] if _ne(c["delete_flag"])}
    owners = {a["id"]: a for a in t["address"] if _ne(a["delete_flag"])}
    start = dt.datetime(2025, 6, 15, 10)
    counts = defaultdict(int)
    for h in t["oe_hdr"]:
        c = contacts.get(h["contact_id"])
        if (h["order_date"] is None or not (start <= h["order_date"] <= AS_OF) or not _ne(h["projected_order"])
                or c is None or c["address_id"] not in owners):
            continue
        counts[(h["customer_id"], h["contact_id"])] += 1
    want = []
    for customer in sorted({k[0] for k in counts}):
        ranked = sorted(((n, c) for (cu, c), n in counts.items() if cu == customer), key=lambda x: (-x[0], x[1]))
        want += [(customer, c, n, i + 1) for i, (n, c) in enumerate(ranked[:2])]
    got = [(r.customer_id, r.contact_id, r.order_count, r.contact_rank)
           for r in customers.top_contacts(catalog(spark, **t), None, AS_OF, 2).collect()]
    assert got == want


@pytest.mark.parametrize("seed", [31, 32])
def test_primary_sourcing_matches_python(spark, seed):
    t = _tables(seed)
    items = {i["inv_mast_uid"]: i for i in t["inv_mast"] if _ne(i["delete_flag"])}
    want = []
    for link in t["inventory_supplier"]:
        if not _ne(link["delete_flag"]) or link["inv_mast_uid"] not in items:
            continue
        for place in t["inventory_supplier_x_loc"]:
            if place["inventory_supplier_uid"] != link["inventory_supplier_uid"] or place["primary_supplier"] != "Y":
                continue
            for stock in t["inv_loc"]:
                if (stock["inv_mast_uid"], stock["location_id"]) == (link["inv_mast_uid"], place["location_id"]) \
                        and _ne(stock["delete_flag"]):
                    want.append((link["inv_mast_uid"], place["location_id"], link["supplier_id"],
                                 stock["sales_discount_group"]))
    got = [(r.inv_mast_uid, r.location_id, r.supplier_id, r.sales_discount_group)
           for r in sourcing.primary_sourcing(catalog(spark, **t)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)

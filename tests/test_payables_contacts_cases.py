"""Hand-made cases for payables, contact rankings and count accuracy."""

from __future__ import annotations

from ledgerlens.plans import counts, customers, payables

from builders import catalog, money, ts


def address(uid, city="X", line1=" 1 MAIN ST", line2=None, **extra):
    row = {"id": uid, "name": f"NAME {uid}", "mail_address1": line1, "mail_address2": line2,
           "mail_city": city, "mail_state": "S", "mail_postal_code": "00001",
           "central_phone_number": "555", "email_address": f"v{uid}@example.com", "delete_flag": "N"}
    row.update(extra)
    return row


def payment(vendor, amount, date, bank=1, void="N", cleared="Y", company="1"):
    return {"check_no": 1, "vendor_id": vendor, "company_no": company, "bank_no": bank,
            "check_date": ts(date), "check_amount": money(amount), "cleared_bank": cleared, "void": void}


def test_ach_address_comes_from_the_vendor_unless_contact_based(spark):
    t = catalog(spark,
                vendor=[{"vendor_id": 1, "company_id": "1", "class_1id": "ACH"}],
                address=[address(1, city="X"), address(50, city="Y")],
                contacts=[{"id": 500, "address_id": 50, "last_name": "L"}],
                vendor_ach_contacts=[{"vendor_id": 1, "contact_id": 500}])
    assert payables.remit_address(t).collect()[0].city == "X"
    assert payables.remit_address_from_contact(t).collect()[0].city == "Y"


def test_ach_vendor_without_contact_row_gets_null_address_fields(spark):
    t = catalog(spark,
                vendor=[{"vendor_id": 1, "company_id": "1", "class_1id": "ach "}],
                address=[address(1)],
                payments=[payment(1, 10, "2025-02-01 00:00:00")])
    row = payables.vendor_payables_extract(t, 2025, 1).collect()[0]
    assert [row[c] for c in payables.ADDRESS_FIELDS] == [None] * 6
    assert (row.name, row.email_address, row.payment_method) == ("NAME 1", "v1@example.com", "ACH")


def test_blank_first_line_promotes_the_second(spark):
    t = catalog(spark, vendor=[{"vendor_id": 1, "class_1id": "Check"}],
                address=[address(1, line1="  ", line2="SUITE 1")])
    row = payables.remit_address(t).collect()[0]
    assert (row.address_1, row.address_2) == ("SUITE 1", "SUITE 1")


def test_totals_include_void_and_other_banks_but_eligibility_needs_a_live_payment(spark):
    base = dict(vendor=[{"vendor_id": 1, "company_id": "1", "class_1id": "Check"}], address=[address(1)])
    year = [payment(1, 100, "2025-03-01 00:00:00", bank=1, void="Y"),
            payment(1, 50, "2025-04-01 00:00:00", bank=2)]
    earlier = [payment(1, 7, "2024-03-01 00:00:00", bank=1, cleared="N")]
    row = payables.vendor_payables_extract(catalog(spark, payments=year + earlier, **base)).collect()
    assert [(r.payment_count, r.amount) for r in row] == [(2, money(150))]
    assert payables.vendor_payables_extract(catalog(spark, payments=year, **base)).collect() == []


def _orders(customer, contact, n, start_no, date="2026-03-01 10:00:00", **extra):
    return [dict({"order_no": start_no + i, "customer_id": customer, "contact_id": contact,
                  "order_date": ts(date), "date_created": ts(date), "projected_order": "N"}, **extra)
            for i in range(n)]


def test_ties_go_to_the_lowest_contact_ids(spark):
    contacts = [{"id": c, "address_id": 1, "first_name": "F", "last_name": f"L{c}", "delete_flag": "N"}
                for c in range(10, 16)]
    orders = [o for c in range(10, 16) for o in _orders(1, c, 2, c * 100)]
    t = catalog(spark, oe_hdr=orders, contacts=contacts, address=[address(1)])
    got = customers.top_contacts(t, "1", "2026-07-01 00:00:00").collect()
    assert [(r.contact_id, r.contact_rank) for r in got] == [(c, c - 9) for c in range(10, 15)]


def test_cancelled_orders_count_but_projected_and_contactless_do_not(spark):
    contacts = [{"id": 10, "address_id": 1, "last_name": "L", "delete_flag": "N"}]
    orders = (_orders(1, 10, 1, 1, cancel_flag="Y") + _orders(1, 10, 1, 2, projected_order="Y")
              + _orders(1, None, 1, 3))
    t = catalog(spark, oe_hdr=orders, contacts=contacts, address=[address(1)])
    got = customers.contact_order_counts(t, " 1 , ,1", "2026-07-01 00:00:00").collect()
    assert [(r.contact_id, r.order_count) for r in got] == [(10, 1)]


def test_trailing_year_includes_exactly_one_year_back(spark):
    contacts = [{"id": 10, "address_id": 1, "last_name": "L", "delete_flag": "N"}]
    orders = (_orders(1, 10, 1, 1, date="2025-07-01 00:00:00")
              + _orders(1, 10, 1, 2, date="2025-06-30 23:59:59"))
    t = catalog(spark, oe_hdr=orders, contacts=contacts, address=[address(1)])
    got = customers.contact_order_counts(t, "1", "2026-07-01 00:00:00").collect()
    assert [r.order_count for r in got] == [1]


def _count_tables(pairs, created="2000-06-01 12:00:00"):
    hdr, acc = [], []
    for i, (edited, counted) in enumerate(pairs):
        hdr.append({"cycle_count_hdr_uid": i, "cycle_count_no": 100 + i,
                    "cycle_count_loc_criteria_uid": 5, "date_created": ts("2000-05-01 00:00:00")})
        acc.append({"cycle_count_hdr_uid": i, "adjustment_number": None if i else 77,
                    "items_on_count": counted, "edited_items_on_count": edited,
                    "date_created": ts(created)})
    return dict(cycle_count_hdr=hdr, cycle_count_accuracy=acc,
                cycle_count_loc_criteria=[{"cycle_count_loc_criteria_uid": 5, "location_id": 5}])


def test_total_accuracy_is_a_ratio_of_sums(spark):
    t = catalog(spark, **_count_tables([(1, 10), (45, 90)]))
    got = sorted(counts.cycle_count_accuracy(t, "2000-01-01", "2000-12-31", 5).collect(),
                 key=lambda r: r.cycle_count_number)
    assert [(r.accuracy_pct, r.total_accuracy_pct) for r in got] == [(90.0, 54.0), (50.0, 54.0)]
    assert [r.adjustment_number for r in got] == ["77", "Approved"]


def test_null_edits_are_skipped_and_zero_counts_give_null(spark):
    t = catalog(spark, **_count_tables([(None, 10), (5, 10), (0, 0)]))
    got = sorted(counts.cycle_count_accuracy(t, "2000-01-01", "2000-12-31", 5).collect(),
                 key=lambda r: r.cycle_count_number)
    assert [r.accuracy_pct for r in got] == [None, 50.0, None]
    assert {r.total_accuracy_pct for r in got} == {75.0}


def test_results_late_on_the_end_date_are_kept_with_the_header_date(spark):
    t = catalog(spark, **_count_tables([(1, 10)], created="2000-12-31 23:59:59"))
    got = counts.cycle_count_accuracy(t, "2000-01-01", "2000-12-31", 5).collect()
    assert [r.adjustment_date for r in got] == [ts("2000-05-01 00:00:00")]


def test_reversals_count_repeated_rows_and_skip_void_and_unflagged_payments(spark):
    def pay(vendor, date, amount, void="N"):
        return {"check_no": 1, "vendor_id": vendor, "check_date": ts(date), "check_amount": money(amount),
                "void": void}
    rows = [pay(1, "2024-02-01 00:00:00", 100), pay(1, "2024-03-01 00:00:00", -40),
            pay(1, "2024-03-01 00:00:00", -40), pay(1, "2024-04-01 00:00:00", 10),
            pay(1, "2024-05-01 00:00:00", -500, void="Y"), pay(1, "2024-05-01 00:00:00", -7, void=None),
            # A year without reversals and a vendor with no vendor row.
            pay(1, "2025-01-01 00:00:00", 5), pay(99, "2023-06-01 00:00:00", -1)]
    t = catalog(spark, payments=rows)
    got = sorted(tuple(r) for r in payables.vendor_payment_reversals(t).collect())
    assert got == [(1, 2024, 4, 2, money(-80), 0.5), (99, 2023, 1, 1, money(-1), 1.0)]

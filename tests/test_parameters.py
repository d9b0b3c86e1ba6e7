"""Report parameters: times, lists of ids and values in SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import catalog, live_header, live_item, live_line, money, ts
from ledgerlens import cli
from ledgerlens.functions.columns import entry_window, listed_ids, moment, moment_of_text
from ledgerlens.plans import customers, sourcing, usage


def _one(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize("value, want", [
    ("2016-1-01", "2016-01-01 00:00:00"), ("2016-12-1 7:05", "2016-12-01 07:05:00"), ("2026-07-01T00:00:00", "2026-07-01 00:00:00"),
    ("2026-07-01 23:59:59.5", "2026-07-01 23:59:59.500000"), (dt.date(2025, 12, 2), "2025-12-02 00:00:00"),
    (dt.datetime(2025, 12, 2, 3), "2025-12-02 03:00:00")])
def test_times_as_parameters(spark, value, want):
    assert _one(spark, moment(value)) == ts(want)


@pytest.mark.parametrize("value", ["", "soon", "2016-13-01", "2016-02-30", "01/02/2016", "2016-1-01x"])
def test_bad_times_raise_an_error(value):
    with pytest.raises(ValueError):
        moment(value)


def test_times_in_a_text_column(spark):
    rows = spark.createDataFrame([("2016-1-01",), (" 2016-01-02 03:04:05 ",), (None,)], "at string")
    assert [r[0] for r in rows.select(moment_of_text("at")).collect()] == [ts("2016-01-01"), ts("2016-01-02 03:04:05"), None]
    with pytest.raises(Exception, match="not a date or time: last week"):
        spark.createDataFrame([("last week",)], "at string").select(moment_of_text("at")).collect()


def test_reports_run_up_to_now_by_default(spark):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    day = dt.timedelta(days=1)
    headers = {1: now - 3 * day, 2: now - 400 * day, 3: now + 5 * day}
    t = catalog(spark, oe_hdr=[live_header(k, at.isoformat(), customer_id=7) for k, at in headers.items()],
                oe_line=[live_line(k, k) for k in headers], contacts=[{"id": 10, "address_id": 1, "last_name": "Doe", "delete_flag": "N"}],
                address=[{"id": 1, "name": "A", "delete_flag": "N"}],
                inv_mast=[live_item(k, discontinued_date=now + (k - 2) * day) for k in headers],
                inv_loc=[{"inv_mast_uid": k, "location_id": 1, "delete_flag": "N"} for k in headers],
                inventory_supplier=[{"inventory_supplier_uid": k, "inv_mast_uid": k, "supplier_id": 1, "delete_flag": "N"} for k in headers],
                inventory_supplier_x_loc=[{"inventory_supplier_uid": k, "location_id": 1, "primary_supplier": "Y"} for k in headers])
    assert [r.order_count for r in customers.top_contacts(t, None).collect()] == [1]
    assert {r.inv_mast_uid for r in usage.items_used_in_window(t, now - 10 * day).collect()} == {1}
    assert {r.item_id for r in sourcing.discount_groups_all_items(t).collect()} == {"ITEM-3"}


def test_the_window_up_to_now_reaches_the_scan(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/oe_hdr.parquet").where(entry_window("date_created", F.localtimestamp() - F.expr("INTERVAL 10 YEARS")))
    plan = orders._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date_created,20" in plan and "LessThanOrEqual(date_created,20" in plan, plan


def _orders(spark):
    return catalog(spark, oe_hdr=[live_header(k, "2026-01-01", customer_id=k % 500) for k in range(2000)],
                   contacts=[{"id": 10, "address_id": 1, "last_name": "Doe", "delete_flag": "N"}],
                   address=[{"id": 1, "name": "A", "delete_flag": "N"}])


def test_a_long_list_of_customers_is_a_table(spark):
    t, as_of = _orders(spark), "2026-07-01"
    ids = spark.range(100, 100_100).select("id")
    got = customers.top_contacts(t, ids, as_of).collect()
    assert [r.customer_id for r in got] == list(range(100, 500)) and {r.order_count for r in got} == {4}
    text = spark.createDataFrame([(" 3, 4,,3",), (None,), ("",), ("9",)], "customers string")
    assert [r.customer_id for r in customers.top_contacts(t, text, as_of).collect()] == [3, 4, 9]
    assert customers.top_contacts(t, "3, 4,,3,9", as_of).collect() == customers.top_contacts(t, text, as_of).collect()
    with pytest.raises(Exception, match="not an id: x7"):
        listed_ids(spark.createDataFrame([("1,x7",)], "customers string")).collect()


def test_sql_parameters_are_values_and_never_sql(spark, scratch):
    folder = f"{scratch}/data"
    rows = catalog(spark, vendor=[{"vendor_id": k, "company_id": name} for k, name in enumerate(["O'Hara", "x' OR '1'='1", "B"])])
    rows["vendor"].write.parquet(f"{folder}/vendor.parquet")
    for number, (value, want) in enumerate([("O'Hara", [0]), ("x' OR '1'='1", [1]), ("' OR 1=1 --", [])]):
        out = f"{scratch}/out{number}"
        assert cli.main(["sql", "SELECT vendor_id FROM vendor WHERE company_id = :name AND vendor_id < :most", "--data", folder,
                         "--out", out, "--param", f"name={value}", "--param", "most=5"]) == 0
        assert [r[0] for r in spark.read.parquet(out).collect()] == want

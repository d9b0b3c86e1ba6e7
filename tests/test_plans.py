"""Plan shape: no Python in the reports, no pair-producing joins, filters at the scan."""

from __future__ import annotations

import re

import pytest

from helpers import job_for
from ledgerlens.plans import payables, planning, products, sourcing, usage
from ledgerlens.plans.reference import reference_sql_names

BATCH = [n for n in reference_sql_names() if not n.startswith(("stream_", "ingest_"))]
BATCH += ["approx_distinct_customers_per_item", "approx_order_quantity_quantiles",
          "items_per_location_all_pairs"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_and_no_pairing_joins(spark, sf0001, name):
    plan = physical_plan(job_for(name)(spark, sf0001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name} uses {operator}"


@pytest.mark.parametrize("name, fragment", [
    ("vendor_payment_totals", "GreaterThanOrEqual(check_date"),
    ("discount_groups_by_location_supplier", "EqualTo(location_id,13)"),
    ("items_per_location_sheet", "EqualTo(supplier_id,200000)"),
    ("serialized_items_report", "In(product_group_id"),
    ("top_contacts_per_customer", "In(customer_id"),
    ("hub_item_status", "EqualTo(delete_flag,N)"),
    ("vendor_payment_reversals", "Not(EqualTo(void,Y))"),
    ("items_sold_below_cost", "GreaterThanOrEqual(date_created"),
])
def test_filters_reach_the_parquet_scan(spark, sf0001, name, fragment):
    plan = physical_plan(job_for(name)(spark, sf0001))
    assert fragment in plan, plan


def test_scans_read_only_the_columns_they_need(spark, sf0001):
    plan = physical_plan(job_for("vendor_payment_totals")(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = scan.split("ReadSchema: ")[1]
    assert "check_no" not in read and "currency_id" not in read


@pytest.mark.parametrize("name", ["top_contacts_all_customers", "customer_top_items",
                                  "top_contacts_per_customer"])
def test_top_n_is_limited_before_the_shuffle(spark, sf0001, name):
    plan = physical_plan(job_for(name)(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan, plan


@pytest.mark.parametrize("name", ["item_last_live_order", "approx_distinct_customers_per_item",
                                  "vendor_payment_totals", "audit_payments_unknown_vendor",
                                  "items_sold_below_cost", "vendor_payment_reversals"])
def test_large_inputs_are_combined_before_the_shuffle(spark, sf0001, name):
    plan = physical_plan(job_for(name)(spark, sf0001))
    assert "partial_" in plan or "HashAggregate(keys=[inv_mast_uid, customer_id], functions=[]" in plan, plan


def test_lines_meet_the_item_costs_already_summed_per_item_and_price(spark, sf0001):
    plan = physical_plan(job_for("items_sold_below_cost")(spark, sf0001))
    assert "partial_count(1)" in plan, plan
    assert re.search(r"keys=\[inv_mast_uid(#\d+L?)?, unit_price(#\d+)?\]", plan), plan


@pytest.mark.parametrize("name", ["stock_value_by_location", "stock_below_minimum", "stock_above_maximum"])
def test_first_matches_are_not_sorted_for(spark, sf0001, name):
    assert "SortAggregate" not in physical_plan(job_for(name)(spark, sf0001))


def test_the_payables_extract_reads_payments_and_vendors_once(spark, sf0001):
    plan = physical_plan(payables.vendor_payables_extract(payables.Catalog(spark, sf0001)))
    scans = re.findall(r"FileScan parquet.*?/(\w+)\.parquet\]", plan)
    assert sorted(scans) == ["address", "payments", "vendor", "vendor_ach_contacts"], plan


def test_lines_are_summed_per_item_and_month_before_they_meet_the_items(spark, sf0001):
    """Sums per item and month would be nearly as many as the lines: lines meet their items first, and a task keeps a row a month."""
    plan = re.sub(r"#\d+L?", "", physical_plan(job_for("order_line_value_by_month")(spark, sf0001)))
    assert re.search(r"partial_count\(1\)", plan) and "keys=[inv_mast_uid" not in plan, plan
    assert "ShuffledHashJoin [inv_mast_uid, part]" in plan, plan


@pytest.fixture
def whole_plan(spark, monkeypatch):
    """Plan of a job as for tables too large to broadcast, with the steps before its checkpoints."""
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df, eager=True: df)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield lambda job, root: re.sub(r"#\d+L?", "", physical_plan(job(spark, root)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_meet_odd_prices_by_item_and_price(whole_plan, sf0001):
    plan = whole_plan(products.run_misplaced_price_points, sf0001)
    assert "ShuffledHashJoin [inv_mast_uid, unit_price]" in plan, plan


@pytest.mark.parametrize("job", [usage.run_item_usage_by_year, usage.run_order_line_value_by_month,
                                 planning.run_item_demand_forecast])
def test_lines_are_not_sorted_to_meet_their_headers(whole_plan, sf0001, job):
    plan = whole_plan(job, sf0001)
    assert "ShuffledHashJoin [order_no]" in plan and "SortMergeJoin [order_no]" not in plan, plan


@pytest.mark.parametrize("job", [usage.run_order_line_value_by_month, planning.run_item_demand_forecast])
def test_lines_of_an_item_are_put_side_by_side_before_they_are_summed(whole_plan, sf0001, job):
    plan = whole_plan(job, sf0001)
    assert plan.rindex("partial_sum") < plan.index("ShuffledHashJoin [inv_mast_uid, part]"), plan
    assert "SortMergeJoin" not in plan, plan


def test_sourcing_rows_are_not_sorted_to_meet_their_stock(whole_plan, sf0001):
    plan = whole_plan(sourcing.run_discount_groups_all_items, sf0001)
    assert "ShuffledHashJoin [inv_mast_uid, location_id]" in plan, plan


def test_price_sheets_are_not_sorted_to_meet_their_stock(whole_plan, sf0001):
    plan = whole_plan(sourcing.run_items_per_location_all_pairs, sf0001)
    assert "ShuffledHashJoin [inv_mast_uid, location_id]" in plan, plan
    assert "SortMergeJoin [inv_mast_uid, location_id]" not in plan, plan

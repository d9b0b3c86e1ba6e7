"""The command line lists reports and runs one with parameters."""

from __future__ import annotations

from ledgerlens import cli
from ledgerlens.plans import customers
from ledgerlens.sources.catalog import Catalog


def test_lists_every_report_family(capsys):
    assert cli.main(["list"]) == 0
    names = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"stale_items_report", "top_contacts", "audit_flag_values", "substitute_groups"} <= names


def test_runs_a_report_with_parameters(spark, sf001, scratch):
    out = f"{scratch}/top"
    assert cli.main(["run", "top_contacts", "--data", sf001, "--out", out,
                     "--param", "customers=1000000,1000001", "--param", "as_of=2026-07-01T00:00:00",
                     "--param", "n=3"]) == 0
    expected = customers.top_contacts(Catalog(spark, sf001), [1000000, 1000001], "2026-07-01 00:00:00", 3)
    assert sorted(spark.read.parquet(out).collect()) == sorted(expected.collect())


def test_csv_hand_over_uses_display_labels(spark, sf001, scratch):
    import glob
    out = f"{scratch}/stale"
    assert cli.main(["run", "stale_items_report", "--data", sf001, "--out", out, "--format", "csv"]) == 0
    header = open(sorted(glob.glob(f"{out}/part-*.csv"))[0]).readline().strip()
    assert header == "inv_mast_uid,item_id,Date Created,Product Type,Latest Order"


def test_sql_runs_over_the_tables_as_views(spark, sf001, scratch):
    out = f"{scratch}/q"
    query = "SELECT vendor_id, count(*) AS n FROM payments WHERE cleared_bank = 'Y' GROUP BY vendor_id"
    assert cli.main(["sql", query, "--data", sf001, "--out", out]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in Catalog(spark, sf001)["payments"].where("cleared_bank = 'Y'")
                  .groupBy("vendor_id").count().collect())
    assert got == want


def test_a_report_runs_over_a_view_of_the_callers_own(spark, sf001, scratch):
    t, out = Catalog(spark, sf001), f"{scratch}/view"
    t["oe_hdr"].where("customer_id = 1000000").createOrReplaceTempView("one_customer")
    assert cli.main(["run", "top_contacts_all_customers", "--data", sf001, "--out", out, "--format", "csv",
                     "--from", "oe_hdr=one_customer", "--param", "as_of=2026-7-1"]) == 0
    got = spark.read.option("header", True).csv(out)
    assert got.columns == ["customer_id", "name", "contact_id", "first_name", "last_name", "OrderCount", "ContactRank"]
    want = customers.top_contacts(t, [1000000], "2026-07-01").collect()
    assert sorted(int(r.contact_id) for r in got.collect()) == sorted(r.contact_id for r in want) and want

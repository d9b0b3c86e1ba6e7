"""Stored tables: joins without a shuffle, searches that reach the scan, versions and loads."""

from __future__ import annotations

import re

import pytest

from builders import catalog, live_header, live_item, live_line, money
from ledgerlens.plans import sourcing, usage
from ledgerlens.session import run_id
from ledgerlens.sources import ingest, layout, storage
from ledgerlens.sources.catalog import Catalog


@pytest.fixture()
def database() -> str:
    return f"stored_{run_id()}"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_join_headers_without_a_shuffle(spark, sf001, database):
    files = Catalog(spark, sf001)
    stored = layout.store_all(files, database, ["oe_line", "oe_hdr"], buckets=8)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange" in _plan(usage.live_line_facts(files))
        plan = _plan(usage.live_line_facts(stored))
        assert "ShuffledHashJoin" in plan and "Exchange" not in plan, plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert usage.live_line_facts(stored).exceptAll(usage.live_line_facts(files)).count() == 0
    assert stored["oe_line"].count() == files["oe_line"].count()


def test_item_search_reaches_the_scan_and_matches_as_before(spark, database):
    ids = {1: "acmx 7", 2: "ACMX 7  ", 3: " ACMX 7", 4: "ACMX 70", 5: "Ünit", 6: "ÜNIT "}
    t = catalog(spark, inv_mast=[live_item(uid, item_id) for uid, item_id in ids.items()],
                oe_hdr=[live_header(1, "2026-01-01 00:00:00")], oe_line=[live_line(1, uid, uid, uid) for uid in ids])
    stored = layout.store_all(t, database, ["inv_mast", "oe_hdr", "oe_line"], buckets=2)
    for value, found in (("ACMX 7 ", 2), (" acmx 7", 1), ("ünit", 2), ("ACMX", 0)):
        rows = usage.item_order_history(stored, value)
        assert rows.count() == usage.item_order_history(t, value).count() == found
        assert re.search(r"PushedFilters: \[[^]]*EqualTo\(item_id_key," + re.escape(value.rstrip(" ").upper()), _plan(rows))
    plan = _plan(sourcing.discount_groups_by_item(stored.with_table("inv_loc", t["inv_loc"]).with_table(
        "inventory_supplier", t["inventory_supplier"]).with_table("inventory_supplier_x_loc", t["inventory_supplier_x_loc"]), "ACMX 7"))
    assert "EqualTo(item_id_key,ACMX 7)" in plan


def test_a_new_version_replaces_the_old_one_for_readers(spark, database):
    first = catalog(spark, oe_hdr=[live_header(1, "2026-01-01 00:00:00")])["oe_hdr"]
    second = catalog(spark, oe_hdr=[live_header(k, "2026-01-01 00:00:00") for k in (2, 3)])["oe_hdr"]
    layout.store(first, database, "oe_hdr", 2)
    assert [r.order_no for r in layout.store(second, database, "oe_hdr", 2).orderBy("order_no").collect()] == [2, 3]
    assert layout.store(second.limit(0), database, "oe_hdr", 2).count() == 0


def test_a_load_is_stored_once(spark, sf0001, scratch, database):
    source = f"{sf0001}/oe_line.parquet"
    for _ in range(2):
        loaded = ingest.load_order_lines(spark, source, f"{scratch}/tables")
        stored = loaded.store(database, "oe_line", buckets=4)
        assert stored.exceptAll(loaded.clean).count() == 0 and stored.count() == loaded.clean.count()
    versions = [t.name for t in spark.catalog.listTables(database) if t.name.startswith("oe_line_")]
    assert len(versions) == 1


def test_tasks_check_the_files_of_a_large_folder(spark, scratch):
    rows = catalog(spark, payments=[{"check_no": k, "vendor_id": 1, "check_amount": money(k)} for k in range(900)])["payments"]
    rows.repartition(900).write.parquet(f"{scratch}/many")
    assert ingest.checked_read(spark, "payments", f"{scratch}/many").count() == 900
    rows.drop("void", "bank_no").limit(1).write.mode("append").parquet(f"{scratch}/many")
    with pytest.raises(ingest.SchemaMismatch, match="lacks columns bank_no, void"):
        ingest.checked_read(spark, "payments", f"{scratch}/many")


def test_footers_are_checked_where_only_spark_knows_the_files(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/plain")
    files = [re.sub("^file:/+", "viewfs:///", path) for path, _, _ in storage.data_files(spark, f"{scratch}/plain")]
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystem")
    top = scratch.split("/")[1]
    conf.set(f"fs.viewfs.mounttable.default.link./{top}", f"file:///{top}")
    faulty = storage.files_lacking(spark, files, ["id", "name"])
    assert sorted(missing for _, missing in faulty) == [["name"]] * len(files)
    assert storage.files_lacking(spark, files, ["id"]) == []

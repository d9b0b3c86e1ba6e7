"""Loads, running totals and extracts: reruns, resumes and exact round trips."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans.reference import reference_sql
from ledgerlens.sources import ingest
from ledgerlens.sources.catalog import Catalog
from ledgerlens.sources.export import read_extract, write_extract
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.streaming import totals

from builders import catalog, live_header, live_item, live_line
from helpers import assert_same_rows, duckdb_rows


def test_order_line_load_quarantines_and_reruns_without_writing(spark, odd, scratch):
    source = f"{odd}/oe_line.parquet"
    first = ingest.load_order_lines(spark, source, scratch)
    raw = spark.read.parquet(source)
    usable = raw.where("inv_mast_uid IS NOT NULL AND qty_ordered IS NOT NULL")
    assert first.clean.count() == usable.distinct().count()
    assert first.clean.groupBy("order_no", "line_no").count().where("count > 1").count() == 0
    reasons = {r.reason: r["count"] for r in first.quarantine.groupBy("reason").count().collect()}
    assert sum(reasons.values()) == raw.count() - usable.count()
    assert set(reasons) <= {"no_item", "no_qty"}
    again = ingest.load_order_lines(spark, source, scratch)
    assert again.location == first.location


def test_stopped_load_is_not_published_and_the_rerun_completes(spark, sf0001, scratch):
    from ledgerlens.sources import storage
    source = f"{sf0001}/payments.parquet"
    key = storage.fingerprint(spark, source, salt="payments")
    # what a load stopped half-way leaves behind: an attempt folder, no marker
    stale = f"{scratch}/payments/{key}/attempt-stopped/clean"
    spark.createDataFrame([(1,)], "check_no bigint").write.parquet(stale)
    done = ingest.load_payments(spark, source, scratch)
    assert not done.location.endswith("attempt-stopped")
    expected = spark.read.parquet(source).where("bank_no IS NOT NULL").distinct()
    assert sorted(done.clean.collect()) == sorted(expected.collect())
    assert ingest.load_payments(spark, source, scratch).location == done.location


def test_files_with_another_schema_are_rejected(spark, scratch):
    bad = f"{scratch}/bad_lines"
    spark.createDataFrame([(1, "x")], "order_no bigint, line_no string").write.parquet(bad)
    with pytest.raises(ingest.SchemaMismatch):
        ingest.load_order_lines(spark, bad, f"{scratch}/out")


def test_item_master_with_a_repeated_uid_fails_and_writes_nothing(spark, scratch):
    src = f"{scratch}/items"
    rows = [(1, "A"), (1, "B"), (2, None)]
    df = spark.createDataFrame(rows, "inv_mast_uid bigint, item_id string")
    full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS["inv_mast"].fields])
    full.write.parquet(src)
    with pytest.raises(ingest.ValidationFailed, match="repeated"):
        ingest.load_item_master(spark, src, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def _split_into_files(spark, source, folder, parts):
    staged = f"{folder}/staged"
    spark.read.parquet(source).repartition(parts).write.parquet(staged)
    return sorted(glob.glob(f"{staged}/part-*.parquet"))


def test_stream_resumes_after_a_stop_without_double_counting(spark, sf001, scratch):
    files = _split_into_files(spark, f"{sf001}/payments.parquet", scratch, 4)
    watched = f"{scratch}/arriving"
    os.makedirs(watched)
    state = f"{scratch}/state"
    for f in files[:2]:
        shutil.copy(f, watched)
    totals.follow_vendor_cleared_totals(spark, sf001, state, source=watched)
    for f in files[2:]:
        shutil.copy(f, watched)
    # run twice over the complete folder: the second run must change nothing
    totals.follow_vendor_cleared_totals(spark, sf001, state, source=watched, max_files_per_trigger=1)
    result = totals.follow_vendor_cleared_totals(spark, sf001, state, source=watched)
    assert_same_rows(result.collect(), duckdb_rows(sf001, reference_sql("stream_vendor_cleared_totals")))


def test_streamed_item_totals_equal_the_batch_report(spark, sf001, scratch):
    files = _split_into_files(spark, f"{sf001}/oe_line.parquet", scratch, 3)
    watched = f"{scratch}/arriving"
    os.makedirs(watched)
    for f in files:
        shutil.copy(f, watched)
    result = totals.follow_item_latest_live_order(spark, sf001, f"{scratch}/state", source=watched,
                                                  max_files_per_trigger=1)
    from ledgerlens.plans import usage
    batch = usage.item_last_live_order(Catalog(spark, sf001)).drop("item_id")
    assert sorted(result.collect()) == sorted(batch.collect())


def test_contact_month_counts_stream(spark, odd, scratch):
    result = totals.follow_contact_order_counts(spark, odd, f"{scratch}/state")
    assert_same_rows(result.collect(), duckdb_rows(odd, reference_sql("stream_contact_order_counts")))


def test_extract_keeps_blank_padded_and_null_text(spark, scratch):
    # made-up address lines, including a tab and padded values
    rows = [(1, "", " a ", None), (2, None, "\t", "x,y"), (3, '"q"', "  ", "")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string")
    labels = {"a": "Address 1", "b": "Zip/Postal Code"}
    write_extract(df, f"{scratch}/out", labels)
    header = open(glob.glob(f"{scratch}/out/part-*.csv")[0]).readline().strip()
    assert header == "id,Address 1,Zip/Postal Code,c"
    back = read_extract(spark, f"{scratch}/out", df.schema, labels)
    assert sorted(back.collect()) == sorted(df.collect())


def test_compacted_table_keeps_the_latest_values(spark, sf001, scratch):
    from ledgerlens.streaming.tables import RunningTotalTable
    files = _split_into_files(spark, f"{sf001}/oe_hdr.parquet", scratch, 4)
    watched = f"{scratch}/arriving"
    os.makedirs(watched)
    state = f"{scratch}/state"
    for f in files:
        shutil.copy(f, watched)
        totals.follow_contact_order_counts(spark, sf001, state, source=watched)
    folder = glob.glob(f"{state}/contact_order_counts/*/*/table")[0]
    table = RunningTotalTable(spark, folder, ["customer_id", "contact_id", "month"],
                              totals.CONTACT_MONTH_SCHEMA)
    before = sorted(table.current().collect())
    table.compact(force=True)
    assert glob.glob(f"{folder}/snapshot=*/_COMMITTED")
    assert sorted(table.current().collect()) == before
    assert_same_rows(before, duckdb_rows(sf001, reference_sql("stream_contact_order_counts")))


def test_stale_item_job_writes_the_labelled_extract(spark, sf001):
    from ledgerlens.plans import usage
    from ledgerlens.session import shared_dir
    rows = usage.run_stale_items_report(spark, sf001)
    expected = usage.stale_items_report(Catalog(spark, sf001))
    assert rows.collect() == expected.collect()
    written = sorted(glob.glob(f"{shared_dir(spark)}/extracts/stale_items/*/part-*.csv"))
    header = open(written[-1]).readline().strip()
    assert header == "inv_mast_uid,item_id,Date Created,Product Type,Latest Order"


def test_payables_job_writes_display_labels_and_keeps_blank_text(spark, odd):
    from ledgerlens.plans import payables
    from ledgerlens.session import shared_dir
    rows = payables.run_vendor_payables_extract(spark, odd)
    expected = payables.vendor_payables_extract(Catalog(spark, odd))
    assert rows.collect() == expected.collect()
    written = sorted(glob.glob(f"{shared_dir(spark)}/extracts/vendor_payables/*/part-*.csv"))
    header = open(written[-1]).readline().strip().split(",")
    assert header[:3] == ["Vendor ID", "Name", "Address 1"] and "Zip/Postal Code" in header


def test_quantity_of_stale_items_covers_all_their_live_lines(spark, sf001):
    from ledgerlens.plans import usage
    t = Catalog(spark, sf001)
    got = {r.inv_mast_uid: r.qty_ordered for r in usage.item_quantity_ordered(t, stale=True).collect()}
    stale = {r.inv_mast_uid for r in usage.stale_items_report(t).collect()}
    assert set(got) == stale
    lines = usage.live_order_lines(t).groupBy("inv_mast_uid").agg(F.sum("qty_ordered").alias("q"))
    exact = {r.inv_mast_uid: r.q for r in lines.collect() if r.inv_mast_uid in stale}
    assert got == exact


def test_a_file_missing_a_column_is_rejected(spark, sf0001, scratch):
    src = f"{scratch}/lines"
    lines = spark.read.parquet(f"{sf0001}/oe_line.parquet")
    lines.limit(5).write.parquet(f"{src}/part=a")
    lines.limit(5).drop("disposition").write.parquet(f"{src}/part=b")
    with pytest.raises(ingest.SchemaMismatch, match="lacks columns disposition"):
        ingest.load_order_lines(spark, src, f"{scratch}/out")


def test_running_total_keeps_up_on_a_trigger(spark, sf001, scratch):
    files = _split_into_files(spark, f"{sf001}/payments.parquet", scratch, 3)
    watched = f"{scratch}/arriving"
    os.makedirs(watched)
    shutil.copy(files[0], watched)
    job = totals.vendor_cleared_totals_job(spark, sf001, f"{scratch}/state", source=watched)
    query = job.start(processing_time="1 second")
    try:
        query.processAllAvailable()
        for f in files[1:]:
            # land each file under a hidden name first, so the stream never sees it half written
            hidden = os.path.join(watched, "." + os.path.basename(f))
            shutil.copy(f, hidden)
            os.rename(hidden, os.path.join(watched, os.path.basename(f)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.current().collect(), duckdb_rows(sf001, reference_sql("stream_vendor_cleared_totals")))


def test_a_replaced_file_is_read_again_in_full(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/payments.parquet").coalesce(1)
    os.makedirs(f"{scratch}/extract")
    for part, count in (("few", 5), ("all", 10**9)):
        rows.limit(count).coalesce(1).write.parquet(f"{scratch}/{part}")
        shutil.copy(glob.glob(f"{scratch}/{part}/part-*.parquet")[0], f"{scratch}/extract/payments.parquet")
        result = totals.follow_vendor_cleared_totals(spark, f"{scratch}/extract", f"{scratch}/state")
    assert_same_rows(result.collect(), duckdb_rows(sf001, reference_sql("stream_vendor_cleared_totals")))


def test_headers_count_as_they_stand_when_totals_are_read(spark, scratch):
    t = catalog(spark, inv_mast=[live_item(1)], oe_line=[live_line(7, 1), live_line(8, 1)])
    for name in ("inv_mast", "oe_line"):
        t[name].write.parquet(f"{scratch}/{name}.parquet")
    late = {"order_no": 8, "created": "2026-02-01 00:00:00"}
    seen = []
    for number, headers in enumerate([[], [live_header(**late)], [live_header(**late, cancel_flag="Y")]]):
        root = f"{scratch}/{number}"
        rows = [live_header(7, "2026-01-01 00:00:00"), *headers]
        catalog(spark, oe_hdr=rows)["oe_hdr"].write.parquet(f"{root}/oe_hdr.parquet")
        t["inv_mast"].write.parquet(f"{root}/inv_mast.parquet")
        result = totals.follow_item_latest_live_order(spark, root, f"{scratch}/state", source=f"{scratch}/oe_line.parquet")
        seen += [(r.last_order_created.month, r.live_lines) for r in result.collect()]
    assert seen == [(1, 1), (2, 2), (1, 1)]

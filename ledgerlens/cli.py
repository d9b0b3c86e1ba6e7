"""Command line: run one report over a folder of extract tables.

    python -m ledgerlens list
    python -m ledgerlens sql "SELECT count(*) FROM payments WHERE bank_no = :bank" --param bank=1 --data /data/erp --out /shared/out/q
    python -m ledgerlens run stale_items_report --data /data/erp --out /shared/out/stale \\
        --param since=2024-01-01T00:00:00 --param as_of=2027-01-01T00:00:00 [--format csv]

Reports are the public functions of the plan modules that take a catalog;
audits may be named with or without their ``audit_`` prefix. Parameters are
passed as keyword arguments, and ``--from oe_hdr=erp.open_orders`` runs a report over a view
of your own in place of a table (integers are converted; lists are comma
separated). In SQL, ``:name`` stands for a parameter, whose value is never read as part of the
query. The result is written to a new folder; nothing is collected.
CSV output of the hand-over reports uses their display labels as headers.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlens.plans import audits, counts, customers, payables, planning, products, sourcing, substitutes, usage
from ledgerlens.session import build_session, size_for_input
from ledgerlens.sources import storage
from ledgerlens.sources.catalog import Catalog
from ledgerlens.sources.export import write_extract
from ledgerlens.sources.schemas import SCHEMAS

MODULES = [usage, customers, sourcing, payables, audits, substitutes, counts, planning, products]

# Reports handed over as files carry display labels in CSV headers.
DISPLAY_LABELS = {
    "stale_items_report": usage.STALE_ITEM_LABELS,
    "vendor_payables_extract": payables.EXTRACT_LABELS,
    "cycle_count_accuracy": counts.ACCURACY_LABELS,
    "item_substitutes_report": sourcing.SUBSTITUTE_LABELS,
    "top_contacts": customers.TOP_CONTACT_LABELS,
    "top_contacts_all_customers": customers.TOP_CONTACT_LABELS,
}


def reports() -> dict[str, object]:
    """Report functions by name: public functions whose first parameter is ``t``."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params and params[0] == "t":
                found[f"audit_{name}" if module is audits else name] = fn
    return found


def _value(text: str):
    if "," in text:
        return [_value(v) for v in text.split(",") if v != ""]
    return _scalar(text)


def _scalar(text: str) -> int | str:
    try:
        return int(text)
    except ValueError:
        return text.replace("T", " ") if len(text) >= 19 and text[10] == "T" else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and write its result")
    run.add_argument("report")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--from", dest="source", action="append", default=[], metavar="TABLE=VIEW",
                     help="read a table from a view or table of the session catalog")
    sql = sub.add_parser("sql", help="run Spark SQL over the tables, registered as views")
    sql.add_argument("query")
    sql.add_argument("--data", required=True, help="folder holding <table>.parquet")
    sql.add_argument("--out", required=True, help="new folder for the result")
    sql.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    sql.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="value of :NAME in the query")
    args = parser.parse_args(argv)

    if args.command == "sql":
        spark = build_session()
        size_for_input(spark, storage.total_bytes(spark, args.data))
        catalog = Catalog(spark, args.data, check_schema=True)
        present = {name for name in SCHEMAS if storage.exists(spark, catalog.path(name))}
        catalog.register_views(sorted(present))
        params = {name: _scalar(value) for name, value in (p.split("=", 1) for p in args.param)}
        write_extract(spark.sql(args.query, args=params), args.out, fmt=args.format)
        return 0

    available = reports()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    name = args.report if args.report in available else f"audit_{args.report}"
    if name not in available:
        parser.error(f"unknown report {args.report!r}")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    size_for_input(spark, storage.total_bytes(spark, args.data))
    catalog = Catalog(spark, args.data, check_schema=True)
    for table, view in (s.split("=", 1) for s in args.source):
        catalog = catalog.with_table(table, spark.table(view))
    df = available[name](catalog, **{k: _value(v) for k, v in params.items()})
    labels = DISPLAY_LABELS.get(name) if args.format == "csv" else None
    write_extract(df, args.out, labels, fmt=args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())

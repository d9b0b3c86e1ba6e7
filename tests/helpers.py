"""Comparison helpers: run reference SQL in DuckDB and compare row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from ledgerlens.plans import audits, counts, customers, mart, payables, products, sourcing, substitutes, usage
from ledgerlens.sources import ingest
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.streaming import totals

JOB_MODULES = [usage, customers, sourcing, payables, audits, substitutes, counts, mart, products, ingest, totals]


def job_for(name: str):
    """The library job of a report name (audits drop their ``audit_`` prefix)."""
    candidates = [f"run_{name}"]
    if name.startswith("audit_"):
        candidates.append(f"run_{name[len('audit_'):]}")
    for module in JOB_MODULES:
        for candidate in candidates:
            if hasattr(module, candidate):
                return getattr(module, candidate)
    raise KeyError(name)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for table in SCHEMAS:
        path = f"{root}/{table}.parquet"
        try:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
        except duckdb.Error:
            continue
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, reference_rows, label: str = "") -> None:
    got, want = normalise(spark_rows), normalise(reference_rows)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"missing {missing}; unexpected {extra}")

"""Build small catalogs from hand-written rows for report tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.sources.catalog import Catalog
from ledgerlens.sources.schemas import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.0001"))


def catalog(spark, **tables) -> Catalog:
    """A catalog of the given rows (dicts); unlisted columns are NULL, unlisted tables empty."""
    frames = {}
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        unknown = {k for r in rows for k in r} - set(schema.fieldNames())
        if unknown:
            raise KeyError(f"{name}: unknown columns {unknown}")
        data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
        frames[name] = spark.createDataFrame(data, schema)
    return Catalog.from_frames(spark, frames)


def live_item(uid, item_id=None, **extra):
    row = {"inv_mast_uid": uid, "item_id": item_id or f"ITEM-{uid}", "delete_flag": "N",
           "date_created": ts("2010-01-01 08:00:00"), "product_type": "R"}
    row.update(extra)
    return row


def live_header(order_no, created, **extra):
    row = {"order_no": order_no, "customer_id": 1, "contact_id": 10, "order_date": ts(created),
           "date_created": ts(created), "projected_order": "N", "cancel_flag": "N", "delete_flag": "N"}
    row.update(extra)
    return row


def live_line(order_no, uid, line_no=1, qty=1, **extra):
    row = {"order_no": order_no, "line_no": line_no, "inv_mast_uid": uid, "qty_ordered": money(qty),
           "unit_price": money(2), "disposition": "B", "cancel_flag": "N", "delete_flag": "N"}
    row.update(extra)
    return row

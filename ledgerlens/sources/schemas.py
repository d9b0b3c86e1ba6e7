"""Declared schemas of the ERP extract tables.

Ids are 64-bit integers, flags are one-letter text that may be NULL or hold
unexpected letters, money and quantities are DECIMAL(19,4) and timestamps
carry no zone. Codes that look numeric (product groups, company numbers) stay
text. Reading with these schemas avoids inference and keeps types stable
across files.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
_TEXT = T.StringType()
_MONEY = T.DecimalType(19, 4)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "inv_mast": _schema(
        ("inv_mast_uid", _ID), ("item_id", _TEXT), ("item_desc", _TEXT),
        ("extended_desc", _TEXT), ("product_type", _TEXT), ("serialized", _TEXT),
        ("price1", _MONEY), ("price2", _MONEY), ("price3", _MONEY), ("price4", _MONEY),
        ("class_id2", _TEXT), ("class_id3", _TEXT), ("class_id4", _TEXT), ("class_id5", _TEXT),
        ("default_sales_discount_group", _TEXT), ("default_price_family_uid", _ID),
        ("date_created", _TS), ("discontinued_date", _TS), ("delete_flag", _TEXT),
    ),
    "inv_loc": _schema(
        ("inv_mast_uid", _ID), ("location_id", _ID), ("product_group_id", _TEXT),
        ("sales_discount_group", _TEXT), ("stockable", _TEXT), ("discontinued", _TEXT),
        ("inv_min", _MONEY), ("inv_max", _MONEY), ("qty_on_hand", _MONEY), ("delete_flag", _TEXT),
    ),
    "inventory_supplier": _schema(
        ("inventory_supplier_uid", _ID), ("inv_mast_uid", _ID), ("supplier_id", _ID),
        ("supplier_part_no", _TEXT), ("cost", _MONEY), ("delete_flag", _TEXT),
    ),
    "inventory_supplier_x_loc": _schema(
        ("inventory_supplier_uid", _ID), ("location_id", _ID), ("primary_supplier", _TEXT),
    ),
    "inv_sub": _schema(
        ("inv_mast_uid", _ID), ("sub_inv_mast_uid", _ID), ("sub_desc", _TEXT), ("delete_flag", _TEXT),
    ),
    "oe_hdr": _schema(
        ("order_no", _ID), ("customer_id", _ID), ("contact_id", _ID), ("order_date", _TS),
        ("date_created", _TS), ("projected_order", _TEXT), ("cancel_flag", _TEXT),
        ("delete_flag", _TEXT), ("po_no", _TEXT),
    ),
    "oe_line": _schema(
        ("order_no", _ID), ("line_no", _ID), ("inv_mast_uid", _ID), ("qty_ordered", _MONEY),
        ("unit_price", _MONEY), ("disposition", _TEXT), ("cancel_flag", _TEXT), ("delete_flag", _TEXT),
    ),
    "contacts": _schema(
        ("id", _ID), ("address_id", _ID), ("first_name", _TEXT), ("last_name", _TEXT),
        ("email_address", _TEXT), ("delete_flag", _TEXT),
    ),
    "address": _schema(
        ("id", _ID), ("name", _TEXT), ("mail_address1", _TEXT), ("mail_address2", _TEXT),
        ("mail_city", _TEXT), ("mail_state", _TEXT), ("mail_postal_code", _TEXT),
        ("central_phone_number", _TEXT), ("email_address", _TEXT), ("delete_flag", _TEXT),
    ),
    "vendor": _schema(
        ("vendor_id", _ID), ("company_id", _TEXT), ("class_1id", _TEXT), ("class_2id", _TEXT),
        ("class_3id", _TEXT), ("class_4id", _TEXT), ("class_5id", _TEXT), ("delete_flag", _TEXT),
    ),
    "vendor_ach_contacts": _schema(("vendor_id", _ID), ("contact_id", _ID)),
    "payments": _schema(
        ("check_no", _ID), ("vendor_id", _ID), ("company_no", _TEXT), ("bank_no", _ID),
        ("check_date", _TS), ("check_amount", _MONEY), ("cleared_bank", _TEXT), ("void", _TEXT),
        ("currency_id", _ID), ("transmission_method", _ID),
    ),
    # Stock-count tables used by the count accuracy report.
    "cycle_count_hdr": _schema(
        ("cycle_count_hdr_uid", _ID), ("cycle_count_no", _ID),
        ("cycle_count_loc_criteria_uid", _ID), ("date_created", _TS),
    ),
    "cycle_count_accuracy": _schema(
        ("cycle_count_hdr_uid", _ID), ("adjustment_number", _ID), ("items_on_count", _ID),
        ("edited_items_on_count", _ID), ("date_created", _TS),
    ),
    "cycle_count_loc_criteria": _schema(
        ("cycle_count_loc_criteria_uid", _ID), ("location_id", _ID),
    ),
}


def schema_of(name: str) -> T.StructType:
    """Declared schema of one table."""
    try:
        return SCHEMAS[name]
    except KeyError:
        raise KeyError(f"no declared schema for table {name!r}") from None


def schema_mismatches(found: T.StructType, declared: T.StructType) -> list[str]:
    """Differences between a file schema and the declared one, as messages.

    Nullability is ignored; names, order-independent presence and types must
    match exactly.
    """
    problems = []
    found_types = {f.name: f.dataType for f in found.fields}
    declared_types = {f.name: f.dataType for f in declared.fields}
    for name, dtype in declared_types.items():
        if name not in found_types:
            problems.append(f"missing column {name}")
        elif found_types[name] != dtype:
            problems.append(f"column {name} is {found_types[name].simpleString()}, "
                            f"expected {dtype.simpleString()}")
    for name in found_types:
        if name not in declared_types:
            problems.append(f"unexpected column {name}")
    return problems

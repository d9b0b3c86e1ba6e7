"""Vendor payables: payment totals, eligibility, remit addresses and the
discovery extract for a payables provider.

Payment methods are matched ignoring case and trailing spaces (``ach `` is
``ACH``). Payments are reduced to one row per vendor (totals) or per
(vendor, company) (eligibility) before they meet the vendor table, so the
large payments table is aggregated map-side and never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import flag_not, in_year, non_blank, text_equals, text_in, text_key
from ledgerlens.session import run_id, shared_dir
from ledgerlens.sources.catalog import Catalog
from ledgerlens.sources.export import read_extract, write_extract

# Parameters of the standard payables run.
YEAR = 2025
BANK_NO = 1
SUPPORTED_METHODS = ["ACH", "Check", "CREDITC"]

ADDRESS_FIELDS = ["address_1", "address_2", "city", "state", "postal_code", "telephone"]


def _cleared(t: Catalog) -> DataFrame:
    return t["payments"].where(F.col("cleared_bank") == F.lit("Y"))


def vendor_payment_totals(t: Catalog, year: int = YEAR) -> DataFrame:
    """Count and sum of cleared payments per vendor in a calendar year.

    Any bank, company or void state; vendors need not exist.
    """
    return (_cleared(t).where(in_year("check_date", year)).groupBy("vendor_id")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("check_amount").alias("amount")))


def vendor_payment_totals_by_year(t: Catalog) -> DataFrame:
    """Count and sum of cleared payments per vendor and calendar year."""
    return (_cleared(t).groupBy("vendor_id", F.year("check_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("check_amount").alias("amount")))


def vendor_payment_reversals(t: Catalog) -> DataFrame:
    """Reversed payments per vendor and calendar year, beside all payments.

    Over non-void payments (a NULL void flag fails the test, like every flag
    test): per vendor id and year of the check date with at least one
    negative amount, the number of payments, the number and sum of the
    negative ones (reversals) and their share of the payments. Payment rows
    count as they are stored, repeated rows included; vendor ids without a
    vendor row are kept, their audit is separate.
    """
    paid = t["payments"].where(flag_not("void")).select("vendor_id", "check_date", "check_amount")
    negative = F.col("check_amount") < F.lit(0)
    per_year = paid.groupBy("vendor_id", F.year("check_date").alias("year")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(negative, F.lit(1))).alias("reversals"),
        F.sum(F.when(negative, F.col("check_amount"))).cast("decimal(29,4)").alias("reversed_amount"))
    return (per_year.where(F.col("reversals") > F.lit(0))
            .withColumn("reversal_share", F.col("reversals") / F.col("payments")))


def eligible_vendors(t: Catalog, bank_no: int = BANK_NO) -> DataFrame:
    """Vendors with an address, a supported method and a non-void payment
    from the chosen bank of their own company (any date, cleared or not)."""
    paid = (t["payments"].where(flag_not("void") & (F.col("bank_no") == F.lit(bank_no)))
            .select("vendor_id", F.col("company_no").alias("company_id")).distinct())
    addressed = t["address"].select(F.col("id").alias("vendor_id"))
    return (t["vendor"].where(text_in("class_1id", SUPPORTED_METHODS))
            .select("vendor_id", "company_id", "class_1id")
            .join(addressed, "vendor_id", "left_semi")
            .join(paid, ["vendor_id", "company_id"], "left_semi"))


def _address_fields(prefix: str = "") -> list[Column]:
    """The six remit fields of an address, in ``ADDRESS_FIELDS`` order.

    Line 1 falls back to line 2 as stored when it is NULL or blank; line 2
    falls back to empty text. Nothing is trimmed.
    """
    a1, a2 = F.col(f"{prefix}mail_address1"), F.col(f"{prefix}mail_address2")
    return [
        F.when(non_blank(a1), a1).otherwise(a2),
        F.when(non_blank(a2), a2).otherwise(F.lit("")),
        F.col(f"{prefix}mail_city"),
        F.col(f"{prefix}mail_state"),
        F.col(f"{prefix}mail_postal_code"),
        F.col(f"{prefix}central_phone_number"),
    ]


def _addressed(t: Catalog, vendors: DataFrame) -> DataFrame:
    """Vendors that have an address, with its columns and the six remit fields."""
    with_contact = (t["vendor_ach_contacts"].select("vendor_id").distinct()
                    .withColumn("_has_contact", F.lit(True)))
    rows = (vendors.join(t["address"].withColumnRenamed("id", "vendor_id"), "vendor_id", "inner")
            .join(with_contact, "vendor_id", "left"))
    blanked = F.coalesce(text_equals("class_1id", "ACH"), F.lit(False)) & F.col("_has_contact").isNull()
    return rows.select("*", *_named([F.when(~blanked, f) for f in _address_fields()]))


def remit_address(t: Catalog) -> DataFrame:
    """Six remit fields per vendor from the vendor's own address.

    ACH vendors without any ACH contact row get NULL in all six; any ACH
    contact row, even one naming an unknown contact, keeps the vendor's own
    address.
    """
    return _addressed(t, t["vendor"].select("vendor_id", "class_1id")).select("vendor_id", *ADDRESS_FIELDS)


def _named(fields: list[Column]) -> list[Column]:
    return [f.alias(name) for f, name in zip(fields, ADDRESS_FIELDS)]


def remit_address_from_contact(t: Catalog) -> DataFrame:
    """Remit fields where ACH vendors take their lowest ACH contact's address.

    The chain runs from the vendor's lowest ``contact_id`` to the contact and
    on to the contact's owner address; if it breaks, the six fields are NULL.
    Other vendors keep their own address.
    """
    first_contact = t["vendor_ach_contacts"].groupBy("vendor_id").agg(
        F.min("contact_id").alias("contact_id"))
    contacts = t["contacts"].select(F.col("id").alias("contact_id"),
                                    F.col("address_id").alias("_contact_address_id"))
    contact_address = t["address"].select(
        F.col("id").alias("_contact_address_id"), F.lit(True).alias("_reached"),
        *[F.col(c).alias(f"c_{c}") for c in ("mail_address1", "mail_address2", "mail_city",
                                             "mail_state", "mail_postal_code",
                                             "central_phone_number")])
    rows = (t["vendor"].select("vendor_id", "class_1id")
            .join(t["address"].withColumnRenamed("id", "vendor_id"), "vendor_id", "inner")
            .join(first_contact, "vendor_id", "left")
            .join(contacts, "contact_id", "left")
            .join(contact_address, "_contact_address_id", "left"))
    ach = text_equals("class_1id", "ACH")
    own, via_contact = _address_fields(), _address_fields("c_")
    fields = [F.when(F.coalesce(ach, F.lit(False)), F.when(F.col("_reached"), c)).otherwise(o)
              for o, c in zip(own, via_contact)]
    return rows.select("vendor_id", *_named(fields))


def vendor_ach_readiness(t: Catalog) -> DataFrame:
    """Per ACH vendor with an address: can its remit address come from its ACH contact?

    ``contact_id`` is the lowest ACH contact; ``status`` is ``no_contact``
    (no ACH contact row), ``unknown_contact`` (the contact does not exist),
    ``no_address`` (the contact's owner address does not exist),
    ``no_street`` (that address has no non-blank street line) or ``ready``.
    """
    first_contact = t["vendor_ach_contacts"].groupBy("vendor_id").agg(F.min("contact_id").alias("contact_id"))
    contacts = t["contacts"].select(F.col("id").alias("contact_id"), F.col("address_id"),
                                    F.lit(True).alias("_contact"))
    addresses = t["address"].select(F.col("id").alias("address_id"), F.lit(True).alias("_address"),
                                    (non_blank("mail_address1") | non_blank("mail_address2")).alias("_street"))
    own = t["address"].select(F.col("id").alias("vendor_id"))
    rows = (t["vendor"].where(F.coalesce(text_equals("class_1id", "ACH"), F.lit(False)))
            .select("vendor_id", "class_1id")
            .join(own, "vendor_id", "left_semi")
            .join(first_contact, "vendor_id", "left")
            .join(contacts, "contact_id", "left")
            .join(addresses, "address_id", "left"))
    status = (F.when(F.col("contact_id").isNull(), F.lit("no_contact"))
               .when(F.col("_contact").isNull(), F.lit("unknown_contact"))
               .when(F.col("_address").isNull(), F.lit("no_address"))
               .when(~F.col("_street"), F.lit("no_street"))
               .otherwise(F.lit("ready")))
    return rows.select("vendor_id", "class_1id", "contact_id", "address_id", status.alias("status"))


def possible_duplicate_payments(t: Catalog, days: int = 365) -> DataFrame:
    """Payments that repeat the one before of the same amount to the same vendor.

    Re-sent copies of a payment (same date and number) are one payment, and void
    payments don't count. The payment before is found within a month; the first of a
    month looks to the last one of earlier months, so that no task sorts all
    payments of a vendor that is paid one amount very often.
    """
    group, order = ["vendor_id", "check_amount"], ["check_date", "check_no"]
    month = F.trunc("check_date", "month").alias("month")
    paid = (t["payments"].where(flag_not("void") & (F.col("check_amount") > 0))
            .select(*group, month, *order).distinct())
    earlier = Window.partitionBy(*group).orderBy("month")
    lasts = (paid.groupBy(*group, "month").agg(F.max(F.struct(*order)).alias("last"))
             .select(*group, "month", F.lag("last").over(earlier).alias("last")))
    within = Window.partitionBy(*group, "month").orderBy(*order)
    previous = F.coalesce(F.lag(F.struct(*order)).over(within), "last")
    found = paid.join(lasts, [*group, "month"]).withColumn("previous", previous)
    recent = F.col("check_date") <= F.col("previous.check_date") + F.make_dt_interval(F.lit(days))
    return found.where(recent).select(*group, *order, F.col("previous.check_date").alias("previous_check_date"),
                                      F.col("previous.check_no").alias("previous_check_no"))


def run_vendor_ach_readiness(spark: SparkSession, root: str) -> DataFrame:
    return vendor_ach_readiness(Catalog(spark, root))


def payment_method_label(c: Column) -> Column:
    """Display name of a supported method: ACH, Check or Card."""
    key = text_key(c)
    return (F.when(key == F.lit("ACH"), F.lit("ACH"))
             .when(key == F.lit("CHECK"), F.lit("Check"))
             .when(key == F.lit("CREDITC"), F.lit("Card")))


EXTRACT_COLUMNS = ["vendor_id", "name", *ADDRESS_FIELDS, "email_address", "payment_count",
                   "current_vendor", "amount", "payment_method"]

# Display labels of the payables discovery file.
EXTRACT_LABELS = {
    "vendor_id": "Vendor ID", "name": "Name", "address_1": "Address 1", "address_2": "Address 2",
    "city": "City", "state": "State", "postal_code": "Zip/Postal Code", "telephone": "Telephone",
    "email_address": "Email Address", "payment_count": "Count", "current_vendor": "Current Vendor",
    "amount": "Amount", "payment_method": "Payment Method",
}


def vendor_payables_extract(t: Catalog, year: int = YEAR, bank_no: int = BANK_NO) -> DataFrame:
    """Discovery file rows: eligible vendors with cleared payments in the year.

    A vendor is eligible as in ``eligible_vendors``. Payments are read once and summed per vendor
    and company, which answers both whether the chosen bank paid the vendor for its own
    company and what was cleared in the year. Distinct rows, sorted by vendor id.
    """
    from_bank = flag_not("void") & (F.col("bank_no") == F.lit(bank_no))
    cleared = (F.col("cleared_bank") == F.lit("Y")) & in_year("check_date", year)
    paid = (t["payments"].where(from_bank | cleared).groupBy("vendor_id", "company_no").agg(
        F.bool_or(F.coalesce(from_bank, F.lit(False))).alias("from_bank"),
        F.count(F.when(cleared, F.lit(1))).alias("payment_count"), F.sum(F.when(cleared, F.col("check_amount"))).alias("amount")))
    vendors = t["vendor"].where(text_in("class_1id", SUPPORTED_METHODS)).select("vendor_id", "company_id", "class_1id")
    eligible = (vendors.join(paid, "vendor_id").groupBy("vendor_id", "class_1id").agg(
        F.bool_or(F.col("from_bank") & (F.col("company_no") == F.col("company_id"))).alias("eligible"),
        F.sum("payment_count").alias("payment_count"), F.sum("amount").cast("decimal(29,4)").alias("amount"))
        .where("eligible AND payment_count > 0"))
    rows = (_addressed(t, eligible).withColumn("current_vendor", F.lit("Y"))
            .withColumn("payment_method", payment_method_label(F.col("class_1id"))))
    return rows.select(*EXTRACT_COLUMNS).distinct().orderBy("vendor_id")


def vendor_payment_method_summary(t: Catalog, year: int = YEAR) -> DataFrame:
    """Vendors, cleared payments and amount per payment method in a year.

    Payments of unknown vendors are dropped; ``CREDITC`` shows as ``CARD``.
    """
    per_vendor = vendor_payment_totals(t, year)
    method = text_key("class_1id")
    method = F.when(method == F.lit("CREDITC"), F.lit("CARD")).otherwise(method)
    joined = per_vendor.join(t["vendor"].select("vendor_id", "class_1id"), "vendor_id", "inner")
    return joined.groupBy(method.alias("payment_method")).agg(
        F.count(F.lit(1)).alias("vendors"),
        F.sum("payment_count").cast("bigint").alias("payment_count"),
        F.sum("amount").cast("decimal(29,4)").alias("amount"))


def run_vendor_payables_extract(spark: SparkSession, root: str) -> DataFrame:
    """Write the payables discovery file with display labels and return its rows.

    Blank and padded text is kept as stored; the rows returned are read back
    from the written file, sorted by vendor.
    """
    rows = vendor_payables_extract(Catalog(spark, root))
    out = shared_dir(spark, "extracts", "vendor_payables", run_id())
    write_extract(rows, out, EXTRACT_LABELS)
    return read_extract(spark, out, rows.schema, EXTRACT_LABELS).orderBy("vendor_id")


def run_vendor_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    return vendor_payment_totals(Catalog(spark, root))


def run_vendor_payment_totals_by_year(spark: SparkSession, root: str) -> DataFrame:
    return vendor_payment_totals_by_year(Catalog(spark, root))


def run_eligible_vendors(spark: SparkSession, root: str) -> DataFrame:
    return eligible_vendors(Catalog(spark, root))


def run_remit_address(spark: SparkSession, root: str) -> DataFrame:
    return remit_address(Catalog(spark, root))


def run_remit_address_from_contact(spark: SparkSession, root: str) -> DataFrame:
    return remit_address_from_contact(Catalog(spark, root))


def run_vendor_payment_reversals(spark: SparkSession, root: str) -> DataFrame:
    return vendor_payment_reversals(Catalog(spark, root))


def run_vendor_payment_method_summary(spark: SparkSession, root: str) -> DataFrame:
    return vendor_payment_method_summary(Catalog(spark, root))


def run_possible_duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    return possible_duplicate_payments(Catalog(spark, root))

"""Column expressions shared by the reports.

All helpers return Spark Columns built from built-in functions, so they stay
inside whole-stage code generation and, where the form allows, reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_not(c: ColumnLike, value: str = "Y") -> Column:
    """``c <> value``: a NULL flag fails the test, like any comparison with NULL."""
    return col(c) != F.lit(value)


def text_key(c: ColumnLike) -> Column:
    """Matching form of text: trailing spaces dropped, upper case.

    Leading spaces are kept, because some item ids start with one on purpose.
    """
    return F.upper(F.rtrim(col(c)))


def key_column(c: str) -> str:
    """Name of the column in which a stored table keeps the matching form of ``c``."""
    return f"{c}_key"


def text_equals(c: ColumnLike, value: str) -> Column:
    """Equality that ignores case and trailing spaces, but not leading ones."""
    return text_key(c) == text_key(F.lit(value))


def where_text(df: DataFrame, c: str, value: str) -> DataFrame:
    """Rows whose text equals ``value`` regardless of case and trailing spaces.

    A table that stores the matching form is searched by it, which reaches the scan.
    """
    if key_column(c) in df.columns:
        return df.where(F.col(key_column(c)) == text_key(F.lit(value)))
    return df.where(text_equals(c, value))


def text_in(c: ColumnLike, values: Iterable[str]) -> Column:
    """Membership that ignores case and trailing spaces."""
    return text_key(c).isin([v.rstrip(" ").upper() for v in values])


def starts_with_ci(c: ColumnLike, prefix: str) -> Column:
    """Case-insensitive prefix test; leading spaces count."""
    return F.upper(col(c)).startswith(prefix.upper())


def starts_with_any_ci(c: ColumnLike, prefixes: Iterable[str]) -> Column:
    prefixes = list(prefixes)
    if not prefixes:
        return F.lit(False)
    return reduce(or_, [starts_with_ci(c, p) for p in prefixes])


def is_blank(c: ColumnLike) -> Column:
    """True for text that is empty after removing spaces; tabs are not spaces."""
    return F.trim(col(c)) == F.lit("")


def non_blank(c: ColumnLike) -> Column:
    """Neither NULL, empty nor spaces only."""
    return col(c).isNotNull() & ~is_blank(c)


_MOMENT = re.compile(r"\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ]+(\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,6}))?)?)?\s*")


def moment(value: dt.datetime | dt.date | str | Column | None = None) -> Column:
    """A zone-less timestamp to compare with: ``value``, or the current time without one.

    Text is a date or a date and time; months, days and hours may have one digit. The current time
    is taken once for the whole query, so it reaches the scan like any other bound. A column
    is used as it is, so a bound can also be worked out from others.
    """
    if value is None:
        return F.localtimestamp()
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, str):
        parts = _MOMENT.fullmatch(value)
        if parts is None:
            raise ValueError(f"not a date or time: {value!r}")
        numbers = [int(part or 0) for part in parts.groups()[:6]]
        value = dt.datetime(*numbers, int((parts[7] or "").ljust(6, "0")))
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.replace(tzinfo=None)).cast("timestamp_ntz")


def moment_of_text(c: ColumnLike) -> Column:
    """Timestamps of a text column in the forms that ``moment`` takes; other text raises an error."""
    text = F.trim(col(c))
    found = text.try_cast("timestamp_ntz")
    bad = F.raise_error(F.concat(F.lit("not a date or time: "), text)).cast("timestamp_ntz")
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).when(found.isNotNull(), found).otherwise(bad)


def entry_window(c: ColumnLike, since, as_of=None) -> Column:
    """From ``since`` up to midnight at the start of the day after ``as_of``, by default today.

    Both ends are included, so an order entered exactly at the next midnight
    still counts as in the window.
    """
    upper = F.date_add(F.to_date(moment(as_of)), 1).cast("timestamp_ntz")
    return col(c).between(moment(since), upper)


def trailing_year(c: ColumnLike, as_of=None) -> Column:
    """Between one calendar year before ``as_of``, by default now, and ``as_of``, inclusive."""
    end = moment(as_of)
    start = F.timestamp_add("YEAR", F.lit(-1), end)
    return col(c).between(start, end)


def on_days(c: ColumnLike, first, last) -> Column:
    """From the start of the day of ``first`` to the end of the day of ``last``.

    A range of times rather than a test on their dates, so that it reaches the scan.
    """
    after = F.date_add(F.to_date(moment(last)), 1).cast("timestamp_ntz")
    return (col(c) >= F.to_date(moment(first)).cast("timestamp_ntz")) & (col(c) < after)


def in_year(c: ColumnLike, year: int) -> Column:
    """From 1 January of ``year`` up to, not including, 1 January of the next.

    A range rather than ``year(c) = year`` so that the test reaches the scan.
    """
    return (col(c) >= moment(dt.datetime(year, 1, 1))) & \
           (col(c) < moment(dt.datetime(year + 1, 1, 1)))


def still_current(c: ColumnLike, as_of=None) -> Column:
    """Rows whose end lies strictly after ``as_of``, by default now, or that never end."""
    return (col(c) > moment(as_of)) | col(c).isNull()


def percent_complement(part: ColumnLike, whole: ColumnLike) -> Column:
    """``(part / whole * 100) * -1 + 100`` as doubles, NULL on a zero whole."""
    share = F.try_divide(col(part).cast("double"), col(whole).cast("double"))
    return (share * F.lit(100.0)) * F.lit(-1.0) + F.lit(100.0)


def exact_product(qty: Column, price: Column) -> Column:
    """``qty * price`` for two values with four decimals, to all eight decimals.

    Spark rounds the product of two DECIMAL(19,4) values to seven decimals. The
    price is therefore split at the point: both products fit their types
    exactly, and so does their sum. NULL when either side is NULL; a value or
    product that doesn't fit raises an error.
    """
    qty, price = qty.cast("decimal(19,4)"), price.cast("decimal(19,4)")
    whole = F.floor(price).cast("decimal(16,0)")
    rest = (price - whole).cast("decimal(5,4)")
    return ((qty * whole).cast("decimal(37,8)") + qty * rest).cast("decimal(38,8)")


def parse_id_list(text: str | None) -> list[int]:
    """Ids from comma-separated text: spaces removed, empty tokens dropped.

    Repeats are kept once, in first-seen order. A token that is not an
    integer raises ``ValueError``.
    """
    if text is None:
        return []
    ids: list[int] = []
    for token in text.replace(" ", "").split(","):
        if token == "":
            continue
        value = int(token)
        if value not in ids:
            ids.append(value)
    return ids


def split_to_rows(c: ColumnLike, delimiter: str = ",") -> Column:
    """One row per token of delimited text; empty tokens are kept.

    Use with ``select``/``withColumn``; it is a generator expression.
    """
    return F.explode(F.split(col(c), re.escape(delimiter)))


def listed_ids(rows: DataFrame) -> DataFrame:
    """The distinct ids in the first column of ``rows``, as column ``id``.

    The column holds numbers, or comma-separated lists of them as text, where spaces and empty
    tokens don't count. NULL adds no id, and a token that is not a whole number raises an error.
    """
    name = rows.columns[0]
    if isinstance(rows.schema[0].dataType, StringType):
        tokens = rows.select(split_to_rows(F.replace(F.col(name), F.lit(" "), F.lit(""))).alias("token")).where("token <> ''")
        bad = F.raise_error(F.concat(F.lit("not an id: "), F.col("token"))).cast("bigint")
        ids = tokens.select(F.coalesce(F.col("token").try_cast("bigint"), bad).alias("id"))
    else:
        ids = rows.select(F.col(name).cast("bigint").alias("id")).where("id IS NOT NULL")
    return ids.distinct()

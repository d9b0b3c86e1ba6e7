"""Table operators composed from Spark built-ins."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir


def top_n_per_group(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Number rows from 1 within each partition and keep the first ``n``.

    ``order_by`` must end in a unique tie-breaker for the result to be
    deterministic. Spark plans this as a window group limit: each task keeps
    at most ``n`` rows per key before the shuffle, so a hot key moves only
    ``n`` rows per task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
              .where(F.col(rank_col) <= F.lit(n)))


def first_match(df: DataFrame, key: Sequence[str], order_by: str,
                values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order_by``.

    ``order_by`` must be unique within a key. One ``min_by`` per value keeps this a hash aggregate,
    which combines a key's rows before the shuffle and sorts nothing.
    """
    return df.groupBy(*key).agg(*[F.min_by(F.col(v), F.col(order_by)).alias(v) for v in values])


def sum_before(df: DataFrame, order_by: Sequence[Column], value: str) -> DataFrame:
    """Add ``before``, the sum of ``value`` over all rows ranked earlier, and ``total``.

    Rows are range-partitioned in rank order and checkpointed, so every partition
    sums its own rows and adds the sum of the partitions before it. Only one
    number per partition reaches the driver. ``order_by`` must be unique, and ``value``
    a decimal of up to 34 digits that is never NULL.
    """
    spark, kind = df.sparkSession, df.schema[value].dataType.simpleString()
    shared_dir(spark)
    placed = (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order_by)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    starts, total = [], Decimal(0)
    for part, amount in sorted(placed.groupBy("_part").agg(F.sum(value)).collect()):
        starts.append((part, total))
        total += amount
    earlier = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(value).over(earlier), F.lit(Decimal(0))).cast(kind) + F.col("_start")
    return (placed.join(F.broadcast(spark.createDataFrame(starts, f"_part int, _start {kind}")), "_part")
            .withColumn("before", before.cast(kind)).withColumn("total", F.lit(total).cast(kind))
            .drop("_part", "_start"))


def attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    Each column becomes a scalar subquery: Spark computes the aggregate once
    in its own job and inlines the value, so the rows are neither joined nor
    moved.
    """
    return df.select("*", *[total.select(c).scalar().alias(c) for c in total.columns])


def distinct_counts(df: DataFrame, keys: Sequence[str], column: str, alias: str) -> DataFrame:
    """Number of distinct non-NULL ``column`` values per key, in two balanced steps.

    (key, value) pairs are made distinct with a shuffle on both, so a hot key
    is spread over many tasks; the count per key is then combined map-side.
    """
    pairs = df.select(*keys, column).distinct()
    return pairs.groupBy(*keys).agg(F.count(column).alias(alias))


def count_flag(c: Column | str, value: str = "Y") -> Column:
    """Number of rows whose flag equals ``value`` exactly; NULL counts in none."""
    cc = F.col(c) if isinstance(c, str) else c
    return F.count(F.when(cc == F.lit(value), F.lit(1)))

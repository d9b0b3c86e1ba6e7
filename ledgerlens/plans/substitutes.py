"""Substitute networks: chains of substitutes and groups of interchangeable items.

Edges are undeleted substitute links with a target; repeated links are one
edge, and targets missing from the item master are still nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import flag_not
from ledgerlens.operators.graph import connected_components, reachable_pairs
from ledgerlens.session import shared_dir
from ledgerlens.sources.catalog import Catalog


def substitute_edges(t: Catalog) -> DataFrame:
    """Distinct directed substitute edges (``src`` to ``dst``) that are live."""
    return (t["inv_sub"].where(flag_not("delete_flag") & F.col("sub_inv_mast_uid").isNotNull())
            .select(F.col("inv_mast_uid").alias("src"), F.col("sub_inv_mast_uid").alias("dst"))
            .distinct())


def substitute_chain_closure(t: Catalog) -> DataFrame:
    """Every item reachable from each item along substitute links, with the fewest hops."""
    pairs = reachable_pairs(substitute_edges(t))
    return pairs.select(F.col("src").alias("inv_mast_uid"), F.col("dst").alias("reachable_uid"), "hops")


def substitute_groups(t: Catalog) -> DataFrame:
    """Connected components of the substitute links, ignoring direction.

    ``group_id`` is the smallest uid in the component and ``group_size`` its
    number of nodes.
    """
    labels = connected_components(substitute_edges(t))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("inv_mast_uid"), F.col("component").alias("group_id"),
                    "group_size"))


def run_substitute_chain_closure(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return substitute_chain_closure(Catalog(spark, root))


def run_substitute_groups(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return substitute_groups(Catalog(spark, root))

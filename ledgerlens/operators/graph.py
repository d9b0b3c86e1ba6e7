"""Graph walks over edge tables, as iterated joins.

Both operators run one join-and-aggregate step per round and stop when a
round adds nothing. After each round the working tables are checkpointed to
the session's checkpoint folder, which cuts the lineage (a lost executor
recomputes one round, not all of them) and keeps plans small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def reachable_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every (source, target) pair joined by a directed path, with fewest hops.

    Breadth-first search from all sources at once: round ``k`` extends the
    pairs first reached in round ``k - 1`` by one edge and keeps only pairs
    not reached before. Each round's new pairs are checkpointed once and never
    rewritten; the result is their union. Pairs of a node with itself are
    left out. Returns columns ``src``, ``dst`` and ``hops``.
    """
    step = _cut(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
                .where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    frontier = _cut(step.where(F.col("src") != F.col("dst")))
    levels = [frontier.withColumn("hops", F.lit(1))]
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        seen = reduce(DataFrame.unionByName, [
            level.select(F.col("src").alias("seen_src"), F.col("dst").alias("seen_dst"))
            for level in levels])
        candidates = (frontier.alias("f").join(step.alias("e"), F.col("f.dst") == F.col("e.src"))
                      .select(F.col("f.src").alias("src"), F.col("e.dst").alias("dst"))
                      .where(F.col("src") != F.col("dst")).distinct())
        nxt = candidates.join(seen, (candidates.src == seen.seen_src)
                              & (candidates.dst == seen.seen_dst), "left_anti")
        frontier = _cut(nxt)
        levels.append(frontier.withColumn("hops", F.lit(hops)))
    reached = reduce(DataFrame.unionByName, levels)
    return reached.select("src", "dst", F.col("hops").cast("int").alias("hops"))


def nearest_targets(edges: DataFrame, targets: DataFrame, src: str, dst: str, key: str) -> DataFrame:
    """For every node with a directed path to a target, the nearest one.

    The search starts at all targets (column ``key``) at once and walks edges
    backwards: each round reaches the nodes one edge further away, and a node
    takes the smallest target offered in its first round. A target is its own
    nearest. Returns columns ``node``, ``target`` and ``hops``.
    """
    links = _cut(edges.select(F.col(src).alias("node"), F.col(dst).alias("via"))
                 .where(F.col("node").isNotNull() & F.col("via").isNotNull()).distinct())
    ends = links.select(F.col("node").alias("end")).unionByName(links.select(F.col("via").alias("end")))
    frontier = _cut(targets.select(F.col(key).alias("node"), F.col(key).alias("target")).distinct()
                    .join(ends, F.col("node") == F.col("end"), "left_semi"))
    levels = []
    while not frontier.isEmpty():
        levels.append(frontier.withColumn("hops", F.lit(len(levels))))
        # Links of nodes that are reached have served, so the table shrinks and no earlier level is read again.
        links = _cut(links.join(frontier, "node", "left_anti"))
        frontier = _cut(links.join(frontier.withColumnRenamed("node", "via"), "via")
                        .groupBy("node").agg(F.min("target").alias("target")))
    return reduce(DataFrame.unionByName, levels, frontier.withColumn("hops", F.lit(0)))


def thin_out(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Fewer edges with the same components, as columns ``low`` and ``node``.

    Each node keeps one edge to a smaller node, its smallest neighbour, and hands
    the other smaller neighbours on to that one. A group in which many nodes are linked
    with many others shrinks to little more than an edge a node. Every node
    that is the lowest one of an edge also comes with itself, so each is in ``node``.
    """
    pairs = _cut(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
                 .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct())
    lowest = pairs.groupBy("b").agg(F.min("a").alias("low"))
    return pairs.join(lowest, "b").select("low", F.explode(F.array("a", "b")).alias("node")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node on an edge with the smallest node of its component.

    Edges are taken as undirected and thinned out first. Each round gives every node the
    smallest label among itself and its neighbours, then lets it jump to its
    label's label (pointer jumping), which halves the remaining distance to
    the component minimum; a chain of length d settles in about log2(d)
    rounds instead of d. Labels only decrease and always name a node of the
    same component, so at the fixed point every node carries the component's
    smallest node. Returns columns ``node`` and ``component``.
    """
    stars = _cut(thin_out(edges, src, dst))
    apart = stars.where(F.col("low") < F.col("node"))
    links = _cut(apart.select(F.col("low").alias("a"), F.col("node").alias("b"))
                 .unionByName(apart.select(F.col("node").alias("a"), F.col("low").alias("b"))))
    labels = _cut(stars.groupBy("node").agg(F.min("low").alias("component")))
    total = _label_sum(labels)
    while True:
        offered = (links.join(labels, links.a == labels.node)
                   .select(F.col("b").alias("node"), F.col("component")))
        spread = (labels.unionByName(offered).groupBy("node")
                  .agg(F.min("component").alias("component")))
        hop = spread.select(F.col("node").alias("component"), F.col("component").alias("jump"))
        jumped = (spread.join(hop, "component", "left")
                  .select("node", F.least("component", F.coalesce("jump", "component")).alias("component")))
        labels = _cut(jumped)
        # Labels never grow, so an unchanged sum means no label changed.
        previous, total = total, _label_sum(labels)
        if total == previous:
            return labels


def _label_sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]

"""Mixing of sources to target weights by proportionate-fair scheduling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import cut, read_table

# Slots of a cycle from which a source has turns of its own.
OWN_TURNS = 4


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.7,
                source: str = "source", key: str = "doc_id", block_rows: int = 64, cycle: int = 1000,
                cells: int = 1024) -> DataFrame:
    """Order all rows so that every stretch holds the sources in their target weights.

    Rows of a source form blocks of ``block_rows``. Block ``i`` of a source of weight
    ``w`` may start at ``i / w`` and is due by ``(i + 1) / w``, counted in blocks of the
    mix; of the blocks that may start, the one due first comes next. Up to any
    point a source is then about one block off its weight at most, however long the mix. It is worked
    out in stretches of ``cycle`` blocks, each on its own: how many blocks every source has had by the
    start of a stretch follows from the exact weights. When a source ends, the others go on in the same order.

    Sources of less than ``OWN_TURNS / cycle`` take turns together, as one source of their
    joint weight. Among themselves they are spread by their exact weights, each in up to
    ``cells`` pieces, so there can be any number of them. When one ends, the others
    of them take its place.

    ``weights`` gives relative weights by source; one not named gets none of its own and
    follows after the others. Without it, a source weighs its row count to the power of
    ``temperature``, which lifts small sources. No row is dropped or repeated. NULL is a
    source like any other.

    Returns all columns of ``docs`` with ``mix_weight``, ``mix_block`` (the block's number in its
    source, or in the joint one), ``mix_release`` and ``mix_deadline``, ``mix_slot`` (the block's
    place in the mix, with gaps once sources end) and ``mix_order``, to sort by. Columns of these names are replaced.
    """
    docs = docs.drop("mix_weight", "mix_block", "mix_release", "mix_deadline", "mix_slot", "mix_order")
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("~"))
    cell = F.pmod(F.xxhash64(F.col(key)), F.lit(cells)).cast("int")
    counts = cut(docs.groupBy(name.alias("_name"), cell.alias("_cell")).agg(F.count("*").alias("_rows")))
    sizes = counts.groupBy("_name").agg(F.sum("_rows").alias("rows"))
    if weights is None:
        weight = F.pow("rows", F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for named, value in weights.items():
            weight = F.when(F.col("_name") == ("~" if named is None else f"={named}"), float(value)).otherwise(weight)
    sources = cut(_lanes(sizes.withColumn("weight", weight), cycle))
    lanes = sources.groupBy("late", "_lane").agg(F.sum("weight").alias("weight"), F.sum("rows").alias("rows"))
    plan = cut(_schedule(lanes, block_rows, cycle))
    starts = _starts(counts.join(sources.drop("rows"), "_name"))

    # Cells keep a source of any size in many partitions while its rows are counted. The
    # columns of the table travel in a struct, where no name can clash.
    within = Window.partitionBy("_name", "_cell").orderBy("_key")
    rows = (docs.select(F.struct(*docs.columns).alias("_row"), F.col(key).alias("_key"), name.alias("_name"), cell.alias("_cell"))
            .withColumn("_rank", F.row_number().over(within) - 1)
            .join(starts, ["_name", "_cell"]).withColumn("_at", F.col("_rank") + F.col("_start"))
            .withColumn("mix_block", F.floor(F.col("_at") / block_rows)))
    # One row of the plan for each block.
    placed = rows.join(plan, ["_lane", "mix_block"])
    return placed.select(*[F.col("_row")[column].alias(column) for column in docs.columns],
                         F.coalesce("_exact", "mix_weight").alias("mix_weight"), "mix_block", "mix_release", "mix_deadline", "mix_slot",
                         (F.col("mix_slot") * block_rows + F.pmod(F.col("_at"), F.lit(block_rows))).alias("mix_order"))


def _lanes(sizes: DataFrame, cycle: int) -> DataFrame:
    """The lane of each source: its own name, or one that all small sources share, with their exact weights."""
    # Sources of no weight follow once the others have ended, in shares of their own.
    weighed = sizes.withColumn("late", (F.col("weight") <= 0).cast("int")).withColumn(
        "weight", F.when(F.col("weight") > 0, F.col("weight")).otherwise(F.col("rows")).cast("double"))
    totals = weighed.groupBy("late").agg(F.sum("weight").alias("total"))
    share = F.col("weight") / F.col("total")
    small = share * cycle < OWN_TURNS
    # Names start with = or, without one, are ~, so no source is called like a shared lane.
    return weighed.join(F.broadcast(totals), "late").select(
        "_name", "late", "weight", "rows", F.when(small, F.concat(F.lit("+"), "late")).otherwise(F.col("_name")).alias("_lane"),
        F.when(small, F.when(F.col("late") == 0, share).otherwise(0.0)).alias("_exact"))


def _starts(cells: DataFrame) -> DataFrame:
    """The number of rows in its lane before each cell of a source."""
    def before(*names: str) -> Column:
        return F.coalesce(F.sum("_rows").over(
            Window.partitionBy(*names[:-1]).orderBy(names[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    cells = cells.withColumn("_start", before("_name", "_cell"))
    columns = ["_name", "_cell", "_start", "_lane", "_exact"]
    # Each small source starts at a point of its own, or all would have their first rows at once.
    phase = F.pmod(F.xxhash64("_name"), F.lit(1 << 20)) / (1 << 20)
    due = F.struct(((F.col("_start") + phase * F.col("_rows")) / F.col("weight")).alias("due"), "_name", "_cell")
    # Sorted over all partitions; rows are summed up within each and over the partitions.
    shared = cut(cells.where("_exact IS NOT NULL").withColumn("_due", due).repartitionByRange("_lane", "_due")
                 .withColumn("_part", F.spark_partition_id()))
    parts = shared.groupBy("_lane", "_part").agg(F.sum("_rows").alias("_rows")).select(
        "_lane", "_part", before("_lane", "_part").alias("_base"))
    shared = (shared.withColumn("_start", before("_lane", "_part", "_due"))
              .join(F.broadcast(parts), ["_lane", "_part"]).withColumn("_start", F.col("_start") + F.col("_base")))
    return cells.where("_exact IS NULL").select(columns).unionByName(shared.select(columns))


def _schedule(lanes: DataFrame, block_rows: int, cycle: int) -> DataFrame:
    """For each block of each lane its slot in the mix, with its release and deadline."""
    # The only lane that may be due less than a block a stretch, the shared one, comes first: its name starts with a plus.
    own = F.sort_array(F.collect_list(F.struct("_lane", "weight", F.ceil(F.col("rows") / block_rows).alias("blocks"))))
    listed = lanes.groupBy("late").agg(own.alias("lanes"), F.sum("weight").alias("total"))
    share = lambda lane: lane["weight"] / F.col("total")
    # A lane of few rows and much weight ends early; the last to end sets the number of stretches.
    stretches = F.array_max(F.transform("lanes", lambda lane: F.ceil((lane["blocks"] + 1) / (share(lane) * cycle))))

    def had(stretch: Column) -> Column:
        """Blocks that each lane has had before a stretch: weights are summed up and the sums rounded, so they add up."""
        upto = lambda k: F.floor(F.aggregate(F.slice("lanes", F.lit(1), k), F.lit(0.0), lambda a, lane: a + share(lane)) * cycle * stretch + 0.5)
        return F.transform("lanes", lambda lane, k: F.when(k + 1 == F.size("lanes"), cycle * stretch).otherwise(upto(k + 1)) - upto(k))

    # Written out, so that the fold below reads these numbers and doesn't work them out at each step.
    listed = cut(listed.withColumn("stretch", F.explode(F.sequence(F.lit(0).cast("long"), stretches)))
                 .select("late", "stretch", F.transform("lanes", lambda lane: F.struct(lane["_lane"], share(lane).alias("share"))).alias("shares"),
                         had(F.col("stretch")).alias("first"), had(F.col("stretch") + 1).alias("end")).repartition("late", "stretch"))
    none = F.array().cast("array<struct<lane:int,block:bigint,slot:bigint,release:bigint,deadline:bigint>>")
    start = F.struct(F.col("first").alias("next"), none.alias("slots"))

    def give(state: Column, k: Column) -> Column:
        slot = F.col("stretch") * cycle + k

        def offer(block: Column, lane: Column) -> Column:
            weight = F.get("shares", lane)["share"]
            # A hair's breadth keeps whole quotients whole.
            release, deadline = F.floor(block / weight + 1e-6), F.ceil((block + 1) / weight - 1e-6)
            return F.when(block < F.get("end", lane), F.struct((release > slot).alias("early"), deadline.alias("deadline"), lane.alias("lane"),
                                                              block.alias("block"), release.alias("release")))

        first = F.transform(F.array(F.array_min(F.transform(state["next"], offer))), lambda o: F.struct(
            F.transform(state["next"], lambda block, lane: block + (lane == o["lane"]).cast("long")).alias("next"),
            F.concat(state["slots"], F.array(F.struct(o["lane"], o["block"], slot.alias("slot"), o["release"], o["deadline"]))).alias("slots")))
        return first[0]

    slots = F.aggregate(F.sequence(F.lit(0), F.lit(cycle - 1)), start, give)["slots"]
    lane = F.get("shares", F.col("s.lane"))
    return (listed.select("late", "shares", F.explode(slots).alias("s"))
            .select(lane["_lane"].alias("_lane"), F.when(F.col("late") == 0, lane["share"]).otherwise(0.0).alias("mix_weight"),
                    F.col("s.block").alias("mix_block"), F.col("s.release").alias("mix_release"), F.col("s.deadline").alias("mix_deadline"),
                    (F.col("s.slot") + F.col("late") * (1 << 50)).alias("mix_slot")))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of all sources that lifts small ones."""
    return mix_sources(read_table(spark, folder, "documents").select("doc_id", "source"))

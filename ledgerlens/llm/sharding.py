"""Even shards of a corpus by a consistent-hash ring with bounded loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import cut, read_table


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  virtual_nodes: int = 128, cells: int = 16384) -> DataFrame:
    """Give every row a shard and a gapless slot in it; shard counts differ by one at most.

    Keys hash to one of ``cells`` places on a ring on which every shard owns
    ``virtual_nodes`` points. Each key goes to the next point clockwise. A shard
    holds its even share of the rows and no more: once it is full, the keys
    that arrive there continue clockwise to the next shard with room. Only the
    surplus of crowded shards moves, so a changed shard count leaves most rows
    in place.

    The ring is solved on one count per cell, a table whose size the parameters
    fix, in a single fold over the points. Rows carry only their key, size and
    checksum through the one shuffle that ranks them within a cell.

    NULL keys hash like any other value, NULL text counts as empty, equal rows
    get a slot each, and an empty table gives an empty result. Keys should be
    nearly unique: rows of one key share a cell. Returns the key, ``size``
    (UTF-8 bytes plus 8), ``text_crc32``, ``shard`` and ``slot``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    cell = F.pmod(F.xxhash64(F.col(key)), F.lit(cells)).cast("int")
    rows = docs.select(F.col(key), (F.octet_length(body) + 8).cast("long").alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"), cell.alias("_cell"))
    counts = cut(docs.select(cell.alias("_cell")).groupBy("_cell").agg(F.count("*").alias("rows")))
    places = _places(counts, shards, virtual_nodes, cells)

    order = Window.partitionBy("_cell").orderBy(key, "text_crc32", "size")
    ranked = rows.withColumn("_rank", F.row_number().over(order) - 1)
    piece = F.element_at(F.filter("_pieces", lambda p: p["start"] <= F.col("_rank")), -1)
    # One row per cell at most, so the broadcast cannot outgrow the parameters.
    return (ranked.join(F.broadcast(places), "_cell").withColumn("_piece", piece)
            .select(key, "size", "text_crc32", F.col("_piece.shard").alias("shard"),
                    (F.col("_piece.slot") + F.col("_rank") - F.col("_piece.start")).alias("slot")))


def _places(counts: DataFrame, shards: int, virtual_nodes: int, cells: int) -> DataFrame:
    """For each cell, which of its ranks go to which shard and slot.

    All tables here have a row per cell or per ring point at most.
    """
    spark = counts.sparkSession
    points = spark.range(shards * virtual_nodes).select(
        F.pmod(F.col("id"), F.lit(shards)).cast("int").alias("shard"),
        F.pmod(F.xxhash64(F.col("id") % shards, F.floor(F.col("id") / shards)), F.lit(cells)).cast("int").alias("_cell"))
    # Places count clockwise from the last point, so that no arc wraps around.
    last = points.agg(F.max("_cell")).first()[0]
    place = F.pmod(F.col("_cell") - last - 1, F.lit(cells))
    no_shard = F.lit(None).cast("int")
    ring = (counts.select(place.alias("place"), no_shard.alias("shard"), "rows", "_cell")
            .unionByName(points.select(place.alias("place"), "shard", F.lit(0).cast("long").alias("rows"),
                                       F.lit(None).cast("int").alias("_cell"))))
    clockwise = Window.orderBy("place", F.col("shard").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ring = cut(ring.withColumn("upto", F.sum("rows").over(clockwise)))

    taken = _fill(ring.where("shard IS NOT NULL"), shards)
    cuts = (ring.where("shard IS NULL").select((F.col("upto") - F.col("rows")).alias("at"), "_cell",
                                               F.lit(None).cast("struct<start:bigint,shard:int,slot:bigint>").alias("take"))
            .unionByName(taken.select(F.col("take.start").alias("at"), F.lit(None).cast("int").alias("_cell"), "take"))
            .groupBy("at").agg(F.max("_cell").alias("_cell"), F.max("take").alias("take")))
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.last(F.when(F.col("_cell").isNotNull(), F.col("at")), ignorenulls=True).over(so_far)
    pieces = cuts.select("at", F.last("_cell", ignorenulls=True).over(so_far).alias("_cell"),
                         F.last("take", ignorenulls=True).over(so_far).alias("take"), first.alias("first"))
    return pieces.groupBy("_cell").agg(F.sort_array(F.collect_list(F.struct(
        (F.col("at") - F.col("first")).alias("start"), F.col("take.shard").alias("shard"),
        (F.col("take.slot") + F.col("at") - F.col("take.start")).alias("slot")))).alias("_pieces"))


def _fill(points: DataFrame, shards: int) -> DataFrame:
    """Walk the ring's points twice and let each shard take waiting keys while it has room."""
    lap = points.agg(F.sort_array(F.collect_list(F.struct("place", "shard", "upto"))).alias("lap"),
                     F.max("upto").alias("total"))
    share = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor(F.col("total") / shards)
                        + F.when(s < F.pmod(F.col("total"), F.lit(shards)), 1).otherwise(0).cast("long"))
    steps = F.concat(F.transform("lap", lambda p: F.struct(p["shard"].alias("shard"), p["upto"].alias("upto"))),
                     F.transform("lap", lambda p: F.struct(p["shard"].alias("shard"), F.col("total").alias("upto"))))
    lap = lap.select("total", share.alias("share"), steps.alias("steps"))
    nothing = F.array().cast("array<struct<start:bigint,shard:int,slot:bigint>>")
    start = F.struct(F.lit(0).cast("long").alias("done"), F.col("share").alias("room"), nothing.alias("takes"))

    def step(state, point):
        room = F.get(state["room"], point["shard"])
        take = F.least(room, point["upto"] - state["done"])
        left = F.transform(state["room"], lambda free, s: F.when(s == point["shard"], free - take).otherwise(free))
        entry = F.struct(state["done"].alias("start"), point["shard"].alias("shard"),
                         (F.get(F.col("share"), point["shard"]) - room).alias("slot"))
        return F.when(take > 0, F.struct((state["done"] + take).alias("done"), left.alias("room"),
                                         F.concat(state["takes"], F.array(entry)).alias("takes"))).otherwise(state)

    return lap.select(F.explode(F.aggregate("steps", start, step)["takes"]).alias("take"))


def run_even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 shards whose row counts differ by one at most."""
    placed = assign_shards(read_table(spark, folder, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

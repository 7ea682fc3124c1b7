"""Dealing documents into shards of equal size that keep equal texts together.

Balanced label propagation: every document starts in a shard given by the hash
of its id.  Documents with the same text are linked.  In each round they move
towards the shard where most of their links are, as far as that shard has room
left or gives equally many away in return, which cuts fewer links.  Documents
without links fill up the rest, so that in the end all shards hold the same
number of documents, give or take one.

All steps are joins and aggregates.  Linked documents move as a block of those
that began in the same shard, so a text's share of the work does not grow with
its number of copies, and no text has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import job_dir

# Documents ranked within one task.
DOCS_PER_BUCKET = 20_000
# Parts of each shard in which a group's documents begin; they move part by part.
PARTS = 4
# Blocks up to this size stay beside the other copies when a shard has too many documents.
SMALL_BLOCK = 32


def running_before(value: str, window) -> Column:
    return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def moved_blocks(blocks: DataFrame, shards: int, room: int, rounds: int, folder: str) -> DataFrame:
    """Shard of each block of linked documents after ``rounds`` of moves.

    ``blocks`` has ``group``, ``start`` (the part its documents began in) and
    ``n``.  In a round, a block asks to move to the shard that holds most of
    its group.  Of shards that hold equally much, all blocks of the group choose
    the same one, another in each round.  Between two shards as much may move
    one way as the other way, and what asks for more shares the room left.
    Requests are summed by size class and hash, so that no task sees all
    requests for a shard.
    """
    spark = blocks.sparkSession
    state = blocks.withColumn("shard", F.pmod("start", F.lit(shards)))
    for turn in range(rounds):
        here = state.groupBy("group", "shard").agg(F.sum("n").alias("here"))
        filled = state.groupBy(F.col("shard").alias("wish")).agg(F.sum("n").alias("filled"))  # one row for each shard
        there = here.select("group", F.col("shard").alias("wish"), F.col("here").alias("there")).join(F.broadcast(filled), "wish")
        wishes = (state.join(here, ["group", "shard"]).join(there, "group")
                  .where(f"wish <> shard and (filled + n <= {room} or n * 64 <= {room})")
                  .withColumn("pull", F.xxhash64("group", F.lit(turn), "wish"))
                  .where((F.col("there") > F.col("here")) | (F.col("there") == F.col("here")) & (F.col("pull") > F.xxhash64("group", F.lit(turn), "shard")))
                  .groupBy("group", "start").agg(F.max_by(F.struct("shard", "wish", "filled", "n"), F.struct("there", "pull")).alias("w"))
                  .select("group", "start", "w.*")
                  .withColumn("class", F.floor(F.log2("n"))).withColumn("part", F.pmod(F.xxhash64("group", "start"), F.lit(64))))
        asked = wishes.groupBy("shard", "wish", "filled", "class", "part").agg(F.sum("n").alias("asked"))  # at most 64 parts of 64 classes
        flows = asked.groupBy("shard", "wish", "filled").agg(F.sum("asked").alias("flow"))  # one row for each two shards
        back = flows.select(F.col("wish").alias("shard"), F.col("shard").alias("wish"), F.col("flow").alias("back"))
        extra = F.col("flow") - F.col("swapped")
        left = F.greatest(F.lit(room) - F.col("filled"), F.lit(0))
        allowed = (flows.join(back, ["shard", "wish"], "left").withColumn("swapped", F.least("flow", F.coalesce("back", F.lit(0))))
                   .withColumn("allowed", F.col("swapped") + F.least(extra, F.floor(left * extra / F.greatest(F.sum(extra).over(Window.partitionBy("wish")), F.lit(1)))))
                   .select("shard", "wish", "allowed"))
        order = Window.partitionBy("shard", "wish").orderBy(F.desc("class"), "part")
        admitted = (asked.join(allowed, ["shard", "wish"]).where("asked <= allowed").withColumn("before", running_before("asked", order))
                    .where("before + asked <= allowed").select("shard", "wish", "class", "part"))
        moves = wishes.join(F.broadcast(admitted), ["shard", "wish", "class", "part"]).select("group", "start", "wish")  # bounded as above
        state = state.join(moves, ["group", "start"], "left").select("group", "start", "n", F.coalesce("wish", "shard").alias("shard"))
        state.write.parquet(f"{folder}/round-{turn}")
        state = spark.read.parquet(f"{folder}/round-{turn}")
    return state


def shard_documents(docs: DataFrame, shards: int = 8, rounds: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every document: id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 length plus 1.  Shards are numbered from 0,
    hold equally many documents give or take one, and number them without gaps
    in ``slot``.  Copies of a text stay together as far as shard sizes allow.
    Null texts are linked to nothing; repeated rows are placed each.  An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "sharding")
    text = F.col(text_col).cast("string")
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    rows = rows.withColumn("draw", F.xxhash64("doc_id", "text_hash")).withColumn("start", F.pmod("draw", F.lit(PARTS * shards)).cast("int"))
    rows.write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    total = rows.count()

    group = F.struct("text_hash", "text_crc32", "size")
    blocks = rows.where("text_crc32 is not null").groupBy(group.alias("group"), "start").agg(F.count("*").alias("n"))
    linked = blocks.join(blocks.groupBy("group").agg(F.sum("n").alias("copies")).where("copies > 1").select("group"), "group")
    moved = moved_blocks(linked, shards, total // shards, rounds, folder)
    placed = (rows.withColumn("group", group).join(moved.select("group", "start", "n", F.col("shard").alias("moved")), ["group", "start"], "left")
              .withColumn("draw", F.when(F.col("n") <= SMALL_BLOCK, F.col("text_hash")).otherwise(F.col("draw")))  # copies side by side
              .select("doc_id", "size", "text_crc32", "draw", F.coalesce("moved", F.pmod("start", F.lit(shards))).alias("shard"), F.col("moved").isNull().alias("free")))

    # A rank over the whole shard: the place in a bucket after all buckets before it; unlinked documents last.
    buckets = max(1, total // (shards * DOCS_PER_BUCKET) * 2)
    placed = placed.withColumn("bucket", F.pmod(F.shiftright("draw", 8), F.lit(buckets)))
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    offsets = (placed.groupBy("shard", "free", "bucket").agg(F.count("*").alias("n"))
               .withColumn("before", running_before("n", Window.partitionBy("shard").orderBy("free", "bucket"))).drop("n"))
    ranked = (placed.withColumn("place", F.row_number().over(Window.partitionBy("shard", "free", "bucket").orderBy("draw", "doc_id", "text_crc32")) - 1)
              .join(offsets, ["shard", "free", "bucket"]).withColumn("slot", F.col("before") + F.col("place")))

    # Documents beyond a shard's share take the open slots of the others, in order.
    share = F.lit(total // shards) + (F.col("shard") < total % shards).cast("int")
    everywhere = Window.partitionBy(F.lit(0)).orderBy("shard")  # one row for each shard
    sizes = (spark.range(shards).select(F.col("id").cast("int").alias("shard"))
             .join(placed.groupBy("shard").agg(F.count("*").alias("n")), "shard", "left").na.fill(0, ["n"]).withColumn("share", share)
             .withColumn("over", F.greatest(F.col("n") - F.col("share"), F.lit(0))).withColumn("open", F.greatest(F.col("share") - F.col("n"), F.lit(0)))
             .withColumn("over_before", running_before("over", everywhere)).withColumn("open_before", running_before("open", everywhere))
             .withColumn("openings", F.collect_list(F.when(F.col("open") > 0, F.struct("open_before", "open", "n", "shard"))).over(Window.partitionBy(F.lit(0))))
             .select("shard", "share", "over_before", "openings"))
    ranked = ranked.join(F.broadcast(sizes), "shard")
    surplus = F.col("over_before") + F.col("slot") - F.col("share")
    target = F.filter("openings", lambda o: (surplus >= o["open_before"]) & (surplus < o["open_before"] + o["open"]))[0]
    stays = F.col("slot") < F.col("share")
    return ranked.select(
        F.col("doc_id").alias(id_col), "size", "text_crc32", F.when(stays, F.col("shard")).otherwise(target["shard"]).alias("shard"),
        F.when(stays, F.col("slot")).otherwise(target["n"] + surplus - target["open_before"]).cast("long").alias("slot"))

"""Deal documents into shards of equal size that hardly change when a shard is added.

Every shard has many virtual nodes on a ring of hashes, and a document belongs to the next node clockwise from
its own hash. A shard takes only as many documents as it has room for; the others go on clockwise to the next
shard with room. This runs in rounds: all documents of a round ask the next open shard at once, full shards
leave the ring, and only the overflow, a few hundredths of the documents, takes part in the next round. There
are at most as many rounds as shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.workspace import reread, run_dir, table

SHARDS = 8
#: Virtual nodes of each shard. More of them even out what shards are asked to take.
VIRTUAL_NODES = 256
#: Virtual nodes of all shards together. They are sent to every task, at some 50 bytes each.
MAX_NODES = 1 << 20
#: Positions on the ring.
RING = 1 << 40
#: The ring is looked up by cell.
CELLS = 1 << 12
#: Documents of a shard are numbered in blocks of about so many.
BLOCK_ROWS = 20_000
MIN_BLOCKS = 64


def _on_ring(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(RING))


def _ring(shards: DataFrame, virtual_nodes: int) -> DataFrame:
    """The stretch of the ring that each virtual node of an open shard answers for, once for every cell it touches."""
    nodes = shards.where("room > 0").withColumn("replica", F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))))
    nodes = nodes.withColumn("node", _on_ring(F.lit("node"), F.col("shard"), F.col("replica")))
    clockwise = Window.orderBy("node", "shard")  # virtual nodes only: as many as MAX_NODES allows
    last = F.max("node").over(Window.partitionBy())
    stretches = nodes.withColumn("after", F.coalesce(F.lag("node").over(clockwise), last - RING)).where("after < node")
    width = RING // CELLS
    cells = F.sequence(F.floor((F.col("after") + 1) / width), F.floor(F.col("node") / width))
    cell = F.explode(F.array_distinct(F.transform(cells, lambda c: F.pmod(c, F.lit(CELLS)))))
    return stretches.select("shard", "room", "taken", (F.col("after") + 1).alias("first"), (F.col("node") - F.col("after")).alias("length"), cell.alias("cell"))


def _ask(keys: DataFrame, ring: DataFrame, blocks: int) -> DataFrame:
    """Each document with the shard it asks and its position, from 0, among all that ask the same shard."""
    in_stretch = F.pmod(F.col("place") - F.col("first"), F.lit(RING)) < F.col("length")
    asked = keys.withColumn("cell", F.floor(F.col("place") / (RING // CELLS))).join(F.broadcast(ring), "cell").where(in_stretch)
    asked = asked.withColumn("block", F.pmod("turn", F.lit(blocks))).drop("cell", "first", "length")
    in_block = Window.partitionBy("shard", "block").orderBy("turn", "doc_id", "text_crc32", "size")
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = asked.groupBy("shard", "block").agg(F.count("*").alias("n"))
    starts = sizes.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    numbered = asked.withColumn("nth", F.row_number().over(in_block)).join(starts, ["shard", "block"])
    return numbered.withColumn("position", F.col("start") + F.col("nth") - 1).drop("block", "start", "nth")


def shard_documents(documents: DataFrame, shards: int = SHARDS, slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text and one more), ``text_crc32``, ``shard`` and ``slot`` of every document.

    Shards count from 0, and so do the slots of each shard, without gaps. With no ``slack``, document counts of
    two shards differ by at most one; a slack of 0.05 lets a shard take 5 % more than the mean, and then fewer
    documents move when a shard is added. The outcome depends on the ids, texts and counts alone, not on the
    order of rows.

    A null text is empty. Rows without an id are spread over the ring by their place in the input. Repeated
    rows are placed as often as they occur. An empty table gives no rows, and other columns are ignored.
    """
    if shards < 1 or shards * virtual_nodes > MAX_NODES:
        raise ValueError(f"{shards} shards with {virtual_nodes} virtual nodes each: at least 1 shard, at most {MAX_NODES} nodes")
    spark, text = documents.sparkSession, F.coalesce("text", F.lit(""))
    path = run_dir(spark, "sharding")
    key = F.coalesce(F.col("doc_id").cast("long"), -1 - F.monotonically_increasing_id())
    keys = documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        _on_ring(F.lit("document"), key).alias("place"),
        _on_ring(F.lit("turn"), key, text).alias("turn"),
    )
    keys = reread(spark, keys, f"{path}/keys")
    total = keys.count()
    blocks = max(MIN_BLOCKS, total // (shards * BLOCK_ROWS))
    fair = F.lit(total // shards) + (F.col("id") < total % shards).cast("long") + F.floor(F.lit(slack * total / shards))
    rooms = spark.range(shards).select(F.col("id").cast("int").alias("shard"), fair.alias("room"), F.lit(0).cast("long").alias("taken"))
    left = total > 0
    step = 0
    while left:
        asked = reread(spark, _ask(keys, _ring(rooms, virtual_nodes), blocks), f"{path}/placed/step={step}")
        new = F.least("room", F.coalesce("n", F.lit(0)))
        counts = asked.groupBy("shard").agg(F.count("*").alias("n"))
        rooms = rooms.join(counts, "shard", "left").select("shard", (F.col("room") - new).alias("room"), (F.col("taken") + new).alias("taken"))
        rooms = reread(spark, rooms, f"{path}/rooms-{step}")
        keys = asked.where("position >= room").select(keys.columns)
        left = not keys.isEmpty()
        step += 1
    columns = "doc_id long, size long, text_crc32 long, shard int, slot long"
    if not step:
        return spark.createDataFrame([], columns)
    placed = spark.read.parquet(f"{path}/placed").where("position < room")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("taken") + F.col("position")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in eight shards whose document counts differ by at most one."""
    placed = shard_documents(table(spark, data_dir, "documents"))
    law, no_forecast = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", no_forecast)

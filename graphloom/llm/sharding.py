"""Shards of nearly equal size by longest-processing-time scheduling.

Documents with equal texts stay together.  Groups larger than an even share of
one bundle are scheduled on their own (there can be at most as many of them as
bundles); all smaller groups travel in bundles by hash.  The schedule therefore
has a fixed number of items however large the table is: they are sorted by size
and each goes to the least-loaded shard, which a heap keeps at hand.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.llm.scratch import Scratch

#: Bytes counted for a document besides its text.
ROW_BYTES = 8
BUNDLES_PER_SHARD = 512
#: Rows numbered by one task.
CELL_ROWS = 20_000


def schedule(sizes: list[tuple[int, str]], shards: int) -> dict[str, int]:
    """Longest item first, each to the least-loaded shard; ties by name and by shard number."""
    loads = [(0, s) for s in range(shards)]
    placed = {}
    for size, item in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """One row per row of `docs` (doc_id, text): its shard and its place in it.

    Returns doc_id, size (UTF-8 bytes of the text plus ROW_BYTES), text_crc32,
    shard (0 to shards - 1) and slot (0, 1, 2 ... within the shard).  Null texts
    count as empty and share a group with empty ones; repeated rows get slots of
    their own; a null doc_id is allowed.  Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "sharding")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = scratch.save(
        "sized",
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.substring(F.sha2(text, 256), 1, 32).alias("content"),
        ),
    )
    bundles = shards * BUNDLES_PER_SHARD
    groups = scratch.save("groups", sized.groupBy("content").agg(F.sum("size").alias("bytes")))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("content"), F.lit(bundles)).cast("string"))
    item = F.when(F.col("bytes") * bundles > total, F.col("content")).otherwise(bundle).alias("item")
    items = groups.select("content", "bytes", item)
    # At most `bundles` bundles and fewer than `bundles` large groups reach the driver.
    sums = items.groupBy("item").agg(F.sum("bytes").alias("bytes")).collect()
    placed = schedule([(r["bytes"], r["item"]) for r in sums], shards)
    plan = scratch.save("plan", spark.createDataFrame(list(placed.items()), "place string, shard int"))
    homes = scratch.save(
        "homes",
        items.join(F.broadcast(plan), F.col("item") == F.col("place")).select(F.col("content").alias("home"), "shard"),
    )
    housed = scratch.save(
        "housed",
        sized.join(homes, F.col("content") == F.col("home")).select("doc_id", "size", "text_crc32", "shard"),
    )
    cells = max(1, -(-housed.count() // (shards * CELL_ROWS)))
    cell = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)).alias("cell")
    counts = housed.groupBy("shard", cell).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = scratch.save(
        "starts",
        counts.select(F.col("shard").alias("s"), F.col("cell").alias("c"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")),
    )
    scratch.drop("sized", "groups", "plan", "homes")
    place = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")
    numbered = housed.withColumn("cell", cell).withColumn("place", F.row_number().over(place))
    return numbered.join(starts, (F.col("shard") == F.col("s")) & (F.col("cell") == F.col("c"))).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).cast("long").alias("slot")
    )

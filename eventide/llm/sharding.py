"""Deal documents into shards of near-equal bytes, equal texts always together.

Longest-processing-time scheduling: the items are sorted by size, and each goes to the least
loaded shard, taken from a heap. An item is a group of equal texts when the group is large, or
a bundle of many small groups. Their number is bounded by the shard count, whatever the size of
the corpus, so the heap runs over a short list while Spark measures and labels all rows.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import documents, rank_within, saved

#: Items per shard: a group larger than 1/GRAIN of a shard is scheduled on its own.
GRAIN = 512


def longest_first(items: list[tuple[int, int]], n_shards: int) -> dict[int, int]:
    """Map each item of ``(item, size)`` to a shard, largest first, least loaded shard next."""
    heap = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for item, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard(docs: DataFrame, n_shards: int = 40, overhead: int = 16) -> DataFrame:
    """Give every row of ``docs`` (doc_id, text) a shard and a place in it.

    Returns doc_id, size (UTF-8 bytes of the text plus ``overhead``), text_crc32, law
    (``bytes``), shard, slot (gapless from 0 in each shard) and grown_shard (null: the law
    makes no promise for another shard count). A null text has no bytes and CRC 0, and null
    texts form one group. Repeated rows are separate rows of the same group. Shards differ by
    about the size of the last item placed, unless one group alone exceeds a shard's share: it
    still stays whole. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = saved(docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("_group")), "sharding")

    groups = rows.groupBy("_group").agg(F.sum("size").alias("_bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundles = n_shards * GRAIN
    large = groups.where(F.col("_bytes") * bundles >= total).select("_group")
    item = F.coalesce("_large", F.pmod("_group", F.lit(bundles)))

    def labelled(df: DataFrame) -> DataFrame:
        # at most `bundles` groups can each hold that share of all bytes
        own = F.broadcast(large.withColumn("_large", F.col("_group")))
        return df.join(own, "_group", "left").withColumn("_item", item)

    sizes = labelled(groups).groupBy("_item").agg(F.sum("_bytes")).collect()
    plan = longest_first([tuple(r) for r in sizes], n_shards)
    shards = spark.createDataFrame(list(plan.items()), "_item long, shard int")
    placed = labelled(rows).join(F.broadcast(shards), "_item")
    return rank_within(placed, ["shard"], ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return shard(documents(spark, tables_dir))

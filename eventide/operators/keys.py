"""Keyed placement and key-skew profiles.

``place_by_key`` spreads rows over a fixed number of partitions by hashing the key, so all
rows of a key land in one partition. ``skew_profile`` ranks keys by row count without an
unpartitioned window: a key's rank is the number of keys with more rows (from a histogram
of counts, which has at most sqrt(2 * rows) entries) plus its position among keys with the
same count (a running count that is split into blocks when many keys share a count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators import ordered


def place_by_key(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition by ``key`` into ``partitions`` and record each row's partition."""
    return df.repartition(partitions, key).withColumn("partition", F.spark_partition_id())


def latest_by_key(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Per key, ``value`` and ``order`` of the row with the highest ``order`` (nulls kept)."""
    latest = F.max_by(F.struct(F.col(value).alias(value), F.col(order).alias(order)), F.col(order))
    return df.groupBy(key).agg(latest.alias("_l")).select(key, f"_l.{value}", f"_l.{order}")


def skew_profile(df: DataFrame, key: str, rows_per_block: int = ordered.ROWS_PER_BLOCK) -> DataFrame:
    """Per key: ``rows``, ``share`` of all rows, and ``rank`` (most rows first, ties by key)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = df.count()
    # keys with more rows than each distinct count: a histogram of at most sqrt(2*rows) entries
    hist = counts.groupBy("rows").agg(F.count(F.lit(1)).alias("_keys"))
    above = hist.select("rows", F.coalesce(
        F.sum("_keys").over(Window.orderBy(F.col("rows").desc())
                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_above"))
    blocked = ordered.key_blocks(counts, ["rows"], F.col(key), rows_per_block)
    within = ordered.scan(blocked, F.lit(1).cast("long"), [key], keys=["rows"], how="sum",
                          inclusive=True, out="_pos")
    ranked = within.join(F.broadcast(above), on="rows", how="inner")
    return ranked.select(key, "rows", (F.col("rows") / F.lit(total)).alias("share"),
                         (F.col("_above") + F.col("_pos")).cast("long").alias("rank"))

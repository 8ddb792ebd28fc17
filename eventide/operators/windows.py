"""Event-time windows over a feed whose event time is assumed ascending.

When a feed's event time is declared ascending, a row whose time falls below the highest
time already seen is late and is dropped (what an ascending-timestamp watermark does). The
running maximum is an unkeyed ordered scan over arrival order, cut into ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered


def ascending_window_sum(df: DataFrame, seq: str, ts: str, value: str, size_ms: int = 1,
                         rows_per_block: int = ordered.ROWS_PER_BLOCK) -> DataFrame:
    """Sum ``value`` per tumbling window of ``size_ms``, dropping rows behind the running max.

    Event time is taken at millisecond precision. Returns ``window_start, total``, with a
    total of 0 for a window whose values are all null.
    """
    ms = F.floor(F.unix_micros(F.col(ts)) / 1000)
    rows = df.select(seq, value, ms.cast("long").alias("_ms"))
    blocked = ordered.range_blocks(rows, F.col(seq), rows_per_block)
    scanned = ordered.scan(blocked, F.col("_ms"), [seq], how="max", out="_wm")
    kept = scanned.where(F.col("_wm").isNull() | (F.col("_ms") >= F.col("_wm")))
    start = F.col("_ms") - F.pmod(F.col("_ms"), F.lit(size_ms))
    return (kept.groupBy(start.alias("_start"))
            .agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("total"))
            .select(F.timestamp_micros(F.col("_start") * 1000).alias("window_start"), "total"))

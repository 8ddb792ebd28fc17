"""Lateness against a watermark set by the data itself.

Rows are taken in arrival order (``seq``). A row's watermark is the highest event time
among the rows that arrived before it; the row is late when its time is at or below that
watermark. The running maximum is an unkeyed ordered scan, cut into ``seq`` ranges so that
no single task sees the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered


def tag_late(df: DataFrame, seq: str = "seq", ts: str = "ts",
             rows_per_block: int = ordered.ROWS_PER_BLOCK) -> DataFrame:
    """Add ``watermark`` (null for the first row) and ``late`` to each row."""
    blocked = ordered.range_blocks(df, F.col(seq), rows_per_block)
    scanned = ordered.scan(blocked, F.col(ts), [seq], how="max", out="watermark")
    late = F.coalesce(F.col(ts) <= F.col("watermark"), F.lit(False))
    return scanned.withColumn("late", late).drop(ordered.BLOCK)


def lag_ms(watermark: str = "watermark", ts: str = "ts"):
    """How far a row is behind its watermark, in whole milliseconds rounded down."""
    return F.floor((F.unix_micros(F.col(watermark)) - F.unix_micros(F.col(ts))) / 1000).cast("long")


def lateness_summary(tagged: DataFrame, source: str) -> DataFrame:
    """One row for a tagged feed: rows, late rows and the worst lag in milliseconds."""
    return tagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("late"), 1)).alias("late_rows"),
        F.max(F.when(F.col("late"), lag_ms())).alias("max_lag_ms"),
    ).select(F.lit(source).alias("source"), "*")


def lateness_quantiles(tagged: DataFrame, source: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of the lag of late rows (rank error 1/accuracy)."""
    lag = (F.unix_micros("watermark") - F.unix_micros("ts")) / F.lit(1000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (tagged.where("late").agg(q.alias("_q"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 0)
            .select(F.lit(source).alias("source"), F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms")))

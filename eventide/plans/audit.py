"""Lateness audits of the event feeds against data-driven watermarks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.lateness import lateness_quantiles, lateness_summary, tag_late
from eventide.sources.tables import TIMED_FEEDS, distinct_by, read_table


def tagged_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    feed = distinct_by(read_table(spark, tables_dir, name).select("seq", "ts"), "seq")
    return tag_late(feed)


def tag_late_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bid line with its watermark and whether it arrived late."""
    return tagged_feed(spark, tables_dir, "bid_lines").select("seq", "ts", "watermark", "late")


def late_rows_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: rows, late rows and the worst lateness in milliseconds."""
    parts = [lateness_summary(tagged_feed(spark, tables_dir, n), n) for n in TIMED_FEEDS]
    return reduce(DataFrame.unionByName, parts)


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed with late rows: approximate median, 90th and 99th percentile of lateness."""
    parts = [lateness_quantiles(tagged_feed(spark, tables_dir, n), n) for n in TIMED_FEEDS]
    return reduce(DataFrame.unionByName, parts)


def _tagged_sql(table: str) -> str:
    return f"""(SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
               FROM (SELECT DISTINCT seq, ts FROM {table}))"""


TAG_LATE_SQL = f"""
SELECT seq, ts, watermark, coalesce(ts <= watermark, false) AS late FROM {_tagged_sql('bid_lines')}
"""

LATE_ROWS_BY_SOURCE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS source, count(*) AS rows, count(*) FILTER (WHERE ts <= watermark) AS late_rows,
       max(CASE WHEN ts <= watermark THEN (epoch_us(watermark) - epoch_us(ts)) // 1000 END) AS max_lag_ms
FROM {_tagged_sql(n)}""" for n in TIMED_FEEDS)

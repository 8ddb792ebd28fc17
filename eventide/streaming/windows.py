"""Event-time windows on streams: one-minute bid totals, 10-second co-groups, ascending sums.

Each job reads its feeds from a landing root laid out like a tables folder (one
``<table>.parquet`` folder per feed), sets a single watermark one hour behind the highest
event time seen (after the union, so a silent feed cannot hold back the others), drops
redeliveries while their copy can still arrive, and aggregates with Spark's ``window``. In
append mode a window is written once, when the watermark passes its end, and never revised.

At the end of a bounded input, windows whose end lies beyond the last watermark are still
open. :func:`close_minute_totals` and :func:`close_cogroups` emit exactly those: the batch
form of the same aggregate over the rows at or after ``watermark - window size`` (a filter
that reaches the Parquet scan), keeping windows that end after the watermark. The stream
never emits such a window, so nothing is written twice.

:func:`ascending_sums_stream` is the exception: its event time is declared ascending, so a
row behind the highest millisecond seen is dropped row by row, which a micro-batch
watermark cannot express; it carries the running maximum and the open window itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.parsing import parse_bid_lines
from eventide.operators import cogroup, ordered
from eventide.plans import sessions as session_plans
from eventide.plans import trading as trading_plans
from eventide.sources.tables import table_path
from eventide.streaming.runtime import AVAILABLE_NOW, after, feed, read_batches, read_sink, run, write_batch

LATENESS = "1 hour"
MINUTE = "1 minute"
MINUTE_US = 60_000_000
BUCKET = "10 seconds"
BUCKET_US = session_plans.BUCKET_US

MINUTE_SCHEMA = "window_start timestamp, window_end timestamp, bids bigint, total bigint"
COGROUP_SCHEMA = ("user_id bigint, window_start timestamp, window_end timestamp, left_ts array<timestamp>, "
                  "right array<struct<ts:timestamp,session_id:bigint>>")
SESSION_SCHEMA = ("user_id bigint, window_start timestamp, window_end timestamp, session_id bigint, "
                  "left_ts array<timestamp>, right_ts array<timestamp>")


def _landing(root: str, table: str) -> str:
    return table_path(root, table)


def _start_end(window: str = "window"):
    return [F.col(f"{window}.start").alias("window_start"), F.col(f"{window}.end").alias("window_end")]


# ---- one-minute bid totals -------------------------------------------------------------

def minute_totals_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str,
                         trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> StreamingQuery:
    """Bid count and total quantity per one-minute window, each window written once on close."""
    lines = (feed(spark, _landing(landing_root, "bid_lines"), "bid_lines")
             .withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["seq"]))
    bids = parse_bid_lines(lines).where("ok")
    totals = (bids.groupBy(F.window("ts", MINUTE))
              .agg(F.count(F.lit(1)).alias("bids"), F.sum("quantity").alias("total"))
              .select(*_start_end(), "bids", "total"))
    writer = totals.writeStream.outputMode("append").format("parquet").option("path", f"{out}/stream")
    return run(writer, checkpoint, trigger, "minute_totals", timeout_s)


def close_minute_totals(spark: SparkSession, landing_root: str, out: str, watermark: dt.datetime) -> None:
    """At end of input: write the windows still open after ``watermark``."""
    tail = trading_plans.good_bids(spark, landing_root).where(after("ts", watermark, MINUTE_US))
    open_windows = trading_plans.minute_totals(tail).where(F.col("window_end") > F.lit(watermark).cast("timestamp"))
    open_windows.write.mode("overwrite").parquet(f"{out}/closed")


def minute_totals_output(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/stream", MINUTE_SCHEMA).unionByName(
        read_sink(spark, f"{out}/closed", MINUTE_SCHEMA))


# ---- 10-second co-groups of playbacks and session marks ----------------------------------

def _activity(spark: SparkSession, landing_root: str) -> DataFrame:
    """Playbacks and session marks as one keyed input, with one watermark after the union."""
    plays = feed(spark, _landing(landing_root, "playbacks"), "playbacks")
    marks = feed(spark, _landing(landing_root, "session_maps"), "session_maps")
    both = (plays.select("seq", "ts", "user_id", F.lit(None).cast("long").alias("session_id"),
                         F.lit(0).alias("_side"))
            .unionByName(marks.select("seq", "ts", "user_id", "session_id", F.lit(1).alias("_side"))))
    # a seq is unique within one feed, so copies are recognised by (side, seq)
    both = both.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["_side", "seq"])
    return both.withColumn("_sid", F.col("session_id"))


def cogroup_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str,
                   trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> StreamingQuery:
    """Per user and 10-second bucket: playback times and session-map rows, written on close."""
    grouped = (_activity(spark, landing_root)
               .groupBy("user_id", F.window("ts", BUCKET))
               .agg(*cogroup.window_lists("ts", "session_id"))
               .select("user_id", *_start_end(), "left_ts", "right"))
    writer = grouped.writeStream.outputMode("append").format("parquet").option("path", f"{out}/stream")
    return run(writer, checkpoint, trigger, "window_cogroup", timeout_s)


def session_windows_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str,
                           trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> StreamingQuery:
    """Per user, bucket and viewing session: the co-group split by session, written on close."""
    grouped = (_activity(spark, landing_root)
               .groupBy("user_id", F.window("ts", BUCKET))
               .agg(*cogroup.session_lists("ts"))
               .select("user_id", F.col("window.start").alias("window_start"), "_l", "_free", "_owned"))
    split = cogroup.split_sessions(grouped, "user_id", BUCKET_US)
    writer = split.writeStream.outputMode("append").format("parquet").option("path", f"{out}/stream")
    return run(writer, checkpoint, trigger, "session_windows", timeout_s)


def close_cogroups(spark: SparkSession, landing_root: str, out: str, watermark: dt.datetime,
                   by_session: bool) -> None:
    """At end of input: write the buckets still open after ``watermark``."""
    tail = after("ts", watermark, BUCKET_US)
    plays = session_plans.playbacks(spark, landing_root).where(tail)
    marks = session_plans.session_maps(spark, landing_root).where(tail)
    op = cogroup.session_cogroup if by_session else cogroup.window_cogroup
    rows = op(plays, marks, "user_id", BUCKET_US)
    rows.where(F.col("window_end") > F.lit(watermark).cast("timestamp")).write.mode("overwrite").parquet(
        f"{out}/closed")


def cogroup_output(spark: SparkSession, out: str, by_session: bool) -> DataFrame:
    schema = SESSION_SCHEMA if by_session else COGROUP_SCHEMA
    return read_sink(spark, f"{out}/stream", schema).unionByName(read_sink(spark, f"{out}/closed", schema))


# ---- an active and a silent feed, summed in windows of ascending event time ---------------------

ASCENDING_SCHEMA = "window_start timestamp, total bigint"
ASCENDING_CARRY = "max_seq bigint, max_ms bigint, open_start bigint, open_total bigint"


def _ascending_carry(spark: SparkSession, out: str, before: int):
    try:
        carries = spark.read.parquet(f"{out}/carry")
    except Exception as exc:  # the first batch
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    rows = carries.where(F.col("batch") < before).orderBy(F.col("batch").desc()).limit(1).collect()
    return rows[0] if rows else None


def ascending_sums_stream(spark: SparkSession, landing_root: str, silent_root: str, out: str, checkpoint: str,
                          size_ms: int = 1, trigger: str = AVAILABLE_NOW,
                          timeout_s: float | None = None) -> StreamingQuery:
    """Readings of an active and a silent feed, unioned, summed per window of ascending event time.

    Event time is set once, after the union, so the silent feed holds nothing back. A row is
    late, and dropped, when its millisecond is below the highest one among earlier rows (by
    ``seq``). Kept rows therefore reach windows in order: each batch writes every window
    below the newest one it touched and carries that newest window's partial total, with the
    highest ``seq`` and millisecond, to the next batch.
    """
    active = feed(spark, _landing(landing_root, "observations"), "observations")
    silent = feed(spark, _landing(silent_root, "observations"), "observations")
    both = active.unionByName(silent).select("seq", "ts", "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        carry = _ascending_carry(spark, out, batch_id)
        rows = batch.distinct()
        if carry is not None:
            rows = rows.where(F.col("seq") > F.lit(carry["max_seq"]))
        ms = F.floor(F.unix_micros("ts") / 1000).cast("long")
        rows = rows.select("seq", "value", ms.alias("_ms"))
        scanned = ordered.scan(ordered.range_blocks(rows, F.col("seq")), F.col("_ms"), ["seq"], how="max", out="_wm")
        if carry is not None:
            scanned = scanned.withColumn("_wm", F.greatest("_wm", F.lit(carry["max_ms"])))
        kept = scanned.where(F.col("_wm").isNull() | (F.col("_ms") >= F.col("_wm")))
        start = F.col("_ms") - F.pmod(F.col("_ms"), F.lit(size_ms))
        sums = kept.groupBy(start.alias("_start")).agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("total"))
        if carry is not None and carry["open_start"] is not None:
            sums = (sums.unionByName(spark.createDataFrame([(carry["open_start"], carry["open_total"])],
                                                           "_start bigint, total bigint"))
                    .groupBy("_start").agg(F.sum("total").cast("long").alias("total")))
        sums = sums.checkpoint()
        top = kept.agg(F.max("_ms").alias("m")).first()
        max_ms = top["m"] if top["m"] is not None else (carry["max_ms"] if carry else None)
        seqs = [x for x in (batch.agg(F.max("seq")).first()[0], carry["max_seq"] if carry else None)
                if x is not None]
        max_seq = max(seqs) if seqs else None
        open_start = None if max_ms is None else max_ms - max_ms % size_ms
        closed = sums.where(F.col("_start") < F.lit(open_start)) if open_start is not None else sums.where("false")
        write_batch(closed.select(F.timestamp_micros(F.col("_start") * 1000).alias("window_start"), "total"),
                    f"{out}/rows", batch_id)
        open_total = (sums.where(F.col("_start") == F.lit(open_start)).select("total").first()
                      if open_start is not None else None)
        write_batch(spark.createDataFrame([(max_seq, max_ms, open_start, open_total[0] if open_total else None)],
                                          ASCENDING_CARRY), f"{out}/carry", batch_id)

    return run(both.writeStream.foreachBatch(write), checkpoint, trigger, "ascending_sums", timeout_s)


def close_ascending_sums(spark: SparkSession, out: str) -> None:
    """At end of input: write the window still open."""
    carry = _ascending_carry(spark, out, 1 << 62)
    rows = [] if carry is None or carry["open_start"] is None else [(carry["open_start"], carry["open_total"])]
    (spark.createDataFrame(rows, "_start bigint, total bigint")
     .select(F.timestamp_micros(F.col("_start") * 1000).alias("window_start"), "total")
     .write.mode("overwrite").parquet(f"{out}/closed"))


def ascending_sums_output(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/rows", ASCENDING_SCHEMA).unionByName(
        read_sink(spark, f"{out}/closed", ASCENDING_SCHEMA))

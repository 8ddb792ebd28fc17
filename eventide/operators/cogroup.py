"""Co-grouping two keyed event tables by fixed time buckets, optionally split by session.

Both sides are tagged and unioned, then grouped once by ``(key, bucket)``: one shuffle, with
the map-side partial aggregation building the per-bucket lists. Buckets are aligned to
multiples of the bucket size since the epoch and computed from microseconds, so the result
does not depend on the session time zone.

Session split: a bucket's sessions are the distinct non-null, non-zero session ids of its
right-side rows. Right-side rows without a session, and every left-side row, are copied to
each session of the bucket; a bucket without sessions gives one row with a null session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_start(ts: Column, size_us: int) -> Column:
    """The start of the bucket holding ``ts``: the greatest multiple of the size <= ts."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def tag_sides(left: DataFrame, right: DataFrame, key: str, ts: str = "ts",
              session: str = "session_id") -> DataFrame:
    """Both sides as one table: ``key, ts, _sid`` (null on the left) and ``_side`` (0 left, 1 right)."""
    lft = left.select(key, ts, F.lit(None).cast("long").alias("_sid"), F.lit(0).alias("_side"))
    rgt = right.select(key, ts, F.col(session).alias("_sid"), F.lit(1).alias("_side"))
    return lft.unionByName(rgt)


def _end(size_us: int) -> Column:
    return F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_us)).alias("window_end")


def window_lists(ts: str = "ts", session: str = "session_id") -> list[Column]:
    """Aggregates of one bucket of :func:`tag_sides` rows: sorted left times and right rows."""
    is_left = F.col("_side") == 0
    return [F.array_sort(F.collect_list(F.when(is_left, F.col(ts)))).alias("left_ts"),
            F.array_sort(F.collect_list(F.when(~is_left, F.struct(
                F.col(ts).alias("ts"), F.col("_sid").alias(session))))).alias("right")]


def session_lists(ts: str = "ts") -> list[Column]:
    """Aggregates of one bucket for the session split: left times, session-less and owned right rows."""
    sid = F.when(F.col("_sid") != 0, F.col("_sid"))
    is_left, is_right = F.col("_side") == 0, F.col("_side") == 1
    return [F.collect_list(F.when(is_left, F.col(ts))).alias("_l"),
            F.collect_list(F.when(is_right & sid.isNull(), F.col(ts))).alias("_free"),
            F.collect_list(F.when(is_right & sid.isNotNull(),
                                  F.struct(sid.alias("s"), F.col(ts).alias("t")))).alias("_owned")]


def split_sessions(grouped: DataFrame, key: str, size_us: int, session: str = "session_id") -> DataFrame:
    """One row per session of each bucket from :func:`session_lists` aggregates."""
    sessions = F.array_distinct(F.transform("_owned", lambda x: x["s"]))
    sessions = F.when(F.size(sessions) == 0, F.array(F.lit(None).cast("long"))).otherwise(sessions)
    exploded = grouped.select(key, "window_start", "_l", "_free", "_owned",
                              F.explode(sessions).alias(session))
    own = F.transform(F.filter("_owned", lambda x: x["s"] == F.col(session)), lambda x: x["t"])
    return exploded.select(
        key, "window_start", _end(size_us), session,
        F.array_sort("_l").alias("left_ts"),
        F.array_sort(F.concat(own, F.col("_free"))).alias("right_ts"))


def window_cogroup(left: DataFrame, right: DataFrame, key: str, size_us: int, *,
                   ts: str = "ts", session: str = "session_id") -> DataFrame:
    """Per key and bucket: the left times, and the right rows as ``(ts, session_id)``."""
    both = tag_sides(left, right, key, ts, session)
    grouped = (both.groupBy(key, bucket_start(F.col(ts), size_us).alias("window_start"))
               .agg(*window_lists(ts, session)))
    return grouped.select(key, "window_start", _end(size_us), "left_ts", "right")


def session_cogroup(left: DataFrame, right: DataFrame, key: str, size_us: int, *,
                    ts: str = "ts", session: str = "session_id") -> DataFrame:
    """Per key, bucket and session: all left times, and the session's plus session-less right times."""
    both = tag_sides(left, right, key, ts, session)
    grouped = (both.groupBy(key, bucket_start(F.col(ts), size_us).alias("window_start"))
               .agg(*session_lists(ts)))
    return split_sessions(grouped, key, size_us, session)


def session_span(right: DataFrame, key: str, size_us: int, *, ts: str = "ts",
                 session: str = "session_id") -> DataFrame:
    """Per key and session: the smallest interval covering the session's buckets.

    A session has a bucket exactly where it has a right-side row, so this is one partial
    aggregate over the right side.
    """
    start = bucket_start(F.col(ts), size_us)
    return (right.where(F.col(session).isNotNull() & (F.col(session) != 0))
            .groupBy(key, session)
            .agg(F.min(start).alias("span_start"), F.max(start).alias("_last"))
            .select(key, session, "span_start",
                    F.timestamp_micros(F.unix_micros("_last") + F.lit(size_us)).alias("span_end")))

"""Playback heartbeats and viewing-session marks, co-grouped in 10-second buckets.

``playbacks`` are ``(seq, ts, user_id)`` heartbeats of a user watching; ``session_maps``
are ``(seq, ts, user_id, session_id)`` marks tying activity to a viewing session (null or 0
meaning no session). Redeliveries count once; late rows count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import cogroup
from eventide.sources.tables import distinct_by, read_table

BUCKET_US = 10_000_000


def playbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, tables_dir, "playbacks"), "seq")


def session_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, tables_dir, "session_maps"), "seq")


def window_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and bucket: playback times and session-map rows."""
    return cogroup.window_cogroup(playbacks(spark, tables_dir), session_maps(spark, tables_dir),
                                  "user_id", BUCKET_US)


def session_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, bucket and session: the bucket's playbacks and the session's map times."""
    return cogroup.session_cogroup(playbacks(spark, tables_dir), session_maps(spark, tables_dir),
                                   "user_id", BUCKET_US)


def session_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and session: the interval covering all of the session's buckets."""
    return cogroup.session_span(session_maps(spark, tables_dir), "user_id", BUCKET_US)


def time_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every playback with the start of its 10-second bucket."""
    return playbacks(spark, tables_dir).select(
        "seq", "ts", cogroup.bucket_start(F.col("ts"), BUCKET_US).alias("bucket_start"))


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playbacks and session maps as one activity table, redeliveries included."""
    p = read_table(spark, tables_dir, "playbacks").select(
        F.lit("playbacks").alias("source"), "seq", "ts", "user_id")
    m = read_table(spark, tables_dir, "session_maps").select(
        F.lit("session_maps").alias("source"), "seq", "ts", "user_id")
    return p.unionByName(m)


def orphan_playback_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: buckets with playback but no viewing session, and their playbacks."""
    rows = session_cogroup(spark, tables_dir)
    orphan = rows.where(F.col("session_id").isNull() & (F.size("left_ts") > 0))
    return orphan.groupBy("user_id").agg(F.count(F.lit(1)).alias("orphan_buckets"),
                                         F.sum(F.size("left_ts")).cast("long").alias("orphan_playbacks"))


_P = "(SELECT DISTINCT * FROM playbacks)"
_M = "(SELECT DISTINCT * FROM session_maps)"
_B = "time_bucket(INTERVAL 10 SECOND, ts)"

WINDOW_COGROUP_SQL = f"""
WITH l AS (SELECT user_id, {_B} AS ws, list(ts ORDER BY ts) AS left_ts FROM {_P} GROUP BY 1, 2),
r AS (SELECT user_id, {_B} AS ws,
             list({{'ts': ts, 'session_id': session_id}} ORDER BY ts, session_id NULLS FIRST) AS rt
      FROM {_M} GROUP BY 1, 2)
SELECT coalesce(l.user_id, r.user_id) AS user_id, coalesce(l.ws, r.ws) AS window_start,
       coalesce(l.ws, r.ws) + INTERVAL 10 SECOND AS window_end,
       coalesce(l.left_ts, []) AS left_ts, coalesce(r.rt, []) AS right
FROM l FULL OUTER JOIN r ON l.user_id = r.user_id AND l.ws = r.ws
"""

SESSION_COGROUP_SQL = f"""
WITH m AS (SELECT user_id, {_B} AS ws, ts,
                  CASE WHEN session_id <> 0 THEN session_id END AS sid FROM {_M}),
l AS (SELECT user_id, {_B} AS ws, list(ts) AS lts FROM {_P} GROUP BY 1, 2),
f AS (SELECT user_id, ws, list(ts) AS fts FROM m WHERE sid IS NULL GROUP BY 1, 2),
s AS (SELECT user_id, ws, sid, list(ts) AS sts FROM m WHERE sid IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT user_id, ws FROM l UNION SELECT user_id, ws FROM f UNION SELECT user_id, ws FROM s),
k AS (SELECT b.user_id, b.ws, s.sid, s.sts FROM b LEFT JOIN s ON b.user_id = s.user_id AND b.ws = s.ws)
SELECT k.user_id, k.ws AS window_start, k.ws + INTERVAL 10 SECOND AS window_end, k.sid AS session_id,
       list_sort(coalesce(l.lts, [])) AS left_ts,
       list_sort(list_concat(coalesce(k.sts, []), coalesce(f.fts, []))) AS right_ts
FROM k LEFT JOIN l ON k.user_id = l.user_id AND k.ws = l.ws
       LEFT JOIN f ON k.user_id = f.user_id AND k.ws = f.ws
"""

SESSION_SPAN_SQL = f"""
SELECT user_id, session_id, min(window_start) AS span_start, max(window_end) AS span_end
FROM ({SESSION_COGROUP_SQL}) WHERE session_id IS NOT NULL GROUP BY 1, 2
"""

TIME_BUCKET_SQL = f"SELECT seq, ts, {_B} AS bucket_start FROM {_P}"

UNION_ALL_SQL = """
SELECT 'playbacks' AS source, seq, ts, user_id FROM playbacks
UNION ALL SELECT 'session_maps', seq, ts, user_id FROM session_maps
"""

ORPHAN_PLAYBACK_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS orphan_buckets, sum(len(left_ts)) AS orphan_playbacks
FROM ({SESSION_COGROUP_SQL}) WHERE session_id IS NULL AND len(left_ts) > 0 GROUP BY 1
"""

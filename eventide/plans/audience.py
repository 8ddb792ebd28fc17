"""How many people watch at the same time, from playback and session-map events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

BUCKET_US = 10_000_000


def _bucket() -> Column:
    us = F.unix_micros("ts")
    return F.timestamp_micros(us - F.pmod(us, F.lit(BUCKET_US))).alias("window_start")


def audience_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10 seconds with any playback: users playing, their viewing sessions, users without one.

    Users are reduced to one row per bucket before the join, so redeliveries do not count and a
    user with very many events adds no more to it than others.
    """
    viewers = read_table(spark, tables_dir, "playbacks").select("user_id", _bucket()).distinct()
    sessions = (read_table(spark, tables_dir, "session_maps").where("session_id <> 0")
                .select("user_id", _bucket(), "session_id").distinct()
                .groupBy("user_id", "window_start").agg(F.count(F.lit(1)).alias("n")))
    return (viewers.join(sessions, ["user_id", "window_start"], "left").groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("viewers"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("sessions"),
                 F.count(F.when(F.col("n").isNull(), 1)).alias("viewers_without_session"))
            .select("window_start",
                    F.timestamp_micros(F.unix_micros("window_start") + F.lit(BUCKET_US)).alias("window_end"),
                    "viewers", "sessions", "viewers_without_session"))


AUDIENCE_TIMELINE_SQL = """
WITH v AS (SELECT DISTINCT user_id, time_bucket(INTERVAL 10 SECOND, ts) AS w FROM playbacks),
s AS (SELECT user_id, time_bucket(INTERVAL 10 SECOND, ts) AS w, count(DISTINCT session_id) AS n
      FROM session_maps WHERE session_id <> 0 GROUP BY 1, 2)
SELECT w AS window_start, w + INTERVAL 10 SECOND AS window_end, count(*) AS viewers,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS sessions,
       count(*) FILTER (WHERE n IS NULL) AS viewers_without_session
FROM v LEFT JOIN s USING (user_id, w) GROUP BY w
"""

"""Device liveness: alerts when a heartbeat is not followed by another within one second."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.alerts import anchors
from eventide.sources.tables import distinct_by, read_table

TIMEOUT_MS = 1000


def heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, tables_dir, "heartbeats"), "seq")


def heartbeat_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anchors(heartbeats(spark, tables_dir), "device_id", timeout_ms=TIMEOUT_MS)


def missing_heartbeat_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per alert: a device's heartbeat with no follow-up within the timeout."""
    return (heartbeat_anchors(spark, tables_dir).where(~F.col("followed"))
            .select("device_id", "anchor_ts", "deadline"))


def heartbeat_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: heartbeats received, deadlines opened and alerts raised."""
    events = heartbeats(spark, tables_dir).groupBy("device_id").agg(F.count(F.lit(1)).alias("events"))
    opened = (heartbeat_anchors(spark, tables_dir).groupBy("device_id")
              .agg(F.count(F.lit(1)).alias("anchors"),
                   F.count(F.when(~F.col("followed"), 1)).alias("alerts")))
    return events.join(opened, on="device_id", how="left").select(
        "device_id", "events", F.coalesce("anchors", F.lit(0)).alias("anchors"),
        F.coalesce("alerts", F.lit(0)).alias("alerts"))


# The anchor rule written as a recursive walk: from each anchor, the next anchor is the
# first later event (by ts, then seq) beyond its deadline.
_ANCHORS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT device_id, seq, epoch_us(ts) AS t,
         row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS i
  FROM (SELECT DISTINCT * FROM heartbeats)),
a(device_id, i, t, followed) AS (
  SELECT device_id, i, t, EXISTS (SELECT 1 FROM e x WHERE x.device_id = e.device_id AND x.i = e.i + 1
                                  AND x.t <= e.t + {TIMEOUT_MS * 1000})
  FROM e WHERE i = 1
  UNION ALL
  SELECT n.device_id, n.i, n.t, EXISTS (SELECT 1 FROM e x WHERE x.device_id = n.device_id AND x.i = n.i + 1
                                        AND x.t <= n.t + {TIMEOUT_MS * 1000})
  FROM a JOIN e n ON n.device_id = a.device_id
   AND n.i = (SELECT min(z.i) FROM e z WHERE z.device_id = a.device_id AND z.t > a.t + {TIMEOUT_MS * 1000}))
SELECT * FROM a
"""

MISSING_HEARTBEAT_ALERTS_SQL = f"""
SELECT device_id, make_timestamp(t) AS anchor_ts, make_timestamp(t + {TIMEOUT_MS * 1000}) AS deadline
FROM ({_ANCHORS_SQL}) WHERE NOT followed
"""

HEARTBEAT_ALERT_SUMMARY_SQL = f"""
SELECT e.device_id, e.events, coalesce(a.anchors, 0) AS anchors, coalesce(a.alerts, 0) AS alerts
FROM (SELECT device_id, count(*) AS events FROM (SELECT DISTINCT * FROM heartbeats) GROUP BY 1) e
LEFT JOIN (SELECT device_id, count(*) AS anchors, count(*) FILTER (WHERE NOT followed) AS alerts
           FROM ({_ANCHORS_SQL}) GROUP BY 1) a ON a.device_id = e.device_id
"""

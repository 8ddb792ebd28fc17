"""Missing-heartbeat alerts on a stream, with event-time deadlines.

Per device, events are taken in ``(ts, seq)`` order. An event that finds no open deadline is
an anchor and opens the deadline ``anchor + timeout``; later events at or before it are
follow-ups. Once the deadline has passed, the device alerts if no follow-up came, and the
deadline closes either way.

The stream keeps, per device, the events the watermark has not yet passed (arrival order may
differ from event-time order within the lateness bound) and the open deadline. When the
watermark moves past buffered events they are folded in order by :func:`fold`; a deadline
closes once the watermark is past it, so every event that could follow it up has been seen.
One event-time timer per device makes progress when no new rows arrive.

At the end of a bounded replay, :func:`close_alerts` reads each device's buffered events and
open deadline from the checkpoint and finishes them with the same :func:`fold`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.sources.tables import table_path
from eventide.streaming.runtime import AVAILABLE_NOW, feed, read_sink, read_state, run

ALERT_SCHEMA = "device_id bigint, anchor_ts timestamp, deadline timestamp"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def fold(open_deadline, events, timeout_us: int, watermark_us: int | None):
    """Apply events (sorted ``(ts_us, seq)``) to an open deadline ``[anchor, deadline, followed]``.

    Returns ``(alerts, open_deadline)``; alerts are ``(anchor_us, deadline_us)``. With a
    watermark, a deadline the watermark has passed closes; with ``None`` (end of input) the
    open deadline closes.
    """
    alerts = []
    current = list(open_deadline) if open_deadline is not None else None
    for ts_us, _seq in events:
        if current is not None and ts_us <= current[1]:
            current[2] = True
            continue
        if current is not None and not current[2]:
            alerts.append((current[0], current[1]))
        current = [ts_us, ts_us + timeout_us, False]
    if current is not None and (watermark_us is None or watermark_us > current[1]):
        if not current[2]:
            alerts.append((current[0], current[1]))
        current = None
    return alerts, current


def _instant(us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=int(us))


class HeartbeatAlerts(StatefulProcessor):
    """Per device: buffered events, the open deadline and one timer."""

    def __init__(self, timeout_us: int):
        self.timeout = timeout_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", "ts_us bigint, seq bigint")
        self.open = handle.getValueState("open", "anchor_us bigint, deadline_us bigint, followed boolean")
        self.seen = handle.getValueState("seen", "seq bigint")
        self.timer = handle.getValueState("timer", "due bigint")

    def _arm(self, due: int | None, watermark_ms: int) -> None:
        current = self.timer.get()[0] if self.timer.exists() else None
        if current == due:
            return
        if current is not None and current > watermark_ms:
            self.handle.deleteTimer(current)
        if due is None:
            self.timer.clear()
        else:
            self.handle.registerTimer(due)
            self.timer.update((due,))

    def _release(self, key, watermark_ms: int) -> Iterator[Row]:
        w_us = watermark_ms * 1000
        events = sorted(tuple(e) for e in self.pending.get()) if self.pending.exists() else []
        ready = [e for e in events if e[0] < w_us]
        keep = [e for e in events if e[0] >= w_us]
        opened = tuple(self.open.get()) if self.open.exists() else None
        alerts, opened = fold(opened, ready, self.timeout, w_us)
        for anchor, deadline in alerts:
            yield Row(device_id=key[0], anchor_ts=_instant(anchor), deadline=_instant(deadline))
        dues = [keep[0][0] // 1000 + 1] if keep else []
        if opened is None:
            self.open.clear()
        else:
            self.open.update(tuple(opened))
            dues.append(opened[1] // 1000 + 1)  # the first watermark past the deadline
        self._arm(min(dues) if dues else None, watermark_ms)
        if ready:
            if keep:
                self.pending.put(keep)
            else:
                self.pending.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        seen = self.seen.get()[0] if self.seen.exists() else None
        fresh = {r.seq: (_micros(r.ts), r.seq) for r in rows if seen is None or r.seq > seen}
        if fresh:
            self.pending.appendList(list(fresh.values()))
            self.seen.update((max(fresh),))
        yield from self._release(key, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._release(key, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    d = t - EPOCH
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def alerts_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str, *,
                  timeout_ms: int = 1000, lateness: str = "15 minutes", trigger: str = AVAILABLE_NOW,
                  timeout_s: float | None = None) -> StreamingQuery:
    """Alerts for heartbeats without a follow-up within ``timeout_ms``, appended to ``out/stream``."""
    beats = (feed(spark, table_path(landing_root, "heartbeats"), "heartbeats")
             .select("seq", "ts", "device_id").withWatermark("ts", lateness))
    alerts = beats.groupBy("device_id").transformWithState(
        HeartbeatAlerts(timeout_ms * 1000), ALERT_SCHEMA, "Append", "EventTime")
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", f"{out}/stream")
    return run(writer, checkpoint, trigger, "heartbeat_alerts", timeout_s)


def close_alerts(spark: SparkSession, out: str, checkpoint: str, timeout_ms: int = 1000) -> None:
    """At end of input: fold each device's buffered events and close its open deadline."""
    timeout_us = timeout_ms * 1000
    held = read_state(spark, checkpoint, "pending").select(
        F.col("key.device_id").alias("device_id"), F.lit(1).alias("kind"),
        F.col("list_element.ts_us").alias("a"), F.col("list_element.seq").alias("b"),
        F.lit(None).cast("boolean").alias("followed"))
    opened = read_state(spark, checkpoint, "open").select(
        F.col("key.device_id").alias("device_id"), F.lit(0).alias("kind"),
        F.col("value.anchor_us").alias("a"), F.col("value.deadline_us").alias("b"),
        F.col("value.followed").alias("followed"))
    # written out before use: the state source read straight into a shuffle returned no rows
    held.unionByName(opened).write.mode("overwrite").parquet(f"{out}/held")
    state = spark.read.parquet(f"{out}/held")

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        device = pdf["device_id"].iloc[0]
        opens = pdf[pdf["kind"] == 0]
        current = None
        if len(opens):
            o = opens.iloc[0]
            current = (int(o["a"]), int(o["b"]), bool(o["followed"]))
        events = sorted((int(a), int(b)) for a, b in pdf.loc[pdf["kind"] == 1, ["a", "b"]].itertuples(index=False))
        alerts, _ = fold(current, events, timeout_us, None)
        # explicit types, so a device without alerts still gives well-typed empty columns
        return pd.DataFrame({"device_id": pd.Series([device] * len(alerts), dtype="int64"),
                             "anchor_ts": pd.to_datetime([a for a, _ in alerts], unit="us", utc=True),
                             "deadline": pd.to_datetime([d for _, d in alerts], unit="us", utc=True)})

    state.groupBy("device_id").applyInPandas(finish, ALERT_SCHEMA).write.mode("overwrite").parquet(f"{out}/closed")


def alert_output(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/stream", ALERT_SCHEMA).unionByName(read_sink(spark, f"{out}/closed", ALERT_SCHEMA))

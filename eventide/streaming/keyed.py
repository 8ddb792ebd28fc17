"""Keyed state on streams: latest values, count windows and a two-step pattern.

Each job shuffles the readings by ``id`` into a ``transformWithState`` processor whose state
lives in the RocksDB state store, so a key's state is bounded by what the rule needs and is
checkpointed with every micro-batch. Arrival numbers rise from one batch to the next, so a
row whose ``seq`` is not above the highest one a key has seen is a redelivery and is skipped.

* :class:`LatestValue` passes rows through unchanged and keeps each key's latest value. Its
  state can be exported as a table with Spark's state reader and used to seed a new query
  (``initialState``), which is how a job keeps its keyed state across a change of graph.
* :class:`CountWindows` keeps a key's partial group and emits every full group of ``size``
  rows once, as soon as its last row arrives; partial groups are never emitted.
* :class:`TwoStepPattern` buffers a key's rows until the event-time watermark passes them,
  takes them in ``(ts, seq)`` order and reports each attempt of "a high reading followed by
  another within the limit" as ``matched`` or ``timeout``; a timer fires the timeout when the
  watermark passes the attempt's limit with no next row inside it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.operators.patterns import MATCHED, TIMEOUT
from eventide.plans import observations as observation_plans
from eventide.sources.tables import table_path
from eventide.streaming.runtime import AVAILABLE_NOW, after, feed, read_sink, read_state, run

READING_SCHEMA = "seq bigint, id bigint, value bigint"
WINDOW_SCHEMA = "id bigint, window_index bigint, first_seq bigint, last_seq bigint, window_values array<bigint>"
OUTCOME_SCHEMA = "id bigint, start_seq bigint, start_ts timestamp, status string, end_seq bigint"
LATEST_STATE = "latest"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _fresh(rows: Iterator[Row], seen: int | None) -> list[Row]:
    """The rows above ``seen``, one per ``seq``, in ``seq`` order."""
    by_seq = {}
    for r in rows:
        if seen is None or r.seq > seen:
            by_seq[r.seq] = r
    return [by_seq[s] for s in sorted(by_seq)]


# ---- latest value per key ---------------------------------------------------------------

class LatestValue(StatefulProcessor):
    """Pass readings through; remember each key's latest ``(value, seq)``."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState(LATEST_STATE, "value bigint, seq bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        current = self.latest.get() if self.latest.exists() else None
        fresh = _fresh(rows, current[1] if current else None)
        for r in fresh:
            yield Row(seq=r.seq, id=key[0], value=r.value)
        if fresh:
            self.latest.update((fresh[-1].value, fresh[-1].seq))

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.latest.update((initialState.value, initialState.seq))

    def close(self) -> None:
        pass


def latest_value_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str,
                        initial: DataFrame | None = None, always_true_filter: bool = False,
                        trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> StreamingQuery:
    """Readings passed through a keyed latest-value map and appended to ``out``.

    ``initial`` (``id, value, seq``) seeds the state of a new query. ``always_true_filter``
    adds a filter after the stateful step: a changed graph that keeps the step's identity
    (its position in the plan and the query's checkpoint), so the saved state still applies.
    """
    readings = feed(spark, table_path(landing_root, "observations"), "observations").select("seq", "id", "value")
    init = initial.groupBy("id") if initial is not None else None
    passed = readings.groupBy("id").transformWithState(
        LatestValue(), READING_SCHEMA, "Append", "None", initialState=init)
    if always_true_filter:
        passed = passed.where(F.lit(True))
    writer = passed.writeStream.outputMode("append").format("parquet").option("path", out)
    return run(writer, checkpoint, trigger, "latest_value", timeout_s)


def passed_readings(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, out, READING_SCHEMA)


def export_latest(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The latest-value state of a stopped query, read from its checkpoint as ``id, value, seq``."""
    state = (read_state(spark, checkpoint, LATEST_STATE))
    return state.select(F.col("key.id").alias("id"), F.col("value.value").alias("value"),
                        F.col("value.seq").alias("seq"))


# ---- per-key count windows ----------------------------------------------------------------

class CountWindows(StatefulProcessor):
    """Emit each key's consecutive full groups of ``size`` rows once."""

    def __init__(self, size: int = 10):
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.partial = handle.getListState("partial", "seq bigint, value bigint")
        self.progress = handle.getValueState("progress", "windows bigint, last_seq bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        windows, last = self.progress.get() if self.progress.exists() else (0, None)
        fresh = _fresh(rows, last)
        if not fresh:
            return
        group = [(s, v) for s, v in self.partial.get()] if self.partial.exists() else []
        for r in fresh:
            group.append((r.seq, r.value))
            if len(group) == self.size:
                yield Row(id=key[0], window_index=windows, first_seq=group[0][0], last_seq=group[-1][0],
                          window_values=[v for _, v in group])
                windows, group = windows + 1, []
        if group:
            self.partial.put(group)
        else:
            self.partial.clear()
        self.progress.update((windows, fresh[-1].seq))

    def close(self) -> None:
        pass


def count_windows_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str, size: int = 10,
                         trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> StreamingQuery:
    """Each id's full groups of ``size`` readings, appended as soon as they are complete."""
    readings = feed(spark, table_path(landing_root, "observations"), "observations").select("seq", "id", "value")
    windows = readings.groupBy("id").transformWithState(CountWindows(size), WINDOW_SCHEMA, "Append", "None")
    writer = windows.writeStream.outputMode("append").format("parquet").option("path", out)
    return run(writer, checkpoint, trigger, "count_windows", timeout_s)


def count_windows_output(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, out, WINDOW_SCHEMA)


PATTERN_OVER_WINDOWS_SCHEMA = "id bigint, window_index bigint, status string"


def count_window_pattern_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str,
                                step=None, size: int = 10, trigger: str = AVAILABLE_NOW,
                                timeout_s: float | None = None) -> StreamingQuery:
    """Per-id count windows of ``size`` as events, matched by a one-step pattern.

    ``step`` is a predicate over a window event (``id, window_index, first_seq, last_seq,
    window_values``); the default accepts none. A one-step pattern without a time limit
    matches every event that passes its step and never times out, so outcomes follow each
    window as soon as it is complete.
    """
    step = F.lit(False) if step is None else step
    readings = feed(spark, table_path(landing_root, "observations"), "observations").select("seq", "id", "value")
    windows = readings.groupBy("id").transformWithState(CountWindows(size), WINDOW_SCHEMA, "Append", "None")
    outcomes = windows.where(F.coalesce(step, F.lit(False))).select("id", "window_index",
                                                                    F.lit(MATCHED).alias("status"))
    writer = outcomes.writeStream.outputMode("append").format("parquet").option("path", out)
    return run(writer, checkpoint, trigger, "count_window_pattern", timeout_s)


def pattern_over_windows_output(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, out, PATTERN_OVER_WINDOWS_SCHEMA)


# ---- two-step pattern with event-time timeouts ----------------------------------------------

def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    d = t - EPOCH
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def _instant(us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=us)


class TwoStepPattern(StatefulProcessor):
    """Outcomes of "value >= high, then the key's next row also >= high within ``within_us``"."""

    def __init__(self, high: int, within_us: int):
        self.high = high
        self.within = within_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", "ts_us bigint, seq bigint, value bigint")
        self.start = handle.getValueState("start", "ts_us bigint, seq bigint")
        self.seen = handle.getValueState("seen", "seq bigint")
        self.timer = handle.getValueState("timer", "due bigint")

    def _arm(self, due: int | None, watermark_ms: int) -> None:
        """Keep one timer per key: the earliest time the watermark must pass to make progress."""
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

    def _outcome(self, key, start, status: str, end_seq) -> Row:
        return Row(id=key[0], start_seq=start[1], start_ts=_instant(start[0]), status=status, end_seq=end_seq)

    @staticmethod
    def _after(us: int) -> int:
        return us // 1000 + 1  # the first watermark (ms) that is past ``us``

    def _settle(self, key, watermark_ms: int) -> Iterator[Row]:
        """Take the buffered rows the watermark has passed, in (ts, seq) order."""
        w_us = watermark_ms * 1000
        rows = sorted(tuple(r) for r in self.pending.get()) if self.pending.exists() else []
        ready = [r for r in rows if r[0] < w_us]
        keep = [r for r in rows if r[0] >= w_us]
        start = tuple(self.start.get()) if self.start.exists() else None
        for ts_us, seq, value in ready:
            high = value is not None and value >= self.high
            if start is not None:
                if ts_us - start[0] > self.within:
                    yield self._outcome(key, start, TIMEOUT, None)
                elif high:
                    yield self._outcome(key, start, MATCHED, seq)
            start = (ts_us, seq) if high else None
        if start is not None and w_us > start[0] + self.within:
            yield self._outcome(key, start, TIMEOUT, None)  # no next row inside the limit
            start = None
        dues = [self._after(r[0]) for r in keep[:1]]
        if start is None:
            self.start.clear()
        else:
            self.start.update(start)
            dues.append(self._after(start[0] + self.within))
        self._arm(min(dues) if dues else None, watermark_ms)
        if keep:
            self.pending.put(keep)
        else:
            self.pending.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        seen = self.seen.get()[0] if self.seen.exists() else None
        fresh = _fresh(rows, seen)
        if fresh:
            self.pending.appendList([(_micros(r.ts), r.seq, r.value) for r in fresh])
            self.seen.update((fresh[-1].seq,))
        yield from self._settle(key, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._settle(key, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def pattern_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str, *, high: int,
                   within_us: int, lateness: str = "30 minutes", trigger: str = AVAILABLE_NOW,
                   timeout_s: float | None = None) -> StreamingQuery:
    """Two-step pattern outcomes per id, with timeouts emitted in event time."""
    readings = (feed(spark, table_path(landing_root, "observations"), "observations")
                .select("seq", "ts", "id", "value").withWatermark("ts", lateness))
    outcomes = readings.groupBy("id").transformWithState(
        TwoStepPattern(high, within_us), OUTCOME_SCHEMA, "Append", "EventTime")
    writer = outcomes.writeStream.outputMode("append").format("parquet").option("path", f"{out}/stream")
    return run(writer, checkpoint, trigger, "pattern_outcomes", timeout_s)


def close_patterns(spark: SparkSession, landing_root: str, out: str, watermark: dt.datetime) -> None:
    """At end of input: outcomes of the attempts still open after ``watermark``.

    Open attempts start at or after ``watermark - within``, and an attempt's outcome depends
    only on the rows after its start, so the batch form over that tail of the feed (a filter
    that reaches the Parquet scan) decides them; attempts the stream reported are left out.
    """
    readings = observation_plans.observations(spark, landing_root)
    tail = readings.where(after("ts", watermark, observation_plans.PATTERN_WITHIN_US + 1000))
    outcomes = observation_plans.high_reading_outcomes(tail)
    emitted = read_sink(spark, f"{out}/stream", OUTCOME_SCHEMA).select("start_seq")
    outcomes.join(emitted, on="start_seq", how="left_anti").write.mode("overwrite").parquet(f"{out}/closed")


def pattern_output(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/stream", OUTCOME_SCHEMA).unionByName(
        read_sink(spark, f"{out}/closed", OUTCOME_SCHEMA))

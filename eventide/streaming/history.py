"""A history table kept from a change feed: which text held for a key from when to when.

Changes arrive in any order. Each key keeps its versions and the starts of its spans in state, in
slices of time, so a change reads only what lies next to it. A late version may split a span,
shorten it, or join its neighbours; every span that changes is written again with the key's next
change number, and one that is gone with a mark. :func:`history` takes the last word on each span,
so the table is right after every batch, whatever the order of arrival.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.sources.tables import table_path
from eventide.streaming.runtime import AVAILABLE_NOW, feed, read_sink, run
from eventide.streaming.slices import TimeSlices, instant, micros

CHANGE_SCHEMA = ("customer_id bigint, valid_from timestamp, valid_to timestamp, customer_info string, "
                 "holds boolean, change bigint")


class SpanKeeper(StatefulProcessor):
    """Per customer: one version for each time, the starts of spans, and a count of changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.versions = TimeSlices(handle, "versions", "ts_us:bigint,seq:bigint,info:string")
        self.starts = TimeSlices(handle, "starts", "ts_us:bigint,seq:bigint,info:string")
        self.changes = handle.getValueState("changes", "n bigint")

    def _written(self, key, start: list | None, holds: bool = True) -> Iterator[Row]:
        """The span from ``start`` as it is now."""
        if start is None:
            return
        end = self.starts.following(start[0], 0)
        self.n += 1
        yield Row(customer_id=key[0], valid_from=instant(start[0]), valid_to=None if end == math.inf else instant(end),
                  customer_info=start[2], holds=holds, change=self.n)

    def _settle(self, key, version: list) -> Iterator[Row]:
        """Start or end a span at ``version``, if it differs from the version before it or no longer does."""
        ts_us, _, info = version
        before, start = self.versions.last(ts_us - 1), self.starts.last(ts_us)
        begins, began = before is None or before[2] != info, start is not None and start[0] == ts_us
        if began and (not begins or start[2] != info):
            self.starts.remove(start)
        if begins and not (began and start[2] == info):
            self.starts.add([ts_us, 0, info])
            yield from self._written(key, [ts_us, 0, info])
        elif began and not begins:
            yield from self._written(key, start, holds=False)
        if begins != began:
            yield from self._written(key, self.starts.last(ts_us - 1))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        self.versions.open()
        self.starts.open()
        self.n = (self.changes.get() or (0,))[0]
        for r in rows:
            ts_us = micros(r.ts)
            known = self.versions.last(ts_us)
            if known and known[0] == ts_us:
                if known[1] >= r.seq:
                    continue  # a copy, or an older version of the same time
                self.versions.remove(known)
            version = [ts_us, r.seq, r.customer_info]
            self.versions.add(version)
            yield from self._settle(key, version)
            following = self.versions.following(ts_us, r.seq)
            if following != math.inf:
                yield from self._settle(key, list(self.versions.last(following)))
        self.changes.update((self.n,))
        self.versions.close()
        self.starts.close()

    def close(self) -> None:
        pass


def history_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str,
                   table: str = "customer_versions", trigger: str = AVAILABLE_NOW,
                   timeout_s: float | None = None) -> StreamingQuery:
    """Keep the spans of each customer's texts from a feed of versions; changes of spans go to ``out``.

    Versions without a customer or a time are left out. Of versions of one customer with the same
    ``ts``, the one with the highest ``seq`` counts.
    """
    versions = feed(spark, table_path(landing_root, table), table).where("customer_id is not null and ts is not null")
    spans = versions.select("customer_id", "ts", "seq", "customer_info").groupBy("customer_id").transformWithState(
        SpanKeeper(), CHANGE_SCHEMA, "Append", "None")
    return run(spans.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, trigger,
               "customer_history", timeout_s)


def history(spark: SparkSession, out: str) -> DataFrame:
    """The spans as of the last batch: customer_id, valid_from, valid_to (null: still valid), customer_info."""
    last = F.max_by(F.struct("valid_to", "customer_info", "holds"), "change").alias("span")
    return (read_sink(spark, out, CHANGE_SCHEMA).groupBy("customer_id", "valid_from").agg(last).where("span.holds")
            .select("customer_id", "valid_from", "span.valid_to", "span.customer_info"))

"""Missing follow-up alerts: an event that is not followed by another within a timeout.

Per key, in ``(ts, seq)`` order: an event that finds no open deadline is an *anchor* and opens
the deadline ``anchor + timeout``. Later events at or before the deadline are follow-ups.
When the deadline passes the key alerts if no follow-up came, and the deadline closes either
way; the first event after it is a new anchor. A deadline still open at the end of the input
closes there.

Deadlines never overlap, so the obvious ``lead(ts) - ts > timeout`` is wrong: a follow-up
is consumed and starts no deadline of its own. But a gap longer than the timeout always
closes the open deadline, so each key splits into *runs* at such gaps and runs are
independent. Runs are found with two ordered scans (previous time, then a running run
number) that stay parallel for hot keys; the sorted times of each run are then read once, in
batches, with one open deadline in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered


def anchors(df: DataFrame, key: str, ts: str = "ts", seq: str = "seq", timeout_ms: int = 1000,
            rows_per_block: int = ordered.ROWS_PER_BLOCK) -> DataFrame:
    """Every anchor: ``key, anchor_ts, deadline, followed``."""
    timeout_us = timeout_ms * 1000
    us = F.unix_micros(F.col(ts))
    rows = df.select(key, ts, seq)
    blocked = ordered.key_blocks(rows, [key], us, rows_per_block)
    prev = ordered.scan(blocked, us, [ts, seq], keys=[key], how="last", out="_prev")
    starts = F.col("_prev").isNull() | (us - F.col("_prev") > timeout_us)
    runs = ordered.scan(prev, starts.cast("long"), [ts, seq], keys=[key], how="sum",
                        inclusive=True, out="_run")

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, opened, followed = None, 0, False
        for batch in batches:
            closed = []
            for at, us_ in zip(zip(batch[key], batch["_run"]), batch["_t"]):
                if at == run and us_ <= opened + timeout_us:
                    followed = True
                    continue
                if run is not None:
                    closed.append((run[0], opened, followed))
                run, opened, followed = at, us_, False
            yield pd.DataFrame(closed, columns=[key, "_at", "followed"])
        if run is not None:
            yield pd.DataFrame([(run[0], opened, followed)], columns=[key, "_at", "followed"])

    kind = df.schema[key].dataType.simpleString()
    folded = (runs.where(F.col(key).isNotNull()).select(key, "_run", us.alias("_t"))
              .repartition(key, "_run").sortWithinPartitions(key, "_run", "_t")
              .mapInPandas(fold, f"`{key}` {kind}, _at bigint, followed boolean"))
    return folded.select(key, F.timestamp_micros("_at").alias("anchor_ts"),
                         F.timestamp_micros(F.col("_at") + F.lit(timeout_us)).alias("deadline"), "followed")


def missing_followups(df: DataFrame, key: str, ts: str = "ts", seq: str = "seq",
                      timeout_ms: int = 1000, rows_per_block: int = ordered.ROWS_PER_BLOCK) -> DataFrame:
    """One row per alert: ``key, anchor_ts, deadline``."""
    return (anchors(df, key, ts, seq, timeout_ms, rows_per_block)
            .where(~F.col("followed")).drop("followed"))

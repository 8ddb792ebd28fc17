"""Predicate-guarded patterns over a key's consecutive rows.

A pattern is a list of named steps, each a boolean column. Every row that passes step 1
starts an attempt; step ``k`` is checked on the ``k-1``-th next row of the same key. An
attempt is ``matched`` when every step passes within the time limit, discarded when a row
inside the limit fails its step, and ``timeout`` when the next row comes after the limit
or never comes.

The "next row" of a key is found with a reverse ordered scan (first row after), which is
split into blocks for hot keys, so a key's rows are never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered

MATCHED, TIMEOUT = "matched", "timeout"


def match_pattern(df: DataFrame, key: str, ts: str, seq: str,
                  steps: Sequence[tuple[str, Column]], within_us: int | None = None,
                  rows_per_block: int = ordered.ROWS_PER_BLOCK) -> DataFrame:
    """Outcomes of a one- or two-step pattern per key, rows ordered by ``(ts, seq)``.

    Returns ``key, start_<seq>, start_<ts>, status, end_<seq>``. With one step every passing
    row is a match that ends on itself.
    """
    if not 1 <= len(steps) <= 2:
        raise ValueError("patterns of one or two steps are supported")
    first = steps[0][1]
    if len(steps) == 1:
        return (df.where(F.coalesce(first, F.lit(False)))
                .select(key, F.col(seq).alias(f"start_{seq}"), F.col(ts).alias(f"start_{ts}"),
                        F.lit(MATCHED).alias("status"), F.col(seq).alias(f"end_{seq}")))
    second = steps[1][1]
    rows = df.select(key, ts, seq, F.coalesce(first, F.lit(False)).alias("_p1"),
                     F.coalesce(second, F.lit(False)).alias("_p2"))
    blocked = ordered.key_blocks(rows, [key], F.unix_micros(F.col(ts)), rows_per_block)
    nxt = F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq"), F.col("_p2").alias("ok"))
    scanned = ordered.scan(blocked, nxt, [ts, seq], keys=[key], how="last", reverse=True,
                           out="_next")
    starts = scanned.where("_p1")
    gap = F.unix_micros(F.col("_next.ts")) - F.unix_micros(F.col(ts))
    in_time = F.lit(True) if within_us is None else gap <= F.lit(within_us)
    status = (F.when(F.col("_next").isNull(), F.lit(TIMEOUT))
              .when(~in_time, F.lit(TIMEOUT))
              .when(F.col("_next.ok"), F.lit(MATCHED)))
    end = F.when(status == MATCHED, F.col("_next.seq"))
    return (starts.select(key, F.col(seq).alias(f"start_{seq}"), F.col(ts).alias(f"start_{ts}"),
                          status.alias("status"), end.alias(f"end_{seq}"))
            .where(F.col("status").isNotNull()))

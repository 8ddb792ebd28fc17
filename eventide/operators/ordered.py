"""Ordered scans that stay parallel when one key holds a large share of the rows.

Many operators here need, for every row, something about the rows *before* it in a key's
order: the latest version (as-of join), the previous event (gaps, patterns), the running
maximum of event time (lateness). A window ``partitionBy(key).orderBy(...)`` does this, but
it sends a whole key to one task, and an unkeyed one sends the whole table to one task.

The scans below cut each key's order into **blocks** that are contiguous in that order:

* ordinary keys form a single block;
* a hot key (more rows than ``rows_per_block``) is cut at quantiles of its order values, into
  slices of about ``rows_per_block`` rows each;
* an unkeyed order is cut into ranges of the order value.

A window runs inside each ``(key, block)``; each block is then reduced to one summary row
(its last value, or its maximum), a small window over the summaries carries values from
earlier blocks, and a join hands that carry back to the block's rows. The summaries hold at
most one row per block, so the carry step is cheap whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 2_000_000
#: The most slices that a hot key is cut into, a power of two.
MOST_SLICES = 1024
BLOCK = "_blk"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_hot_keys(df: DataFrame, keys: Sequence[str], rows_per_block: int = ROWS_PER_BLOCK) -> bool:
    """Whether a key without nulls has more than ``rows_per_block`` rows: one count for each key."""
    counts = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.agg(F.max("_n")).first()[0] or 0) > rows_per_block


def hot_keys(df: DataFrame, keys: Sequence[str], order_value: Column,
             rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Keys with more than ``rows_per_block`` rows, with the order values (``_cuts``) at which their slices begin.

    The cuts are approximate quantiles of the key's own values, so slices hold about equally many
    rows however the values are spread. A key gets up to ``MOST_SLICES`` slices; those of a still
    larger key hold more rows. Rows are counted first, and only hot keys are read again for their
    quantiles. At most ``rows / rows_per_block`` cuts in all, which bounds what :func:`key_blocks`
    broadcasts.
    """
    keys = list(keys)
    rows = df.select(*keys, order_value.cast("long").alias("_v"))
    # a key whose rows all have one order value cannot be cut
    counts = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
              .where((F.col("_n") > rows_per_block) & (F.col("_lo") < F.col("_hi"))).select(*keys, "_n"))
    slices = F.least(F.ceil(F.col("_n") / rows_per_block), F.lit(MOST_SLICES)).cast("int")
    grid = [i / MOST_SLICES for i in range(1, MOST_SLICES)]
    return (rows.join(F.broadcast(counts), on=keys)
           .groupBy(*keys).agg(F.max("_n").alias("_n"), F.percentile_approx("_v", grid, 10 * MOST_SLICES).alias("_q"))
           .withColumn("_at", F.sequence(F.lit(1), slices - 1))
           .select(*keys, F.expr(f"transform(_at, i -> _q[int(i * {MOST_SLICES} / (size(_at) + 1)) - 1])")
                   .alias("_cuts")))


def key_blocks(df: DataFrame, keys: Sequence[str], order_value: Column,
               rows_per_block: int = ROWS_PER_BLOCK, name: str = BLOCK,
               hot: DataFrame | None = None) -> DataFrame:
    """Add a block number that splits hot keys into slices of ``order_value``.

    ``order_value`` must be an integer expression that never decreases along the key's order
    (for example ``unix_micros(ts)``). Keys with at most ``rows_per_block`` rows get block 0.
    ``hot`` may pass a table from :func:`hot_keys` computed over a superset of ``df``: any
    cut of a key's order into slices gives the same scan results, so it stays correct.
    """
    keys = list(keys)
    if hot is None:
        hot = hot_keys(df, keys, order_value, rows_per_block)
    joined = df.join(F.broadcast(hot), on=keys, how="left")
    # binary search for the number of cuts at or below the value
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(MOST_SLICES.bit_length() - 1))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(F.col("_cuts"), at + step - 1) <= order_value, at + step).otherwise(at))
    block = F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(below).cast("long")
    return joined.withColumn(name, block).drop("_cuts")


def range_blocks(df: DataFrame, order_value: Column, rows_per_block: int = ROWS_PER_BLOCK,
                 name: str = BLOCK) -> DataFrame:
    """Add a block number that cuts an unkeyed order into ranges of ``order_value``.

    Reads three numbers (minimum, maximum, row count) to size the ranges, so blocks hold about
    ``rows_per_block`` rows when the order value is spread evenly.
    """
    stats = df.agg(F.min(order_value).alias("lo"), F.max(order_value).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["n"] == 0 or stats["lo"] is None:
        return df.withColumn(name, F.lit(0).cast("long"))
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    width = max(1, (hi - lo) * rows_per_block // max(n, 1) + 1)
    return df.withColumn(name, F.floor(
        (order_value.cast("double") - F.lit(float(lo))) / F.lit(float(width))).cast("long"))


def scan(df: DataFrame, value: Column, order: Sequence[str | Column], *,
         keys: Sequence[str] = (), block: str = BLOCK, how: str = "last",
         inclusive: bool = False, reverse: bool = False, out: str = "_scan") -> DataFrame:
    """For each row, fold ``value`` over the rows before it in ``(keys, block)`` order.

    how="last": the last non-null ``value`` before the row (the row itself too if
    ``inclusive``); how="max": the greatest; how="min": the least; how="sum": the running total (so a value of 1
    numbers the rows). ``reverse`` walks the order backwards, which turns "last before" into
    "first after". ``order`` must break all ties within a key.
    """
    keys = list(keys)
    part = [*keys, block]
    cols = [_col(c) for c in order]
    sort = [c.desc_nulls_last() if reverse else c.asc_nulls_first() for c in cols]
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*part).orderBy(*sort).rowsBetween(Window.unboundedPreceding, frame_end)

    if how == "last":
        inner = F.last("_sv", ignorenulls=True)
    elif how == "max":
        inner = F.max("_sv")
    elif how == "min":
        inner = F.min("_sv")
    elif how == "sum":
        inner = F.sum("_sv")
    else:
        raise ValueError(f"unknown fold {how!r}")

    base = df.withColumn("_sv", value)
    within = base.withColumn("_in", inner.over(w))

    # block summaries come from the windowed rows, which are already partitioned by block, so
    # the input is shuffled once and read once
    pos = F.struct(*cols)
    if how == "last":
        rank = F.when(F.col("_sv").isNotNull(), pos)
        pick = F.min_by("_sv", rank) if reverse else F.max_by("_sv", rank)
        summary = within.groupBy(*part).agg(pick.alias("_bv"))
    elif how == "max":
        summary = within.groupBy(*part).agg(F.max("_sv").alias("_bv"))
    elif how == "min":
        summary = within.groupBy(*part).agg(F.min("_sv").alias("_bv"))
    else:
        summary = within.groupBy(*part).agg(F.sum("_sv").alias("_bv"))
    bsort = F.col(block).desc() if reverse else F.col(block).asc()
    wb = Window.partitionBy(*keys).orderBy(bsort).rowsBetween(Window.unboundedPreceding, -1)
    carry_fn = {"last": F.last("_bv", ignorenulls=True), "max": F.max("_bv"), "min": F.min("_bv"),
                "sum": F.sum("_bv")}[how]
    # only blocks after the first block of a split key receive a carry: at most
    # rows / rows_per_block of them, so the carry table is small enough to broadcast
    carry = (summary.withColumn("_carry", carry_fn.over(wb)).where(F.col("_carry").isNotNull())
             .select(*part, "_carry"))

    joined = within.join(F.broadcast(carry), on=part, how="left")
    if how == "last":
        result = F.coalesce(F.col("_in"), F.col("_carry"))
    elif how == "max":
        result = F.greatest(F.col("_in"), F.col("_carry"))
    elif how == "min":
        result = F.least(F.col("_in"), F.col("_carry"))
    else:
        result = F.coalesce(F.col("_in"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    return joined.withColumn(out, result).drop("_sv", "_in", "_carry")

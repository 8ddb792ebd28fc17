"""Count windows: windows defined by numbers of rows rather than by time.

* Tumbling, per key: a key's rows in order, cut into consecutive groups of ``size``; only
  full groups are emitted. Rows are numbered with a running count across the key's blocks
  (:mod:`eventide.operators.ordered`), so a hot key is numbered by many tasks.
* Sliding, unkeyed: every row gets the values of itself and the ``size - 1`` rows before it
  in the whole table. The order is cut into ranges; a row window runs inside each range and
  each range receives the last ``size - 1`` rows of the ranges before it, so no task sees
  more than one range.

Values travel inside one-field structs, because ``collect_list`` drops nulls and a null
value must stay a null element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators import ordered


def tumbling_count_windows(df: DataFrame, key: str, order: str, value: str, size: int = 10,
                           rows_per_block: int = ordered.ROWS_PER_BLOCK) -> DataFrame:
    """Full groups of ``size`` consecutive rows per key.

    Returns ``key, window_index, first_<order>, last_<order>, window_values``; ``order``
    must be numeric and unique within a key.
    """
    blocked = ordered.key_blocks(df, [key], F.col(order), rows_per_block)
    numbered = ordered.scan(blocked, F.lit(1).cast("long"), [order], keys=[key], how="sum",
                            inclusive=True, out="_rn")
    grouped = (numbered.withColumn("window_index", F.floor((F.col("_rn") - 1) / size).cast("long"))
               .groupBy(key, "window_index")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"),
                                                         F.col(value).alias("v")))).alias("_w")))
    return (grouped.where(F.col("_n") == size)
            .select(key, "window_index",
                    F.element_at("_w", 1)["o"].alias(f"first_{order}"),
                    F.element_at("_w", -1)["o"].alias(f"last_{order}"),
                    F.transform("_w", lambda x: x["v"]).alias("window_values")))


def _last_k(arr, k: int):
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(k - 1), F.lit(1)), k)


def sliding_count_windows(df: DataFrame, order: str, value: str, size: int = 10,
                          rows_per_block: int = ordered.ROWS_PER_BLOCK) -> DataFrame:
    """Every row's window: the values of the up to ``size - 1`` previous rows and itself.

    Returns ``order, n, window_values``, oldest value first.
    """
    blocked = ordered.range_blocks(df, F.col(order), rows_per_block)
    blk = ordered.BLOCK
    item = F.struct(F.col(order).alias("o"), F.col(value).alias("v"))
    w = Window.partitionBy(blk).orderBy(order).rowsBetween(-(size - 1), Window.currentRow)
    inner = blocked.withColumn("_w", F.collect_list(item).over(w))

    # the last size-1 rows of every block, carried into the blocks after it
    tail_rank = F.row_number().over(Window.partitionBy(blk).orderBy(F.col(order).desc()))
    tails = (blocked.withColumn("_r", tail_rank).where(F.col("_r") < size)
             .groupBy(blk).agg(F.array_sort(F.collect_list(item)).alias("_tail")))
    prior = Window.orderBy(blk).rowsBetween(-(size - 1), -1)
    carry = tails.select(blk, _last_k(F.flatten(F.collect_list("_tail").over(prior)), size - 1)
                         .alias("_carry"))
    # one row per block, at most size-1 elements each: small enough to broadcast
    joined = inner.join(F.broadcast(carry), on=blk, how="left")
    full = F.concat(F.coalesce(F.col("_carry"), F.array().cast(joined.schema["_w"].dataType)),
                    F.col("_w"))
    window = _last_k(full, size)
    return joined.select(order, F.size(window).cast("int").alias("n"),
                         F.transform(window, lambda x: x["v"]).alias("window_values"))


def render(values) -> F.Column:
    """Window contents as text: base-10 values joined by ',', a null written as 'null'."""
    return F.array_join(F.transform(values, lambda x: x.cast("string")), ",", "null")

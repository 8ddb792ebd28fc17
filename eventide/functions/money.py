"""Money and decay arithmetic on exact decimals.

Prices are DECIMAL(18,4). The ask of a position starts one up-tick above its price and
falls by one down-tick per decay interval while it is positive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UP_TICK = "0.10"
DOWN_TICK = "0.10"
DECAY_INTERVAL_MS = 3000


def notional(quantity: Column, price: Column) -> Column:
    """Quantity times price, exact (negative when the quantity is)."""
    return (quantity.cast("decimal(20,0)") * price).cast("decimal(38,4)")


def decay_start(ts: Column, delay_ms: Column) -> Column:
    """When a position's ask starts to decay: ``ts + delay_ms``, or the epoch for delay 0."""
    micros = F.try_add(F.unix_micros(ts), F.try_multiply(delay_ms, F.lit(1000)))
    return F.when(delay_ms == 0, F.timestamp_micros(F.lit(0))).otherwise(F.timestamp_micros(micros))


def first_tick(start: Column, interval_ms: int = DECAY_INTERVAL_MS) -> Column:
    return F.timestamp_micros(F.try_add(F.unix_micros(start), F.lit(interval_ms * 1000)))


def ask_after(price: Column, first: Column, horizon: Column, *, up_tick: str = UP_TICK,
              down_tick: str = DOWN_TICK, interval_ms: int = DECAY_INTERVAL_MS) -> tuple[Column, Column]:
    """The ask of one position alone at ``horizon``: (ticks that lowered it, the ask).

    Ticks fall due at ``first`` and every interval after; each one due at or before the
    horizon lowers the ask by one down-tick while the ask is above 0.
    """
    up, down = F.lit(up_tick).cast("decimal(18,4)"), F.lit(down_tick).cast("decimal(18,4)")
    ask0 = (price + up).cast("decimal(19,4)")
    gap = F.unix_micros(horizon) - F.unix_micros(first)
    # a first tick too far off for a timestamp is null and never falls due
    due = F.when(gap.isNull() | (gap < 0), F.lit(0)).otherwise(F.floor(gap / F.lit(interval_ms * 1000)) + 1)
    needed = F.when(ask0 > 0, F.ceil(ask0 / down)).otherwise(F.lit(0))
    ticks = F.least(due.cast("long"), needed.cast("long"))
    ask = (ask0 - down * ticks.cast("decimal(20,0)")).cast("decimal(18,4)")
    return ticks, ask

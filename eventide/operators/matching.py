"""Matching bids against one decaying inventory position per symbol.

Rules, per symbol, with events applied by ``ts`` and, at equal times, due ticks first, then
positions, then bids, then ``seq``:

* A position replaces the state: ``stock = quantity``, ``buy = last = price``,
  ``ask = price + up_tick``, ``profit = 0``. It also starts a chain of decay ticks first due
  at ``first_tick``. Chains are never cancelled, so they stack.
* At a due tick, if a position exists and ``ask > 0``, the ask falls by ``down_tick`` and the
  chain is due again one interval later; otherwise the chain ends.
* A bid is ``no_position`` without a position, else ``no_inventory`` when
  ``stock < quantity``, else ``below_ask`` when ``price < ask``, else ``filled`` at the bid's
  price for its whole quantity: ``profit += (price - buy) * quantity``, ``stock -= quantity``,
  ``ask = price + up_tick``, ``last = price``. Stock at or below 0 deletes the position.

Each bid's outcome depends on every earlier event of its symbol, so the fold is sequential
within a symbol. Spark shuffles the events by symbol and sorts each partition; a
``mapInPandas`` pass then folds the sorted rows batch by batch, holding one symbol's state
at a time (never a whole symbol in memory). Ticks are not materialized: overdue ticks are
applied in closed form before each event, which matters when a zero delay makes decay start
at the epoch. Money is exact, carried as integer units of 1e-4.
"""

from __future__ import annotations

import bisect
import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.money import DECAY_INTERVAL_MS

UNITS = 10_000  # money is carried as integer multiples of 0.0001
POSITION, BID = 1, 2
#: Before every time in microseconds.
NEVER = -(1 << 70)

FOLD_INPUT = ["symbol", "ts_us", "kind", "seq", "quantity", "price_u", "first_tick_us"]

BID_SCHEMA = ("seq long, ts_us long, symbol string, quantity long, price_u long, outcome string, "
              "stock long, ask_u long, last_u long, profit_u long, buy_u long, stock_left long")
BOOK_SCHEMA = ("symbol string, shares long, buy_u long, ask_u long, last_u long, profit_u long")


class Book:
    """State of one symbol: the position (or None) and its chains of decay ticks.

    Chains that have begun all tick once per interval, each at a phase of its own, so the ticks of any
    span of time are counted by two searches in the sorted phases, however many chains there are.
    """

    __slots__ = ("pos", "later", "phases", "now", "tick", "interval")

    def __init__(self, tick: int, interval: int):
        self.pos: list[int] | None = None  # [stock, buy, ask, last, profit]
        self.tick = tick
        self.interval = interval
        self.chains = []

    @property
    def chains(self) -> list[int]:
        """The next due time of each chain."""
        after = self.now + 1
        return self.later + [after + (phase - after) % self.interval for phase in self.phases]

    @chains.setter
    def chains(self, due: list[int]) -> None:
        self.later = sorted(due)  # a heap of chains that have not begun
        self.phases: list[int] = []
        self.now = NEVER

    def advance(self, t: int) -> None:
        """Apply every tick due at or before ``t``, in time order."""
        later = self.later
        while later and later[0] <= t:
            first = heapq.heappop(later)
            if first > self.now:
                self._tick_until(first - 1)
            else:
                first = self._caught_up(first)
            if first is not None:
                bisect.insort(self.phases, first % self.interval)
        self._tick_until(t)

    def _needed(self) -> int:
        """Ticks until the ask is no longer above 0; none without a position."""
        return -(-self.pos[2] // self.tick) if self.pos is not None and self.pos[2] > 0 else 0

    def _caught_up(self, first: int) -> int | None:
        """Apply the ticks of a chain first due in the past; returns when it is due next, if it goes on."""
        ticks, needed = (self.now - first) // self.interval + 1, self._needed()
        if needed:
            self.pos[2] -= self.tick * min(ticks, needed)
        return first + ticks * self.interval if ticks <= needed else None

    def _tick_until(self, t: int) -> None:
        phases, now, step = self.phases, self.now, self.interval
        if t <= now:
            return
        self.now = t
        if not phases:
            return
        n, start, end = len(phases), now % step, t % step
        at = bisect.bisect_right(phases, start)  # the chain due next
        ticks = (t - now) // step * n + bisect.bisect_right(phases, end) - at + (n if end < start else 0)
        if not ticks:
            return
        needed = self._needed()
        if needed:
            self.pos[2] -= self.tick * min(ticks, needed)
        if ticks > needed:  # the chains due after the ask reached 0 end, one by one
            first = (at + needed) % n
            last = first + min(n, ticks - needed)
            del phases[first:last]
            if last > n:
                del phases[:last - n]

    def position(self, quantity: int, price: int, first_tick: int | None) -> None:
        self.pos = [quantity, price, price + self.tick, price, 0]
        if first_tick is not None:
            heapq.heappush(self.later, first_tick)

    def bid(self, quantity: int, price: int):
        pos = self.pos
        if pos is None:
            return "no_position", None, None
        if pos[0] < quantity:
            return "no_inventory", None, None
        if price < pos[2]:
            return "below_ask", None, None
        buy = pos[1]
        pos[4] += (price - buy) * quantity
        pos[0] -= quantity
        pos[2] = price + self.tick
        pos[3] = price
        left = pos[0]
        if left <= 0:
            self.pos = None
        return "filled", buy, left


def _nullable(values: list, dtype: str = "Int64") -> pd.Series:
    return pd.Series(pd.array(values, dtype=dtype))


def _bid_fold(tick: int, interval: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbol, book = None, None
        for pdf in batches:
            cols = {c: pdf[c].tolist() for c in FOLD_INPUT}
            out = {k: [] for k in ("seq", "ts_us", "symbol", "quantity", "price_u", "outcome",
                                   "stock", "ask_u", "last_u", "profit_u", "buy_u", "stock_left")}
            for sym, t, kind, seq, qty, price, first in zip(*(cols[c] for c in FOLD_INPUT)):
                if sym != symbol:
                    symbol, book = sym, Book(tick, interval)
                book.advance(t)
                if kind == POSITION:
                    book.position(qty, price, None if pd.isna(first) else int(first))
                    continue
                outcome, buy, left = book.bid(qty, price)
                pos = book.pos
                out["seq"].append(seq)
                out["ts_us"].append(t)
                out["symbol"].append(sym)
                out["quantity"].append(qty)
                out["price_u"].append(price)
                out["outcome"].append(outcome)
                out["stock"].append(pos[0] if pos else None)
                out["ask_u"].append(pos[2] if pos else None)
                out["last_u"].append(pos[3] if pos else None)
                out["profit_u"].append(pos[4] if pos else None)
                out["buy_u"].append(buy)
                out["stock_left"].append(left)
            if out["seq"]:
                frame = pd.DataFrame({k: (v if k in ("symbol", "outcome") else _nullable(v))
                                      for k, v in out.items()})
                yield frame
    return run


def _book_fold(tick: int, interval: int, as_of_us: int):
    def snapshot(sym: str, book: Book, out: dict) -> None:
        book.advance(as_of_us)
        if book.pos is not None:
            stock, buy, ask, last, profit = book.pos
            for k, v in zip(("symbol", "shares", "buy_u", "ask_u", "last_u", "profit_u"),
                            (sym, stock, buy, ask, last, profit)):
                out[k].append(v)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbol, book = None, None
        keys = ("symbol", "shares", "buy_u", "ask_u", "last_u", "profit_u")
        for pdf in batches:
            out = {k: [] for k in keys}
            cols = {c: pdf[c].tolist() for c in FOLD_INPUT}
            for sym, t, kind, _seq, qty, price, first in zip(*(cols[c] for c in FOLD_INPUT)):
                if sym != symbol:
                    if book is not None:
                        snapshot(symbol, book, out)
                    symbol, book = sym, Book(tick, interval)
                book.advance(t)
                if kind == POSITION:
                    book.position(qty, price, None if pd.isna(first) else int(first))
                else:
                    book.bid(qty, price)
            if out["symbol"]:
                yield pd.DataFrame({k: (v if k == "symbol" else _nullable(v))
                                    for k, v in out.items()})
        if book is not None:
            out = {k: [] for k in keys}
            snapshot(symbol, book, out)
            if out["symbol"]:
                yield pd.DataFrame({k: (v if k == "symbol" else _nullable(v))
                                    for k, v in out.items()})
    return run


def book_events(positions: DataFrame, bids: DataFrame) -> DataFrame:
    """Parsed positions (with ``first_tick``) and bids as one keyed, sortable event table."""
    def to_units(c: str):
        return (F.col(c) * F.lit(UNITS)).cast("long")

    pos = positions.select(
        "symbol", F.unix_micros("ts").alias("ts_us"), F.lit(POSITION).alias("kind"), "seq",
        "quantity", to_units("price").alias("price_u"),
        F.unix_micros("first_tick").alias("first_tick_us"))
    bid = bids.select(
        "symbol", F.unix_micros("ts").alias("ts_us"), F.lit(BID).alias("kind"), "seq",
        "quantity", to_units("price").alias("price_u"),
        F.lit(None).cast("long").alias("first_tick_us"))
    return pos.unionByName(bid)


def sorted_by_symbol(events: DataFrame) -> DataFrame:
    return (events.repartition("symbol")
            .sortWithinPartitions("symbol", "ts_us", "kind", "seq"))


def _money(c: str, scale: str = "decimal(18,4)"):
    return (F.col(c).cast("decimal(38,0)") / F.lit(UNITS)).cast(scale)


def match_bids(positions: DataFrame, bids: DataFrame, *, up_tick: str = "0.10",
               interval_ms: int = DECAY_INTERVAL_MS) -> DataFrame:
    """One row per bid: its outcome and the position after it (nulls when there is none).

    ``positions`` needs ``seq, ts, symbol, quantity, price, first_tick``; ``bids`` needs
    ``seq, ts, symbol, quantity, price``; both already parsed and free of redeliveries.
    Extra columns ``buy_price`` and ``stock_left`` describe each fill.
    """
    tick = int(round(float(up_tick) * UNITS))
    folded = sorted_by_symbol(book_events(positions, bids)).mapInPandas(
        _bid_fold(tick, interval_ms * 1000), BID_SCHEMA)
    return folded.select(
        "seq", F.timestamp_micros("ts_us").alias("ts"), "symbol", "quantity",
        _money("price_u").alias("price"), "outcome", "stock", _money("ask_u").alias("ask"),
        _money("last_u").alias("last_price"), _money("profit_u").alias("profit"),
        _money("buy_u").alias("buy_price"), "stock_left")


def position_book(positions: DataFrame, bids: DataFrame, as_of, *, up_tick: str = "0.10",
                  interval_ms: int = DECAY_INTERVAL_MS) -> DataFrame:
    """Every symbol's position after all events and ticks at or before ``as_of``.

    ``as_of`` is a ``datetime`` instant. Symbols without a position (never opened, or sold
    out) are absent.
    """
    tick = int(round(float(up_tick) * UNITS))
    cutoff = F.lit(as_of).cast("timestamp")
    events = book_events(positions.where(F.col("ts") <= cutoff), bids.where(F.col("ts") <= cutoff))
    as_of_us = micros(as_of)
    folded = sorted_by_symbol(events).mapInPandas(
        _book_fold(tick, interval_ms * 1000, as_of_us), BOOK_SCHEMA)
    return folded.select(
        "symbol", "shares", _money("buy_u").alias("buy_price"), _money("ask_u").alias("ask_price"),
        _money("last_u").alias("last_price"), _money("profit_u").alias("profit"))


def micros(instant) -> int:
    import datetime as dt
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    delta = instant - epoch
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds

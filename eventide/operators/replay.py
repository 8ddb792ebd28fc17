"""Replays of a trading day: the value of all positions over time, and trials of other price settings.

Both run the matching rules of :mod:`eventide.operators.matching` in one pass over events sorted by
symbol and time. A symbol's events are read once, however many instants are asked for or settings
tried: the instants are merged into the order of events, and each setting keeps a book of its own.
Tasks add up what they can before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Iterator, Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.money import DECAY_INTERVAL_MS
from eventide.operators.matching import FOLD_INPUT, POSITION, UNITS, Book, book_events, micros, sorted_by_symbol

MONEY = "decimal(38,4)"
WORTH = {"positions": "long", "shares": "long", "book_value": MONEY, "ask_value": MONEY, "profit": MONEY}
TRIAL = {"tick": "decimal(18,4)", "interval_ms": "long", "symbol": "string", "fills": "long", "shares": "long",
         "notional": MONEY, "realized_profit": MONEY}


def in_money(units: int) -> Decimal:
    return Decimal(units).scaleb(-4)


def events_by_symbol(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Iterator[tuple]]]:
    """Each symbol of sorted batches with its events, which are read as they are used."""
    rows = (row for pdf in batches for row in zip(*(pdf[c].tolist() for c in FOLD_INPUT)))
    return itertools.groupby(rows, key=lambda row: row[0])


def apply(book: Book, t: int, kind: int, quantity: int, price: int, first_tick: float):
    """Bring a book to time ``t`` and apply one event; returns the outcome of a bid."""
    book.advance(t)
    if kind == POSITION:
        return book.position(quantity, price, None if pd.isna(first_tick) else int(first_tick))
    return book.bid(quantity, price)


def book_values(positions: DataFrame, bids: DataFrame, instants: Sequence[dt.datetime], *, up_tick: str = "0.10",
                interval_ms: int = DECAY_INTERVAL_MS) -> DataFrame:
    """What all positions together are worth at each of the ``instants``, one row for each.

    The book at an instant follows from every event and tick at or before it. Returns as_of,
    positions (how many are held), shares, book_value (at cost), ask_value and profit; zeros where
    nothing is held. Inputs are as for :func:`~eventide.operators.matching.match_bids`.
    """
    times, tick = sorted({micros(t) for t in instants}), int(round(float(up_tick) * UNITS))

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [[0] * 5 for _ in times]

        def note(book: Book, at: int) -> None:
            book.advance(times[at])
            if book.pos is not None:
                stock, buy, ask, _, profit = book.pos
                totals[at] = [a + b for a, b in zip(totals[at], (1, stock, stock * buy, stock * ask, profit))]

        for _, events in events_by_symbol(batches):
            book, at = Book(tick, interval_ms * 1000), 0
            for _, t, kind, _, *event in events:
                while at < len(times) and times[at] < t:
                    note(book, at)
                    at += 1
                apply(book, t, kind, *event)
            for rest in range(at, len(times)):
                note(book, rest)
        yield pd.DataFrame([(t, n, shares, *map(in_money, sums)) for t, (n, shares, *sums) in zip(times, totals)],
                           columns=["as_of_us", *WORTH])

    end = F.timestamp_micros(F.lit(times[-1]))
    events = book_events(positions.where(F.col("ts") <= end), bids.where(F.col("ts") <= end))
    parts = sorted_by_symbol(events).mapInPandas(fold, ", ".join(["as_of_us long", *(f"{c} {t}" for c, t in WORTH.items())]))
    grid = positions.sparkSession.createDataFrame([(t,) for t in times], "as_of_us long")
    totals = parts.groupBy("as_of_us").agg(*[F.sum(c).cast(t).alias(c) for c, t in WORTH.items()])
    return grid.join(totals, "as_of_us", "left").select(
        F.timestamp_micros("as_of_us").alias("as_of"),
        *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in WORTH.items()])


def try_settings(positions: DataFrame, bids: DataFrame, up_ticks: Sequence[str],
                 intervals_ms: Sequence[int]) -> DataFrame:
    """Fills and realized profit of every symbol under each pair of price step and decay interval.

    ``positions`` needs decay_start beside the columns of
    :func:`~eventide.operators.matching.match_bids`, as the interval also sets the first tick. Returns
    one row per setting and symbol with a position: tick, interval_ms, symbol, fills, shares,
    notional and realized_profit.
    """
    settings = [(Decimal(up_tick), ms) for up_tick in up_ticks for ms in intervals_ms]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for symbol, events in events_by_symbol(batches):
            books = [(Book(int(up_tick * UNITS), ms * 1000), [0] * 4) for up_tick, ms in settings]
            # before the first position no setting has anything to fill
            held = itertools.dropwhile(lambda event: event[2] != POSITION, events)
            found = False
            for _, t, kind, _, quantity, price, start in held:
                found = True
                for book, sums in books:
                    if kind != POSITION and (book.pos is None or book.pos[0] < quantity):
                        continue  # nothing to sell, whatever the ask
                    done = apply(book, t, kind, quantity, price, start + book.interval)
                    if done and done[0] == "filled":
                        profit = (price - done[1]) * quantity
                        sums[:] = (a + b for a, b in zip(sums, (1, quantity, quantity * price, profit)))
            if found:
                rows += [(*setting, symbol, fills, shares, in_money(notional), in_money(profit))
                         for setting, (_, (fills, shares, notional, profit)) in zip(settings, books)]
            if len(rows) > 10_000:
                yield pd.DataFrame(rows, columns=list(TRIAL))
                rows = []
        yield pd.DataFrame(rows, columns=list(TRIAL))

    events = book_events(positions.withColumn("first_tick", F.col("decay_start")), bids)
    return sorted_by_symbol(events).mapInPandas(fold, ", ".join(f"{c} {t}" for c, t in TRIAL.items()))

"""The trading engine on streams: parse, quarantine, match bids against decaying inventory.

Two queries read the position and bid line feeds from a landing root (lines with their
``seq`` and sender time ``ts``):

* :func:`quarantine_stream` sets aside every line that fails to parse, with its raw text, and
  passes the others on unchanged, so no input is lost, however late it arrives;
* :func:`engine_stream` reads each feed with a watermark one hour behind its highest time and shuffles
  parsed events by symbol into :class:`BookProcessor`, which keeps one position per symbol in the state
  store and appends every fill to a table.

The fills must not depend on arrival order within the lateness bound, so the processor
buffers events until the watermark has passed them and then applies each symbol's in
event-time order, with the same :class:`~eventide.operators.matching.Book` rules as the batch
fold (ticks, then positions, then bids at equal times; stacked tick chains; a sold-out
position deleted with its profit). Ticks emit nothing, so they are applied lazily before the
next event rather than by timers; event-time timers only release buffered events.

A redelivered line has the time of the first delivery. It either meets that one among the buffered
events or is behind the watermark, where Spark drops it, so copies need no state of their own.

A call into Python and its state costs as much time as thousands of events. Symbols are therefore dealt
into ``SHARES`` shares, and all symbols of a share have their state in common.

The book is ordinary keyed state, so :func:`book_state` reads it from the checkpoint while
the engine runs or after it stopped, and :func:`positions_at` rolls it forward to an instant. At the end of a bounded replay,
:func:`close_engine` folds the events still held back from that same saved state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.functions import money
from eventide.functions.parsing import parse_bid_lines, parse_position_lines
from eventide.operators.matching import BID, POSITION, UNITS, Book, micros
from eventide.session import new_run_dir
from eventide.sources.tables import table_path
from eventide.streaming.once import once
from eventide.streaming.runtime import AVAILABLE_NOW, feed, read_sink, read_state, run

LATENESS = "1 hour"
FILL_SCHEMA = "seq bigint, ts timestamp, symbol string, quantity bigint, price decimal(18,4)"
POSITION_SCHEMA = ("symbol string, shares bigint, buy_price decimal(18,4), ask_price decimal(18,4), "
                   "last_price decimal(18,4), profit decimal(18,4)")
QUARANTINE_SCHEMA = "feed string, seq bigint, ts timestamp, value string"
FILL_UNITS = "seq bigint, ts_us bigint, symbol string, quantity bigint, price_u bigint"
#: Groups of symbols whose state is read and written together.
SHARES = 256
#: An event's numbers, 64 bits each. The first is the place of its symbol in a list kept beside the events.
EVENT = ["symbol", "ts_us", "kind", "seq", "quantity", "price_u", "first_tick_us"]
SYMBOL, TIME, KIND, SEQ = range(4)
EVENT_STATE = "symbols array<string>, events binary"
#: Events in an entry of the state.
CHUNK = 100_000
#: Stands for the first tick of an event that starts no chain.
NO_TICK = -(1 << 63)
#: A symbol's position (stock, buy, ask, last and profit; empty if it has none) and when its tick chains are due next.
BOOK = ["symbol", "position", "chains"]
BOOK_STATE = "books array<struct<symbol string, position array<bigint>, chains array<bigint>>>"


def _lines(spark: SparkSession, landing_root: str, table: str) -> DataFrame:
    return feed(spark, table_path(landing_root, table), table).withWatermark("ts", LATENESS)


def quarantine_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str,
                      trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> StreamingQuery:
    """Set aside every bid or position line that fails to parse and pass the others on unchanged.

    All lines keep their raw text; rejected ones go to ``out/ok=false``, accepted ones to ``out/ok=true``.
    A line passes once, however late it arrives.
    """
    def lines(table: str) -> DataFrame:
        return once(feed(spark, table_path(landing_root, table), table))

    bids = parse_bid_lines(lines("bid_lines")).withColumn("feed", F.lit("bid"))
    positions = parse_position_lines(lines("position_lines")).withColumn("feed", F.lit("position"))
    columns = ["feed", "seq", "ts", "value", "ok"]
    writer = (bids.select(*columns).unionByName(positions.select(*columns)).writeStream.outputMode("append")
              .partitionBy("ok").format("parquet").option("path", out))
    return run(writer, checkpoint, trigger, "quarantine", timeout_s)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, out, f"{QUARANTINE_SCHEMA}, ok boolean").where("not ok").drop("ok")


def accepted_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, out, f"{QUARANTINE_SCHEMA}, ok boolean").where("ok").drop("ok")


class Books:
    """The books of many symbols, and the events not yet applied to them."""

    def __init__(self, tick: int, interval_us: int, saved: Iterable[Sequence] = ()):
        self.rules = tick, interval_us
        self.books: dict[str, Book] = {}
        for symbol, position, chains in saved:
            book = self.books[symbol] = Book(*self.rules)
            book.pos = list(position) or None
            book.chains = list(chains)
        self.places: dict[str, int] = {}
        self.parts = [np.empty((0, len(EVENT)), np.int64)]

    def add(self, symbols: Iterable[str], events: np.ndarray) -> None:
        """Take in ``events`` (columns as in ``EVENT``), whose symbols are places in ``symbols``."""
        place = np.array([self.places.setdefault(s, len(self.places)) for s in symbols], np.int64)
        self.parts.append(np.column_stack([place[events[:, SYMBOL]], events[:, SYMBOL + 1:]]))

    def add_packed(self, symbols: Iterable[str], events: bytes) -> None:
        self.add(symbols, np.frombuffer(events, "<i8").reshape(-1, len(EVENT)))

    def add_rows(self, rows: pd.DataFrame) -> None:
        places, symbols = pd.factorize(rows["symbol"])
        self.add(symbols, np.column_stack([places, *(rows[c].to_numpy(np.int64) for c in EVENT[1:])]))

    def events(self) -> np.ndarray:
        """All events taken in, without copies."""
        events = np.concatenate(self.parts)
        events = events[np.lexsort((events[:, SEQ], events[:, KIND]))]
        copy = (events[1:, SEQ] == events[:-1, SEQ]) & (events[1:, KIND] == events[:-1, KIND])
        return events[np.append(True, ~copy)[:len(events)]]

    def packed(self, events: np.ndarray) -> Iterator[tuple[list[str], bytes]]:
        """``events`` as entries of the state."""
        symbols = np.array(list(self.places), object)
        for start in range(0, len(events), CHUNK):
            part = events[start:start + CHUNK].astype("<i8")
            named, part[:, SYMBOL] = np.unique(part[:, SYMBOL], return_inverse=True)
            yield symbols[named].tolist(), part.tobytes()

    def apply(self, events: np.ndarray) -> pd.DataFrame:
        """Apply ``events`` to their books, each symbol's in event-time order; returns the fills."""
        events = events[np.lexsort([events[:, c] for c in (SEQ, KIND, TIME, SYMBOL)])]
        symbols, starts = np.array(list(self.places), object), np.flatnonzero(np.diff(events[:, SYMBOL], prepend=-1))
        filled = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(events)]):
            symbol = symbols[events[start, SYMBOL]]
            if symbol not in self.books:
                if not (events[start:end, KIND] == POSITION).any():
                    continue  # bids for what was never offered
                self.books[symbol] = Book(*self.rules)
            book = self.books[symbol]
            for at in range(start, end, CHUNK):
                rows = events[at:min(at + CHUNK, end), TIME:].tolist()
                for i, (ts_us, kind, _, qty, price, first) in enumerate(rows, at):
                    book.advance(ts_us)
                    if kind == POSITION:
                        book.position(qty, price, None if first == NO_TICK else first)
                    elif book.bid(qty, price)[0] == "filled":
                        filled.append(i)
        fills = events[filled]
        return pd.DataFrame({"symbol": symbols[fills[:, SYMBOL]]} | {
            c: fills[:, EVENT.index(c)] for c in ("seq", "ts_us", "quantity", "price_u")})[
                ["seq", "ts_us", "symbol", "quantity", "price_u"]]

    def saved(self) -> list[tuple]:
        """Every book that has a position or a tick chain, with columns as in ``BOOK``."""
        rows = [(symbol, book.pos or [], book.chains) for symbol, book in self.books.items()]
        return [r for r in rows if r[1] or r[2]]


def _fills(rows: DataFrame) -> DataFrame:
    """Fills with their time and price as such."""
    price = (F.col("price_u").cast("decimal(38,0)") / F.lit(UNITS)).cast("decimal(18,4)")
    return rows.select("seq", F.timestamp_micros("ts_us").alias("ts"), "symbol", "quantity", price.alias("price"))


def _price(units: int) -> Decimal:
    return Decimal(units).scaleb(-4).quantize(Decimal("0.0001"))


class BookProcessor(StatefulProcessor):
    """Positions, tick chains and not yet released events of one share of the symbols."""

    def __init__(self, tick: int, interval_us: int):
        self.rules = tick, interval_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", EVENT_STATE)
        self.books = handle.getValueState("books", BOOK_STATE)
        self.timer = handle.getValueState("timer", "due bigint")

    def _arm(self, due: int | None, watermark_ms: int) -> None:
        """Keep exactly one timer per share: at the earliest held-back event (or none)."""
        timer = self.timer.get()
        current = timer[0] if timer else None
        if current == due:
            return
        if current is not None and current > watermark_ms:
            self.handle.deleteTimer(current)
        if due is None:
            self.timer.clear()
        else:
            self.handle.registerTimer(due)  # fires once the watermark is past that event
            self.timer.update((due,))

    def _release(self, fresh: Iterable[pd.DataFrame], watermark_ms: int) -> Iterator[pd.DataFrame]:
        """Apply the events that the watermark has passed and hold the others back."""
        saved = self.books.get()
        books = Books(*self.rules, saved[0] if saved else ())
        for symbols, events in self.pending.get():
            books.add_packed(symbols, events)
        for rows in fresh:
            books.add_rows(rows)
        events = books.events()
        passed = events[:, TIME] < watermark_ms * 1000
        ready, keep = events[passed], events[~passed]
        self._arm(int(keep[:, TIME].min()) // 1000 + 1 if len(keep) else None, watermark_ms)
        if len(keep):
            self.pending.put(list(books.packed(keep)))
        else:
            self.pending.clear()
        if len(ready):
            fills = books.apply(ready)
            self.books.update((books.saved(),))
            if len(fills):
                yield fills

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        yield from self._release(rows, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._release((), timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def _events(spark: SparkSession, landing_root: str) -> DataFrame:
    """Parsed positions and bids as one event table, money in 1e-4 units, with the share of their symbol."""
    def units(c: str):
        return (F.col(c) * F.lit(UNITS)).cast("long")

    positions = parse_position_lines(_lines(spark, landing_root, "position_lines")).where("ok")
    start = money.decay_start(F.col("ts"), F.col("delay_ms"))
    pos = positions.select("symbol", "ts", F.unix_micros("ts").alias("ts_us"), F.lit(POSITION).alias("kind"),
                           "seq", "quantity", units("price").alias("price_u"),
                           F.coalesce(F.unix_micros(money.first_tick(start)), F.lit(NO_TICK)).alias("first_tick_us"))
    bids = parse_bid_lines(_lines(spark, landing_root, "bid_lines")).where("ok")
    bid = bids.select("symbol", "ts", F.unix_micros("ts").alias("ts_us"), F.lit(BID).alias("kind"),
                      "seq", "quantity", units("price").alias("price_u"),
                      F.lit(NO_TICK).alias("first_tick_us"))
    return pos.unionByName(bid).withColumn("share", F.pmod(F.xxhash64("symbol"), F.lit(SHARES)))


def engine_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str, *,
                  up_tick: str = money.UP_TICK, interval_ms: int = money.DECAY_INTERVAL_MS,
                  trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> StreamingQuery:
    """Match streamed bids against per-symbol inventory; append every fill to ``out/stream``."""
    tick = int(round(float(up_tick) * UNITS))
    fills = _events(spark, landing_root).groupBy("share").transformWithStateInPandas(
        BookProcessor(tick, interval_ms * 1000), FILL_UNITS, "Append", "EventTime")
    writer = _fills(fills).writeStream.outputMode("append").format("parquet").option("path", f"{out}/stream")
    return run(writer, checkpoint, trigger, "trading_engine", timeout_s)


def book_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The engine's positions at its last committed batch: symbol, shares, prices and profit.

    Ticks are applied lazily, so the ask is as of the symbol's last released event.
    """
    state = read_state(spark, checkpoint, "books").select(F.explode("value.books").alias("value")).where(
        "size(value.position) > 0")

    def price(place: int):
        return (F.col("value.position")[place].cast("decimal(38,0)") / F.lit(UNITS)).cast("decimal(18,4)")

    return state.select(F.col("value.symbol").alias("symbol"), F.col("value.position")[0].alias("shares"),
                        price(1).alias("buy_price"), price(2).alias("ask_price"),
                        price(3).alias("last_price"), price(4).alias("profit"))


def lookup_positions(spark: SparkSession, checkpoint: str, symbols: DataFrame, out: str) -> DataFrame:
    """Positions of the listed ``symbols`` from the engine's last committed batch.

    Works while the engine runs: the state reader sees only committed batches. Symbols
    without a position (unknown, or sold out) are omitted. The book is written to
    ``out/book`` before the lookup joins it, since the state source is read only once.
    """
    book_state(spark, checkpoint).write.mode("overwrite").parquet(f"{out}/book")
    book = spark.read.parquet(f"{out}/book")
    return book.join(symbols.select("symbol").distinct(), on="symbol", how="left_semi")


def _held(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What the engine's last committed batch holds for each share of the symbols: books and events.

    Each state variable is written to a table before use: the state source read straight into a
    shuffle returned no rows.
    """
    out = new_run_dir(spark, "engine_state")
    for name, columns in (("books", ["value.books"]), ("pending", ["list_element.symbols", "list_element.events"])):
        read_state(spark, checkpoint, name).select("key.share", *columns).write.parquet(f"{out}/{name}")
    return spark.read.schema(f"share bigint, {BOOK_STATE}, {EVENT_STATE}").parquet(f"{out}/books", f"{out}/pending")


def _restored(held: pd.DataFrame, tick: int, interval_us: int) -> Books:
    """One share's books as saved, with the events not yet applied to them."""
    saved = [(b["symbol"], *(np.array(b[c], np.int64).tolist() for c in BOOK[1:]))
             for found in held["books"] if found is not None for b in found]
    books = Books(tick, interval_us, saved)
    for symbols, events in zip(held["symbols"], held["events"]):
        if events is not None:
            books.add_packed(symbols, events)
    return books


def positions_at(spark: SparkSession, checkpoint: str, as_of: dt.datetime, *, up_tick: str = money.UP_TICK,
                 interval_ms: int = money.DECAY_INTERVAL_MS) -> DataFrame:
    """Every position as of an instant, from the engine's last committed batch; works while it runs.

    Each saved book is rolled forward over the events held back by the watermark and over the ticks due
    by then; no line of the feeds is read again. ``as_of`` must not lie before the watermark. Returns
    symbol, shares, buy_price, ask_price, last_price and profit.
    """
    tick, until = int(round(float(up_tick) * UNITS)), micros(as_of)

    def roll(held: pd.DataFrame) -> pd.DataFrame:
        books = _restored(held, tick, interval_ms * 1000)
        events = books.events()
        books.apply(events[events[:, TIME] <= until])
        rows = []
        for symbol, book in books.books.items():
            book.advance(until)
            if book.pos is not None:
                rows.append((symbol, book.pos[0], *map(_price, book.pos[1:])))
        return pd.DataFrame(rows, columns=["symbol", "shares", "buy_price", "ask_price", "last_price", "profit"])

    return _held(spark, checkpoint).groupBy("share").applyInPandas(roll, POSITION_SCHEMA)


def close_engine(spark: SparkSession, out: str, checkpoint: str, *, up_tick: str = money.UP_TICK,
                 interval_ms: int = money.DECAY_INTERVAL_MS) -> None:
    """At end of input: the fills of the events still held back by the watermark.

    Each symbol's saved position, tick chains and held events are read from the checkpoint
    and folded with the same rules, so the work is bounded by the held events (the lateness
    window), not by the symbol's history.
    """
    tick = int(round(float(up_tick) * UNITS))

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        books = _restored(pdf, tick, interval_ms * 1000)
        return books.apply(books.events())

    fills = _held(spark, checkpoint).groupBy("share").applyInPandas(finish, FILL_UNITS)
    _fills(fills).write.mode("overwrite").parquet(f"{out}/closed")


def engine_fills(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/stream", FILL_SCHEMA).unionByName(read_sink(spark, f"{out}/closed", FILL_SCHEMA))

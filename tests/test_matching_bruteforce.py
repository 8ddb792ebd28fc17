"""Bid matching against a brute-force simulation that applies every decay tick one by one.

The operator catches up overdue ticks in closed form; the simulation below walks every tick
of every chain as its own event, so the two share nothing but the rules.
"""

import datetime as dt
import random
import time
from decimal import Decimal

from eventide.operators.matching import Book, match_bids

BASE = dt.datetime(2024, 3, 4, 10, 0, 0)
TICK = 1000          # 0.10 in units of 0.0001
INTERVAL = 3_000_000  # 3 s in microseconds


def _us(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def simulate(positions, bids):
    """Simulated outcomes: ``{seq: (outcome, stock, ask, last, profit)}``, money in 0.0001 units."""
    events = [(p["ts"], 1, p["seq"], p) for p in positions] + [(b["ts"], 2, b["seq"], b) for b in bids]
    out = {}
    for symbol in {e[3]["symbol"] for e in events}:
        pos, chains = None, []
        for t, kind, seq, e in sorted(x for x in events if x[3]["symbol"] == symbol):
            while True:  # every tick due at or before this event, earliest first
                due = [i for i, c in enumerate(chains) if c <= t]
                if not due:
                    break
                i = min(due, key=lambda k: chains[k])
                if pos is not None and pos["ask"] > 0:
                    pos["ask"] -= TICK
                    chains[i] += INTERVAL
                else:
                    chains.pop(i)
            if kind == 1:
                pos = {"stock": e["q"], "buy": e["p"], "ask": e["p"] + TICK, "last": e["p"], "profit": 0}
                chains.append(e["first"])
                continue
            if pos is None:
                outcome = "no_position"
            elif pos["stock"] < e["q"]:
                outcome = "no_inventory"
            elif e["p"] < pos["ask"]:
                outcome = "below_ask"
            else:
                outcome = "filled"
                pos["profit"] += (e["p"] - pos["buy"]) * e["q"]
                pos["stock"] -= e["q"]
                pos["ask"] = e["p"] + TICK
                pos["last"] = e["p"]
                if pos["stock"] <= 0:
                    pos = None
            out[seq] = (outcome,) + ((pos["stock"], pos["ask"], pos["last"], pos["profit"]) if pos else (None,) * 4)
    return out


def _book(rng: random.Random, n_pos: int, n_bid: int):
    symbols = ["AAA", "BBB", "QZV"]
    positions, bids = [], []
    for i in range(n_pos):
        ts = _us(BASE) + rng.randrange(0, 120) * 1_000_000 + rng.choice([0, 500_000])
        delay = rng.choice([1, 2000, 5000, 20000])
        positions.append({"seq": 2 * i, "ts": ts, "symbol": rng.choice(symbols), "q": rng.choice([10, 50, 100]),
                          "p": rng.randrange(100_000, 101_000, 100), "first": ts + delay * 1000 + INTERVAL})
    for i in range(n_bid):
        ts = _us(BASE) + rng.randrange(0, 150) * 1_000_000 + rng.choice([0, 500_000])
        bids.append({"seq": 2 * i + 1, "ts": ts, "symbol": rng.choice(symbols), "q": rng.choice([-5, 1, 5, 20, 60]),
                     "p": rng.randrange(99_000, 102_000, 100)})
    return positions, bids


def _frames(spark, positions, bids):
    def instant(us):
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)

    def money(u):
        return Decimal(u).scaleb(-4)

    p = spark.createDataFrame(
        [(r["seq"], instant(r["ts"]), r["symbol"], r["q"], money(r["p"]), instant(r["first"])) for r in positions],
        "seq long, ts timestamp, symbol string, quantity long, price decimal(18,4), first_tick timestamp")
    b = spark.createDataFrame(
        [(r["seq"], instant(r["ts"]), r["symbol"], r["q"], money(r["p"])) for r in bids],
        "seq long, ts timestamp, symbol string, quantity long, price decimal(18,4)")
    return p, b


def test_match_bids_equals_tick_by_tick_simulation(spark):
    rng = random.Random(7)
    for trial in range(6):
        positions, bids = _book(rng, n_pos=12, n_bid=60)
        p, b = _frames(spark, positions, bids)
        got = {r.seq: (r.outcome, r.stock,
                       None if r.ask is None else int(r.ask * 10_000),
                       None if r.last_price is None else int(r.last_price * 10_000),
                       None if r.profit is None else int(r.profit * 10_000))
               for r in match_bids(p, b).collect()}
        want = simulate(positions, bids)
        assert got == want, (trial, {k: (got.get(k), want.get(k)) for k in want if got.get(k) != want.get(k)})


def test_many_waiting_chains_cost_an_event_nothing():
    book, n = Book(TICK, INTERVAL), 30_000
    for i in range(n):  # each chain begins hours after the last event
        book.advance(i)
        book.position(100, 100_000, 10**10 + i)
    start = time.process_time()
    for t in range(n, 2 * n):
        book.advance(t)
        book.bid(0, 200_000)
    assert time.process_time() - start < 5
    assert len(book.chains) == n


def test_saved_chains_go_on_as_before():
    rng = random.Random(3)
    kept, saved, t = Book(TICK, 50), Book(TICK, 50), 1000
    for _ in range(3000):
        t += rng.choice([0, 1, 7, 60, 400])
        quantity, price = rng.choice([1, 5, 50]), rng.choice([-2000, 3000, 40_000])
        first = rng.choice([None, 0, t - 120, t, t + 30, t + 900])
        for book in (kept, saved):
            book.advance(t)
            if quantity == 50:
                book.position(quantity, price, first)
            else:
                book.bid(quantity, price)
        assert kept.pos == saved.pos and sorted(kept.chains) == sorted(saved.chains)
        restored = Book(TICK, 50)
        restored.pos, restored.chains = saved.pos, saved.chains
        saved = restored

"""Replays in one pass equal separate runs of the matching and of the position book."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventide.functions import money
from eventide.operators import replay
from eventide.operators.matching import match_bids, position_book
from eventide.plans import trading
from tests.test_matching_bruteforce import BASE, _book, _frames


@pytest.fixture(scope="module")
def feeds(spark):
    positions, bids = _frames(spark, *_book(random.Random(11), n_pos=30, n_bid=200))
    return positions.withColumn("decay_start", F.col("first_tick") - F.expr("interval 3 seconds")).cache(), bids.cache()


def test_values_equal_the_book_at_each_instant(feeds):
    instants = [BASE + dt.timedelta(seconds=s) for s in (-60, 0, 20, 20.5, 61, 90, 149, 4000)]
    got = {r.as_of: tuple(r)[1:] for r in replay.book_values(*feeds, instants[::-1]).collect()}
    assert sorted(got) == instants
    for t in instants:
        book = position_book(*feeds, t).collect()
        assert got[t] == (len(book), sum(r.shares for r in book), sum(r.shares * r.buy_price for r in book),
                          sum(r.shares * r.ask_price for r in book), sum(r.profit for r in book))


def test_settings_equal_separate_replays(feeds):
    positions, bids = feeds
    got = replay.try_settings(positions, bids, ["0.05", "0.20"], [1_000, 10_000]).collect()
    assert len(got) == 4 * positions.select("symbol").distinct().count()
    for up_tick in ("0.05", "0.20"):
        for ms in (1_000, 10_000):
            alone = match_bids(positions.withColumn("first_tick", money.first_tick(F.col("decay_start"), ms)), bids,
                               up_tick=up_tick, interval_ms=ms).where("outcome = 'filled'")
            want = {r[0]: tuple(r)[1:] for r in alone.groupBy("symbol").agg(
                F.count("seq"), F.sum("quantity"), F.sum(F.col("quantity") * F.col("price")),
                F.sum(F.col("quantity") * (F.col("price") - F.col("buy_price")))).collect()}
            mine = {r.symbol: tuple(r)[3:] for r in got if f"{r.tick:.2f}" == up_tick and r.interval_ms == ms}
            assert {s: v for s, v in mine.items() if v[0]} == want
            assert all(v == (0, 0, 0, 0) for s, v in mine.items() if s not in want)


def test_empty_feeds(feeds):
    positions, bids = feeds
    nothing = positions.limit(0), bids.limit(0)
    assert replay.try_settings(*nothing, ["0.10"], [3_000]).count() == 0
    assert [tuple(r)[1:] for r in replay.book_values(*nothing, [BASE]).collect()] == [(0, 0, 0, 0, 0)]


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_backtest_agrees_with_realized_profit(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    usual = trading.pricing_backtest(spark, folder).where("tick = 0.10 and interval_ms = 3000 and fills > 0")
    columns = ["symbol", "fills", "shares", "notional", "realized_profit"]
    assert sorted(usual.select(columns).collect()) == sorted(
        trading.realized_pnl_by_symbol(spark, folder).select(columns).collect())
    noon = trading.inventory_value_timeline(spark, folder)
    assert noon.count() == 391
    book = trading.position_lookup(spark, folder).agg(F.count("symbol"), F.sum("shares"), F.sum("profit")).first()
    assert tuple(book) == tuple(noon.where(F.col("as_of") == F.lit(trading.AS_OF)).select(
        "positions", "shares", "profit").first())

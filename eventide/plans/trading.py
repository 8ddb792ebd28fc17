"""The trading feeds: bid and position lines, their parsing, quarantine and matching.

``bid_lines`` carries ``symbol,quantity,price`` lines and ``position_lines`` carries
``symbol,quantity,price,delay_ms`` lines, both typed by hand and dirty. Redelivered lines
(same ``seq``) count once. Parsed positions and bids feed a per-symbol matching engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import money
from eventide.functions.parsing import field, fields, parse_bid_lines, parse_position_lines
from eventide.operators.matching import match_bids, position_book
from eventide.operators.replay import book_values, try_settings
from eventide.sources.tables import distinct_by, read_table

AS_OF = dt.datetime(2024, 3, 4, 12, 0, 0, tzinfo=dt.timezone.utc)
LOOKUP_EXTRA = "NOSUCH"
ASK_HORIZON_MS = 600_000
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000
#: Every minute of the trading day, both ends included.
OPEN, TRADING_MINUTES = dt.datetime(2024, 3, 4, 9, 30, tzinfo=dt.timezone.utc), 390
TRIAL_TICKS, TRIAL_INTERVALS_MS = ("0.05", "0.10", "0.20"), (1_000, 3_000, 10_000)


def bid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, tables_dir, "bid_lines"), "seq")


def position_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, tables_dir, "position_lines"), "seq")


def parsed_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_bid_lines(bid_lines(spark, tables_dir))


def parsed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_position_lines(position_lines(spark, tables_dir))


def good_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_bids(spark, tables_dir).where("ok").select("seq", "ts", "symbol", "quantity", "price")


def good_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = parsed_positions(spark, tables_dir).where("ok")
    start = money.decay_start(F.col("ts"), F.col("delay_ms"))
    return p.select("seq", "ts", "symbol", "quantity", "price", "delay_ms",
                    start.alias("decay_start"), money.first_tick(start).alias("first_tick"))


# ---- parsing and quarantine -------------------------------------------------------------

def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field count and first three comma-separated fields of every bid line."""
    v = F.col("value")
    return bid_lines(spark, tables_dir).select(
        "seq", F.size(fields(v)).cast("int").alias("n_fields"),
        field(v, 0).alias("f1"), field(v, 1).alias("f2"), field(v, 2).alias("f3"))


def parse_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bid line parsed into symbol, quantity and price, with an ``ok`` flag."""
    return parsed_bids(spark, tables_dir)


def parse_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position line parsed into symbol, quantity, price and delay, with ``ok``."""
    return parsed_positions(spark, tables_dir)


def quarantine(bids: DataFrame, positions: DataFrame) -> DataFrame:
    """Lines of either feed that failed to parse, with their raw text."""
    rej_b = bids.where(~F.col("ok")).select(F.lit("bid").alias("feed"), "seq", "ts", "value")
    rej_p = positions.where(~F.col("ok")).select(F.lit("position").alias("feed"), "seq", "ts", "value")
    return rej_b.unionByName(rej_p)


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: every rejected feed line, exactly as read."""
    return quarantine(parsed_bids(spark, tables_dir), parsed_positions(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of lines received and rejected, per feed."""
    hour = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(HOUR_US)))
    b = parsed_bids(spark, tables_dir).select(F.lit("bid").alias("feed"), "ts", "ok")
    p = parsed_positions(spark, tables_dir).select(F.lit("position").alias("feed"), "ts", "ok")
    return (b.unionByName(p).groupBy("feed", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(~F.col("ok"), 1)).alias("rejected")))


def connect_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed positions and bids interleaved into one event table with a side tag."""
    p = good_positions(spark, tables_dir).select(
        F.lit("position").alias("side"), "seq", "ts", "symbol", "quantity", "price", "delay_ms")
    b = good_bids(spark, tables_dir).select(
        F.lit("bid").alias("side"), "seq", "ts", "symbol", "quantity", "price",
        F.lit(None).cast("long").alias("delay_ms"))
    return p.unionByName(b)


def notional_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity times price of every parsed bid and position."""
    b = good_bids(spark, tables_dir).select(F.lit("bid").alias("feed"), "seq", "symbol", "quantity", "price")
    p = good_positions(spark, tables_dir).select(F.lit("position").alias("feed"), "seq", "symbol",
                                                 "quantity", "price")
    return b.unionByName(p).select("feed", "seq", "symbol",
                                   money.notional(F.col("quantity"), F.col("price")).alias("notional"))


def decay_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each position's ask starts to decay and when its first tick is due."""
    return good_positions(spark, tables_dir).select("seq", "symbol", "decay_start", "first_tick")


def ask_decay_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position alone: its ask ten minutes after arrival under the decay."""
    p = good_positions(spark, tables_dir)
    horizon = F.timestamp_micros(F.unix_micros("ts") + F.lit(ASK_HORIZON_MS * 1000))
    ticks, ask = money.ask_after(F.col("price"), F.col("first_tick"), horizon)
    return p.select("seq", "symbol", ticks.alias("ticks"), ask.alias("ask_after"))


def minute_totals(bids: DataFrame) -> DataFrame:
    """Bid count and total quantity per one-minute event-time window of parsed bids."""
    us = F.unix_micros("ts")
    start = F.timestamp_micros(us - F.pmod(us, F.lit(MINUTE_US)))
    return (bids.groupBy(start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("bids"), F.sum("quantity").alias("total"))
            .select("window_start",
                    F.timestamp_micros(F.unix_micros("window_start") + F.lit(MINUTE_US)).alias("window_end"),
                    "bids", "total"))


def tumbling_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid count and total quantity per one-minute event-time window."""
    return minute_totals(good_bids(spark, tables_dir))


# ---- matching -------------------------------------------------------------------------

def matched_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_bids(good_positions(spark, tables_dir), good_bids(spark, tables_dir))


def match_bids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed bid's matching outcome and the position after it."""
    return matched_bids(spark, tables_dir).select(
        "seq", "ts", "symbol", "quantity", "price", "outcome", "stock", "ask", "last_price", "profit")


def fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled bids: each at its own price for its whole quantity."""
    return (matched_bids(spark, tables_dir).where(F.col("outcome") == "filled")
            .select("seq", "ts", "symbol", "quantity", "price"))


def fill_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit of each fill against its position's buy price, and the stock left."""
    m = matched_bids(spark, tables_dir).where(F.col("outcome") == "filled")
    profit = ((F.col("price") - F.col("buy_price")) * F.col("quantity").cast("decimal(20,0)"))
    return m.select("seq", "symbol", profit.cast("decimal(38,4)").alias("fill_profit"), "stock_left")


def realized_pnl_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: fills, shares and money traded, and realized profit."""
    m = matched_bids(spark, tables_dir).where(F.col("outcome") == "filled")
    q = F.col("quantity").cast("decimal(20,0)")
    return (m.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("fills"), F.sum("quantity").alias("shares"),
                 F.sum(q * F.col("price")).cast("decimal(38,4)").alias("notional"),
                 F.sum((F.col("price") - F.col("buy_price")) * q).cast("decimal(38,4)")
                 .alias("realized_profit")))


def bid_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids and bid shares by symbol and outcome."""
    return (matched_bids(spark, tables_dir).groupBy("symbol", "outcome")
            .agg(F.count(F.lit(1)).alias("bids"), F.sum("quantity").alias("shares")))


def book_at(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return position_book(good_positions(spark, tables_dir), good_bids(spark, tables_dir), as_of)


def position_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions at noon for every position symbol plus one unknown symbol."""
    listed = (good_positions(spark, tables_dir).select("symbol")
              .unionByName(spark.range(1).select(F.lit(LOOKUP_EXTRA).alias("symbol"))).distinct())
    book = book_at(spark, tables_dir)
    return (book.join(listed, on="symbol", how="left_semi")
            .select("symbol", "shares", "buy_price", "ask_price", "last_price", "profit"))


def bid_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed bid marked tradable or not against the noon position book."""
    book = book_at(spark, tables_dir).select("symbol", "shares", "ask_price")
    bids = good_bids(spark, tables_dir)
    eligible = (F.col("shares").isNotNull() & (F.col("shares") >= F.col("quantity"))
                & (F.col("price") >= F.col("ask_price")))
    return (bids.join(book, on="symbol", how="left")
            .select("seq", "symbol", "quantity", "price", F.coalesce(eligible, F.lit(False)).alias("eligible")))


def inventory_value_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the whole inventory is worth at cost and as asked, at every minute of the trading day."""
    minutes = [OPEN + dt.timedelta(minutes=m) for m in range(TRADING_MINUTES + 1)]
    return book_values(good_positions(spark, tables_dir), good_bids(spark, tables_dir), minutes)


def pricing_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day replayed under nine price settings: what each earns on each symbol."""
    return try_settings(good_positions(spark, tables_dir), good_bids(spark, tables_dir), TRIAL_TICKS,
                        TRIAL_INTERVALS_MS)


# ---- reference SQL (DuckDB) -----------------------------------------------------------

_INT = "'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'"

PARSE_BIDS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM bid_lines),
f AS (SELECT *, string_split(value, ',') AS p FROM l),
g AS (SELECT *, len(p) >= 3
        AND regexp_matches(p[2], {_INT}) AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
        AND regexp_matches(trim(p[3]), {_DEC}) AND TRY_CAST(trim(p[3]) AS DECIMAL(18,4)) IS NOT NULL AS ok
      FROM f)
SELECT seq, ts, value,
       CASE WHEN ok THEN p[1] END AS symbol,
       CASE WHEN ok THEN CAST(p[2] AS BIGINT) END AS quantity,
       CASE WHEN ok THEN CAST(trim(p[3]) AS DECIMAL(18,4)) END AS price,
       coalesce(ok, false) AS ok
FROM g
"""

PARSE_POSITIONS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM position_lines),
f AS (SELECT *, string_split(value, ',') AS p FROM l),
g AS (SELECT *, len(p) >= 4
        AND regexp_matches(p[2], {_INT}) AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
        AND regexp_matches(trim(p[3]), {_DEC}) AND TRY_CAST(trim(p[3]) AS DECIMAL(18,4)) IS NOT NULL
        AND regexp_matches(p[4], {_INT}) AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL AS ok
      FROM f)
SELECT seq, ts, value,
       CASE WHEN ok THEN p[1] END AS symbol,
       CASE WHEN ok THEN CAST(p[2] AS BIGINT) END AS quantity,
       CASE WHEN ok THEN CAST(trim(p[3]) AS DECIMAL(18,4)) END AS price,
       CASE WHEN ok THEN CAST(p[4] AS BIGINT) END AS delay_ms,
       coalesce(ok, false) AS ok
FROM g
"""

SPLIT_FIELDS_SQL = """
SELECT seq, CAST(len(p) AS INTEGER) AS n_fields, p[1] AS f1,
       CASE WHEN len(p) >= 2 THEN p[2] END AS f2, CASE WHEN len(p) >= 3 THEN p[3] END AS f3
FROM (SELECT seq, string_split(value, ',') AS p FROM (SELECT DISTINCT * FROM bid_lines))
"""

QUARANTINE_LINES_SQL = f"""
SELECT 'bid' AS feed, seq, ts, value FROM ({PARSE_BIDS_SQL}) WHERE NOT ok
UNION ALL
SELECT 'position' AS feed, seq, ts, value FROM ({PARSE_POSITIONS_SQL}) WHERE NOT ok
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT feed, date_trunc('hour', ts) AS hour_start, count(*) AS lines,
       count(*) FILTER (WHERE NOT ok) AS rejected
FROM (SELECT 'bid' AS feed, ts, ok FROM ({PARSE_BIDS_SQL})
      UNION ALL SELECT 'position', ts, ok FROM ({PARSE_POSITIONS_SQL}))
GROUP BY 1, 2
"""

_GOOD_POS = f"""(SELECT *, CASE WHEN delay_ms = 0 THEN TIMESTAMPTZ '1970-01-01 00:00:00+00'
                          ELSE ts + to_milliseconds(delay_ms) END AS decay_start
                 FROM ({PARSE_POSITIONS_SQL}) WHERE ok)"""

CONNECT_STREAMS_SQL = f"""
SELECT 'position' AS side, seq, ts, symbol, quantity, price, delay_ms FROM ({PARSE_POSITIONS_SQL}) WHERE ok
UNION ALL
SELECT 'bid', seq, ts, symbol, quantity, price, NULL FROM ({PARSE_BIDS_SQL}) WHERE ok
"""

NOTIONAL_VALUE_SQL = f"""
SELECT 'bid' AS feed, seq, symbol, CAST(quantity * price AS DECIMAL(38,4)) AS notional
FROM ({PARSE_BIDS_SQL}) WHERE ok
UNION ALL
SELECT 'position', seq, symbol, CAST(quantity * price AS DECIMAL(38,4)) FROM ({PARSE_POSITIONS_SQL}) WHERE ok
"""

DECAY_START_SQL = f"""
SELECT seq, symbol, decay_start, decay_start + INTERVAL 3 SECOND AS first_tick FROM {_GOOD_POS}
"""

ASK_DECAY_CURVE_SQL = f"""
WITH p AS (SELECT seq, symbol, price + 0.10 AS ask0,
                  epoch_us(ts) + {ASK_HORIZON_MS * 1000} - epoch_us(decay_start + INTERVAL 3 SECOND) AS gap
           FROM {_GOOD_POS}),
q AS (SELECT *, CASE WHEN gap < 0 THEN 0 ELSE gap // 3000000 + 1 END AS due,
             CASE WHEN ask0 > 0 THEN CAST(ceil(ask0 / 0.10) AS BIGINT) ELSE 0 END AS needed FROM p)
SELECT seq, symbol, least(due, needed) AS ticks,
       CAST(ask0 - 0.10 * least(due, needed) AS DECIMAL(18,4)) AS ask_after FROM q
"""

TUMBLING_SUM_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS bids, sum(quantity) AS total
FROM ({PARSE_BIDS_SQL}) WHERE ok GROUP BY 1
"""

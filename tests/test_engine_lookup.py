"""Positions read from the running engine's state equal a replay of everything delivered."""

import datetime as dt

from eventide.plans import trading as plans
from eventide.sources.tables import SCHEMAS, table_path
from eventide.streaming import trading

OPEN = dt.datetime(2024, 3, 4, 10)


def test_state_rolls_forward_while_the_engine_runs(spark, tmp_path):
    # Made-up lines: (seq, minutes after the opening, text).
    positions = [(1, 0, "AAA,100,10.00,60000"), (2, 5, "BBB,50,20.00,1"), (3, 90, "CCC,10,5.00,600000")]
    bids = [(1, 1, "AAA,10,10.50"), (2, 70, "AAA,5,30.00"), (3, 88, "BBB,50,25.00"), (4, 95, "CCC,1,9.00"),
            (5, 96, "DDD,1,9.00")]
    landing, checkpoint = f"{tmp_path}/landing", f"{tmp_path}/checkpoint"
    for table, rows in (("position_lines", positions), ("bid_lines", bids)):
        spark.createDataFrame([(s, OPEN + dt.timedelta(minutes=m), v) for s, m, v in rows],
                              SCHEMAS[table]).write.parquet(table_path(landing, table))
    engine = trading.engine_stream(spark, landing, f"{tmp_path}/out", checkpoint, trigger="1 second")
    try:
        engine.processAllAvailable()
        for minutes in (96, 97.5, 200):
            as_of = OPEN + dt.timedelta(minutes=minutes)
            got = sorted(map(tuple, trading.positions_at(spark, checkpoint, as_of).collect()))
            want = plans.book_at(spark, landing, as_of).collect()
            assert got == sorted(map(tuple, want)) and len(got) == 2
    finally:
        engine.stop()


def test_held_lines_of_a_busy_symbol_share_entries_of_the_state(spark, tmp_path):
    landing, checkpoint = f"{tmp_path}/landing", f"{tmp_path}/checkpoint"
    positions = [(i, OPEN + dt.timedelta(seconds=i), f"AAA,{1000 + i},10.00,60000") for i in range(20)]
    bids = [(i, OPEN + dt.timedelta(seconds=i), "AAA,1,99.00") for i in range(1000)]
    for table, rows in (("position_lines", positions), ("bid_lines", bids)):
        spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(table_path(landing, table))
    trading.engine_stream(spark, landing, f"{tmp_path}/out", checkpoint)
    held = trading.read_state(spark, checkpoint, "pending")
    assert len(held.collect()) == 1
    trading.close_engine(spark, f"{tmp_path}/out", checkpoint)
    columns = ["seq", "ts", "symbol", "quantity", "price"]
    want = plans.match_bids_query(spark, landing).where("outcome = 'filled'").select(*columns).collect()
    assert sorted(trading.engine_fills(spark, f"{tmp_path}/out").select(*columns).collect()) == sorted(want) != []


def test_many_symbols_share_entries_and_copies_count_once(spark, tmp_path):
    landing, out, checkpoint = f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    # Made-up lines: 1,000 symbols, all delivered again two hours of event time later, when the first ones are applied.
    positions = [(i, OPEN + dt.timedelta(seconds=i % 60), f"S{i},10,10.00,60000") for i in range(1000)]
    bids = [(i, OPEN + dt.timedelta(seconds=90), f"S{i},4,99.00") for i in range(1000)]
    later = [(5000, OPEN + dt.timedelta(hours=2), "LATER,1,1.00,60000")]
    for batch in ({"position_lines": positions + positions[:9], "bid_lines": bids}, {"position_lines": later, "bid_lines": later},
                  {"position_lines": positions, "bid_lines": bids}):
        for table, rows in batch.items():
            spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(table_path(landing, table))
        trading.engine_stream(spark, landing, out, checkpoint)
    assert 0 < trading.read_state(spark, checkpoint, "books").count() <= trading.SHARES
    got = trading.book_state(spark, checkpoint).select("symbol", "shares").collect()
    assert sorted(map(tuple, got)) == sorted((f"S{i}", 6) for i in range(1000))
    trading.close_engine(spark, out, checkpoint)
    assert sorted(r.seq for r in trading.engine_fills(spark, out).where("symbol != 'LATER'").collect()) == list(range(1000))

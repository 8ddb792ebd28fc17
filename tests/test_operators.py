"""Operators on small hand-built tables, including odd rows (nulls, ties, copies)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from eventide.functions import money
from eventide.functions.parsing import parse_bid_lines, parse_position_lines
from eventide.functions.text import tokens
from eventide.operators import count_windows, ordered
from eventide.operators.alerts import anchors, missing_followups
from eventide.operators.asof import asof_join, prune_versions
from eventide.operators.cogroup import session_cogroup, session_span, window_cogroup
from eventide.operators.keys import place_by_key, skew_profile
from eventide.operators.lateness import tag_late
from eventide.operators.matching import match_bids, position_book
from eventide.operators.patterns import match_pattern

BASE = dt.datetime(2024, 1, 1)


def at(ms):
    return BASE + dt.timedelta(milliseconds=ms)


def test_asof_join_inclusive_ties_nulls(spark):
    versions = spark.createDataFrame(
        [(0, at(0), 0, "C0"), (2, at(500), 0, "C500"), (3, at(1500), 0, "C1500"),
         (9, at(1600), 0, "C1600"), (10, at(2100), 0, "C2100"),
         (11, at(100), 1, "tie-low"), (12, at(100), 1, "tie-high"), (13, at(50), 2, None),
         (14, at(0), None, "no key")],
        "seq long, ts timestamp, customer_id long, customer_info string")
    facts = spark.createDataFrame(
        [(1, at(1000), 0), (4, at(1200), 0), (5, at(1500), 0), (6, at(1700), 0), (7, at(1800), 0),
         (8, at(2000), 0), (20, at(100), 1), (21, at(60), 2), (22, at(10), 3), (23, at(10), None)],
        "seq long, ts timestamp, customer_id long")
    for rows_per_block in (1, 1000):
        got = asof_join(facts, versions, "customer_id", ["customer_info"], rows_per_block=rows_per_block)
        res = {r.seq: (r._ver.customer_info if r._ver else "none") for r in got.collect()}
        assert res == {1: "C500", 4: "C500", 5: "C1500", 6: "C1600", 7: "C1600", 8: "C1600",
                       20: "tie-high", 21: None, 22: "none", 23: "none"}


def test_prune_versions_keeps_newest_before_cutoff(spark):
    versions = spark.createDataFrame(
        [(0, at(0), 0), (2, at(500), 0), (3, at(1500), 0), (9, at(1600), 0), (10, at(2100), 0),
         (11, at(10), None)], "seq long, ts timestamp, customer_id long")
    kept = prune_versions(versions, "customer_id", F.lit(at(2000)))
    assert sorted(r.seq for r in kept.collect()) == [9, 10]


def test_match_bids_fixture(spark):
    rows = [(0, "p", "AAA,100,10.00,5000"), (1000, "b", "AAA,10,10.05"), (2000, "b", "AAA,10,10.50"),
            (3000, "b", "AAA,200,11.00"), (12000, "b", "AAA,40,10.45"), (13000, "b", "AAA,50,11.00"),
            (4000, "b", "BBB,1,99.00"), (0, "p", "CCC,10,1.00,0"), (1000, "b", "CCC,1,0.05"),
            (60000, "b", "CCC,1,0.10"), (0, "p", "DDD,10,5.00,1000"), (500, "p", "DDD,10,5.00,1000"),
            (5000, "b", "DDD,1,4.95")]
    df = spark.createDataFrame([(i, at(t), s, v) for i, (t, s, v) in enumerate(rows)],
                               "seq long, ts timestamp, side string, value string")
    pos = parse_position_lines(df.where("side = 'p'").drop("side")).where("ok")
    start = money.decay_start(F.col("ts"), F.col("delay_ms"))
    pos = pos.select("seq", "ts", "symbol", "quantity", "price", money.first_tick(start).alias("first_tick"))
    bids = parse_bid_lines(df.where("side = 'b'").drop("side")).where("ok")
    got = {r.seq: (r.outcome, r.stock, r.ask, r.profit) for r in match_bids(pos, bids).collect()}
    D = Decimal
    assert got == {
        1: ("below_ask", 100, D("10.1000"), D("0.0000")),
        2: ("filled", 90, D("10.6000"), D("5.0000")),
        3: ("no_inventory", 90, D("10.6000"), D("5.0000")),
        4: ("filled", 50, D("10.5500"), D("23.0000")),
        5: ("filled", None, None, None),
        6: ("no_position", None, None, None),
        8: ("filled", 9, D("0.1500"), D("-0.9500")),
        9: ("below_ask", 9, D("0.1500"), D("-0.9500")),
        12: ("filled", 9, D("5.0500"), D("-0.0500")),
    }
    book = position_book(pos, bids, dt.datetime(2024, 1, 1, 0, 0, 12, 500000, tzinfo=dt.timezone.utc))
    aaa = [r for r in book.collect() if r.symbol == "AAA"]
    assert [(r.shares, r.buy_price, r.ask_price, r.last_price, r.profit) for r in aaa] == [
        (50, D("10.0000"), D("10.5500"), D("10.4500"), D("23.0000"))]
    assert "BBB" not in {r.symbol for r in book.collect()}


def test_parse_rules(spark):
    lines = ["AAA,10,1.5", "AAA,10,1.5,extra", ",10,1.5", "AAA,-1,1.5", "AAA,10, 1.5", "AAA, 10,1.5",
             "AAA,1.5,1.5", "AAA,10", "AAA,10,", "", "AAA,10,NaN", "AAA,10,Infinity",
             "AAA,99999999999999999999,1", "AAA,10,1.23455"]
    df = spark.createDataFrame([(i, at(i), v) for i, v in enumerate(lines)], "seq long, ts timestamp, value string")
    got = {r.value: (r.ok, r.symbol, r.price) for r in parse_bid_lines(df).collect()}
    assert [got[v][0] for v in lines] == [True, True, True, True, True, False, False, False, False,
                                          False, False, False, False, True]
    assert got[",10,1.5"][1] == "" and got["AAA,10,1.23455"][2] == Decimal("1.2346")
    pos = spark.createDataFrame([(0, at(0), "A,1,2,5000.0"), (1, at(1), "A,1,2, 5"), (2, at(2), "A,,2,5"),
                                 (3, at(3), "A,1,2,5")], "seq long, ts timestamp, value string")
    assert [r.ok for r in parse_position_lines(pos).orderBy("seq").collect()] == [False, False, False, True]


def test_window_and_session_cogroup(spark):
    play = spark.createDataFrame([(at(t), 1) for t in range(0, 20000, 1000)] + [(at(30000), 1)],
                                 "ts timestamp, user_id long")
    maps = spark.createDataFrame([(at(t), 1, s) for t in range(0, 20000, 1000) for s in (1, 2)]
                                 + [(at(45000), 1, 0)], "ts timestamp, user_id long, session_id long")
    wc = {r.window_start: (len(r.left_ts), len(r.right)) for r in window_cogroup(play, maps, "user_id", 10_000_000).collect()}
    assert wc == {at(0): (10, 20), at(10000): (10, 20), at(30000): (1, 0), at(40000): (0, 1)}
    sc = {(r.window_start, r.session_id): (len(r.left_ts), len(r.right_ts))
          for r in session_cogroup(play, maps, "user_id", 10_000_000).collect()}
    assert sc == {(at(0), 1): (10, 10), (at(0), 2): (10, 10), (at(10000), 1): (10, 10),
                  (at(10000), 2): (10, 10), (at(30000), None): (1, 0), (at(40000), None): (0, 1)}
    spans = {r.session_id: (r.span_start, r.span_end) for r in session_span(maps, "user_id", 10_000_000).collect()}
    assert spans == {1: (at(0), at(20000)), 2: (at(0), at(20000))}


def test_missing_followups_fixture(spark):
    events = {0: [0, 5000, 10000], 1: [0, 500], 2: [0, 400, 800, 1200], 3: [0, 1000]}
    rows = [(k, at(t), i) for i, (k, t) in enumerate((k, t) for k, v in events.items() for t in v)]
    df = spark.createDataFrame(rows, "id long, ts timestamp, seq long")
    for rows_per_block in (1, 1000):
        alerts = missing_followups(df, "id", timeout_ms=1000, rows_per_block=rows_per_block)
        got = sorted((r.id, r.deadline) for r in alerts.collect())
        assert got == [(0, at(1000)), (0, at(6000)), (0, at(11000)), (2, at(2200))]
    assert anchors(df, "id").where("id = 2").count() == 2


def test_count_windows_fixture(spark):
    df = spark.createDataFrame([(i, i % 10, i) for i in range(105)], "seq long, id long, value long")
    for rows_per_block in (3, 1000):
        w = count_windows.tumbling_count_windows(df, "id", "seq", "value", 10, rows_per_block)
        got = {r.id: r.window_values for r in w.collect()}
        assert len(got) == 10 and got[0] == list(range(0, 100, 10))
    s = spark.createDataFrame([(i, i if i != 5 else None) for i in range(12)], "seq long, value long")
    for rows_per_block in (4, 1000):
        got = {r.seq: r.window_values for r in count_windows.sliding_count_windows(s, "seq", "value", 10, rows_per_block).collect()}
        assert got[0] == [0] and got[10] == [1, 2, 3, 4, None, 6, 7, 8, 9, 10] and len(got[11]) == 10


def test_pattern_outcomes_fixture(spark):
    rows = [(1, 0, "a"), (1, 500, "b"), (2, 0, "a"), (2, 1500, "b"), (3, 0, "a"),
            (4, 0, "a"), (4, 100, "c"), (4, 200, "b")]
    df = spark.createDataFrame([(k, at(t), i, kind) for i, (k, t, kind) in enumerate(rows)],
                               "id long, ts timestamp, seq long, kind string")
    out = match_pattern(df, "id", "ts", "seq", [("a", F.col("kind") == "a"), ("b", F.col("kind") == "b")],
                        within_us=1_000_000)
    assert sorted((r.id, r.status) for r in out.collect()) == [(1, "matched"), (2, "timeout"), (3, "timeout")]
    assert match_pattern(df, "id", "ts", "seq", [("never", F.lit(False))]).count() == 0


def test_tag_late_fixture(spark):
    order = [2, 0, 3, 1, 6, 4, 7, 5, 7, 8]
    df = spark.createDataFrame([(i, at(t)) for i, t in enumerate(order)], "seq long, ts timestamp")
    for rows_per_block in (3, 1000):
        got = [r.late for r in tag_late(df, rows_per_block=rows_per_block).orderBy("seq").collect()]
        assert got == [False, True, False, True, False, True, False, True, True, False]


def test_tokens_and_word_counts(spark):
    hamlet = ["To be, or not to be,--that is the question:--",
              "Whether 'tis nobler in the mind to suffer", "The slings and arrows of outrageous fortune",
              "Or to take arms against a sea of troubles,"]
    df = spark.createDataFrame([(v,) for v in hamlet], "value string")
    words = df.select(F.explode(tokens(F.col("value"))).alias("w"))
    assert words.count() == 34 and words.distinct().count() == 26
    odd = spark.createDataFrame([("--a,b:--",), ("Café",), ("x_1 Y2",)], "value string")
    got = [r.t for r in odd.select(tokens(F.col("value")).alias("t")).collect()]
    assert got == [["a", "b"], ["caf"], ["x_1", "y2"]]
    keep = odd.select(tokens(F.col("value"), keep_leading_empty=True).alias("t")).first().t
    assert keep == ["", "a", "b"]


def test_keyed_placement_and_skew(spark):
    df = spark.createDataFrame([(str(k), n) for k in range(10) for n in range(k + 1)], "key string, n long")
    placed = place_by_key(df, "key", 10)
    per_key = placed.groupBy("key").agg(F.countDistinct("partition").alias("p")).collect()
    assert all(r.p == 1 for r in per_key)
    ids = spark.createDataFrame([(i,) for i in [1, 1, 1, 2, 2, 3, 4, 4]], "id long")
    ranks = {r.id: (r.rows, r.rank) for r in skew_profile(ids, "id", rows_per_block=1).collect()}
    assert ranks == {1: (3, 1), 2: (2, 2), 4: (2, 3), 3: (1, 4)}


def test_scan_blocks_do_not_change_results(spark):
    rows = [(k % 3, i, (i * 7919) % 101 if i % 13 else None) for k in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    results = []
    for rows_per_block in (1, 7, 10_000):
        b = ordered.key_blocks(df, ["k"], F.col("o"), rows_per_block)
        out = ordered.scan(b, F.col("v"), ["o"], keys=["k"], how="last", out="l")
        out = ordered.scan(out, F.col("v"), ["o"], keys=["k"], how="max", out="m")
        out = ordered.scan(out, F.col("v"), ["o"], keys=["k"], how="last", reverse=True, out="n")
        out = ordered.scan(out, F.lit(1), ["o"], keys=["k"], how="sum", inclusive=True, out="c")
        results.append(sorted(tuple(r) for r in out.select("k", "o", "l", "m", "n", "c").collect()))
    assert results[0] == results[1] == results[2]


def test_asof_changelog_fixture(spark):
    from eventide.operators.changelog import asof_changelog, revisions
    # arrival order is the row order; each row arrives 1 ms after the previous one
    script = [("v", 0, "C0"), ("f", 1000, "trade-1"), ("v", 500, "C500"), ("v", 1500, "C1500"),
              ("f", 1200, "trade-2"), ("f", 1500, "trade-3"), ("f", 1700, "trade-4"),
              ("f", 1800, "trade-5"), ("f", 2000, "trade-6"), ("v", 1600, "C1600"), ("v", 2100, "C2100")]
    arrive = dt.datetime(2024, 1, 2)
    rows = [(i, at(t), arrive + dt.timedelta(milliseconds=i), 0, text, kind) for i, (kind, t, text) in enumerate(script)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, arrival timestamp, customer_id long, text string, kind string")
    facts = df.where("kind = 'f'").select("seq", "ts", "arrival", "customer_id", F.col("text").alias("trade_info"))
    versions = df.where("kind = 'v'").select("seq", "ts", "arrival", "customer_id", F.col("text").alias("customer_info"))
    answers = asof_changelog(facts, versions, "customer_id", ["customer_info"], rows_per_block=2)
    out = revisions(answers, lambda v: [v["customer_info"].alias("info")], ["trade_info"])
    got = sorted((r.trade_info, r.revision, r.info) for r in out.collect())
    assert got == sorted([
        ("trade-1", 0, "C0"), ("trade-1", 1, "C500"), ("trade-2", 0, "C500"), ("trade-3", 0, "C1500"),
        ("trade-4", 0, "C1500"), ("trade-4", 1, "C1600"), ("trade-5", 0, "C1500"), ("trade-5", 1, "C1600"),
        ("trade-6", 0, "C1500"), ("trade-6", 1, "C1600")])


def test_numbers_and_addresses_end_with_the_text(spark):
    from eventide.functions.casts import ipv4_valid, strict_long

    df = spark.createDataFrame([("12", "1.2.3.4"), ("12\r", "1.2.3.4\n"), ("12\n", "1.2.3.4\r")], "n string, ip string")
    got = df.select(strict_long(df.n).alias("n"), ipv4_valid(df.ip).alias("ip")).collect()
    assert [tuple(r) for r in got] == [(12, True), (None, False), (None, False)]


def test_lateness_quantiles_keep_microseconds(spark):
    from eventide.operators.lateness import lateness_quantiles

    df = spark.sql("select timestamp'2024-01-01 00:00:01.000500' watermark, timestamp'2024-01-01 00:00:00' ts, true late")
    assert lateness_quantiles(df, "x").first()["p50_ms"] == 1000.5


def test_hot_key_blocks_hold_over_a_wide_range(spark):
    from pyspark.sql import functions as F

    from eventide.operators import ordered

    df = spark.range(2_100_000).selectExpr(
        "7L AS k", "if(id = 0, -9000000000000000000L, id * 4000000000000L) AS v")
    blocks = ordered.key_blocks(df, ["k"], F.col("v")).groupBy("_blk").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    rows = sorted(map(tuple, blocks.collect()))
    assert all(a[2] < b[1] for a, b in zip(rows, rows[1:]))


def test_an_outlier_leaves_the_slices_of_a_hot_key_even(spark):
    df = spark.range(50_000).selectExpr("if(id % 10 = 0, id, 7L) AS k", "if(id = 1, -9000000000000000L, id * id) AS v")
    blocks = ordered.key_blocks(df, ["k"], F.col("v"), 5_000)
    rows = {(r.k, r["_blk"]): r["count"] for r in blocks.where("k = 7").groupBy("k", "_blk").count().collect()}
    assert len(rows) == 9 and max(rows.values()) < 5_200
    assert blocks.count() == 50_000 and blocks.where("k <> 7 and _blk <> 0").isEmpty()


def test_anchors_of_one_long_run(spark):
    from eventide.operators.alerts import anchors

    df = spark.range(20_000).selectExpr("id AS seq", "7L AS k", "timestamp_micros(id * 250000) AS ts")
    got = anchors(df, "k")
    assert got.count() == 4000 and got.where("followed").count() == 4000


def test_stateful_stream_runs_on_a_session_with_the_default_store(spark, tmp_path):
    from eventide.streaming import keyed, runtime

    spark.conf.unset(runtime.STATE_STORE)
    (spark.sql("select 1L seq, timestamp'2024-01-01' ts, 5L id, 9L value")
     .write.parquet(str(tmp_path / "in" / "observations.parquet")))
    before = spark.conf.get(runtime.STATE_STORE, None)
    keyed.latest_value_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk"))
    assert spark.conf.get(runtime.STATE_STORE, None) == before

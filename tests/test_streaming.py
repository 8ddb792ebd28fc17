"""Streaming jobs on small hand-built feeds, landed in two slices with a resume in between.

Each feed includes odd rows: a redelivered copy, rows out of event-time order, a follow-up
exactly at a deadline, a second heartbeat at its anchor's own time, null values.
"""

import datetime as dt

from pyspark.sql import functions as F

from eventide.operators.alerts import missing_followups
from eventide.operators.count_windows import tumbling_count_windows
from eventide.plans.observations import high_reading_outcomes
from eventide.sources.tables import SCHEMAS, table_path
from eventide.streaming import alerts, keyed
from eventide.streaming.runtime import last_watermark
from tests import oracle

T0 = dt.datetime(2024, 3, 4, 10, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def land(spark, root, table, slices):
    """Write each slice of rows as new files of ``table`` under ``root``, one at a time."""
    for rows in slices:
        spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(table_path(root, table))
        yield root


HEARTBEATS = [
    [(1, at(0), 7), (2, at(1), 7),          # follow-up exactly at the deadline
     (3, at(5), 7), (4, at(5), 7),          # a second heartbeat at the anchor's own time
     (5, at(10), 7), (5, at(10), 7),        # a redelivered copy; no follow-up: alert
     (6, at(3), 8), (7, at(2), 8)],         # out of event-time order
    [(8, at(20), 7), (9, at(21.5), 7),      # alert at 20, alert at 21.5 (open at the end)
     (10, at(30), 8), (11, at(30.4), 8)],
]


def test_heartbeat_stream_equals_batch(spark, tmp_path):
    root, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    query = None
    for landing in land(spark, root, "heartbeats", HEARTBEATS):
        query = alerts.alerts_stream(spark, landing, out, ckpt, timeout_s=300)
    alerts.close_alerts(spark, out, ckpt)
    got = oracle.spark_rows(alerts.alert_output(spark, out))
    beats = spark.read.parquet(table_path(root, "heartbeats")).distinct()
    want = oracle.spark_rows(missing_followups(beats, "device_id"))
    assert not oracle.diff(got, want), oracle.diff(got, want)
    assert query is not None and last_watermark(query) is not None
    assert sorted(r[1] for r in got if r[0] == 7) == [at(10), at(20), at(21.5)]


def test_alert_fold_rules():
    s = 1_000_000
    # anchor 0, follow-up at the deadline 1 s, new anchor at 2 s without follow-up
    found, still = alerts.fold(None, [(0, 1), (s, 2), (2 * s, 3)], s, None)
    assert found == [(2 * s, 3 * s)] and still is None
    # with a watermark before the deadline the deadline stays open
    found, still = alerts.fold(None, [(0, 1)], s, watermark_us=s // 2)
    assert found == [] and still == [0, s, False]


READINGS = [
    [(1, at(0), 1, 1500), (2, at(4), 1, 2000),            # matched: two highs within 10 s
     (3, at(30), 1, 1200), (4, at(45), 1, 3000),          # timeout: next row 15 s later
     (5, at(2), 2, None), (6, at(1), 2, 5000),            # out of order; null value
     (6, at(1), 2, 5000)],                                # a redelivered copy
    [(7, at(50), 1, 10), (8, at(60), 2, 1000),            # 1 at 45 is not followed high: discarded
     (9, at(61), 2, 999)] + [(10 + i, at(70 + i), 3, i) for i in range(12)],
]


def test_pattern_and_count_window_streams_equal_batch(spark, tmp_path):
    root = str(tmp_path / "landing")
    p_out, p_ckpt = str(tmp_path / "p_out"), str(tmp_path / "p_ckpt")
    w_out, w_ckpt = str(tmp_path / "w_out"), str(tmp_path / "w_ckpt")
    query = None
    for landing in land(spark, root, "observations", READINGS):
        query = keyed.pattern_stream(spark, landing, p_out, p_ckpt, high=1000, within_us=10_000_000,
                                     timeout_s=300)
        keyed.count_windows_stream(spark, landing, w_out, w_ckpt, size=10, timeout_s=300)
    keyed.close_patterns(spark, root, p_out, last_watermark(query))
    readings = spark.read.parquet(table_path(root, "observations")).distinct()

    got = oracle.spark_rows(keyed.pattern_output(spark, p_out))
    want = oracle.spark_rows(high_reading_outcomes(readings))
    assert not oracle.diff(got, want), oracle.diff(got, want)
    assert {r[1]: r[3] for r in got if r[0] == 1} == {1: "matched", 2: "timeout", 3: "timeout"}

    got = oracle.spark_rows(keyed.count_windows_output(spark, w_out))
    want = oracle.spark_rows(tumbling_count_windows(readings, "id", "seq", "value", 10))
    assert not oracle.diff(got, want), oracle.diff(got, want)
    assert len(got) == 1 and got[0][0] == 3


def test_latest_value_state_export_and_seed(spark, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    for _ in land(spark, first, "observations", READINGS[:1]):
        keyed.latest_value_stream(spark, first, f"{first}/out", f"{first}/ckpt", timeout_s=300)
    exported = keyed.export_latest(spark, f"{first}/ckpt")
    assert {(r.id, r.value, r.seq) for r in exported.collect()} == {(1, 3000, 4), (2, 5000, 6)}
    exported.write.parquet(str(tmp_path / "exported"))
    seed = spark.read.parquet(str(tmp_path / "exported"))
    for _ in land(spark, second, "observations", READINGS[1:]):
        keyed.latest_value_stream(spark, second, f"{second}/out", f"{second}/ckpt", initial=seed, timeout_s=300)
    final = keyed.export_latest(spark, f"{second}/ckpt").where(F.col("id").isin(1, 2))
    assert {(r.id, r.value, r.seq) for r in final.collect()} == {(1, 10, 7), (2, 999, 9)}


def test_folder_watch_emits_new_visible_files_once(spark, tmp_path):
    import os
    import time

    from eventide.streaming import files

    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "old.csv").write_text("x")
    os.utime(folder / "old.csv", (0, 0))                 # created long before the start
    start = dt.datetime.now(dt.timezone.utc) - dt.timedelta(seconds=1)
    (folder / "bids 1+2.csv").write_text("a,1,2")        # blank and plus in the name
    (folder / "empty.csv").write_text("")                # empty: skipped
    (folder / "_partial.csv").write_text("a")            # hidden by the file source
    (folder / ".tmp.csv").write_text("a")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    files.folder_stream(spark, str(folder), out, ckpt, start, timeout_s=300)
    time.sleep(1.1)
    (folder / "zürich.csv").write_text("b,2,3")          # non-ASCII name, lands after a restart
    files.folder_stream(spark, str(folder), out, ckpt, start, timeout_s=300)
    names = sorted(r.file_name for r in files.new_names(spark, out).collect())
    assert names == ["bids 1+2.csv", "zürich.csv"]


def test_pattern_over_count_windows_reports_matches(spark, tmp_path):
    root, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    step = F.element_at("window_values", 1) >= 0     # the window's first value is not negative
    for landing in land(spark, root, "observations", READINGS):
        keyed.count_window_pattern_stream(spark, landing, out, ckpt, step=step, size=5, timeout_s=300)
    got = sorted(tuple(r) for r in keyed.pattern_over_windows_output(spark, out).collect())
    # id 1 has five readings (one window), id 3 twelve (two windows), id 2 four (none)
    assert got == [(1, 0, "matched"), (3, 0, "matched"), (3, 1, "matched")]


# made-up customers and trades for the test; arrival order is what matters
TRADES_AND_VERSIONS = {
    "customer_versions": [
        [(1, at(0), at(0.1), 10, "alice v1"),
         (2, at(5), at(5.1), 20, "bob v1"),
         (3, at(5), at(5.2), 20, "bob v1 same time")],          # same ts: the higher seq wins
        [(4, at(8), at(30), 10, "alice v2 (late)"),              # arrives after the trade at 9 s
         (5, at(40), at(40.1), 10, "alice v3"),
         (5, at(40), at(40.1), 10, "alice v3")],                 # a redelivered copy
    ],
    "trades": [
        [(1, at(9), at(9.1), 100, 10, "BUY 1 X @ 1.00"),
         (2, at(6), at(6.2), 101, 20, "SELL 2 Y @ 2.00"),
         (3, at(7), at(7.3), 102, None, "no customer")],
        [(4, at(2), at(35), 103, 10, "late trade"),              # its time is behind the watermark
         (5, at(41), at(41.2), 104, 10, "BUY 3 X @ 1.10")],
    ],
}


def test_enrichment_stream_equals_batch_changelog(spark, tmp_path):
    from eventide.operators.changelog import asof_changelog, revisions
    from eventide.plans.enrichment import TRADE_COLS, render_version
    from eventide.streaming import enrichment

    root, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in range(2):
        for table in ("customer_versions", "trades"):
            for _ in land(spark, root, table, [TRADES_AND_VERSIONS[table][i]]):
                pass
        enrichment.enrichment_stream(spark, root, out, ckpt, timeout_s=300)
    enrichment.close_enrichment(spark, out)
    got = oracle.spark_rows(enrichment.enriched_rows(spark, out))

    trades = spark.read.parquet(table_path(root, "trades")).distinct()
    versions = spark.read.parquet(table_path(root, "customer_versions")).distinct()
    answers = asof_changelog(trades.select(*TRADE_COLS, "arrival"), versions, "customer_id", ["customer_info"])
    want = revisions(answers, render_version, TRADE_COLS).drop("late")
    assert not oracle.diff(got, oracle.spark_rows(want)), oracle.diff(got, oracle.spark_rows(want))
    by_trade = {}
    for r in got:
        by_trade.setdefault(r[0], {})[r[-1]] = r[5]
    assert by_trade[1] == {0: "alice v1", 1: "alice v2 (late)"}   # corrected once
    assert by_trade[2] == {0: "bob v1 same time"}
    assert by_trade[4] == {0: "alice v1"}                         # late: enriched once
    assert by_trade[3] == {0: "No customer info available"}


def test_late_tags_carry_across_batches_and_skip_late_copies(spark, tmp_path):
    from eventide.operators.lateness import tag_late
    from eventide.streaming import lateness

    slices = [
        [(1, at(10), "a"), (2, at(5), "b"), (3, at(20), "c")],
        [(3, at(20), "c"),                       # a copy of a row of the first batch
         (4, at(15), "d"), (5, at(25), "e")],    # 4 is behind the carried maximum (20 s)
    ]
    root, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for landing in land(spark, root, "bid_lines", slices):
        lateness.tag_late_stream(spark, landing, "bid_lines", out, ckpt, timeout_s=300)
    got = oracle.spark_rows(lateness.tagged_rows(spark, out))
    lines = spark.read.parquet(table_path(root, "bid_lines")).select("seq", "ts").distinct()
    want = oracle.spark_rows(tag_late(lines).select("seq", "ts", "watermark", "late"))
    assert not oracle.diff(got, want), oracle.diff(got, want)
    assert {r[0]: r[3] for r in got} == {1: False, 2: True, 3: False, 4: True, 5: False}


def test_enrichment_skips_a_copy_delivered_in_a_later_batch(spark, tmp_path):
    from eventide.streaming import enrichment

    # made-up trades and versions; the copy of trade 2 shares the first batch's last arrival
    versions = [[(1, at(0), at(0.5), 10, "alice v1")], [(2, at(12), at(12.5), 10, "alice v2")]]
    trades = [[(1, at(3), at(3.5), 100, 10, "t1"), (2, at(4), at(6), 101, 10, "t2")],
              [(2, at(4), at(6), 101, 10, "t2"), (3, at(13), at(13.5), 102, 10, "t3")]]
    root, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in range(2):
        for _ in land(spark, root, "customer_versions", [versions[i]]):
            pass
        for _ in land(spark, root, "trades", [trades[i]]):
            pass
        enrichment.enrichment_stream(spark, root, out, ckpt, timeout_s=300)
    enrichment.close_enrichment(spark, out)
    got = sorted((r.seq, r.revision, r.customer_info) for r in enrichment.enriched_rows(spark, out).collect())
    assert got == [(1, 0, "alice v1"), (2, 0, "alice v1"), (3, 0, "alice v2")]


def test_counter_gauge_reports_metrics_with_progress_and_in_total(spark, tmp_path):
    from eventide.streaming import metrics

    slices = [[(1, "12"), (2, " 12"), (3, "+5"), (4, "12.0"), (4, "12.0")],
              [(5, ""), (6, None), (7, "99999999999"), (8, "٣"), (9, "-7"), (10, "2147483647")]]
    root, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    query = None
    for landing in land(spark, root, "counter_lines", slices):
        query = metrics.counter_gauge_stream(spark, landing, out, ckpt, timeout_s=300)
    reported = [p["observedMetrics"][metrics.METRICS] for p in query.recentProgress
                if p["numInputRows"] > 0 and metrics.METRICS in (p["observedMetrics"] or {})]
    assert reported and int(reported[-1]["rows"]) == 6
    total = metrics.gauge_totals(spark, out).first()
    assert (total.rows, total.converted, total.failed, total.max_value) == (10, 4, 6, 2147483647)

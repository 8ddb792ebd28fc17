"""Copies are told apart by the numbers seen, whatever their order and lateness."""

import datetime as dt

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from eventide.sources.tables import SCHEMAS, table_path
from eventide.streaming import trading
from eventide.streaming.once import once, unseen, with_numbers
from eventide.streaming.runtime import feed, read_state, run

NOON = dt.datetime(2024, 3, 4, 12)


@given(st.lists(st.lists(st.integers(0, 40), max_size=12), max_size=8))
def test_intervals_remember_every_number(batches):
    starts, ends, seen = np.array([], int), np.array([], int), set()
    for batch in batches:
        numbers = np.array(sorted(set(batch)), int)
        new = unseen(numbers, starts, ends)
        assert set(numbers[new].tolist()) == set(batch) - seen
        seen |= set(batch)
        starts, ends = with_numbers(numbers[new], starts, ends) if new.any() else (starts, ends)
        assert [x for a, b in zip(starts, ends) for x in range(a, b + 1)] == sorted(seen)
        assert (starts[1:] > ends[:-1] + 1).all()


def test_very_late_bad_lines_reach_the_quarantine(spark, tmp_path):
    # Made-up lines: batches of (seq, minutes after noon, text), with copies across batches.
    batches = [[(5, 0, "AAA,1,2.5"), (9, 1, "bad"), (9, 1, "bad"), (40_000, 2, "")],
               [(6, -180, "late and bad"), (9, 1, "bad"), (2, -200, "AAA,1,2.5")],
               [(6, -180, "late and bad"), (7, -600, None), (40_000, 2, "")]]
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    spark.createDataFrame([], SCHEMAS["position_lines"]).write.parquet(table_path(landing, "position_lines"))
    for batch in batches:
        rows = [(seq, NOON + dt.timedelta(minutes=m), text) for seq, m, text in batch]
        spark.createDataFrame(rows, SCHEMAS["bid_lines"]).write.mode("append").parquet(table_path(landing, "bid_lines"))
        trading.quarantine_stream(spark, landing, out, f"{tmp_path}/checkpoint")
    assert sorted((r.seq, r.value) for r in trading.quarantined(spark, out).collect()) == [
        (6, "late and bad"), (7, None), (9, "bad"), (40_000, "")]
    assert sorted(r.seq for r in trading.accepted_lines(spark, out).collect()) == [2, 5]


def test_numbers_with_gaps_share_entries_of_the_state(spark, tmp_path):
    landing, out, checkpoint = f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    rows = [(100 * i, NOON, "AAA,1,2.5") for i in range(5000)]
    spark.createDataFrame(rows + rows[:50], SCHEMAS["bid_lines"]).write.parquet(landing)
    run(once(feed(spark, landing, "bid_lines")).writeStream.format("parquet").option("path", out), checkpoint)
    assert read_state(spark, checkpoint, "seen").count() == 1
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == [100 * i for i in range(5000)]

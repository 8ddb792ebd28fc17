"""Versions that arrive far out of order, for one busy key: cut into slices of time or not, the answers agree."""

import datetime as dt
import random

from eventide.operators.changelog import asof_changelog

NOON = dt.datetime(2024, 3, 4, 12)


def test_slices_do_not_change_answers(spark):
    chance = random.Random(4)  # made-up trades and versions

    def rows(n, text):
        times = [chance.randrange(300) for _ in range(n)]
        return [(i, NOON + dt.timedelta(seconds=t), NOON + dt.timedelta(seconds=t + chance.choice([0, 1, 40, 250])), 7,
                 f"{text}{i}") for i, t in enumerate(times)]

    facts = spark.createDataFrame(rows(60, "t"), "seq long, ts timestamp, arrival timestamp, k long, trade string")
    versions = spark.createDataFrame(rows(60, "v"), "seq long, ts timestamp, arrival timestamp, k long, info string")
    whole, cut = (sorted((r.seq, r.late, r._a0, r._a1) for r in asof_changelog(
        facts, versions, "k", ["info"], rows_per_block=n).select("seq", "late", "_a0", "_a1").collect())
        for n in (1000, 30))
    assert len(whole) == 60 and whole == cut
    known = versions.collect()
    for r in facts.collect():
        on_time = [(v.ts, v.seq, v.info) for v in known if v.ts <= r.ts and v.arrival <= r.arrival]
        answer = whole[r.seq][2]
        assert (answer and answer.info) == (max(on_time)[2] if on_time else None)


def test_copies_count_once(spark):
    stamped = "seq long, ts timestamp, arrival timestamp, k long"
    times = [(i, NOON + dt.timedelta(seconds=i), NOON + dt.timedelta(seconds=i + 1), 7 if i % 2 else None) for i in range(20)]
    facts = spark.createDataFrame(times * 2, stamped)
    versions = spark.createDataFrame([(*t, f"v{t[0]}") for t in times] * 2, f"{stamped}, info string")
    for rows_per_block in (1000, 5):
        answers = asof_changelog(facts, versions, "k", ["info"], rows_per_block=rows_per_block)
        assert sorted(r.seq for r in answers.collect()) == list(range(20))

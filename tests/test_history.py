"""Spans of customer texts: the stream equals a plain rebuild after every batch, in any order of arrival."""

import datetime as dt
import random

import pytest

from eventide.operators.history import spans
from eventide.sources.tables import SCHEMAS, table_path
from eventide.streaming import history, slices

DAY = dt.datetime(2024, 3, 4)


def made_up_versions(seed, n=160):
    """Versions with few texts, many equal times, nulls and copies."""
    chance = random.Random(seed)
    rows = [(i, DAY + dt.timedelta(minutes=chance.randrange(40) * 7), DAY, chance.choice([1, 2, 3, None]),
             chance.choice(["a", "b", "B", "", None])) for i in range(n)]
    rows += chance.sample(rows, 20)
    chance.shuffle(rows)
    return rows


def rebuilt(rows):
    latest = {}
    for seq, ts, _, customer, text in sorted(rows, key=lambda r: r[0]):
        latest.setdefault(customer, {})[ts] = text
    latest.pop(None, None)
    want = []
    for customer, texts in latest.items():
        starts = [(t, texts[t]) for k, t in enumerate(sorted(texts))
                  if not k or texts[t] != texts[sorted(texts)[k - 1]]]
        want += [(customer, t, starts[k + 1][0] if k + 1 < len(starts) else None, text)
                 for k, (t, text) in enumerate(starts)]
    return sorted(want, key=repr)


def result(df):
    return sorted(map(tuple, df.select("customer_id", "valid_from", "valid_to", "customer_info").collect()), key=repr)


def test_stream_equals_a_rebuild_after_every_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(slices, "HELD_ROWS", 5)
    rows = made_up_versions(1)
    out, checkpoint = f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    for start in range(0, len(rows), 60):  # each run but the first resumes
        spark.createDataFrame(rows[start:start + 60], SCHEMAS["customer_versions"]).write.mode("append").parquet(
            table_path(f"{tmp_path}/landing", "customer_versions"))
        history.history_stream(spark, f"{tmp_path}/landing", out, checkpoint)
        assert result(history.history(spark, out)) == rebuilt(rows[:start + 60])


@pytest.mark.parametrize("rows_per_block", [5, 1000])
def test_batch_spans_equal_a_rebuild(spark, rows_per_block):
    rows = made_up_versions(2)
    df = spark.createDataFrame(rows, SCHEMAS["customer_versions"])
    assert result(spans(df, "customer_id", "customer_info", rows_per_block)) == rebuilt(rows)
    assert result(spans(df.limit(0), "customer_id", "customer_info")) == []

"""Trading reports, audience and streams on small made-up feeds, with results worked out by hand."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import Row

from eventide.plans import audience, text, trading
from eventide.sources.tables import SCHEMAS, table_path
from eventide.streaming import count_windows, enrichment, slices

NOON = dt.datetime(2024, 3, 4, 12, 0, 0)


def at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def land(spark, root, **tables):
    for table, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(table_path(root, table))


def test_trading_reports(spark, tmp_path):
    root = str(tmp_path)
    # the ask starts 0.10 above the price, follows each fill, and does not decay within the hour
    land(spark, root, position_lines=[(1, at(-10), "AAA,100,10.00,3600000")],
         bid_lines=[(1, at(-5), "AAA,10,10.50"), (2, at(60), "AAA,5,11.00"), (3, at(70), "AAA,200,12.00"),
                    (4, at(80), "BBB,1,9.00"), (4, at(80), "BBB,1,9.00"), (5, at(90), "not a bid")])

    def rows(query):
        return sorted(tuple(r) for r in query(spark, root).collect())

    assert rows(trading.position_lookup) == [("AAA", 90, D("10.0000"), D("10.6000"), D("10.5000"), D("5.0000"))]
    assert [(r[0], r[-1]) for r in rows(trading.bid_eligibility)] == [(1, False), (2, True), (3, False), (4, False)]
    assert rows(trading.fill_profit) == [(1, "AAA", D("5.0000"), 90), (2, "AAA", D("5.0000"), 85)]
    assert rows(trading.realized_pnl_by_symbol) == [("AAA", 2, 15, D("160.0000"), D("10.0000"))]
    assert rows(trading.bid_outcome_summary) == [("AAA", "filled", 2, 15), ("AAA", "no_inventory", 1, 200),
                                                 ("BBB", "no_position", 1, 1)]


def test_distinct_words(spark, tmp_path):
    docs = spark.createDataFrame([(1, "To be, or not to be"), (2, None), (3, "")], "doc_id long, text string")
    docs.selectExpr("*", "'en' lang", "'web' source", "length(text) n_chars").write.parquet(
        table_path(str(tmp_path), "documents"))
    assert text.approx_distinct_words(spark, str(tmp_path)).first()[0] == 4


def test_audience_timeline(spark, tmp_path):
    land(spark, str(tmp_path), playbacks=[(1, at(0), 1), (2, at(9), 1), (2, at(9), 1), (3, at(5), 2), (4, at(10), 2)],
         session_maps=[(1, at(1), 1, 7), (2, at(2), 1, 8), (3, at(3), 1, 7), (4, at(1), 2, 0), (5, at(2), 2, None),
                       (6, at(1), 3, 9), (7, at(40), 1, 7)])
    got = sorted(tuple(r)[2:] for r in audience.audience_timeline(spark, str(tmp_path)).collect())
    assert got == [(1, 0, 1), (2, 2, 1)]


def test_sliding_windows_carry_over_a_resume(spark, tmp_path):
    root, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    slices = [[(1, at(0), 5, 10), (2, at(1), 6, None)], [(2, at(1), 6, None), (3, at(2), 5, 30)],
              [(4, at(3), 5, 40), (5, at(4), 5, 50), (5, at(4), 5, 50)]]
    for rows in slices:
        land(spark, root, observations=rows)
        count_windows.sliding_windows_stream(spark, root, out, ckpt, size=3)
    got = sorted((r.seq, r.n, r.window_values) for r in count_windows.sliding_windows_output(spark, out).collect())
    assert got == [(1, 1, [10]), (2, 2, [10, None]), (3, 3, [10, None, 30]), (4, 3, [None, 30, 40]),
                   (5, 3, [30, 40, 50])]


def test_enrichment_keeps_rows_of_a_feed_that_lands_later(spark, tmp_path):
    root, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    land(spark, root, customer_versions=[(1, at(0), at(0.5), 10, "v1")],
         trades=[(1, at(3), at(3.5), 100, 10, "t1"), (2, at(50), at(50.5), 101, 10, "t2")])
    enrichment.enrichment_stream(spark, root, out, ckpt)
    land(spark, root, customer_versions=[(2, at(2), at(2.5), 10, "v2")], trades=[(3, at(60), at(60.5), 102, 10, "t3")])
    enrichment.enrichment_stream(spark, root, out, ckpt)
    enrichment.close_enrichment(spark, out)
    got = sorted((r.seq, r.revision, r.customer_info) for r in enrichment.enriched_rows(spark, out).collect())
    assert got == [(1, 0, "v1"), (1, 1, "v2"), (2, 0, "v1"), (2, 1, "v2"), (3, 0, "v2")]


def test_late_rows_correct_trades_of_any_age(spark, tmp_path):
    root, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    day = 86_400
    land(spark, root, customer_versions=[(1, at(-5 * day), at(0), 10, "v1"), (2, at(-day), at(0.1), 10, "v2")],
         trades=[(1, at(-3 * day), at(1), 100, 10, "t1"), (2, at(5), at(6), 101, 10, "t2")])
    enrichment.late_rows_stream(spark, root, out, ckpt)
    land(spark, root, customer_versions=[(3, at(-4 * day), at(10), 10, "late")],
         trades=[(3, at(-5 * day), at(11), 102, 10, "t3")])
    enrichment.late_rows_stream(spark, root, out, ckpt)
    got = sorted((r.seq, r.revision, r.customer_info) for r in enrichment.late_row_revisions(spark, out).collect())
    assert got == [(1, 0, "v1"), (1, 1, "late"), (2, 0, "v2"), (3, 0, "v1")]


class Store(dict):
    """State of one key in memory; ``read`` counts the rows of state handed out."""

    read = 0

    def getMapState(self, name, *schemas):
        return self.setdefault(name, Store())

    getValueState = getListState = getMapState

    def getValue(self, key):
        self.read += len(self[key][0])
        return self[key]

    def updateValue(self, key, value):
        self[key] = value

    def containsKey(self, key):
        return key in self

    def removeKey(self, key):
        del self[key]

    def exists(self):
        return "all" in self

    def get(self):
        self.read += len(self.get_all() or ())
        return self.get_all()

    def get_all(self):
        return dict.get(self, "all")

    def put(self, value):
        self["all"] = value

    update = put


def test_late_rows_read_only_the_state_they_touch(monkeypatch):
    monkeypatch.setattr(slices, "HELD_ROWS", 20)
    chance, store, day = random.Random(5), Store(), 86_400
    rows = [Row(side=int(chance.random() < 0.8), seq=i, ts=at(chance.randrange(30 * day)), arrival=at(i), trade_id=i,
                trade_info="t", customer_info=f"v{i % 50}") for i in range(1500)]
    want, versions, trades = [], [], {}
    for r in rows:  # every trade is answered anew after every row
        if r.side:
            trades[r.seq] = [r.ts, None, -1]
        else:
            versions.append((r.ts, r.seq, r.customer_info))
        for seq, t in trades.items():
            info = max((v for v in versions if v[0] <= t[0]), default=(0, 0, enrichment.NO_CUSTOMER))[2]
            if info != t[1]:
                t[1], t[2] = info, t[2] + 1
                want.append((seq, t[2], info))
    job = enrichment.LateRowEnrichment()
    job.init(store)
    got = []
    for i in range(0, 1500, 100):
        got += job.handleInputRows((10,), iter(rows[i:i + 100] + rows[max(i - 5, 0):i]), None)  # with copies
    assert sorted((r.seq, r.revision, r.customer_info) for r in got) == sorted(want)
    before = sum(s.read for n, s in store.items() if not n.endswith("_slices"))
    newest = Row(side=1, seq=1500, ts=at(31 * day), arrival=at(1500), trade_id=1, trade_info="t", customer_info=None)
    assert len(list(job.handleInputRows((10,), iter([newest]), None))) == 1
    assert sum(s.read for n, s in store.items() if not n.endswith("_slices")) - before < 50


def test_late_rows_of_a_busy_hour_read_few_rows():
    store, hour = Store(), 3600
    job = enrichment.LateRowEnrichment()
    job.init(store)

    def trade(i, seconds):
        return Row(side=1, seq=i, ts=at(seconds), arrival=at(i), trade_id=i, trade_info="t", customer_info=None)

    order = random.Random(2).sample(range(20_000), 20_000)
    assert len(list(job.handleInputRows((10,), iter([trade(i, i * hour / 20_000) for i in order]), None))) == 20_000
    before = sum(s.read for n, s in store.items() if not n.endswith("_slices"))
    again = [trade(i, i * hour / 20_000) for i in range(0, 20_000, 5000)]  # copies
    assert not list(job.handleInputRows((10,), iter(again), None))
    assert sum(s.read for n, s in store.items() if not n.endswith("_slices")) - before <= 4000

"""Trade enrichment on streams: answer at once, correct once, keep state bounded by the feeds.

Trades and customer versions are read from a landing root as one stream (a ``_side`` tag
tells them apart). Every micro-batch is one step of the as-of changelog
(:func:`eventide.operators.changelog.changelog_step`): its trades are enriched at once from
the versions delivered so far (revision 0), and trades whose time the joint watermark
reaches in this batch are matched again against the versions delivered by then, emitting
revision 1 only when the customer text changed. Trades at or below the watermark on arrival
are late: enriched once and never corrected. Late versions are kept for later trades.

The watermark is the exact per-row joint watermark of the batch form: each feed's highest
event time over the rows before it in arrival order, carried from batch to batch as two
numbers, so the result does not depend on how the input was cut into batches.

State lives in tables under the output folder, one folder per batch id, so a replayed batch
reads the state of the batches before it and rewrites its own output:

* ``versions/batch=N``: the versions delivered in batch N (what later trades match against);
* ``pending/batch=N``: the trades still waiting to settle after batch N, with their first answer;
* ``carry/batch=N``: the watermark and the highest ``seq`` of each feed, so a redelivered copy in
  a later batch is recognised, also when one feed lands later than the other;
* ``rows/batch=N``: the revision rows emitted by batch N.

:func:`close_enrichment` settles the trades still pending when the input ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.operators.changelog import LONG_MAX, changelog_step, revisions
from eventide.plans.enrichment import NO_CUSTOMER, TRADE_COLS, render_version
from eventide.sources.tables import SCHEMAS, table_path
from eventide.streaming.runtime import AVAILABLE_NOW, feed, read_batches, read_sink, run, write_batch
from eventide.streaming.slices import TimeSlices, instant, micros

FACT_COLS = [*TRADE_COLS, "arrival"]
VERSION_COLS = ["seq", "ts", "arrival", "customer_id", "customer_info"]
ROW_SCHEMA = ("seq bigint, trade_id bigint, ts timestamp, customer_id bigint, trade_info string, "
              "customer_info string, version_ts timestamp, revision int")
CARRY_SCHEMA = "batch bigint, fact_ts timestamp, version_ts timestamp, fact_seq bigint, version_seq bigint"


def _empty(spark: SparkSession, table: str, cols) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table]).select(*cols)


def _last_carry(spark: SparkSession, out: str, before: int):
    try:
        carries = spark.read.parquet(f"{out}/carry")
    except Exception as exc:  # nothing carried yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    rows = carries.where(F.col("batch") < before).orderBy(F.col("batch").desc()).limit(1).collect()
    return rows[0] if rows else None


def _state(spark: SparkSession, out: str, before: int):
    """Carry, versions seen and trades pending as of the latest batch before ``before``."""
    carry = _last_carry(spark, out, before)
    if carry is None:
        return None, None, None
    seen = spark.read.parquet(f"{out}/versions").where(F.col("batch") < before).select(*VERSION_COLS)
    pending = spark.read.parquet(f"{out}/pending/batch={carry['batch']}")
    return carry, seen, pending


def _fresh(rows: DataFrame, last_seq: int | None) -> DataFrame:
    """Drop copies of rows that earlier batches delivered: ``seq`` rises along each feed."""
    return rows if last_seq is None else rows.where(F.col("seq") > last_seq)


def _step(spark: SparkSession, out: str, batch_id: int, facts: DataFrame, versions: DataFrame,
          final: bool = False, rows_out: str | None = None) -> None:
    carry, seen, pending = _state(spark, out, batch_id)
    *marks, last_fact, last_version = (None,) * 4 if carry is None else (
        carry[c] for c in ("fact_ts", "version_ts", "fact_seq", "version_seq"))
    facts, versions = _fresh(facts, last_fact), _fresh(versions, last_version).distinct()
    if not final:
        write_batch(versions, f"{out}/versions", batch_id)
        versions = spark.read.schema(versions.schema).parquet(f"{out}/versions/batch={batch_id}")
    answers = changelog_step(facts, versions, "customer_id", ["customer_info"], seen=seen, pending=pending,
                             reached=marks[1], final=final).persist(StorageLevel.MEMORY_AND_DISK)
    # a trade that was pending has had its first row
    rows = revisions(answers, render_version, [*TRADE_COLS, "_new", "_settled"]).where(
        F.when(F.col("revision") == 0, F.col("_new")).otherwise(F.col("_settled")))
    write_batch(rows.select(*[c.split()[0] for c in ROW_SCHEMA.split(", ")]), rows_out or f"{out}/rows", batch_id)
    if not final:
        waiting = answers.where(F.col("customer_id").isNotNull() & ~F.col("late") & ~F.col("_settled"))
        write_batch(waiting.select(*FACT_COLS, "_a0"), f"{out}/pending", batch_id)
        fact_ts, fact_seq = facts.agg(F.max("ts"), F.max("seq")).first()
        version_ts, version_seq = versions.agg(F.max("ts"), F.max("seq")).first()
        new_carry = spark.createDataFrame([(
            batch_id, _greatest(marks[0], fact_ts), _greatest(marks[1], version_ts),
            _greatest(last_fact, fact_seq), _greatest(last_version, version_seq))], CARRY_SCHEMA).drop("batch")
        write_batch(new_carry, f"{out}/carry", batch_id)
    answers.unpersist()


def _greatest(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return max(a, b)


def _tagged(spark: SparkSession, landing_root: str) -> DataFrame:
    trades = feed(spark, table_path(landing_root, "trades"), "trades").select(*FACT_COLS)
    versions = feed(spark, table_path(landing_root, "customer_versions"), "customer_versions").select(*VERSION_COLS)
    return (trades.withColumn("_side", F.lit(1))
            .unionByName(versions.withColumn("_side", F.lit(0)), allowMissingColumns=True))


def enrichment_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str,
                      trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> StreamingQuery:
    """Enrich streamed trades at once and correct them once; revision rows go to ``out/rows``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        _step(spark, out, batch_id, rows.where("_side = 1").select(*FACT_COLS),
              rows.where("_side = 0").select(*VERSION_COLS))
        rows.unpersist()

    return run(_tagged(spark, landing_root).writeStream.foreachBatch(write), checkpoint, trigger,
               "trade_enrichment", timeout_s)


def close_enrichment(spark: SparkSession, out: str) -> None:
    """At end of input: settle every trade still pending, writing its correction if any."""
    carry = _last_carry(spark, out, 1 << 62)
    if carry is None:
        return
    _step(spark, out, carry["batch"] + 1, _empty(spark, "trades", FACT_COLS),
          _empty(spark, "customer_versions", VERSION_COLS), final=True, rows_out=f"{out}/closed")


def enriched_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/rows", ROW_SCHEMA).unionByName(read_batches(spark, f"{out}/closed", ROW_SCHEMA))


# ---- enrichment that passes late rows on ------------------------------------------------------

LATE_ROW_SCHEMA = ("seq bigint, trade_id bigint, ts timestamp, customer_id bigint, trade_info string, "
                   "customer_info string, version_ts timestamp, revision int")


#: Trades without a customer only need their copies told apart, so they are spread over this many keys.
SHARES = 64


class LateRowEnrichment(StatefulProcessor):
    """Per customer: versions and trades; no rows are dropped as late.

    A trade gets revision 0 from the versions the key has received. A version, on time or
    late, is applied at once to the retained trades whose answer it changes (those at or
    after its time and before the key's next newer version), each getting its next
    revision, so its effect leaves with the key's next call.

    State holds every trade and version of the key in slices of time, and a call reads only the
    slices that its rows touch. ``retain_us`` bounds it: trades older than that behind the key's
    newest one, and the versions before them, are then dropped and no longer corrected.
    """

    def __init__(self, retain_us: int | None = None):
        self.retain = retain_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.versions = TimeSlices(handle, "versions", "ts_us:bigint,seq:bigint,info:string")
        self.trades = TimeSlices(handle, "trades", "ts_us:bigint,seq:bigint,trade_id:bigint,trade_info:string,"
                                                   "info:string,vts_us:bigint,revision:int")

    def _row(self, key, t: list) -> Row:
        return Row(seq=t[1], trade_id=t[2], ts=instant(t[0]), customer_id=key[0], trade_info=t[3],
                   customer_info=t[4], version_ts=None if t[5] is None else instant(t[5]), revision=t[6])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        versions, trades = self.versions, self.trades
        versions.open()
        trades.open()
        for r in sorted(rows, key=lambda r: (r.arrival, r.side, r.seq)):
            ts_us = micros(r.ts)
            if r.side == 0:
                if key[0] is None or not versions.add([ts_us, r.seq, r.customer_info]):
                    continue
                # the trades this version now answers: from its time up to the next newer version
                for t in trades.between(ts_us, versions.following(ts_us, r.seq)):
                    changed = t[4] != r.customer_info
                    t[4], t[5] = r.customer_info, ts_us
                    if changed:
                        t[6] += 1
                        yield self._row(key, t)
                continue
            v = versions.last(ts_us) if key[0] is not None else None
            t = [ts_us, r.seq, r.trade_id, r.trade_info, v[2] if v else NO_CUSTOMER, v[0] if v else None, 0]
            if trades.add(t):
                yield self._row(key, t)
        if self.retain is not None and trades.slices:
            trades.drop_before(trades.rows(trades.slices[-1])[-1][0] - self.retain, -LONG_MAX)
            oldest = next(trades.between(-LONG_MAX, math.inf))
            v = versions.last(oldest[0])
            if v:
                versions.drop_before(v[0], v[1])
        versions.close()
        trades.close()

    def close(self) -> None:
        pass


def late_rows_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str,
                     retain_us: int | None = None, trigger: str = AVAILABLE_NOW,
                     timeout_s: float | None = None) -> StreamingQuery:
    """Enrichment that keeps late trades and versions; every revision goes to ``out``."""
    tagged = _tagged(spark, landing_root).select(F.col("_side").alias("side"), "seq", "ts", "arrival",
                                                  "customer_id", "trade_id", "trade_info", "customer_info")
    share = F.when(F.col("customer_id").isNull(), F.pmod(F.xxhash64("seq"), F.lit(SHARES))).otherwise(0)
    enriched = tagged.withColumn("share", share).groupBy("customer_id", "share").transformWithState(
        LateRowEnrichment(retain_us), LATE_ROW_SCHEMA, "Append", "None")
    writer = enriched.writeStream.outputMode("append").format("parquet").option("path", out)
    return run(writer, checkpoint, trigger, "late_row_enrichment", timeout_s)


def late_row_revisions(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, out, LATE_ROW_SCHEMA)

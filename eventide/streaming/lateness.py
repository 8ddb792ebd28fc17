"""Tagging late rows of a feed while it streams.

A row's watermark is the highest event time among the rows that arrived before it (smaller
``seq``), carried across micro-batches; the row is late when its time is at or below it.
Arrival numbers rise from one batch to the next, so the carry is two numbers: the highest
``seq`` and the highest ``ts`` seen so far. Each batch

1. drops copies: rows repeated inside the batch, and rows whose ``seq`` is not above the
   carried one (a redelivery of an earlier batch's row);
2. tags its rows with the batch form of the audit (a running maximum cut into ``seq``
   ranges, so no task sees the whole batch), raised to at least the carried maximum;
3. writes the tagged rows and the new carry, both into folders named after the batch id.

The carry is read back from the latest earlier batch, so a replayed batch starts from the
same carry and rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.lateness import tag_late
from eventide.sources.tables import table_path
from eventide.streaming.runtime import AVAILABLE_NOW, feed, read_batches, run, write_batch

TAGGED_SCHEMA = "seq bigint, ts timestamp, watermark timestamp, late boolean"


def _carry_before(spark: SparkSession, out: str, batch_id: int):
    """The carry ``(max_seq, max_ts)`` written by the latest batch before ``batch_id``."""
    try:
        carries = spark.read.parquet(f"{out}/carry")
    except Exception as exc:  # the first batch: nothing carried yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None, None
        raise
    last = (carries.where(F.col("batch") < batch_id).orderBy(F.col("batch").desc())
            .select("max_seq", "max_ts").limit(1).collect())
    return (last[0]["max_seq"], last[0]["max_ts"]) if last else (None, None)


def tag_late_stream(spark: SparkSession, landing_root: str, table: str, out: str, checkpoint: str,
                    trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> StreamingQuery:
    """Append ``seq, ts, watermark, late`` for every distinct ``seq`` of the feed to ``out/rows``."""
    rows = feed(spark, table_path(landing_root, table), table).select("seq", "ts")

    def write(batch: DataFrame, batch_id: int) -> None:
        max_seq, max_ts = _carry_before(spark, out, batch_id)
        fresh = batch.distinct()
        if max_seq is not None:
            fresh = fresh.where(F.col("seq") > F.lit(max_seq))
        tagged = tag_late(fresh)
        if max_ts is not None:
            carried = F.lit(max_ts).cast("timestamp")
            tagged = (tagged.withColumn("watermark", F.greatest(F.col("watermark"), carried))
                      .withColumn("late", F.col("ts") <= F.col("watermark")))
        write_batch(tagged.select("seq", "ts", "watermark", "late"), f"{out}/rows", batch_id)
        written = spark.read.parquet(f"{out}/rows/batch={batch_id}")
        summary = written.agg(F.max("seq").alias("max_seq"), F.max("ts").alias("max_ts"))
        if max_seq is not None:
            summary = summary.select(F.coalesce("max_seq", F.lit(max_seq)).alias("max_seq"),
                                     F.greatest("max_ts", F.lit(max_ts).cast("timestamp")).alias("max_ts"))
        write_batch(summary, f"{out}/carry", batch_id)

    return run(rows.writeStream.foreachBatch(write), checkpoint, trigger, f"tag_late_{table}", timeout_s)


def tagged_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/rows", TAGGED_SCHEMA).select("seq", "ts", "watermark", "late")

"""Landing feeds into tables: plain line ingestion and a fan-out to two sinks.

``line_ingest`` copies the bid feed, landing as files, into a table row for row (empty and
very long lines and redeliveries included); the file sink's metadata log makes each batch's
files appear once, also across a stop and resume.

``fan_out`` reads the observation feed once per micro-batch and writes two sinks from it:
``raw`` gets every row as ``(seq, id, value)`` and ``derived`` every row mapped to
``(seq, id)`` with a null value. The batch is persisted so both writes share one read, and
each sink's batch goes to a folder named after the batch id, so a replayed batch replaces
its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.tables import SCHEMAS, table_path
from eventide.streaming.runtime import AVAILABLE_NOW, feed, read_batches, read_sink, run, write_batch

BRANCHES = ("raw", "derived")
FAN_OUT_SCHEMA = "seq bigint, id bigint, value bigint"


def line_ingest(spark: SparkSession, landing_root: str, out: str, checkpoint: str,
                trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> StreamingQuery:
    """Append every landed bid line, unchanged, to the table at ``out``."""
    lines = feed(spark, table_path(landing_root, "bid_lines"), "bid_lines")
    writer = lines.writeStream.outputMode("append").format("parquet").option("path", out)
    return run(writer, checkpoint, trigger, "line_ingest", timeout_s)


def ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, out, SCHEMAS["bid_lines"])


def fan_out(spark: SparkSession, landing_root: str, out: str, checkpoint: str,
            trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> StreamingQuery:
    """Write each batch of readings to ``out/raw`` as is and to ``out/derived`` without values."""
    readings = feed(spark, table_path(landing_root, "observations"), "observations")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "id", "value").persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(rows, f"{out}/raw", batch_id)
        write_batch(rows.select("seq", "id", F.lit(None).cast("long").alias("value")),
                    f"{out}/derived", batch_id)
        rows.unpersist()

    return run(readings.writeStream.foreachBatch(write), checkpoint, trigger, "fan_out", timeout_s)


def fanned_out(spark: SparkSession, out: str) -> DataFrame:
    """Both sinks read back, with ``branch`` naming the sink."""
    parts = [read_batches(spark, f"{out}/{b}", FAN_OUT_SCHEMA).select(F.lit(b).alias("branch"), "seq", "id",
                                                                      "value")
             for b in BRANCHES]
    return parts[0].unionByName(parts[1])

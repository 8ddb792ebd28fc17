"""Sliding count windows over a whole feed that is read as a stream.

Every reading gets the values of the last ``size`` readings of all keys. A micro-batch needs only
the last ``size - 1`` rows before it, which the batch before it left in ``out/tail/batch=N``. A
replayed batch reads the same tail again and overwrites its own output, so a stop and resume
neither loses nor repeats a row. Arrival numbers rise from one batch to the next; a row whose
``seq`` is not above the tail's highest is a redelivery and is skipped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.count_windows import sliding_count_windows
from eventide.sources.tables import table_path
from eventide.streaming.runtime import AVAILABLE_NOW, feed, read_batches, run, write_batch

TAIL_SCHEMA = "seq bigint, value bigint"
SLIDING_SCHEMA = "seq bigint, n int, window_values array<bigint>"


def sliding_windows_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str, size: int = 10,
                           trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> StreamingQuery:
    """The last ``size`` values as of every reading, written to ``out/rows``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows, last = batch.distinct(), None
        if batch_id:
            tail = spark.read.schema(TAIL_SCHEMA).parquet(f"{out}/tail/batch={batch_id - 1}")
            last = tail.agg(F.max("seq")).first()[0]
            rows = rows.where(F.col("seq") > last).unionByName(tail)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        windows = sliding_count_windows(rows, "seq", "value", size)
        write_batch(windows if last is None else windows.where(F.col("seq") > last), f"{out}/rows", batch_id)
        write_batch(rows.orderBy(F.col("seq").desc()).limit(size - 1), f"{out}/tail", batch_id)
        rows.unpersist()

    readings = feed(spark, table_path(landing_root, "observations"), "observations").select("seq", "value")
    return run(readings.writeStream.foreachBatch(write), checkpoint, trigger, "sliding_windows", timeout_s)


def sliding_windows_output(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/rows", SLIDING_SCHEMA)

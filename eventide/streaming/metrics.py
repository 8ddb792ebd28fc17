"""Named metrics observed while a stream's rows pass through.

Counter readings stream through a strict conversion to 32-bit integers; the rows pass on
unchanged (with the converted value beside them) to a table, while ``observe`` computes a
named set of metrics over each micro-batch. Spark reports the set with the batch's progress;
each batch also keeps its figures in a small table (one folder per batch id, so a replayed
batch is not counted twice), and :func:`gauge_totals` adds them up over the whole input. A
repeated ``seq`` is dropped before the metrics, so it counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.parsing import strict_int
from eventide.plans.records import counter_metrics_columns
from eventide.sources.tables import table_path
from eventide.streaming.once import once
from eventide.streaming.runtime import AVAILABLE_NOW, feed, read_batches, run, write_batch

METRICS = "counter_gauge"
BATCH_SCHEMA = "batch_id bigint, rows bigint, converted bigint, failed bigint, max_value int"


def counter_gauge_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str,
                         trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> StreamingQuery:
    """Convert counter readings as they stream by, observing the ``counter_gauge`` metrics.

    The named metrics are reported with every batch's progress; each batch also records
    its figures with the rows it writes (one folder per batch id), in the same pass.
    """
    lines = once(feed(spark, table_path(landing_root, "counter_lines"), "counter_lines"))
    passed = (lines.withColumn("as_int", strict_int(F.col("value")))
              .observe(METRICS, *counter_metrics_columns()))

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = Observation(f"{METRICS}_batch")
        write_batch(batch.observe(seen, *counter_metrics_columns()), f"{out}/rows", batch_id)
        m = seen.get
        figures = (batch_id, int(m["rows"]), int(m["converted"]), int(m["failed"]), m["max_value"])
        write_batch(spark.createDataFrame([figures], BATCH_SCHEMA), f"{out}/metrics", batch_id)

    return run(passed.writeStream.foreachBatch(write), checkpoint, trigger, METRICS, timeout_s)


def passed_rows(spark: SparkSession, out: str) -> DataFrame:
    """The rows as they passed, each with its converted value."""
    return read_batches(spark, f"{out}/rows", "seq bigint, value string, as_int int")


def gauge_totals(spark: SparkSession, out: str) -> DataFrame:
    """The metrics over the whole input: sums of the batch counts and the greatest value."""
    per_batch = read_batches(spark, f"{out}/metrics", BATCH_SCHEMA)
    return per_batch.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
                         F.coalesce(F.sum("converted"), F.lit(0)).cast("long").alias("converted"),
                         F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed"),
                         F.max("max_value").cast("int").alias("max_value"))

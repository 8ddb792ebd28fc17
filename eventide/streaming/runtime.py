"""Running streaming jobs over landing folders, with checkpoints.

Every job reads one or more landing folders of Parquet files that carry a feed's fixed
schema, writes to an output folder and keeps its offsets, commits and state under a
checkpoint folder. A run with the ``AVAILABLE_NOW`` trigger processes everything that has
landed and stops; a later run on the same checkpoint resumes where the last one stopped, and
the offset and commit logs make each micro-batch take effect once. A live deployment passes
a processing-time interval such as ``"1 second"`` instead, which is also the interval at
which stateful jobs checkpoint their state.

Sinks are exactly-once in one of two ways: the file sink records each batch's files in its
own metadata log, and ``foreachBatch`` writers put each batch into a folder named after its
``batch_id``, overwritten if the batch is replayed after a failure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.sources.tables import SCHEMAS

AVAILABLE_NOW = "available_now"
#: Keyed state needs a store with several column families, which Spark's default store lacks.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def feed(spark: SparkSession, landing: str, table: str, max_files: int | None = None) -> DataFrame:
    """A landing folder read as a stream with the fixed schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def run(writer: DataStreamWriter, checkpoint: str, trigger: str = AVAILABLE_NOW,
        name: str | None = None, timeout_s: float | None = None) -> StreamingQuery:
    """Start a query on ``checkpoint``; with ``AVAILABLE_NOW`` wait until it has caught up.

    A query that fails raises here; one that does not finish within ``timeout_s`` is stopped
    and raises ``TimeoutError`` (its committed batches stay committed).
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger == AVAILABLE_NOW else w.trigger(processingTime=trigger)
    if name:
        w = w.queryName(name)
    query = _started(w)
    if trigger != AVAILABLE_NOW:
        return query
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {name or query.id} did not catch up in {timeout_s} s")
    return query


def _started(writer: DataStreamWriter) -> StreamingQuery:
    """Start with state in RocksDB on any session; the query keeps the setting, the session does not."""
    conf = SparkSession.getActiveSession().conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)


def last_watermark(query: StreamingQuery) -> dt.datetime:
    """The event-time watermark used by the query's last micro-batch (the epoch if none)."""
    for progress in reversed(query.recentProgress or []):
        mark = (progress.get("eventTime") or {}).get("watermark")
        if mark:
            return dt.datetime.fromisoformat(mark.replace("Z", "+00:00"))
    return EPOCH


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``out/batch=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")


def read_batches(spark: SparkSession, out: str, schema) -> DataFrame:
    """Everything written by :func:`write_batch` under ``out`` (empty if nothing was)."""
    try:
        return spark.read.parquet(out).drop("batch")
    except Exception as exc:  # no batch written yet: the folder is missing or empty
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """A file sink's committed rows (read through its metadata log), or none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def after(ts_col: str, instant: dt.datetime, margin_us: int = 0):
    """``ts_col >= instant - margin``: a filter on event time that reaches the Parquet scan."""
    bound = instant - dt.timedelta(microseconds=margin_us)
    return F.col(ts_col) >= F.lit(bound).cast("timestamp")


def read_state(spark: SparkSession, checkpoint: str, state_var: str) -> DataFrame:
    """One state variable of a ``transformWithState`` query, as of its last committed batch.

    Reading state needs the session's state-store coordinator, which Spark starts together
    with the streaming query manager; touching ``spark.streams`` makes sure it exists when
    the reading session never ran a stream itself.
    """
    spark.streams.active  # starts the state-store coordinator if this session has none
    return (spark.read.format("statestore").option("path", checkpoint)
            .option("stateVarName", state_var).load())

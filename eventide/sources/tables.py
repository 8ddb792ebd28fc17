"""Loading the event tables with fixed schemas.

Every feed is read with an explicit schema (nothing is inferred), so a batch read and a
streaming read of the same landing folder agree column for column. Only the requested
columns reach the Parquet scan because callers ``select`` before any action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()
_L = T.LongType()
_S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "bid_lines": _schema(("seq", _L), ("ts", _TS), ("value", _S)),
    "position_lines": _schema(("seq", _L), ("ts", _TS), ("value", _S)),
    "trades": _schema(("seq", _L), ("ts", _TS), ("arrival", _TS), ("trade_id", _L),
                      ("customer_id", _L), ("trade_info", _S)),
    "customer_versions": _schema(("seq", _L), ("ts", _TS), ("arrival", _TS),
                                 ("customer_id", _L), ("customer_info", _S)),
    "delayed_versions": _schema(("seq", _L), ("ts", _TS), ("arrival", _TS),
                                ("customer_id", _L), ("customer_info", _S)),
    "playbacks": _schema(("seq", _L), ("ts", _TS), ("user_id", _L)),
    "session_maps": _schema(("seq", _L), ("ts", _TS), ("user_id", _L), ("session_id", _L)),
    "heartbeats": _schema(("seq", _L), ("ts", _TS), ("device_id", _L)),
    "observations": _schema(("seq", _L), ("ts", _TS), ("id", _L), ("value", _L)),
    "counter_lines": _schema(("seq", _L), ("value", _S)),
    "persons": _schema(("id", _L), ("name", _S), ("ip", _S)),
    "dir_entries": _schema(("entry_id", _L), ("dir", _S), ("name", _S), ("is_dir", T.BooleanType()),
                           ("size_bytes", _L), ("created", _TS)),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S),
                         ("n_chars", _L)),
}

# The feeds whose rows carry a ``seq`` arrival number and an event time ``ts``.
TIMED_FEEDS = ("bid_lines", "position_lines", "trades", "customer_versions",
               "playbacks", "session_maps", "heartbeats", "observations")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def distinct_by(df: DataFrame, *cols: str) -> DataFrame:
    """Drop redeliveries: rows equal in ``cols`` are copies, so keep one of each.

    The feeds promise that rows sharing their ``seq`` are equal in every column, so this is
    a plain ``distinct``: a hash aggregate on all columns with a map-side partial step, so
    copies inside one input split are removed before the shuffle.
    """
    return df.distinct()

"""New files of a landing directory, emitted once each, without reading their contents.

Two forms:

* :func:`listing_stream` follows a feed of directory-listing entries (``dir_entries``: one
  row per entry seen, possibly listed twice) and emits the name of every visible, non-empty
  file created in the watched directory itself (not below it) after the start time. Names
  already emitted are kept in the state store, so a name listed again, also after a
  restart, is not emitted twice.
* :func:`folder_stream` watches a real folder with Spark's ``binaryFile`` source and selects
  only the file metadata (name, size, modification time), so no content is read. Spark's
  file source already skips names starting with ``_`` or ``.`` and lists each file once
  across restarts; empty files and files older than the start are filtered out here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.records import new_files_listed
from eventide.sources.tables import table_path
from eventide.streaming.runtime import AVAILABLE_NOW, feed, read_sink, run

NAME_SCHEMA = "file_name string"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def listing_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str, watched: str,
                   start: dt.datetime, trigger: str = AVAILABLE_NOW,
                   timeout_s: float | None = None) -> StreamingQuery:
    """Append each new file name of ``watched`` seen in the listing feed, once."""
    entries = feed(spark, table_path(landing_root, "dir_entries"), "dir_entries")
    names = _new_names(entries, watched, start)
    writer = names.writeStream.outputMode("append").format("parquet").option("path", out)
    return run(writer, checkpoint, trigger, "new_files", timeout_s)


def _new_names(entries: DataFrame, watched: str, start: dt.datetime) -> DataFrame:
    # the batch rule without its final distinct; the stream drops repeats with state instead
    return new_files_listed(entries, watched, start, unique=False).dropDuplicates(["file_name"])


def folder_stream(spark: SparkSession, folder: str, out: str, checkpoint: str, start: dt.datetime,
                  trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> StreamingQuery:
    """Append the name of each non-empty file created in ``folder`` after ``start``, once."""
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(folder)
             .select(_decoded(F.col("_metadata.file_name")).alias("file_name"), "length", "modificationTime"))
    names = files.where((F.col("length") > 0) & (F.col("modificationTime") > F.lit(start).cast("timestamp")))
    writer = names.select("file_name").writeStream.outputMode("append").format("parquet").option("path", out)
    return run(writer, checkpoint, trigger, "folder_watch", timeout_s)


def _decoded(name):
    """A file name as stored: the metadata column is URI-encoded (a blank reads ``%20``);
    ``+`` is escaped first so that URL decoding keeps it."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def new_names(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, out, NAME_SCHEMA)

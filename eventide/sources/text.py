"""Reading directories of text files.

``read_lines`` is Spark's line reader: files are split across tasks and every line (CR, LF
or CRLF terminated) is a row. ``read_files`` reads each file whole, for jobs that need a
line's position inside its file; it suits files of bounded size such as documents.

Very many small files are better kept in bundles: text files that each hold many others, one after
another with their names, separated by a boundary that occurs in none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``: ``value``."""
    return spark.read.option("recursiveFileLookup", "true").text(path)


def read_files(spark: SparkSession, path: str, boundary: str | None = None) -> DataFrame:
    """One row per file under ``path``: ``file_name`` and its whole ``text``.

    ``boundary`` is that of :func:`write_bundles` if the folder holds bundles.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if boundary is None:
        return (reader.text(path, wholetext=True)
                .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text")))
    return (reader.text(path, lineSep=boundary).select(F.substring_index("value", "\n", 1).alias("file_name"), "value")
            .select("file_name", F.expr("substring(value, length(file_name) + 2)").alias("text")))


def write_bundles(files: DataFrame, path: str, boundary: str) -> None:
    """Write ``file_name`` and ``text`` of many small files to a few large ones; a null text is an empty file."""
    (files.select(F.concat("file_name", F.lit("\n"), F.coalesce("text", F.lit(""))))
     .write.text(path, lineSep=boundary))


def numbered_lines(files: DataFrame, text: str = "text") -> DataFrame:
    """Explode whole-file texts into ``line_no`` (1-based) and ``line``."""
    return (files.select("*", F.posexplode(lines(F.col(text))).alias("_pos", "line"))
            .withColumn("line_no", (F.col("_pos") + 1).cast("long")).drop("_pos", text))


def count_lines(spark: SparkSession, path: str, boundary: str | None = None) -> DataFrame:
    """The total number of lines in the files under ``path``: one row, ``lines``."""
    rows = read_lines(spark, path) if boundary is None else numbered_lines(read_files(spark, path, boundary))
    return rows.agg(F.count(F.lit(1)).alias("lines"))

"""Word statistics over the ``documents`` table, and line jobs over text-file folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import tokens
from eventide.sources import text as text_files
from eventide.sources.tables import read_table

DISTINCT_RSD = 0.005


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word token of every document, with its 1-based position."""
    docs = documents(spark, tables_dir)
    exploded = docs.select("doc_id", F.posexplode(tokens(F.col("text"))).alias("_pos", "token"))
    return exploded.select("doc_id", (F.col("_pos") + 1).cast("long").alias("pos"), "token")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word occurs across all documents."""
    docs = documents(spark, tables_dir)
    words = docs.select(F.explode(tokens(F.col("text"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate (HyperLogLog++, about 0.5% standard error) of the number of distinct words."""
    docs = documents(spark, tables_dir)
    words = docs.select(F.explode(tokens(F.col("text"))).alias("word"))
    return words.agg(F.approx_count_distinct("word", DISTINCT_RSD).cast("long").alias("words"))


def scan_text_folder(spark: SparkSession, path: str, boundary: str | None = None) -> DataFrame:
    """Lines of a folder of ``<doc_id>.txt`` files, single or in bundles: ``doc_id, line_no, line``.

    Lines of files not named by a number are kept with a null ``doc_id``.
    """
    files = text_files.read_files(spark, path, boundary)
    doc = F.regexp_extract(F.col("file_name"), r"^(-?\d+)", 1).try_cast("long")
    return text_files.numbered_lines(files.withColumn("doc_id", doc)).select("doc_id", "line_no", "line")


def count_text_folder(spark: SparkSession, path: str, boundary: str | None = None) -> DataFrame:
    """The number of lines in a folder of text files, single or in bundles."""
    return text_files.count_lines(spark, path, boundary)


_TOKENS = r"""(SELECT doc_id, list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'),
                                         lambda t: t <> '') AS toks FROM documents)"""

TOKENIZE_SQL = f"""
SELECT doc_id, CAST(i AS BIGINT) AS pos, toks[i] AS token
FROM (SELECT doc_id, toks, unnest(range(1, len(toks) + 1)) AS i FROM {_TOKENS})
"""

WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS n FROM ({TOKENIZE_SQL}) GROUP BY 1"

_LINES = r"""(SELECT doc_id, CASE WHEN text IS NULL OR text = '' THEN []
                    WHEN regexp_matches(text, '(\r\n|\r|\n)$')
                    THEN regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')
                    ELSE regexp_split_to_array(text, '\r\n|\r|\n') END AS ls FROM documents)"""

TEXT_SCAN_SQL = f"""
SELECT doc_id, CAST(i AS BIGINT) AS line_no, ls[i] AS line
FROM (SELECT doc_id, ls, unnest(range(1, len(ls) + 1)) AS i FROM {_LINES})
"""

LINE_COUNT_SQL = f"SELECT CAST(sum(len(ls)) AS BIGINT) AS lines FROM {_LINES}"

"""Small record jobs: counter readings, person addresses and landing-folder listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.functions.casts import ipv4_normalized, ipv4_valid, long_to_text, strict_int, strict_long
from eventide.sources.tables import distinct_by, read_table

WATCHED_DIR = "/landing/bids"
WATCH_START = dt.datetime(2024, 3, 4, 6, 0, 0, tzinfo=dt.timezone.utc)


def counter_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, tables_dir, "counter_lines"), "seq")


def numeric_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter readings read as strict base-10 BIGINTs and written back as text."""
    c = counter_lines(spark, tables_dir)
    as_long = strict_long(F.col("value"))
    return c.select("seq", "value", as_long.alias("as_long"), long_to_text(as_long).alias("as_text"))


def counter_metrics_columns():
    """Named metrics over counter readings converted to INT."""
    as_int = strict_int(F.col("value"))
    return [F.count(F.lit(1)).alias("rows"),
            F.count(as_int).alias("converted"),
            F.count(F.when(as_int.isNull(), 1)).alias("failed"),
            F.max(as_int).alias("max_value")]


def counter_gauge_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter metrics observed while the converted rows pass by, as one row.

    The rows flow through ``observe`` (a named metric set) into a sink that keeps nothing;
    the metrics reported for that run are returned.
    """
    c = counter_lines(spark, tables_dir)
    obs = Observation("counter_gauge")
    passed = c.withColumn("as_int", strict_int(F.col("value"))).observe(obs, *counter_metrics_columns())
    passed.write.format("noop").mode("overwrite").save()
    m = obs.get
    row = (int(m["rows"]), int(m["converted"]), int(m["failed"]),
           None if m["max_value"] is None else int(m["max_value"]))
    return spark.createDataFrame([row], "rows long, converted long, failed long, max_value int")


def persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, tables_dir, "persons"), "id")


def ipv4_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's stored address: whether it is an IPv4 literal, and its normal form."""
    ip = F.col("ip")
    return persons(spark, tables_dir).select("id", "ip", ipv4_valid(ip).alias("valid"),
                                             ipv4_normalized(ip).alias("normalized"))


def person_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person projected to the address it carries (normalized), null when not IPv4."""
    return persons(spark, tables_dir).select("id", ipv4_normalized(F.col("ip")).alias("ip"))


def new_files_listed(entries: DataFrame, watched: str, start: dt.datetime, unique: bool = True) -> DataFrame:
    """Names of visible, non-empty files created in ``watched`` (not below it) after ``start``.

    With ``unique`` each name appears once; without, once per listing entry.
    """
    keep = ((F.col("dir") == watched) & ~F.col("is_dir") & (F.col("size_bytes") > 0)
            & (F.col("created") > F.lit(start)) & ~F.col("name").startswith("_")
            & ~F.col("name").startswith("."))
    names = entries.where(keep).select(F.col("name").alias("file_name"))
    return names.distinct() if unique else names


def new_file_feed_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New file names of the watched landing folder, from a listing table."""
    return new_files_listed(read_table(spark, tables_dir, "dir_entries"), WATCHED_DIR, WATCH_START)


NUMERIC_CASTS_SQL = r"""
SELECT seq, value, v AS as_long, CAST(v AS VARCHAR) AS as_text FROM (
  SELECT seq, value, CASE WHEN regexp_matches(value, '^[+-]?[0-9]+$') THEN TRY_CAST(value AS BIGINT) END AS v
  FROM (SELECT DISTINCT * FROM counter_lines))
"""

COUNTER_GAUGE_SQL = r"""
SELECT count(*) AS rows, count(v) AS converted, count(*) - count(v) AS failed, max(v) AS max_value FROM (
  SELECT CASE WHEN regexp_matches(value, '^[+-]?[0-9]+$') THEN TRY_CAST(value AS INTEGER) END AS v
  FROM (SELECT DISTINCT * FROM counter_lines))
"""

IPV4_VALIDATION_SQL = r"""
WITH p AS (SELECT DISTINCT * FROM persons),
q AS (SELECT id, ip, coalesce(regexp_matches(ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$'), false) AS shaped
      FROM p),
r AS (SELECT id, ip, shaped AND list_bool_and(list_transform(string_split(ip, '.'),
                                                            lambda o: TRY_CAST(o AS INTEGER) <= 255)) AS valid
      FROM q)
SELECT id, ip, coalesce(valid, false) AS valid,
       CASE WHEN valid THEN array_to_string(list_transform(string_split(ip, '.'),
                                                          lambda o: CAST(TRY_CAST(o AS INTEGER) AS VARCHAR)), '.') END
       AS normalized
FROM r
"""

PERSON_IPS_SQL = f"SELECT id, normalized AS ip FROM ({IPV4_VALIDATION_SQL})"

NEW_FILE_FEED_SQL = f"""
SELECT DISTINCT name AS file_name FROM dir_entries
WHERE dir = '{WATCHED_DIR}' AND NOT is_dir AND size_bytes > 0
  AND created > TIMESTAMPTZ '2024-03-04 06:00:00+00' AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')
"""

"""Keyed readings: latest values, key placement and skew, count windows and patterns.

``observations`` holds ``(seq, ts, id, value)`` readings, skewed over ``id``; a repeated
``seq`` is a redelivery and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import count_windows as cw
from eventide.operators.keys import latest_by_key, place_by_key, skew_profile
from eventide.operators.patterns import match_pattern
from eventide.sources.tables import distinct_by, read_table

PARTITIONS = 10
WINDOW_SIZE = 10
HIGH = 1000
PATTERN_WITHIN_US = 10_000_000


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, tables_dir, "observations"), "seq")


def last_value_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest value of every id, by arrival order; redeliveries cannot change it."""
    return latest_by_key(read_table(spark, tables_dir, "observations"), "id", "value", "seq")


def keyed_parallelism_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading placed into one of ten partitions by id, with the partition that held it."""
    placed = place_by_key(observations(spark, tables_dir).select("seq", "id"), "id", PARTITIONS)
    return placed.select("seq", "id", F.col("partition").cast("int"))


def key_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id: its rows and the number of partitions holding them (always one)."""
    report = keyed_parallelism_report(spark, tables_dir)
    return report.groupBy("id").agg(F.count(F.lit(1)).alias("rows"),
                                    F.countDistinct("partition").cast("int").alias("partitions"))


def key_skew_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id: row count, share of all rows and rank by count."""
    return skew_profile(observations(spark, tables_dir).select("id"), "id")


def tumbling_count_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id's readings cut into consecutive full groups of ten."""
    return cw.tumbling_count_windows(observations(spark, tables_dir), "id", "seq", "value", WINDOW_SIZE)


def render_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each count window's values as one line of text."""
    w = tumbling_count_window(spark, tables_dir)
    return w.select("id", "window_index", cw.render(F.col("window_values")).alias("text"))


def sliding_count_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reading, the values of the last ten readings of the whole feed."""
    return cw.sliding_count_windows(observations(spark, tables_dir), "seq", "value", WINDOW_SIZE)


def pattern_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading that passes the one-step pattern 'negative' (value < 0)."""
    obs = observations(spark, tables_dir)
    return obs.where(F.coalesce(F.col("value") < 0, F.lit(False))).select("id", "seq", "ts", "value")


def high_reading_outcomes(obs: DataFrame) -> DataFrame:
    """Attempts of "a high reading, then the id's next reading also high within ten seconds"."""
    high = F.col("value") >= HIGH
    return match_pattern(obs, "id", "ts", "seq", [("high", high), ("high_again", high)],
                         within_us=PATTERN_WITHIN_US)


def pattern_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two consecutive high readings of an id within ten seconds: matches and timeouts."""
    return high_reading_outcomes(observations(spark, tables_dir))


def count_window_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count windows of ten as events, matched by a one-step pattern that accepts none.

    The step 'item1' is false for every window and has no time limit, so no attempt starts
    and the result is empty; the plan still builds the windows and runs the matcher.
    """
    windows = tumbling_count_window(spark, tables_dir)
    # a window event happens when its last reading arrives
    events = windows.select("id", "window_index", F.timestamp_micros("last_seq").alias("ts"))
    out = match_pattern(events, "id", "ts", "window_index", [("item1", F.lit(False))])
    return out.select("id", F.col("start_window_index").alias("window_index"), "status")


def union_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings unioned with a silent input of the same columns, summed per millisecond."""
    from eventide.operators.windows import ascending_window_sum
    obs = observations(spark, tables_dir)
    silent = obs.where(F.lit(False))
    return ascending_window_sum(obs.unionByName(silent).distinct(), "seq", "ts", "value")


_OBS = "(SELECT DISTINCT * FROM observations)"

LAST_VALUE_BY_KEY_SQL = f"""
SELECT id, value, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM {_OBS}) WHERE rn = 1
"""

KEY_PARTITION_SQL = f"SELECT id, count(*) AS rows, 1 AS partitions FROM {_OBS} GROUP BY id"

KEY_SKEW_PROFILE_SQL = f"""
SELECT id, rows, rows / sum(rows) OVER () AS share,
       row_number() OVER (ORDER BY rows DESC, id) AS rank
FROM (SELECT id, count(*) AS rows FROM {_OBS} GROUP BY id)
"""

TUMBLING_COUNT_WINDOW_SQL = f"""
WITH n AS (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 10 AS w FROM {_OBS})
SELECT id, w AS window_index, min(seq) AS first_seq, max(seq) AS last_seq,
       list(value ORDER BY seq) AS window_values
FROM n GROUP BY id, w HAVING count(*) = 10
"""

RENDER_ARRAY_SQL = f"""
SELECT id, window_index,
       array_to_string(list_transform(window_values, lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ',') AS text
FROM ({TUMBLING_COUNT_WINDOW_SQL})
"""

SLIDING_COUNT_WINDOW_SQL = f"""
SELECT seq, CAST(len(w) AS INTEGER) AS n, w AS window_values FROM (
  SELECT seq, list(value) OVER (ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS w FROM {_OBS})
"""

PATTERN_MATCH_SQL = f"SELECT id, seq, ts, value FROM {_OBS} WHERE value < 0"

PATTERN_OUTCOMES_SQL = f"""
WITH n AS (SELECT id, seq, ts, value,
                  lead(ts) OVER w AS nts, lead(seq) OVER w AS nseq, lead(value) OVER w AS nval
           FROM {_OBS} WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
s AS (SELECT *, CASE WHEN nseq IS NULL THEN 'timeout'
                     WHEN epoch_us(nts) - epoch_us(ts) > 10000000 THEN 'timeout'
                     WHEN nval >= 1000 THEN 'matched' END AS status
      FROM n WHERE value >= 1000)
SELECT id, seq AS start_seq, ts AS start_ts, status,
       CASE WHEN status = 'matched' THEN nseq END AS end_seq
FROM s WHERE status IS NOT NULL
"""

COUNT_WINDOW_PATTERN_SQL = f"""
SELECT id, window_index, 'matched' AS status FROM ({TUMBLING_COUNT_WINDOW_SQL}) WHERE false
"""

UNION_WINDOW_SUM_SQL = f"""
WITH o AS (SELECT seq, value, epoch_us(ts) // 1000 AS ms FROM {_OBS}),
m AS (SELECT *, max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM o)
SELECT make_timestamp(ms * 1000) AS window_start, coalesce(sum(value), 0) AS total
FROM m WHERE wm IS NULL OR ms >= wm GROUP BY ms
"""

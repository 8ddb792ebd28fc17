"""Trade enrichment against the customer change feed.

Trades are facts with an event time; ``customer_versions`` is a change feed in which every
row is a customer's new version, valid from its ``ts``. Both feeds may redeliver a row
(same ``seq``), which counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.asof import VERSION, asof_join, prune_versions
from eventide.operators.changelog import asof_changelog, revisions
from eventide.operators.history import spans
from eventide.sources.tables import distinct_by, read_table

NO_CUSTOMER = "No customer info available"
PRUNE_CUTOFF = "2024-03-04 12:00:00"

TRADE_COLS = ["seq", "trade_id", "ts", "customer_id", "trade_info"]


def load_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, tables_dir, "trades"), "seq")


def load_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, tables_dir, "customer_versions"), "seq")


def enrich(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """Each trade with the customer version valid at its event time, or the default text."""
    joined = asof_join(trades.select(*TRADE_COLS), versions, "customer_id", ["customer_info"])
    matched = F.col(VERSION).isNotNull()
    return joined.select(
        *TRADE_COLS,
        F.when(matched, F.col(f"{VERSION}.customer_info")).otherwise(F.lit(NO_CUSTOMER))
        .alias("customer_info"),
        F.col(f"{VERSION}.version_ts").alias("version_ts"))


def asof_join_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every trade with the customer version valid at the trade's event time."""
    return enrich(load_trades(spark, tables_dir), load_versions(spark, tables_dir))


def unmatched_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades that no customer version covers (null customer, or no version yet)."""
    return (asof_join_query(spark, tables_dir).where(F.col("version_ts").isNull())
            .select("seq", "trade_id", "ts", "customer_id", "customer_info"))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The span of time in which each text of a customer held, from the region with late changes."""
    return spans(distinct_by(read_table(spark, tables_dir, "delayed_versions"), "seq"), "customer_id", "customer_info")


def prune_versions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer versions still needed by trades at or after the noon cutoff."""
    versions = load_versions(spark, tables_dir)
    kept = prune_versions(versions, "customer_id", F.lit(PRUNE_CUTOFF).cast("timestamp"))
    return kept.select("seq", "ts", "arrival", "customer_id", "customer_info")


def render_version(version):
    """A matched version (or null) as ``customer_info`` (the default text when none) and
    ``version_ts``; the first column alone decides whether an answer changed."""
    matched = version.isNotNull()
    return [F.when(matched, version["customer_info"]).otherwise(F.lit(NO_CUSTOMER)).alias("customer_info"),
            version["version_ts"].alias("version_ts")]


def asof_changelog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade enriched on arrival, and corrected once when the watermark passes if needed."""
    trades = read_table(spark, tables_dir, "trades").select(*TRADE_COLS, "arrival")
    answers = asof_changelog(trades, read_table(spark, tables_dir, "customer_versions"), "customer_id", ["customer_info"])
    rows = revisions(answers, render_version, TRADE_COLS)
    return rows.select(*TRADE_COLS, "customer_info", "version_ts", F.col("revision").cast("int"))


def enrichment_quality_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: trades, corrected trades, trades left unmatched and late trades."""
    trades = read_table(spark, tables_dir, "trades").select("seq", "ts", "customer_id", "arrival")
    answers = asof_changelog(trades, read_table(spark, tables_dir, "customer_versions"), "customer_id", ["customer_info"])
    rows = revisions(answers.withColumn("_at_once", F.col("_a0").isNotNull()), render_version, ["customer_id", "_at_once"])
    first, unmatched = F.col("revision") == 0, F.col("version_ts").isNull()
    # a correction replaces its trade's first row, so it takes back what that row counted
    change = unmatched.cast("int") - F.when(first, 0).otherwise((~F.col("_at_once")).cast("int"))
    return rows.groupBy("customer_id").agg(
        F.count(F.when(first, 1)).alias("trades"),
        F.count(F.when(~first, 1)).alias("corrected"),
        F.sum(change).alias("unmatched"),
        F.count(F.when(first & F.col("late"), 1)).alias("late"))


ASOF_JOIN_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM trades),
v AS (SELECT DISTINCT * FROM customer_versions WHERE customer_id IS NOT NULL),
c AS (
  SELECT t.seq AS tseq, v.customer_info AS info, v.ts AS vts,
         row_number() OVER (PARTITION BY t.seq ORDER BY v.ts DESC, v.seq DESC) AS rn
  FROM t JOIN v ON t.customer_id = v.customer_id AND v.ts <= t.ts)
SELECT t.seq, t.trade_id, t.ts, t.customer_id, t.trade_info,
       CASE WHEN c.tseq IS NULL THEN '{NO_CUSTOMER}' ELSE c.info END AS customer_info,
       c.vts AS version_ts
FROM t LEFT JOIN c ON c.tseq = t.seq AND c.rn = 1
"""

UNMATCHED_TRADES_SQL = f"""
SELECT seq, trade_id, ts, customer_id, customer_info
FROM ({ASOF_JOIN_SQL}) WHERE version_ts IS NULL
"""

PRUNE_VERSIONS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM customer_versions WHERE customer_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, seq DESC) rn
      FROM v WHERE ts < TIMESTAMPTZ '{PRUNE_CUTOFF}+00')
SELECT seq, ts, arrival, customer_id, customer_info FROM v WHERE ts >= TIMESTAMPTZ '{PRUNE_CUTOFF}+00'
UNION ALL
SELECT seq, ts, arrival, customer_id, customer_info FROM r WHERE rn = 1
"""


# The changelog replayed in arrival order (versions first at equal arrival, then seq): the
# joint watermark after each row, each trade's settle point (the first position where the
# watermark reaches its time) and the versions delivered by its arrival and by that point.
ASOF_CHANGELOG_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM trades),
v AS (SELECT DISTINCT * FROM customer_versions),
r AS (SELECT 1 AS side, seq, ts, arrival FROM t UNION ALL SELECT 0 AS side, seq, ts, arrival FROM v),
m AS (SELECT *, row_number() OVER o AS pos,
             max(CASE WHEN side = 1 THEN ts END) OVER (o ROWS UNBOUNDED PRECEDING) AS mf,
             max(CASE WHEN side = 0 THEN ts END) OVER (o ROWS UNBOUNDED PRECEDING) AS mv
      FROM r WINDOW o AS (ORDER BY arrival, side, seq)),
w AS (SELECT *, CASE WHEN mf IS NOT NULL AND mv IS NOT NULL THEN least(mf, mv) END AS wm FROM m),
f AS (SELECT t.*, w.pos AS b0, coalesce(w.wm >= t.ts, false) AS late FROM t JOIN w ON w.side = 1 AND w.seq = t.seq),
curve AS (SELECT wm, min(pos) AS pos FROM w WHERE wm IS NOT NULL GROUP BY wm),
s AS (SELECT f.seq, (SELECT min(c.pos) FROM curve c WHERE c.wm >= f.ts) AS sp FROM f WHERE NOT f.late),
vp AS (SELECT v.*, w.pos AS vpos FROM v JOIN w ON w.side = 0 AND w.seq = v.seq WHERE v.customer_id IS NOT NULL),
a0 AS (SELECT * FROM (
         SELECT f.seq, vp.customer_info AS info, vp.ts AS vts,
                row_number() OVER (PARTITION BY f.seq ORDER BY vp.ts DESC, vp.seq DESC) AS rn
         FROM f JOIN vp ON vp.customer_id = f.customer_id AND vp.ts <= f.ts AND vp.vpos < f.b0) WHERE rn = 1),
a1 AS (SELECT * FROM (
         SELECT f.seq, vp.customer_info AS info, vp.ts AS vts,
                row_number() OVER (PARTITION BY f.seq ORDER BY vp.ts DESC, vp.seq DESC) AS rn
         FROM f JOIN s ON s.seq = f.seq
         JOIN vp ON vp.customer_id = f.customer_id AND vp.ts <= f.ts AND (s.sp IS NULL OR vp.vpos <= s.sp)) WHERE rn = 1),
e AS (SELECT f.*, CASE WHEN a0.seq IS NULL THEN '{NO_CUSTOMER}' ELSE a0.info END AS info0, a0.vts AS vts0,
             CASE WHEN a1.seq IS NULL THEN '{NO_CUSTOMER}' ELSE a1.info END AS info1, a1.vts AS vts1
      FROM f LEFT JOIN a0 ON a0.seq = f.seq LEFT JOIN a1 ON a1.seq = f.seq)
SELECT seq, trade_id, ts, customer_id, trade_info, info0 AS customer_info, vts0 AS version_ts, 0 AS revision FROM e
UNION ALL
SELECT seq, trade_id, ts, customer_id, trade_info, info1, vts1, 1 FROM e
WHERE NOT late AND info1 IS DISTINCT FROM info0
"""

ENRICHMENT_QUALITY_BY_CUSTOMER_SQL = f"""
WITH c AS ({ASOF_CHANGELOG_SQL}),
lt AS (SELECT seq, late FROM (
         SELECT t.seq, coalesce(w.wm >= t.ts, false) AS late FROM (SELECT DISTINCT * FROM trades) t
         JOIN (SELECT seq, wm FROM (
                 SELECT side, seq, CASE WHEN mf IS NOT NULL AND mv IS NOT NULL THEN least(mf, mv) END AS wm FROM (
                   SELECT side, seq,
                          max(CASE WHEN side = 1 THEN ts END) OVER (o ROWS UNBOUNDED PRECEDING) AS mf,
                          max(CASE WHEN side = 0 THEN ts END) OVER (o ROWS UNBOUNDED PRECEDING) AS mv
                   FROM (SELECT 1 AS side, seq, ts, arrival FROM (SELECT DISTINCT * FROM trades)
                         UNION ALL SELECT 0, seq, ts, arrival FROM (SELECT DISTINCT * FROM customer_versions))
                   WINDOW o AS (ORDER BY arrival, side, seq))) WHERE side = 1) w ON w.seq = t.seq)),
p AS (SELECT customer_id, seq, max(revision) AS top, arg_max(version_ts, revision) AS final_ts FROM c
      GROUP BY customer_id, seq)
SELECT p.customer_id, count(*) AS trades, count(*) FILTER (WHERE top = 1) AS corrected,
       count(*) FILTER (WHERE final_ts IS NULL) AS unmatched, count(*) FILTER (WHERE lt.late) AS late
FROM p JOIN lt ON lt.seq = p.seq GROUP BY p.customer_id
"""

CUSTOMER_HISTORY_SQL = """
WITH single AS (SELECT customer_id, ts, customer_info,
                       lag(customer_info) OVER w AS before, row_number() OVER w AS n
                FROM (SELECT * FROM delayed_versions WHERE customer_id IS NOT NULL
                      QUALIFY row_number() OVER (PARTITION BY customer_id, ts ORDER BY seq DESC) = 1)
                WINDOW w AS (PARTITION BY customer_id ORDER BY ts))
SELECT customer_id, ts AS valid_from, lead(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS valid_to, customer_info
FROM single WHERE n = 1 OR customer_info IS DISTINCT FROM before
"""

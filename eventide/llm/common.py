"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import new_run_dir

#: Java and Python form of one word: everything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of about 4 MB, however long the texts are.

    Spark's own limit lets a batch grow to 64 MB, which each worker and its executor hold several
    times over. A limit that the session already has stays.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(4 << 20))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs
    only its running tasks, and nothing before this point runs twice.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rank_within(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                out: str = "rank", parts: int = 64) -> DataFrame:
    """Add a gapless rank from 0 within each group of ``keys``, also for huge groups.

    A group is split into ``parts`` by the hash of its order columns. The parts are counted
    first, so each starts where the one before it ends and no task sorts a whole group. Rows
    are ordered by part and then by ``order``; the keys must not be null.
    """
    part, before = "_part", "_before"
    split = rows.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)))
    counts = split.groupBy(*keys, part).agg(F.count(F.lit(1)).alias(before))
    ahead = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn(before, F.coalesce(F.sum(before).over(ahead), F.lit(0)))
    inside = Window.partitionBy(*keys, part).orderBy(*order)
    return (split.join(starts, [*keys, part])
            .withColumn(out, F.col(before) + F.row_number().over(inside) - 1)
            .drop(part, before))


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``at``, a gapless number from 0 in the order of ``order``, and ``n``, the rows of the group.

    The rows are dealt into sorted ranges, so a huge group spreads over many tasks; counts per range
    tell where each one starts. Equal rows are numbered in any order. The group must not be null.
    """
    # the row's own number splits a range of equal rows
    own, part, first = "_own", "_part", "_first"
    ranged = rows.withColumn(own, F.monotonically_increasing_id())
    keys = [group, *order, own]
    placed = saved(ranged.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(own)
                   .withColumn("at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn(part, F.shiftright("at", 33))
    parts = placed.groupBy(group, part).agg(F.min("at").alias(first), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(group)
    ahead = whole.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, part, (F.col(first) - F.coalesce(F.sum("n").over(ahead), F.lit(0))).alias(first),
                          F.sum("n").over(whole).alias("n"))
    return placed.join(starts, [group, part]).withColumn("at", F.col("at") - F.col(first)).drop(part, first)

"""As-of joins of facts against a versioned dimension.

A versioned dimension is a change feed: each row is a new version of a key, valid from its
``ts``. A fact is enriched with the version of its key that was valid at the fact's time:
the greatest version ``ts`` at or before the fact's ``ts`` (inclusive), ties between
versions going to the highest ``seq``.

The join is one shuffle and sort: both sides are unioned with a side tag and scanned in
``(key, ts, side, seq)`` order, versions sorting before facts at equal times. Hot keys are
split into time blocks by :mod:`eventide.operators.ordered`, so no task receives a whole key.
The matched version travels as a struct, so a version whose payload is null still counts as
a match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered

VERSION = "_ver"


def asof_join(facts: DataFrame, versions: DataFrame, on: str, values: Sequence[str], *,
              ts: str = "ts", seq: str = "seq", rows_per_block: int = ordered.ROWS_PER_BLOCK,
              ) -> DataFrame:
    """Left as-of join; no fact is dropped.

    Returns the facts' columns plus ``_ver``: a struct of the version's ``values``, its
    ``version_ts`` and ``version_seq``; null when nothing matched. Facts with a null key
    never match. Both inputs must already be free of redeliveries.
    """
    values = list(values)
    fact_cols = facts.columns
    keyed = facts.where(F.col(on).isNotNull())
    unkeyed = facts.where(F.col(on).isNull()).withColumn(VERSION, _null_version(versions, values))

    ver = versions.where(F.col(on).isNotNull()).select(
        F.col(on), F.col(ts), F.col(seq), F.lit(0).alias("_side"),
        F.struct(*[F.col(v) for v in values], F.col(ts).alias("version_ts"),
                 F.col(seq).alias("version_seq")).alias(VERSION))
    fac = keyed.withColumn("_side", F.lit(1)).withColumn(VERSION, _null_version(versions, values))
    both = fac.unionByName(ver, allowMissingColumns=True)
    both = ordered.key_blocks(both, [on], F.unix_micros(F.col(ts)), rows_per_block)
    scanned = ordered.scan(both, F.col(VERSION), [ts, "_side", seq], keys=[on],
                           how="last", inclusive=True, out="_match")
    matched = (scanned.where(F.col("_side") == 1)
               .select(*fact_cols, F.col("_match").alias(VERSION)))
    return matched.unionByName(unkeyed.select(*fact_cols, VERSION))


def asof_scan(facts: DataFrame, versions: DataFrame, on: str, fact_order: Sequence[Column],
              version_order: Sequence[Column], payload: Column, *,
              rows_per_block: int = ordered.ROWS_PER_BLOCK, out: str = "_match",
              hot: DataFrame | None = None) -> DataFrame:
    """The general form: each fact gets the payload of the last version before it.

    Facts and versions are ordered per key by the given order tuples (same length, same
    types); a version counts for a fact when it sorts before it. Facts keep all their
    columns and gain ``out``. Keys must be non-null. ``hot`` may pass a hot-key table (see
    :func:`eventide.operators.ordered.hot_keys`) computed over a superset of both inputs.
    """
    fact_cols = facts.columns
    n = len(fact_order)
    fac = facts.select("*", *[c.alias(f"_o{i}") for i, c in enumerate(fact_order)],
                       F.lit(None).cast(versions.select(payload).schema[0].dataType).alias("_pl"),
                       F.lit(1).alias("_side"))
    ver = versions.select(F.col(on), *[c.alias(f"_o{i}") for i, c in enumerate(version_order)],
                          payload.alias("_pl"), F.lit(0).alias("_side"))
    both = fac.unionByName(ver, allowMissingColumns=True)
    both = ordered.key_blocks(both, [on], F.unix_micros(F.col("_o0")), rows_per_block, hot=hot)
    scanned = ordered.scan(both, F.col("_pl"), [f"_o{i}" for i in range(n)] + ["_side"], keys=[on],
                           how="last", inclusive=True, out=out)
    return scanned.where(F.col("_side") == 1).select(*fact_cols, out)


def _null_version(versions: DataFrame, values: Sequence[str]) -> Column:
    fields = ", ".join(f"{v} {versions.schema[v].dataType.simpleString()}" for v in values)
    return F.lit(None).cast(f"struct<{fields}, version_ts timestamp, version_seq bigint>")


def prune_versions(versions: DataFrame, on: str, cutoff: Column, *, ts: str = "ts",
                   seq: str = "seq") -> DataFrame:
    """Keep the versions that can still match a fact at or after ``cutoff``.

    Per non-null key: every version with ``ts >= cutoff`` plus the newest one before it
    (ties to the highest ``seq``). The newest-before is one partial aggregate per key; the
    kept rows are then picked with a semi join on ``seq``.
    """
    keyed = versions.where(F.col(on).isNotNull())
    recent = keyed.where(F.col(ts) >= cutoff)
    newest_before = (keyed.where(F.col(ts) < cutoff)
                     .groupBy(on).agg(F.max(F.struct(F.col(ts), F.col(seq))).alias("_m"))
                     .select(F.col("_m")[seq].alias(seq)))
    older = keyed.where(F.col(ts) < cutoff).join(newest_before, on=seq, how="left_semi")
    return recent.unionByName(older)

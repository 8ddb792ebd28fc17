"""From single versions to the spans of time in which each text held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered


def spans(versions: DataFrame, key: str, text: str, rows_per_block: int = ordered.ROWS_PER_BLOCK) -> DataFrame:
    """One row per run of equal texts in the versions (``key``, ts, seq, ``text``) of a key.

    Returns ``key``, valid_from, valid_to (the start of the key's next span, null for its last) and
    ``text``. Of versions with the same ``ts`` the highest ``seq`` counts; two null texts are equal.
    Rows without a key are left out.
    """
    single = (versions.where(F.col(key).isNotNull()).groupBy(key, "ts")
              .agg(F.max_by(F.struct(text), "seq").alias("_version")))
    blocked = ordered.key_blocks(single, [key], F.unix_micros("ts"), rows_per_block)
    before = ordered.scan(blocked, F.col("_version"), ["ts"], keys=[key], out="_before")
    starts = before.where(~F.col("_version").eqNullSafe(F.col("_before"))).drop("_before")
    ended = ordered.scan(starts, F.col("ts"), ["ts"], keys=[key], reverse=True, out="_end")
    return ended.select(key, F.col("ts").alias("valid_from"), F.col("_end").alias("valid_to"),
                        F.col(f"_version.{text}").alias(text))

"""Judge page captures by dated URL lists, as the lists stood when each page was fetched.

List entries come with a date and replace the earlier entry for the same pattern, so each entry
holds from its date until the next one. A capture is joined with the entries of its host and of the
domains above it, and only the entry active at the fetch time of each pattern counts. All of it is
built-in expressions and one equi-join, which Spark splits where a host holds many captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"
PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"
ACTIONS = ("allow", "block", "remove")


def validity(entries: DataFrame) -> DataFrame:
    """Turn ``entries`` (pattern, action, listed_at) into intervals.

    A pattern is a domain, with or without a path prefix: ``example.com`` or ``example.com/ads/``.
    Returns domain, path, action, valid_from and valid_to (null: still valid). ``remove`` only ends
    the entry before it. Of entries with the same time ``block`` counts, then ``allow``. Entries
    without pattern, time or a known action are left out.
    """
    known = (entries.where(F.col("action").isin(*ACTIONS) & F.col("listed_at").isNotNull())
             .select(F.lower(F.trim("pattern")).alias("pattern"), "action", "listed_at")
             .where(F.col("pattern") != "").distinct())
    rank = F.array_position(F.array(*map(F.lit, ("remove", "allow", "block"))), F.col("action"))
    turn = Window.partitionBy("pattern").orderBy("listed_at", rank)
    slash = F.instr("pattern", "/")
    return (known.withColumn("valid_to", F.lead("listed_at").over(turn))
            .where((F.col("action") != "remove") & ~F.coalesce(F.col("valid_to") == F.col("listed_at"), F.lit(False)))
            .select(F.substring_index("pattern", "/", 1).alias("domain"),
                    F.when(slash > 0, F.col("pattern").substr(slash, F.length("pattern"))).otherwise("").alias("path"),
                    "action", F.col("listed_at").alias("valid_from"), "valid_to"))


def _domains(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``matched`` and ``blocked`` to every row of ``captures`` (url, fetched_at).

    ``matched`` is the pattern that decides: of the entries active at the fetch time, the one with the
    longest domain, then the longest path. ``blocked`` tells whether it blocks; without a match, a host
    or a fetch time it is false. Repeated captures are judged alike, and other columns stay.
    """
    asked = (captures.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).distinct()
             .withColumn("_host", F.lower(F.regexp_extract("_url", HOST, 1)))
             .where((F.col("_host") != "") & F.col("_at").isNotNull())
             .select("_url", "_at", F.lower(F.regexp_extract("_url", PATH, 1)).alias("_path"),
                     F.explode(_domains(F.col("_host"))).alias("domain")))
    active = ((F.col("valid_from") <= F.col("_at"))
              & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
              & F.startswith("_path", "path"))
    found = (asked.join(validity(entries), "domain").where(active)
             .groupBy("_url", "_at").agg(F.max(F.struct(
                 F.length("domain").alias("d"), F.length("path").alias("p"), F.concat("domain", "path").alias("matched"),
                 (F.col("action") == "block").alias("blocked"))).alias("_best")))
    same = (captures["url"] == found["_url"]) & (captures["fetched_at"] == found["_at"])
    return (captures.join(found, same, "left")
            .select(*[captures[c] for c in captures.columns if c not in ("matched", "blocked")],
                    F.col("_best.matched").alias("matched"), F.coalesce("_best.blocked", F.lit(False)).alias("blocked")))

"""Mix the sources of a corpus to target weights by entropy balancing.

Each document gets a rate, the expected number of copies in the mix. Among all rates that give
a source its target number of words, the ones closest to "one copy each" in relative entropy are
``exp(lambda * words)`` with one multiplier per source, cut at the largest allowed number of
copies. The multiplier solves the convex dual of that problem; guarded Newton steps find it.

The steps need only how many documents of each length a source has. Lengths are binned, so a
source is one row with a short array however large it is, and Spark solves all sources in
parallel inside SQL expressions. Rates are then rounded into whole copies: from the longest bin
to the shortest, each bin takes what the bins before it left over, so the error of a source stays
near the size of its shortest documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import WORD, documents, rank_within, saved

#: Lengths up to this many words have a bin each; longer ones have 64 bins per doubling.
EXACT_WORDS = 1024
NEWTON_STEPS = 40


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _bin(size: Column) -> Column:
    octave = F.log2(size / F.lit(float(EXACT_WORDS)))
    return F.when(size <= EXACT_WORDS, size).otherwise(
        EXACT_WORDS + 1 + F.floor(octave * 64)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Add ``target`` to ``sources`` (_none, _source, source_size).

    Sources in code point order, null last, take the weights in turn and share all words in
    proportion. No target exceeds ``max_copies`` times its source; the excess is shared again
    by weight. Sorted by how soon a source is full, the full ones are a prefix, so running
    sums find the common level without a loop.
    """
    n, every = len(weights), Window.partitionBy()
    turn = F.row_number().over(Window.orderBy("_none", "_source")) - 1
    by_fill = Window.orderBy("_fill", "_none", "_source")
    return (sources
            .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn % n + 1).cast("int"))
                        .cast("double"))
            .withColumn("_cap", F.col("source_size") * F.lit(float(max_copies)))
            .withColumn("_fill", F.col("_cap") / F.col("_weight"))
            .withColumn("_full", F.coalesce(F.sum("_cap").over(
                by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("_open", F.sum("_weight").over(
                by_fill.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_level", (F.sum("source_size").over(every) - F.col("_full")) / F.col("_open"))
            .withColumn("_level", F.min(F.when(F.col("_fill") > F.col("_level"),
                                               F.struct("_fill", "_level"))).over(every)["_level"])
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_weight") * F.col("_level"), "_cap")))
            .select("_none", "_source", "source_size", "target"))


def _rate(multiplier: Column, words: Column, mean: Column, max_copies: int) -> Column:
    return F.exp(F.least(F.log(F.lit(float(max_copies))), multiplier * words / mean))


def _multiplier(bins: Column, target: Column, mean: Column, max_copies: int) -> Column:
    """Newton's method on the dual, kept inside a bracket that halves when a step leaves it."""
    top = F.log(F.lit(float(max_copies)))

    def moments(x: Column) -> Column:
        """Words that the rates give, and their derivative."""
        def add(acc, b):
            words = b["words"] * b["docs"] * _rate(x, b["words"], mean, max_copies)
            slope = F.when(x * b["words"] / mean < top, words * b["words"] / mean).otherwise(0.0)
            return F.struct((acc["sum"] + words).alias("sum"), (acc["slope"] + slope).alias("slope"))
        return F.aggregate(bins, F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("slope")), add)

    def step(s: Column, _: Column) -> Column:
        def move(m: Column) -> Column:
            over = m["sum"] > target
            low, high = F.when(over, s["low"]).otherwise(s["x"]), F.when(over, s["x"]).otherwise(s["high"])
            newton = s["x"] - (m["sum"] - target) / F.when(m["slope"] > 0, m["slope"])
            inside = (newton > low) & (newton < high)
            return F.struct(low.alias("low"), high.alias("high"),
                            F.when(inside, newton).otherwise((low + high) / 2).alias("x"))
        return _let(moments(s["x"]), move)

    # at the lower end a one-word document has rate exp(-50), at the upper end max_copies
    start = F.struct((mean * -50.0).alias("low"), (mean * top).alias("high"), F.lit(0.0).alias("x"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step, lambda s: s["x"])


def _copies(bins: Column, multiplier: Column, mean: Column, max_copies: int) -> Column:
    """Whole copies for each bin, longest first; what rounding leaves goes to the next bin."""
    def take(state: Column, b: Column) -> Column:
        want = state["left"] + b["words"] * b["docs"] * _rate(multiplier, b["words"], mean, max_copies)
        copies = F.greatest(F.lit(0), F.least(b["docs"] * max_copies, F.round(want / b["words"]).cast("long")))
        return _let(F.struct(want.alias("want"), copies.alias("copies")), lambda v: F.struct(
            (v["want"] - v["copies"] * b["words"]).alias("left"),
            F.concat(state["plan"], F.array(F.struct(
                b["bin"].alias("bin"), b["docs"].alias("docs"), v["copies"].alias("copies")))).alias("plan")))

    start = F.struct(F.lit(0.0).alias("left"),
                     F.array().cast("array<struct<bin:bigint,docs:bigint,copies:bigint>>").alias("plan"))
    return F.aggregate(F.reverse(F.array_sort(bins)), start, take, lambda s: s["plan"])


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """How often the mix repeats each row of ``docs`` (doc_id, source, text).

    Returns doc_id, size (words), source_size, target (words its source should give), copies
    and taken (``copies * size``). Null texts and texts without words have size 0 and are never
    taken. Null is a source of its own. Rows that repeat count each by itself. The choice among
    documents of a length follows a hash of doc_id, so reruns agree. An empty table gives no rows.
    """
    rows = saved(docs.select(
        "doc_id", F.col("source").isNull().alias("_none"),
        F.coalesce("source", F.lit("")).alias("_source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("_bin", _bin(F.col("size"))), "mixing")
    keys = ["_none", "_source"]
    bins = rows.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("words"))
    sources = bins.groupBy(*keys).agg(
        F.sum("words").alias("source_size"), F.sum("docs").alias("_docs"),
        F.collect_list(F.when(F.col("words") > 0, F.struct(
            (F.col("words") / F.col("docs")).alias("words"), "docs", F.col("_bin").alias("bin")))).alias("_bins"))
    mean = F.col("source_size") / F.col("_docs")
    solved = (source_targets(sources.select(*keys, "source_size"), weights, max_copies)
              .join(sources.drop("source_size"), keys)
              .withColumn("_x", _multiplier(F.col("_bins"), F.col("target"), mean, max_copies))
              .withColumn("_plan", _copies(F.col("_bins"), F.col("_x"), mean, max_copies)))
    solved = saved(solved.select(*keys, "source_size", "target", "_plan"), "mixing")
    plan = solved.select(*keys, F.explode("_plan").alias("p")).select(
        *keys, F.col("p.bin").alias("_bin"), F.col("p.docs").alias("_docs"), F.col("p.copies").alias("_copies"))

    def upto(rank: Column) -> Column:
        return F.floor(F.col("_copies") * rank / F.col("_docs"))

    ranked = rank_within(rows, [*keys, "_bin"], [F.xxhash64("doc_id"), "doc_id", "size"], "_rank")
    return (ranked.join(plan, [*keys, "_bin"], "left")
            .withColumn("copies", F.coalesce(upto(F.col("_rank") + 1) - upto(F.col("_rank")), F.lit(0)))
            .join(solved.drop("_plan"), keys)
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken")))


def repeated(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as the mix takes it, columns unchanged.

    Rows with the same doc_id are told apart by their text; those without a word are left out.
    """
    text = F.coalesce(F.xxhash64("text"), F.lit(0))
    keyed = docs.select(F.struct("*").alias("_row"), F.xxhash64("doc_id", "source", text).alias("_key"))
    marked = docs.select("source", "text", F.xxhash64("doc_id", "source", text).alias("doc_id"))
    copies = (mix(marked, weights, max_copies).where("copies > 0")
              .groupBy(F.col("doc_id").alias("_key")).agg(
                  F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows")))
    # equal rows share their copies: the average, rounded, for each
    return (keyed.join(copies, "_key")
            .withColumn("_times", F.round(F.col("_copies") / F.col("_rows")).cast("int"))
            .where("_times > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select("_row.*"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the words that a mix with source weights 1, 2, 3, repeating, takes."""
    return mix(documents(spark, tables_dir)).drop("copies")

"""Filter documents by quality measures whose thresholds adapt to language and source.

Fixed limits reject what is broken anywhere: very short texts and texts that mostly repeat
themselves. Further measures are judged against the documents of the same language and source:
quantile sketches describe each group, and a document fails when a measure lies far above what most
of the group have, so long German compounds or a source full of code set limits of their own. The
sketches merge, so a group with few documents is judged by all documents of its language. All of
it is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import WORD, documents, saved

WINDOW = 8
#: A measure fails above UPPER's quantile + SPREAD * (that quantile - the median) + its slack here. The slack
#: is what most groups may have of marks that few documents use at all.
UPPER, SPREAD = 0.9, 3.0
SLACK = {"word_length": 0.25, "symbol_share": 0.1, "mark_share": 0.5, "line_repeat_share": 0.4}
#: Groups with fewer documents are judged by their language as a whole.
LEAST_ROWS = 200


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur more than once, the first time included."""
    size = F.size(words)
    windows = F.when(size >= WINDOW, _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(0), size - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))))

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(placed, lambda s: F.filter(s, lambda x, k: F.coalesce(
            (F.get(s, k - 1)["h"] == x["h"]), F.lit(False)) | F.coalesce(
            (F.get(s, k + 1)["h"] == x["h"]), F.lit(False))))
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        steps = _let(starts, lambda p: F.transform(p, lambda x, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return F.coalesce(_let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w))), F.lit(0)).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """Measures of every row of ``docs`` (doc_id, text, lang, source); a null text has no words."""
    def without(chars: str) -> Column:
        return F.char_length(F.translate("text", chars, ""))

    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    return (docs.select(
        "doc_id", *[F.coalesce(F.concat(F.lit("."), c), F.lit("")).alias(f"_{c}") for c in ("lang", "source")],
        F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("_words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
        .select("doc_id", "_lang", "_source",
                F.size("_words").cast("long").alias("n_words"),
                without(" \t\n\x0b\f\r").cast("long").alias("word_chars"),
                (F.char_length("text") - without("#*$%&|<>")).cast("long").alias("n_symbols"),
                (F.char_length("text") - without("!?")).cast("long").alias("_marks"),
                _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(
                    F.array_distinct(x))).alias("dup"))).alias("_lines"),
                repeated_words(F.col("_words")).alias("n_repeat_words"))
        .withColumn("n_dup_lines", F.col("_lines.dup").cast("long"))
        .withColumn("word_length", F.col("word_chars") / F.greatest("n_words", F.lit(1)))
        .withColumn("symbol_share", F.col("n_symbols") / F.greatest("n_words", F.lit(1)))
        .withColumn("mark_share", F.col("_marks") / F.greatest("n_words", F.lit(1)))
        .withColumn("line_repeat_share", F.col("n_dup_lines") / F.greatest("_lines.n", F.lit(1)))
        .drop("_lines", "_marks"))


def thresholds(rows: DataFrame) -> DataFrame:
    """The upper limit of each measure for every language and source."""
    own = rows.groupBy("_lang", "_source").agg(
        F.count(F.lit(1)).alias("_n"), *[F.kll_sketch_agg_double(m).alias(m) for m in SLACK])
    language = own.groupBy("_lang").agg(*[F.kll_merge_agg_double(m).alias(f"{m}_all") for m in SLACK])

    def limit(m: str) -> Column:
        sketch = F.when(F.col("_n") >= LEAST_ROWS, F.col(m)).otherwise(F.col(f"{m}_all"))
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, UPPER))
        return (upper + SPREAD * (upper - middle) + SLACK[m]).alias(f"{m}_limit")

    return own.join(language, "_lang").select("_lang", "_source", *[limit(m) for m in SLACK])


def judge(docs: DataFrame) -> DataFrame:
    """Measure every row of ``docs`` and decide whether to keep it.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under
    20 words, or over 30 % of the words in repeated windows) and kept. Null languages and sources
    are groups of their own, apart from empty ones. Repeated rows are judged alike. An empty table gives no rows.
    """
    rows = saved(measured(docs), "quality")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    inside = F.lit(True)
    for m in SLACK:
        inside = inside & (F.col(m) <= F.col(f"{m}_limit"))
    return (rows.join(thresholds(rows), ["_lang", "_source"])
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & inside).alias("kept")))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for all documents."""
    return judge(documents(spark, tables_dir))

"""Turn a raw corpus into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the rows that the next one works on;
:func:`run` writes every stage's rows as Parquet and starts the next stage from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import credentials, mixing, near_duplicates, packing, toxicity
from eventide.llm.common import documents, saved, small_batches


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that score as toxic; the grammar learns from the ``labels`` table."""
    small_batches(spark)
    grammar = toxicity.learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(grammar.score(F.col("text")) < 0.3)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    small_batches(spark)
    return near_duplicates.without_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    small_batches(spark)
    scanned = saved(credentials.scan(docs), "secrets")
    network = credentials.learn(credentials.rule_labels(scanned))
    return docs.withColumn("text", credentials.masked(F.col("text"), network)).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.repeated(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    small_batches(spark)
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("secrets", mask_secrets),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs

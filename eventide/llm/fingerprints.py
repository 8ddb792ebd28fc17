"""Document fingerprints from locally consistent parsing.

A text is cut into short phrases whose ends depend only on the characters around them. Each phrase
gets a name, the names are cut into longer phrases in the same way, and so on. Equal passages thus
get equal names inside, wherever they start. The cuts come from deterministic coin tossing: each
symbol is relabelled by the lowest bit in which it differs from its left neighbour, a few rounds
leave a handful of labels, and their local maxima start the phrases.

A fingerprint keeps the smallest names of a document, so two fingerprints estimate what share of
their phrases two documents have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import documents

#: Names kept per fingerprint, and the levels of phrases they come from (about 3 times longer each).
KEPT = 64
LEVELS = (2, 3, 4)
ROUNDS = 2
POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
#: Characters handled at once, so that the arrays stay in the processor's cache.
CHUNK = 200_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _phrases(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the names of several documents into phrases and name those.

    ``first`` marks where a document starts; nothing outside a document affects its phrases.
    """
    new = first.copy()
    new[1:] |= names[1:] != names[:-1]
    if not new.all():  # a run of equal symbols is one symbol, named by its length
        run = np.flatnonzero(new)
        lengths = np.diff(np.append(run, len(names))).astype(np.uint64)
        names, first = names[run] + (lengths - np.uint64(1)) * POWERS[1], first[run]
    labels, start = names, np.flatnonzero(first)
    for _ in range(ROUNDS):
        differ = np.empty_like(labels)
        differ[1:] = labels[1:] ^ labels[:-1]
        differ[start] = labels[start] ^ (labels[start] + labels.dtype.type(1))
        low = differ & (~differ + labels.dtype.type(1))
        labels = (2 * np.bitwise_count(low - labels.dtype.type(1)) + ((labels & low) != 0)).astype(np.uint8)
    peak = first.copy()
    peak[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:]) & ~first[2:]
    starts = np.flatnonzero(peak)
    place = np.arange(len(names)) - np.repeat(starts, np.diff(np.append(starts, len(names))))
    return _mix(np.add.reduceat(names * POWERS[place & (len(POWERS) - 1)], starts)), first[starts]


def _chunk(texts: list[str]) -> list[np.ndarray]:
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    first = np.zeros(len(codes), bool)
    first[np.cumsum([0, *map(len, texts[:-1])])] = True
    names, found = _mix((codes + np.uint64(1)) * POWERS[0]), []
    for level in range(1, LEVELS[-1] + 1):
        names, first = _phrases(names, first)
        if level in LEVELS:
            document = (np.cumsum(first) - 1).astype(np.uint64)
            found.append(document << np.uint64(32) | names >> np.uint64(32))
    every = np.unique(np.concatenate(found))
    cuts = np.searchsorted(every, np.arange(len(texts) + 1).astype(np.uint64) << np.uint64(32))
    return [every[a:min(b, a + KEPT)].astype(np.uint32) for a, b in zip(cuts, cuts[1:])]


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The smallest phrase names of each text, ascending; none for an empty text."""
    out, chunk, size = [np.zeros(0, np.uint32)] * len(texts), [], 0
    for i, text in enumerate(texts):
        if text:
            chunk.append(i)
            size += len(text)
        if chunk and (size >= CHUNK or i == len(texts) - 1):
            for k, names in zip(chunk, _chunk([texts[k] for k in chunk])):
                out[k] = names
            chunk, size = [], 0
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases; 1 for two empty fingerprints."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate([a, b]))
    again = np.flatnonzero(both[1:] == both[:-1])
    union = min(KEPT, len(both) - len(again))  # the k-th common name has k names of the union before it
    return float((again - np.arange(len(again)) < union).sum() / union)


def _hex(names: np.ndarray) -> str:
    return names.astype(">u4").tobytes().hex()


def in_order(docs: DataFrame, rows_per_slice: int = 5000, most_slices: int = 4096) -> DataFrame:
    """Rows (doc_id, text) sorted within slices of ascending doc_id, each followed by its successor.

    The first row of a slice is sent to the slice before it too, marked ``guest``, so every row has
    the next one at hand; the last slice gets the first row of all. Null ids come last.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n = max(1, min(most_slices, docs.count() // rows_per_slice))
    ids = docs.select(F.coalesce("doc_id", F.lit(2 ** 63 - 1)).cast("double").alias("_id"))
    inner = sorted(set(ids.approxQuantile("_id", [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else [0.0]
    cut = Bucketizer(splits=[-float("inf"), *inner, float("inf")], inputCol="_id", outputCol="_slice")

    def sliced(df: DataFrame) -> DataFrame:
        df = df.withColumn("_id", F.coalesce("doc_id", F.lit(2 ** 63 - 1)).cast("double"))
        return cut.transform(df).withColumn("_slice", F.col("_slice").cast("int")).drop("_id")

    key = F.coalesce("doc_id", F.lit(2 ** 63 - 1))
    heads = sorted(map(tuple, sliced(docs.select("doc_id")).groupBy("_slice").agg(F.min(key)).collect()))
    before = [(heads[i - 1][0], head) for i, (_, head) in enumerate(heads)]  # one row per slice
    guests = docs.sparkSession.createDataFrame(before, "_to int, _head long")
    own = sliced(docs).withColumn("guest", F.lit(False))
    sent = (docs.join(F.broadcast(guests), key == F.col("_head"))
            .select("doc_id", "text", F.col("_to").alias("_slice"), F.lit(True).alias("guest")))
    return (own.unionByName(sent).repartition(n, "_slice")
            .sortWithinPartitions("_slice", "guest", F.col("doc_id").asc_nulls_last(), "text"))


def compare(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of ``docs`` (doc_id, text) and an edited form of it.

    The edited text keeps the first half and takes the rest from the start of the next document.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next
    (likeness to the edited text and to the next document). A null text counts as empty, with an empty
    fingerprint. Rows with equal ids follow each other by text. A single row is its own successor.
    """
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple] = []  # the row whose successor has not come yet
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            rows = waiting + list(zip(batch["_slice"], batch["guest"], ids, texts, fingerprints(texts)))
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1] and a[0] == b[0]]
            edited = [a[3][:len(a[3]) - len(a[3]) // 2] + b[3][:len(a[3]) // 2] for a, b in pairs]
            yield pd.DataFrame([
                (a[2], len(a[3]), hashlib.sha256(text.encode()).hexdigest(), _hex(a[4]), _hex(new),
                 likeness(a[4], new), likeness(a[4], b[4]))
                for (a, b), text, new in zip(pairs, edited, fingerprints(edited))], columns=columns, dtype=object)
            waiting = rows[-1:]

    return in_order(docs).select("_slice", "guest", "doc_id", "text").mapInPandas(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare(documents(spark, tables_dir))

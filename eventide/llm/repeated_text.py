"""Remove byte strings that occur more than once anywhere in a corpus.

Every string of ``LENGTH`` bytes that also starts elsewhere is removed, in the same document or
another. Suffixes are compared by polynomial prefix hashes: after one pass over a text, the hash of
any part of it takes two lookups, so texts need not be compared byte by byte.

Comparing every suffix of a corpus in one sort would ship the corpus many times over. Each string of
``LENGTH`` bytes has an anchor instead, the place in it with the lowest hash, which depends on the
string alone. Equal strings share their anchor, so only suffixes around equal anchors can match:

1. Each anchor is listed with a digest of all strings that it stands for. Where that whole context
   occurs twice, all of it is repeated text.
2. Anchors with equal hashes in different contexts are where repeated text begins or ends. Their
   contexts are sent to one place per anchor hash, where the suffixes are sorted by the hash of their
   first ``LENGTH`` bytes. Neighbours that agree are then checked byte by byte.
3. A passage that stands in very many documents gives its anchors about one context each, too many for
   one place. Each string of such anchors is counted by its digest instead, all over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import documents, saved

LENGTH = 400
#: An anchor is the start of this many bytes.
GRAM = 64
BASE = 0x9E3779B97F4A7C15
#: Suffixes sorted in one go, unless a single anchor hash has more.
SORTED = 1_000_000
#: Contexts of one anchor hash that are sorted in one place: no more than ``SORTED`` suffixes.
CROWDED = SORTED // (LENGTH - GRAM + 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


VALUES = _mix(_mix(np.arange(1, 257).astype(np.uint64) * np.uint64(BASE)))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class Hashes:
    """Polynomial prefix hashes modulo 2**64; ``of`` gives the hash of every part of some length."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def of(self, data: np.ndarray, length: int) -> np.ndarray:
        if len(self.up) < len(data):
            size = max(1 << 17, 2 * len(data))
            self.up, self.down = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
        prefix = np.concatenate([[np.uint64(0)], np.cumsum(VALUES[data] * self.up[:len(data)])])
        parts = prefix[length:] - prefix[:-length]
        return _mix(parts * self.down[:len(parts)])


def lowest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the lowest value, the first of equals, in every window of ``width`` values."""
    n = len(values)
    placed = np.full(-(-n // width) * width, np.uint64(2 ** 64 - 1))
    placed[:n] = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(n).astype(np.uint64)
    blocks = placed.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    return (np.minimum(after[:n - width + 1], before[width - 1:n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def anchors(docs: DataFrame) -> DataFrame:
    """Anchors of every row of ``docs`` (row, text): anchor hash, context digest, first and last string."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = Hashes()
        for batch in batches:
            out = []
            for row, text in zip(batch["row"], batch["text"]):
                raw = _bytes(text)
                if len(raw) < LENGTH:
                    continue
                grams = hashes.of(np.frombuffer(raw, np.uint8), GRAM)
                at = lowest_in_windows(grams, LENGTH - GRAM + 1)
                first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
                last = np.append(first[1:], len(at)) - 1
                for a, lo, hi in zip(at[first].tolist(), first.tolist(), last.tolist()):
                    context = hashlib.blake2b(raw[lo:hi + LENGTH], digest_size=16, salt=(a - lo).to_bytes(8, "little"))
                    out.append((int(grams[a].astype(np.int64)), context.digest(), row, lo, hi))
            yield pd.DataFrame(out, columns=["anchor", "context", "row", "first", "last"], dtype=object)
    return docs.mapInPandas(run, "anchor long, context binary, row long, first long, last long")


def _repeats(data: np.ndarray, starts: np.ndarray, hashes: Hashes) -> np.ndarray:
    """Which of ``starts`` begin a string that also begins at another of them."""
    found = hashes.of(data, LENGTH)[starts]
    order = np.argsort(found, kind="stable")
    same = found[order[1:]] == found[order[:-1]]
    left, right = starts[order[:-1][same]], starts[order[1:][same]]
    by_place = np.argsort(left)
    left, right = left[by_place], right[by_place]
    # strings that go on in step are checked once per LENGTH bytes and at their end
    step = np.concatenate([[True], (np.diff(left) != 1) | (np.diff(right) != 1)])[:len(left)]
    run = np.cumsum(step) - 1
    place = np.arange(len(left)) - np.flatnonzero(step)[run]
    check = (place % LENGTH == 0) | np.append(step[1:], True)[:len(left)]
    true = np.ones(len(left), bool)
    for k in np.flatnonzero(check):
        a, b = left[k], right[k]
        if not np.array_equal(data[a:a + LENGTH], data[b:b + LENGTH]):
            true[run == run[k]] = False
    return np.union1d(left[true], right[true])


def borders(contexts: DataFrame) -> DataFrame:
    """Repeated strings (row, begin, end) among ``contexts`` (anchor, row, first, data), equal anchors together."""
    def sort(rows: list[tuple], hashes: Hashes) -> pd.DataFrame:
        data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
        sizes = np.array([len(r[3]) for r in rows])
        begin = np.cumsum(sizes) - sizes
        count = sizes - LENGTH + 1
        starts = np.arange(count.sum()) + np.repeat(begin - (np.cumsum(count) - count), count)
        hits = _repeats(data, starts, hashes)
        part = np.searchsorted(begin, hits, "right") - 1
        new = np.concatenate([[True], (np.diff(hits) != 1) | (np.diff(part) != 0)])[:len(hits)]
        first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(hits)])
        shift = np.array([r[2] for r in rows])[part] - begin[part]
        return pd.DataFrame({"row": np.array([r[1] for r in rows])[part[first]], "begin": (hits + shift)[first],
                             "end": (hits + shift)[last] + LENGTH}).astype("int64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, rows, size = Hashes(), [], 0
        for batch in batches:
            for r in zip(batch["anchor"], batch["row"], batch["first"], batch["data"]):
                if size >= SORTED and r[0] != rows[-1][0]:
                    yield sort(rows, hashes)
                    rows, size = [], 0
                rows.append(r)
                size += len(r[3]) - LENGTH + 1
        if rows:
            yield sort(rows, hashes)

    return (contexts.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "row", "first", "data")
            .mapInPandas(run, "row long, begin long, end long"))


def counted(contexts: DataFrame) -> DataFrame:
    """Repeated strings (row, begin, end) among ``contexts`` (row, first, data), however many share an anchor."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch[at:at + 256]
                count = part["data"].map(len).to_numpy() - LENGTH + 1
                digests = [hashlib.blake2b(data[k:k + LENGTH], digest_size=16).digest()
                           for data, n in zip(part["data"], count.tolist()) for k in range(n)]
                place = np.arange(len(digests)) - np.repeat(np.cumsum(count) - count, count)
                yield pd.DataFrame({"digest": digests, "row": np.repeat(part["row"].to_numpy(), count),
                                    "begin": np.repeat(part["first"].to_numpy(), count) + place})

    strings = contexts.select("row", "first", "data").mapInPandas(run, "digest binary, row long, begin long")
    repeated = saved(strings.groupBy("digest").count().where("count > 1").select("digest"), "repeated_text")
    order = F.dense_rank().over(Window.partitionBy("row").orderBy("begin"))
    return (strings.join(repeated, "digest", "left_semi").withColumn("run", F.col("begin") - order)
            .groupBy("row", "run").agg(F.min("begin").alias("begin"), (F.max("begin") + LENGTH).alias("end"))
            .drop("run"))


def remove(docs: DataFrame) -> DataFrame:
    """What is left of every row of ``docs`` (doc_id, text) without its repeated strings.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 and kept (the remaining
    bytes). A null text is empty. Of repeated rows, every copy loses its repeated strings, and texts of under
    400 bytes stay whole. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))
    found = saved(anchors(docs.select("row", "text")), "repeated_text")
    # one occurrence stands for all of a context, so a passage in every document shrinks before it travels
    kinds = saved(found.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("times"), *[F.first(c).alias(c) for c in ("row", "first", "last")]), "repeated_text")
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1")
    marked = kinds.select("anchor", "row", "first", "last").join(several, "anchor")
    whole = found.join(kinds.where("times > 1").select("anchor", "context"), ["anchor", "context"]).select(
        "row", F.col("first").alias("begin"), (F.col("last") + LENGTH).alias("end"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, text, wanted in zip(batch["row"], batch["text"], batch["wanted"]):
                raw = _bytes(text)
                out += [(w["anchor"], row, w["first"], raw[w["first"]:w["last"] + LENGTH], w["crowded"]) for w in wanted]
            yield pd.DataFrame(out, columns=["anchor", "row", "first", "data", "crowded"], dtype=object)

    crowded = F.col("contexts") > CROWDED
    wanted = marked.groupBy("row").agg(
        F.collect_list(F.struct("anchor", "first", "last", crowded.alias("crowded"))).alias("wanted"))
    contexts = docs.join(wanted, "row").select("row", "text", "wanted").mapInPandas(
        cut, "anchor long, row long, first long, data binary, crowded boolean")
    if several.where(crowded).isEmpty():
        repeats = whole.union(borders(contexts))
    else:
        contexts = saved(contexts, "repeated_text")
        repeats = whole.union(borders(contexts.where("not crowded"))).union(counted(contexts.where("crowded")))
    spans = repeats.groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["spans"]):
                raw, kept, at, n, end = _bytes(text), [], 0, 0, -1
                for begin, stop in sorted((s["begin"], s["end"]) for s in (found if found is not None else ())):
                    n += begin > end
                    kept.append(raw[at:max(begin, at)])
                    at = end = max(at, stop)
                kept = b"".join(kept) + raw[at:]
                rows.append((None if pd.isna(doc_id) else int(doc_id), len(raw), len(raw) - len(kept), n,
                             hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                               dtype=object)

    return docs.join(spans, "row", "left").select("doc_id", "text", "spans").mapInPandas(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all documents lose when strings of 400 repeated bytes are removed."""
    return remove(documents(spark, tables_dir)).drop("kept")

"""Link near-duplicate documents by an exact Jaccard join of their word shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least
0.75. The join works on parity sketches:

1. Each set is folded into a sketch: a shingle's hash is XORed into one of many cells. A shingle
   that only one of two documents has changes one cell at most, so the number of cells that differ
   never exceeds the symmetric difference of the sets.
2. Sizes are put in bands that share a number of cells. Linked sets differ in at most a third of
   the smaller set, so by the pigeonhole principle they agree in one of that many plus one cells.
   Each set offers its rarest ones, as common cells come from passages that many documents share.
3. Sets that offer the same cell are compared by their shingles. Copies that form large groups meet
   through the most typical member, so a group needs as many comparisons as it has members. Only
   sets that this leaves apart are compared with each other, after a second look at their sketches.

Equal sets count as one throughout, and no step lists all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import documents, numbered, saved

WORDS = 5
#: Links need ``SHARE`` % of the union in common, so sets differ in at most a third of the smaller.
SHARE = 75
BAND = 64
#: Counters that tell rare cells from common ones; cells share counters, which only affects speed.
COUNTERS, CHUNKS = 1 << 18, 4
#: Fewest bits of the sketch that screens comparisons, and sets compared in one go.
BITS, BLOCK = 1024, 1000
#: Logarithm of a ratio just above 4/3, the most by which the sizes of linked sets differ.
SIZE_STEP = 0.29
#: Up to this many documents (16 bytes each) are looked up by broadcast.
BROADCAST_ROWS = 1_000_000
#: Bits of a cell that are sent. Zeros at the end compress well; cells that become equal only cost a comparison.
SENT = np.uint64(2 ** 64 - 2 ** 16)
ODD = np.uint64(0x9E3779B97F4A7C15)
PLACES = np.cumprod(np.full(WORDS, 0xD6E8FEB86659FD93, np.uint64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """The sorted 64-bit hashes of each text's shingles; ASCII capitals count as small letters.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            yield np.zeros(0, np.uint64)
            continue
        hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
        n = min(WORDS, len(words))
        total = np.full(len(words) - n + 1, n, np.uint64)
        for k in range(n):
            total += hashes[k:len(hashes) - n + 1 + k] * PLACES[k]
        yield np.unique(_mix(total))


def set_id(shingles: np.ndarray) -> int:
    """One number for the whole set, the same for equal sets."""
    return int(_mix(shingles * ODD + np.uint64(len(shingles))).sum().astype(np.int64))


def bands(size: int) -> list[int]:
    """The band of a set, and the next one if sets there can link with it."""
    band = 0
    while BAND ** (band + 1) <= size:
        band += 1
    return [band, band + 1] if 100 * size >= SHARE * BAND ** (band + 1) else [band]


def cells(shingles: np.ndarray, band: int) -> np.ndarray:
    """The non-empty cells of a set's parity sketch, each as one number."""
    n = 2 * BAND ** (band + 1)
    cell = (shingles & np.uint64(n - 1))
    order = np.argsort(cell)
    cell = cell[order]
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    parity = np.bitwise_xor.reduceat(shingles[order], starts)
    return _mix(parity * ODD + (cell[starts] * np.uint64(64) + np.uint64(band)))


def offered(shingles: np.ndarray, band: int, counters: np.ndarray) -> tuple[np.ndarray, int]:
    """The rarest cells that a set must offer in a band, and how common they are.

    Empty cells come last in the common order; a set offers them only if it has too few others.
    """
    need, found = len(shingles) // 3 + 1, cells(shingles, band)
    uses = counters[found >> np.uint64(46)]
    best = np.lexsort((found, uses))[:need]
    common = int(uses[best].mean())
    found = found[best]
    if len(found) < need:
        n = 2 * BAND ** (band + 1)
        first = np.arange(min(n, need + len(shingles))).astype(np.uint64)  # enough of these are empty
        empty = np.setdiff1d(first, shingles & np.uint64(n - 1))[:need - len(found)]
        found = np.append(found, _mix(empty * np.uint64(64) + np.uint64(band)))
    return found, common


def sketch(shingles: np.ndarray) -> bytes:
    """The parity of each of some bits, a power of two above the number of shingles."""
    bits = max(BITS, 1 << len(shingles).bit_length())
    found = np.bincount((shingles >> np.uint64(20) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(found.astype(np.uint8)).tobytes()


def folded(bits: bytes, length: int) -> np.ndarray:
    """A sketch folded to a shorter length in bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, length // 8), axis=0)


def may_link(a: bytes, b: bytes, size_a: int, size_b: int) -> bool:
    """False if sizes or sketches rule a link out.

    The longer sketch is folded to the length of the other. Bits that then differ are at most the
    symmetric difference, which for linked sets is at most a seventh of the sum of their sizes.
    """
    if 100 * min(size_a, size_b) < SHARE * max(size_a, size_b):
        return False
    length = min(len(a), len(b))
    return 7 * int(np.bitwise_count(folded(a, length) ^ folded(b, length)).sum()) <= size_a + size_b


DESCRIBED = "doc_id long, n_shingles long, set_id long, bits binary, part int, chunk int, counts binary"


def described(docs: DataFrame) -> DataFrame:
    """Two kinds of rows from one reading of ``docs``.

    Each document gives doc_id, n_shingles, set_id and a bit sketch (the last two null without
    shingles). Each task also gives its counts of cells, in chunks, for :func:`cell_counts`.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, columns = np.zeros(COUNTERS, np.int64), [c.split()[0] for c in DESCRIBED.split(", ")]
        for batch in batches:
            rows, found = [], [np.zeros(0, np.uint64)]
            for doc_id, s in zip(batch["doc_id"], shingle_sets(batch["text"])):
                rows.append((None if pd.isna(doc_id) else int(doc_id), len(s),
                             *((set_id(s), sketch(s)) if len(s) else (None, None)),
                             None, None, None))
                found += [cells(s, b) >> np.uint64(46) for b in bands(len(s)) if len(s)]
            total += np.bincount(np.concatenate(found).astype(np.int64), minlength=COUNTERS)
            yield pd.DataFrame(rows, columns=columns, dtype=object)
        part = TaskContext.get().partitionId() // 1000
        yield pd.DataFrame([(*[None] * 4, part, k, c.tobytes()) for k, c in enumerate(
            np.split(total.astype("<u4"), CHUNKS))], columns=columns, dtype=object)
    return docs.mapInPandas(run, DESCRIBED)


def cell_counts(counts: DataFrame) -> np.ndarray:
    """How many documents use each counter's cells, summed over all tasks.

    The sum takes two steps, so no task holds the counts of many others at once.
    """
    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, "<u4").astype(np.int64) for c in group["counts"])
        return pd.DataFrame([(group["part"][0], group["chunk"][0], np.minimum(total, 2 ** 32 - 1).astype("<u4").tobytes())],
                            columns=["part", "chunk", "counts"], dtype=object)

    schema = "part int, chunk int, counts binary"
    parts = counts.groupBy("part", "chunk").applyInPandas(add, schema)
    whole = parts.groupBy("chunk").applyInPandas(add, schema).collect()
    return np.concatenate([np.zeros(0, "<u4"), *[np.frombuffer(r.counts, "<u4") for r in sorted(whole, key=lambda r: r.chunk)]])


def meetings(docs: DataFrame, counters: np.ndarray) -> DataFrame:
    """Sets that offer the same cell: meeting, set_id, hub and members.

    A meeting is named by who takes part, so cells that bring the same sets together count once. The
    hub is the member whose cells are the most common, which is the one most like the others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counters)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # copies within a task offer their cells once
        for batch in batches:
            out = []
            for s in shingle_sets(batch["text"]):
                if not len(s) or (name := set_id(s)) in seen:
                    continue
                seen.add(name)
                for band in bands(len(s)):
                    found, common = offered(s, band, shared.value)
                    out.append(((found & SENT).astype(np.int64), np.full(len(found), name), np.full(len(found), common)))
                if len(out) >= 2000:
                    yield pd.DataFrame(dict(zip(("cell", "set_id", "common"), map(np.concatenate, zip(*out)))))
                    out = []
            if out:
                yield pd.DataFrame(dict(zip(("cell", "set_id", "common"), map(np.concatenate, zip(*out)))))

    offers = docs.select("text").mapInPandas(run, "cell long, set_id long, common long")
    together = Window.partitionBy("cell")
    return (offers.withColumn("hub", F.max(F.struct("common", "set_id")).over(together)["set_id"])
            .withColumn("other", F.min("set_id").over(together) != F.max("set_id").over(together)).where("other")
            .distinct()
            .withColumn("members", F.count(F.lit(1)).over(together))
            .withColumn("meeting", F.xxhash64("members", F.bit_xor(F.xxhash64("set_id")).over(together)))
            .select("meeting", "set_id", "hub", "members").distinct())


def screened(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (a, b) that sizes and sketches allow to link."""
    @F.pandas_udf("boolean")
    def test(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        return pd.Series([may_link(*x) for x in zip(a, b, size_a, size_b)], dtype=bool)

    one, two = (sketches.select(F.col("set_id").alias(x), F.col("size").alias(f"_size_{x}"),
                                F.col("bits").alias(f"_{x}")) for x in "ab")
    close = 100 * F.least("_size_a", "_size_b") >= SHARE * F.greatest("_size_a", "_size_b")
    return (pairs.join(two, "b").join(one, "a").where(close)
            .where(test("_a", "_b", "_size_a", "_size_b")).select("a", "b"))


def verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose sets really link, by the shingles of one document each."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(name, s.tobytes()) for name, s in zip(batch["set_id"], shingle_sets(batch["text"]))
                    if len(s) and set_id(s) == name]  # rows that repeat an id may hold another text
            yield pd.DataFrame(rows, columns=["set_id", "shingles"], dtype=object)

    @F.pandas_udf("boolean")
    def link(a: pd.Series, b: pd.Series) -> pd.Series:
        def test(x: bytes, y: bytes) -> bool:
            both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
            common = int((both[1:] == both[:-1]).sum())
            return 100 * common >= SHARE * (len(both) - common)
        return pd.Series([test(x, y) for x, y in zip(a, b)], dtype=bool)

    pairs = saved(pairs, "near_duplicates")
    named = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    first = saved(sets.join(named, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "near_duplicates")
    if first.count() <= BROADCAST_ROWS:  # beyond that, the texts are shuffled to their sets
        first = F.broadcast(first)
    content = saved(docs.join(first, "doc_id").select("set_id", "text").mapInPandas(
        read, "set_id long, shingles binary"), "near_duplicates").dropDuplicates(["set_id"])
    one, two = (content.select(F.col("set_id").alias(x), F.col("shingles").alias(f"_{x}")) for x in "ab")
    return saved(pairs.join(two, "b").join(one, "a").where(link("_a", "_b")).select("a", "b"), "near_duplicates")


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): node and component, its smallest node.

    Every round takes the smallest label around each node and then the label of that label, so long
    chains shrink fast. Labels are tables in the shared folder, never in one place.
    """
    both = saved(links.union(links.select("b", "a")).distinct(), "components")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("mid"))
        jump = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        moved = saved(lower.join(jump, "mid", "left").select(
            "node", F.coalesce(F.least("mid", "far"), "mid").alias("component"), "old"), "components")
        labels = moved.drop("old")
        if moved.where("component <> old").isEmpty():
            return labels


def left_apart(met: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) that met but are in different groups so far, if sizes and sketches allow a link.

    A member is settled if those of about its size are all in its group. The others are compared in
    blocks of bounded size, whatever the size of the meeting.
    """
    grouped = (met.where("members > 2").join(groups, met["set_id"] == groups["node"], "left")
               .join(sketches.select("set_id", F.floor(F.log("size") / SIZE_STEP).alias("scale")), "set_id")
               .select("meeting", "set_id", "members", "scale", F.coalesce("component", "set_id").alias("component")))
    open_ = (grouped.select("meeting", "component", F.explode(F.sequence(F.col("scale") - 1, F.col("scale") + 1)).alias("scale"))
             .groupBy("meeting", "scale").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("meeting", "scale"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    dealt = (grouped.join(open_, ["meeting", "scale"]).join(sketches.select("set_id", "size", "bits"), "set_id")
             .withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .groupBy("meeting", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
             .agg(F.collect_list("set_id").alias("ids"), F.collect_list("component").alias("groups"),
                  F.collect_list("size").alias("sizes"), F.collect_list("bits").alias("bits")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs: set[tuple[int, int]] = set()
            for ids, group, sizes, bits in zip(batch["ids"], batch["groups"], batch["sizes"], batch["bits"]):
                ids, group, sizes = map(np.asarray, (ids, group, sizes))
                lengths = np.array([len(x) for x in bits])
                for length in np.unique(lengths):  # sets that link have sketches of equal or double length
                    rows = np.flatnonzero(lengths == length)
                    own = len(rows)
                    rows = np.append(rows, np.flatnonzero(lengths == 2 * length))
                    short = np.array([folded(bits[k], length) for k in rows])
                    for k, row in enumerate(rows[:own]):
                        far = np.flatnonzero(group[rows[k + 1:]] != group[row]) + k + 1
                        differ = np.bitwise_count(short[far] ^ short[k]).sum(axis=1, dtype=np.int64)
                        far = rows[far[7 * differ <= sizes[rows[far]] + sizes[row]]]
                        close = 100 * np.minimum(sizes[far], sizes[row]) >= SHARE * np.maximum(sizes[far], sizes[row])
                        pairs |= {(min(ids[row], x), max(ids[row], x)) for x in ids[far[close]]}
            yield pd.DataFrame(sorted(pairs), columns=["a", "b"]).astype("int64")
    return dealt.select("ids", "groups", "sizes", "bits").mapInPandas(run, "a long, b long").distinct()


def link(docs: DataFrame) -> DataFrame:
    """Group every row of ``docs`` (doc_id, text) with its near-duplicates.

    Returns doc_id, n_shingles and component_id: the smallest doc_id that links lead to, itself
    included. A null text or one without words has no shingles and links with nothing. Rows with a null
    doc_id are left out of the search and have no component. Repeated rows fall in one group.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    searched = docs.where(F.col("doc_id").isNotNull())
    seen = saved(described(docs), "near_duplicates")
    sets = seen.where("chunk is null").select("doc_id", "n_shingles", "set_id")
    met = saved(meetings(searched, cell_counts(seen.where("chunk is not null").select("part", "chunk", "counts"))),
                "near_duplicates")
    sketches = saved(seen.join(met.select("set_id").distinct(), "set_id").groupBy("set_id").agg(
        F.first("n_shingles").alias("size"), F.first("bits").alias("bits")), "near_duplicates")
    stars = met.where("set_id <> hub").select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct()
    links = verified(screened(stars, sketches), searched, sets)
    more = verified(left_apart(met, components(links), sketches), searched, sets)
    groups = components(links.union(more))
    placed = (sets.join(groups, sets["set_id"] == groups["node"], "left")
              .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("_group")))
    smallest = placed.groupBy("_group").agg(F.min("doc_id").alias("_first"))
    return placed.join(smallest, "_group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("_first", "doc_id")).alias("component_id"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with the smallest doc_id.

    Columns stay as they are. Rows without a word or a doc_id are nobody's copy and stay. Rows that
    share a doc_id are told apart: those with other texts stay, and of equal ones one does.
    """
    named = docs.where("doc_id is not null")
    if not named.groupBy("doc_id").count().where("count > 1").isEmpty():
        rows = numbered(named.select(F.lit(0).alias("all"), "doc_id", F.xxhash64("text").alias("hash"),
                                     F.struct("*").alias("row")), "all", ["doc_id", "hash"])
        alone = rows.select(F.col("at").alias("doc_id"), "row.text", "row")
        return (without_copies(alone).select("row.*")
                .unionByName(docs.where("doc_id is null")))
    linked = saved(link(docs), "near_duplicates")
    copies = linked.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy"))
    if copies.count() <= BROADCAST_ROWS:
        copies = F.broadcast(copies)
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their groups of near-duplicates."""
    return link(documents(spark, tables_dir))

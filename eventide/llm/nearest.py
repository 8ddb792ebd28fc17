"""Find the nearest neighbours of many query vectors through balanced posting lists.

A bounded sample is halved again and again at the median until its cells are small: their means are
the centres of lists of near-equal length. Every vector goes to its nearest list, and one near a
boundary also to the lists on the other side. Centres are found through a graph that links each
to its neighbours and is small enough for every task. A query visits the lists whose centre is not
much farther than the nearest one; how much is measured on the sample, so that the share of true
neighbours found reaches a target. Distances within a list are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import saved, small_batches
from eventide.llm.vectors import holds_numbers, matrix, usable

#: Vectors a list should hold, and the most lists: all tasks hold their centres.
LIST_ROWS, MOST_LISTS = 512, 1 << 14
#: The sample holds at most so many numbers, and so many vectors for each list.
SAMPLE_NUMBERS, ROWS_PER_CENTRE = 1 << 23, 16
LINKS = 24
#: Rounds that even out the lists, and what a list of average length weighs against the vectors' variance.
ROUNDS, BALANCE = 8, 0.05
#: A vector is copied to lists whose centre is at most so much farther than its nearest one.
BOUNDARY, MOST_COPIES = 1.01, 3
#: Share of true neighbours that the pruning must find on the sample, with so many trial queries.
RECALL, TRIALS = 0.97, 512
#: Vectors are compared in blocks: so many numbers of a list against so many queries.
BLOCK_NUMBERS, BLOCK_QUERIES = 1 << 18, 256


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def balanced_cells(x: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Halve the rows of ``x`` at the median between two centres until there are ``n_cells`` groups."""
    cells, rng = [np.arange(len(x))], np.random.default_rng(0)
    while len(cells) < n_cells:
        halves = []
        for cell in cells:
            own = x[cell]
            a, b = own[rng.choice(len(cell), 2, replace=False)]
            for _ in range(4):
                order = np.argsort(own @ (b - a), kind="stable")
                a, b = own[order[:len(cell) // 2]].mean(0), own[order[len(cell) // 2:]].mean(0)
            halves += [cell[order[:len(cell) // 2]], cell[order[len(cell) // 2:]]]
        cells = halves
    return cells


@dataclass
class Centres:
    """List centres, a graph between them, and how far a query looks beyond its nearest one."""

    points: np.ndarray
    links: np.ndarray
    reach: float = 1.0

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> Centres:
        points = np.stack([sample[cell].mean(0) for cell in balanced_cells(sample, n_lists)])
        size, spread = np.ones(n_lists), sample.var(0).sum()
        for _ in range(ROUNDS):
            place = np.concatenate([(squares(sample[s:s + 1024], points) + spread * BALANCE * size).argmin(1)
                                    for s in range(0, len(sample), 1024)])
            counts = np.bincount(place, minlength=n_lists)
            size = (size + counts * n_lists / len(sample)) / 2
            order = np.argsort(place, kind="stable")
            full = np.flatnonzero(counts)
            points[full] = np.add.reduceat(sample[order], (np.cumsum(counts) - counts)[full]) / counts[full, None]
        links = []
        for start in range(0, len(points), 1024):
            near = squares(points[start:start + 1024], points)
            k = min(LINKS, len(points) - 1)
            links.append(np.argpartition(near, k, 1)[:, :k + 1])
        return cls(points, np.concatenate(links))

    def distances(self, x: np.ndarray, reach: float, most: int | None = None) -> np.ndarray:
        """Distances of the rows of ``x`` to the centres met on a walk over the graph, else infinity.

        The walk starts from centres spread over all cells and goes on from every centre within
        ``reach`` times the nearest distance so far; with ``most``, only from so many of the nearest.
        """
        n = len(self.points)
        found, done = np.full((len(x), n), np.inf), np.zeros((len(x), n), bool)
        spread = np.arange(0, n, max(1, int(n ** 0.5) // 2))  # the cells' order follows their place
        found[:, spread] = np.sqrt(squares(x, self.points[spread]))
        while True:
            limit = found.min(1) * reach
            if most and most < n:
                limit = np.minimum(limit, np.partition(found, most - 1, 1)[:, most - 1])
            row, centre = np.nonzero((found <= limit[:, None]) & ~done)
            if not len(row):
                return found
            done[row, centre] = True
            met = np.zeros_like(done)
            met[np.repeat(row, self.links.shape[1]), self.links[centre].ravel()] = True
            row, centre = np.nonzero(met & np.isinf(found))
            found[row, centre] = np.sqrt(((x[row] - self.points[centre]) ** 2).sum(1))

    def places(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists that hold each row of ``x``, as pairs of row and list."""
        found = self.distances(x, BOUNDARY, 2 * MOST_COPIES)
        order = np.argsort(found, 1, kind="stable")[:, :MOST_COPIES]
        near = np.take_along_axis(found, order, 1)
        row, k = np.nonzero(near <= near[:, :1] * BOUNDARY)
        return row, order[row, k]

    def visits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists that each row of ``x`` must search."""
        found = self.distances(x, self.reach)
        return np.nonzero(found <= found.min(1)[:, None] * self.reach)

    def measure_reach(self, sample: np.ndarray, k: int) -> None:
        """Set the reach at which the target share of the sample's true neighbours is found."""
        trials = np.linspace(0, len(sample) - 1, min(TRIALS, len(sample))).astype(int)
        near = np.empty((len(trials), min(k, len(sample) - 1)), int)
        for i, trial in enumerate(trials):
            apart = squares(sample[trial:trial + 1], sample)[0]
            apart[trial] = np.inf
            near[i] = np.argsort(apart)[:near.shape[1]]
        to_centres = np.sqrt(squares(sample[trials], self.points))
        farther = to_centres / np.maximum(to_centres.min(1), 1e-30)[:, None]
        held = np.full((len(sample), MOST_COPIES), -1)
        for start in range(0, len(sample), 1024):
            row, place = self.places(sample[start:start + 1024])
            slot = np.arange(len(row)) - np.searchsorted(row, row)
            held[start + row, slot] = place
        lists = held[near]
        needed = np.where(lists >= 0, np.take_along_axis(farther, np.maximum(lists, 0).reshape(len(trials), -1), 1)
                          .reshape(lists.shape), np.inf).min(2)
        if needed.size:
            self.reach = float(np.quantile(needed, RECALL)) * (1 + 1e-9)


@dataclass
class Index:
    """Posting lists (list, vec_id, embedding) of a table, and their centres."""

    centres: Centres | None
    postings: DataFrame
    d: int


def dealt(rows: DataFrame, choose: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], d: int,
          n_lists: int) -> DataFrame:
    """Each vector once for every list that ``choose`` names for it."""
    at_once = max(64, (1 << 22) // n_lists)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.slice(start, at_once)
                row, place = choose(matrix(part.column("embedding"), d))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place, pa.int32()), *part.take(pa.array(row)).columns], ["list", *part.schema.names])

    kind = rows.schema["embedding"].dataType.simpleString()
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        deal, f"list int, vec_id long, embedding {kind}")


def index(rows: DataFrame, k: int = 10) -> Index:
    """Deal the vectors of ``rows`` (vec_id, embedding) into balanced posting lists, fit for ``k`` neighbours.

    Of equal vectors, the ``k + 1`` with the smallest vec_id are kept: no other can be among the
    ``k`` nearest of anything, since ties go to the smaller vec_id. Everything else is indexed.
    """
    nonzero = F.exists("embedding", lambda x: x != 0)
    vectors, d, n = usable(rows.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & nonzero))
    if not n:
        return Index(None, vectors.withColumn("list", F.lit(0)), 0)
    most = SAMPLE_NUMBERS // d
    share = int(min(1.0, most / n) * (1 << 30))
    chosen = vectors.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(1 << 30)) < share)
    sample = matrix(chosen.select("embedding").limit(most).toArrow().column("embedding").combine_chunks(), d)
    wanted = min(n // LIST_ROWS, len(sample) // ROWS_PER_CENTRE, MOST_LISTS)
    centres = Centres.fit(sample, 1 << max(0, wanted.bit_length() - 1))
    centres.measure_reach(sample, k)

    copy = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = vectors.withColumn("_copy", F.row_number().over(copy)).where(F.col("_copy") <= k + 1).drop("_copy")
    return Index(centres, saved(dealt(distinct, centres.places, d, len(centres.points)), "postings"), d)


def in_blocks(rows: DataFrame, most: int, name: str) -> tuple[DataFrame, DataFrame]:
    """Gather each list's rows into arrays of about ``most``; also the number of arrays of each list."""
    parts = rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / most).alias("parts"))
    part = F.pmod(F.xxhash64("_row"), F.col("parts"))
    blocks = (rows.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(parts), "list")
              .groupBy("list", part.alias("part")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias(name)))
    return blocks, parts


def closest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vec_id and distance of at least the ``k`` nearest vectors of each query, its own id left out."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    near = squares(queries, vectors)
    near[query_ids[:, None] == ids] = np.inf
    best = np.minimum.reduceat(near, np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)), 1)  # one column an id
    limit = np.partition(best, k - 1, 1)[:, k - 1] if best.shape[1] > k else np.full(len(queries), np.inf)
    # products round; what might belong to the nearest is measured again by differences
    slack = 1e-12 * ((queries ** 2).sum(1) + (vectors ** 2).sum(1).max())
    row, at = np.nonzero((near <= (limit + slack)[:, None]) & np.isfinite(near))
    return query_ids[row], ids[at], np.sqrt(((queries[row] - vectors[at]) ** 2).sum(1))


def search(found: Index, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest indexed vectors of each row of ``queries`` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double precision;
    ties go to the smaller vec_id. A vector is no neighbour of its own id. Rows that repeat a vec_id
    count as one with several vectors, of which the nearest decides. Rows with a null vec_id and
    vectors that are null, zero, of another length or hold null or non-finite entries take no part.
    """
    spark, d = queries.sparkSession, found.d
    if found.centres is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    small_batches(spark)
    nonzero = F.exists("embedding", lambda x: x != 0)
    asked = queries.where(holds_numbers() & (F.size("embedding") == d) & nonzero & F.col("vec_id").isNotNull())
    visits = saved(dealt(asked, found.centres.visits, d, len(found.centres.points)), "visits")
    rows, parts = in_blocks(found.postings, max(256, BLOCK_NUMBERS // d), "rows")
    asking, _ = in_blocks(visits, BLOCK_QUERIES, "queries")
    # a long list has several blocks, and each of them meets all queries of the list
    meetings = (asking.select("list", "queries").join(F.broadcast(parts), "list")
                .select("list", "queries", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
                .join(rows, ["list", "part"]).select("queries", "rows"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                sides = [batch.column(name)[i].values for name in ("queries", "rows")]
                pairs = closest(*[x for side in sides for x in (
                    side.field("vec_id").to_numpy(), matrix(side.field("embedding"), d))], k)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, pairs)), ["query_id", "vec_id", "score"])

    pairs = meetings.mapInArrow(compare, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return search(index(rows), rows.where(F.col("vec_id") % 100 == 0))

"""Whiten embedding vectors: project them on their principal components, each scaled to variance 1.

Mixed-precision refinement: Spark adds up the covariance, and the driver takes its eigenvectors
in single precision, which is fast, then corrects them by Ogita-Aishima iterations, which need only
matrix products in higher precision and double the correct digits each time. Eigenvalues too close
to be told apart at some step are separated by solving the small problem on their vectors alone.
The driver only holds matrices of the vectors' length squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import saved
from eventide.llm.vectors import matrix, usable

#: Entries are counted in steps of 1/1024, from an offset; beyond 2**30 they count as 2**30.
STEP, OFFSET, LARGEST = 1024, 100_000, 2.0 ** 30
#: Sums travel in rows of so many numbers.
WIDTH = 64


def whole_numbers(column: pa.Array, d: int) -> np.ndarray:
    """The entries of the vectors as whole numbers."""
    entries = np.clip(matrix(column, d), -LARGEST, LARGEST)
    return np.floor(STEP * entries).astype(np.int64) + OFFSET


def added(rows: DataFrame, measure: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """Add up an array that ``measure`` makes of each batch of vectors: within tasks, then by Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(batch.column("embedding")).ravel()
                total = part if total is None else total + part
        if total is not None:
            lines = np.pad(total, (0, -len(total) % WIDTH)).reshape(-1, WIDTH)
            yield pa.RecordBatch.from_pydict({"line": np.arange(len(lines)), "sums": lines.tolist()})

    lines = rows.select("embedding").mapInArrow(partial, f"line long, sums array<{kind}>")
    total = lines.groupBy("line").agg(F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(WIDTH)]).alias("sums"))
    return np.array([x for line in sorted(total.collect()) for x in line["sums"]])


def separated(a: np.ndarray, x: np.ndarray, values: np.ndarray, margin: float) -> np.ndarray:
    """Turn the vectors of eigenvalues that lie within ``margin`` of each other to solve ``a`` among them."""
    order = np.argsort(-values)
    for cluster in np.split(order, np.flatnonzero(-np.diff(values[order]) > margin) + 1):
        if len(cluster) > 1:
            own = x[:, cluster]
            # without their common part, the small differences keep all their digits
            rest = own.T @ (a @ own - own * values[cluster].mean())
            x[:, cluster] = own @ np.linalg.eigh(((rest + rest.T) / 2).astype(np.float64))[1][:, ::-1]
    return x


def principal(covariance: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit vectors as columns, to double precision."""
    a = covariance.astype(np.longdouble)
    scale = np.abs(a).max() or np.longdouble(1)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    size, unit = np.linalg.norm(a.astype(float)), np.eye(len(a))
    for _ in range(steps):
        off_unit = unit - x.T @ x
        turned = x.T @ (a @ x)
        values = np.diag(turned) / (1 - np.diag(off_unit))
        rest = turned - np.diag(values)
        margin = 2 * (np.linalg.norm(rest.astype(float)) + size * np.linalg.norm(off_unit.astype(float)))
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= margin
        change = np.where(near, off_unit / 2, (turned + values * off_unit) / np.where(near, 1, gaps))
        x = x + x @ change
        if near.sum() > len(a):
            x = separated(a, x, values, margin)
        elif np.abs(change).max() < 1e-17:
            break
    for _ in range(2):
        x = x @ (3 * unit - x.T @ x) / 2  # right angles and unit length once more
    values = np.diag(x.T @ (a @ x))
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    x = x * np.where(x[np.abs(x).argmax(0), range(len(a))] < 0, -1, 1)  # the same signs in every run
    return (values[order] * scale).astype(np.float64), x.astype(np.float64)


def whiten(rows: DataFrame, components: int = 8) -> DataFrame:
    """Whiten the vectors of ``rows`` (vec_id, embedding) along their strongest components.

    Each entry c counts as the whole number floor(1024 c) + 100000. Returns one row per vector and
    component: vec_id, component (from 1), n (vectors used), deviation (exact sum over dimensions of
    the squares of n times the entry minus the dimension's sum; null if beyond a long), whitened,
    explained (the component's share of the variance) and identity_error (largest distance of the
    whitened vectors' covariance, measured over all of them, from the identity).

    Vectors that are null or hold null or non-finite entries are left out; zero vectors stay, and
    repeated rows count as often as they occur. A component without variance has null in
    ``whitened`` and counts for no error. A table without usable vectors gives no rows.
    """
    vectors, d, n = usable(rows.select("vec_id", "embedding"))
    spark, columns = rows.sparkSession, "vec_id long, deviation long, whitened array<double>"
    if not n:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    sums = added(vectors, lambda column: whole_numbers(column, d).sum(0), "long")[:d]
    middle = sums // n  # whole numbers around it are small, so their products add up exactly

    def products(column: pa.Array) -> np.ndarray:
        centred = (whole_numbers(column, d) - middle).astype(np.float64)
        return centred.T @ centred

    rest = (sums - n * middle).astype(np.longdouble) / n
    covariance = added(vectors, products, "double")[:d * d].reshape(d, d) / np.longdouble(n) - np.outer(rest, rest)
    values, directions = principal(covariance)
    total, k = float(np.trace(covariance)), min(components, d)
    varied = values[:k] > 1e-13 * max(total, 0)
    scaled = directions[:, :k] / np.sqrt(np.where(varied, values[:k], 1))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_numbers(batch.column("embedding"), d)
            spread = n * whole - sums
            fits = (spread.astype(np.float64) ** 2).sum(1) < 2.0 ** 63
            projected = ((whole - middle) - rest.astype(np.float64)) @ scaled
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").cast(pa.int64()), pa.array((spread * spread).sum(1), mask=~fits),
                pa.array([[x if ok else None for x, ok in zip(row, varied)] for row in projected.tolist()],
                         pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    done = saved(vectors.mapInArrow(project, columns), "whitening")
    pairs = [(i, j) for i in range(k) for j in range(i + 1) if varied[i] and varied[j]]
    error = done.agg(F.greatest(F.lit(0.0), F.lit(0.0), *[F.abs(F.covar_pop(
        F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - float(i == j)) for i, j in pairs])).first()[0]
    shares = F.array(*[F.lit(float(v / total) if total > 0 else None).cast("double") for v in values[:k]])
    return (done.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
            .select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("_at")).alias("explained"),
                    F.lit(error if pairs else None).cast("double").alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable embeddings, whitened along eight components."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

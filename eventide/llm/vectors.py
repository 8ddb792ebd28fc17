"""What the operators on embedding vectors share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def holds_numbers(column: str = "embedding") -> Column:
    """Whether a vector is neither null nor empty nor holds null, NaN or infinite entries."""
    number = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is greatest
    return F.coalesce((F.size(column) > 0) & number, F.lit(False))


def usable(rows: DataFrame, column: str = "embedding") -> tuple[DataFrame, int, int]:
    """The rows whose vector holds numbers only, their vectors' length, and their count.

    Null vectors and those with null, NaN or infinite entries are left out. One table has vectors
    of one length; should lengths differ, the most frequent one counts (of equals, the greatest).
    """
    found = rows.where(holds_numbers(column))
    top = found.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if top is None:
        return found, 0, 0
    return found.where(F.size(column) == top["d"]), top["d"], top["count"]


def matrix(column: pa.Array, d: int) -> np.ndarray:
    """An Arrow column of lists as rows of a matrix, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, d).astype(np.float64)

"""Pass each numbered row of a feed once, however late or out of order its copies arrive.

A watermark tells copies apart only for a while, and drops late rows with them. Here the numbers
already seen are kept as intervals: rows are dealt by the block their number falls in, and a block
whose numbers have all arrived is a single interval, so state grows by a few bytes for thousands of
rows and no row is ever dropped for its time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

#: Numbers in a block. Blocks are the keys of the state. Each one costs a call, which takes as long as thousands of
#: rows, so a block is wide enough to be worth it also where a feed leaves gaps between its numbers.
BLOCK = 1 << 20


def unseen(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the ``numbers`` lie in none of the sorted intervals (both ends included)."""
    at = np.searchsorted(starts, numbers, "right") - 1
    return ~((at >= 0) & (numbers <= np.append(ends, 0)[at]))


def with_numbers(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals after new ``numbers`` have been added; neighbours become one."""
    starts, ends = np.sort(np.append(starts, numbers)), np.sort(np.append(ends, numbers))
    gap = starts[1:] > ends[:-1] + 1
    return starts[np.append(True, gap)], ends[np.append(gap, True)]


class Once(StatefulProcessor):
    """Passes the rows of one block whose number is new."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "starts binary, ends binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        starts, ends = (np.frombuffer(x, "<i8") for x in self.seen.get() or (b"", b""))
        for pdf in rows:
            pdf = pdf.drop_duplicates("seq")
            new = pdf[unseen(pdf["seq"].to_numpy(np.int64), starts, ends)]
            if len(new):
                starts, ends = with_numbers(new["seq"].to_numpy(np.int64), starts, ends)
                yield new.drop(columns="block")
        self.seen.update(tuple(x.astype("<i8").tobytes() for x in (starts, ends)))

    def close(self) -> None:
        pass


def once(rows: DataFrame) -> DataFrame:
    """The streamed ``rows`` without copies: of each ``seq`` the first that arrives. It must not be null."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.withColumn("block", F.floor(F.col("seq") / BLOCK)).groupBy("block").transformWithStateInPandas(
        Once(), schema, "Append", "None")

"""Pack tokenized documents into as few fixed-length sequences as possible.

Best fit is planned over counts, not over documents: Spark counts the pieces of each length,
and the driver runs best-fit decreasing over that histogram, which has at most as many entries
as a sequence has tokens. It places whole runs of equal pieces into whole runs of equal gaps, so
the plan is short for any corpus. Documents then take their planned slots by their rank among the
pieces of the same length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import documents, rank_within, saved

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: The tokenizer's rule for cutting text before merges: contractions, letters, digits, other marks, space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: The fast encoder fails on about a million blanks in a row; texts with this many go to another one.
LONG_BLANK = 100_000
BLANKS = re.compile(r"\s{%d}" % LONG_BLANK)


@cache
def slower(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def byte_bpe(folder: str) -> Callable[[str], bytes]:
    """The 50k byte-level BPE vocabulary in ``folder``, as text -> little-endian 32-bit ids."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})

    def encode(text: str) -> bytes:
        if len(text) > LONG_BLANK and BLANKS.search(text):
            return np.array(slower(folder).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    return encode


def pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize each text, end it with ``end_id``, and cut what exceeds ``capacity``.

    Only the first piece of a cut document is shorter than a full sequence.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = byte_bpe(tokenizer_dir), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                n, start, k = len(ids) // 4, 0, 0
                length = n % capacity or capacity
                while start < n:
                    out.append((doc_id, k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
                    start, length, k = start + length, capacity, k + 1
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, PIECES)


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of piece lengths.

    Returns runs ``(length, first rank, first sequence, pieces per sequence, offset)``: from the
    first rank on, pieces of that length fill consecutive sequences from the given offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of (first sequence, sequences)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank, gap = counts[length], 0, length
        while left:
            while gap < capacity and not gaps.get(gap):
                gap += 1
            per = gap // length
            if gaps.get(gap):
                first, n = gaps[gap].pop()
            else:
                first, n = opened, -(-left // per)
                opened += n
            used = min(n, -(-left // per))
            placed = min(left, used * per)
            runs.append((length, rank, first, per, capacity - gap))
            full, rest = divmod(placed, per)
            for at, many, free in ((first, full, gap - per * length), (first + full, bool(rest), gap - rest * length),
                                   (first + used, n - used, gap)):
                if many and free:
                    gaps.setdefault(free, []).append((at, int(many)))
            left, rank = left - placed, rank + placed
    return runs


def pack(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (tokens of the document before it),
    length, ids_crc32, sequence_id and offset in that sequence, gapless from 0. A null or empty text
    is the closing token alone. Repeated rows are packed each by itself. An empty table gives no
    rows. ``tokenizer_dir`` holds the vocabulary and defaults to the variable TOKENIZER_DIR.
    """
    cut = saved(pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], capacity), "packing")
    counts = dict(map(tuple, cut.groupBy("length").count().collect()))
    runs = best_fit_runs(counts, capacity)
    plan = {length: np.array([r[1:] for r in runs if r[0] == length]) for length in counts}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), int), np.zeros(len(batch), int)
            for length, at in batch.groupby("length").indices.items():
                rank, mine = batch["_rank"].to_numpy()[at], plan[length]
                first, start, per, gap = mine[np.searchsorted(mine[:, 0], rank, "right") - 1].T
                sequence[at] = start + (rank - first) // per
                offset[at] = gap + (rank - first) % per * length
            yield batch.drop(columns="_rank").assign(sequence_id=sequence, offset=offset)

    ranked = rank_within(cut, ["length"], ["doc_id", "piece", "ids_crc32"], "_rank")
    return (ranked.select("doc_id", "piece", "start", "length", "ids_crc32", F.col("_rank").cast("long"))
            .mapInPandas(place, f"{PIECES}, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(documents(spark, tables_dir))

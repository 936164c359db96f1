"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import share_code, write_table
from carelake.llm.tokenize import encoder

CAPACITY = 1024
END_ID = 2
ROWS_AT_ONCE = 512
MEMO_ENTRIES = 600_000


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                  memo_entries: int = MEMO_ENTRIES) -> DataFrame:
    """Tokenize whole texts, end each with `end_id`, and cut what is longer than `capacity`.

    Reads `doc_id` and `text` only; a null text is an empty one. Returns per piece: doc_id, piece
    (from 0), start (the document's ids before it), length, and ids (little-endian unsigned 32-bit).
    All pieces but a document's first are full, so one remainder a document is left to pack. Each
    worker remembers the ids of `memo_entries` words: fewer take less memory and more time.
    """
    share_code(docs.sparkSession)
    tokenizer = os.path.abspath(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, memo_entries).encode
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows, piece, start, ids = [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    all_ids = encode(text or "") + end
                    first = (len(all_ids) // 4 - 1) % capacity + 1
                    cuts = [0, *range(first * 4, len(all_ids) + 1, capacity * 4)]
                    for k in range(len(cuts) - 1):
                        rows.append(row)
                        piece.append(k)
                        start.append(cuts[k] // 4)
                        ids.append(all_ids[cuts[k]:cuts[k + 1]])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of `pieces` a place: adds sequence_id and offset, reads `length` (1 to capacity).

    Best-two-fit: a sequence takes the longest remaining pieces that fit; then its shortest piece
    gives way to two remaining ones if those fill the widened gap more tightly. Equal lengths are
    interchangeable, so the plan is made from the number of pieces of each length, at most
    `capacity` numbers however large the corpus, and a filling that can repeat is planned once with
    its number of repeats. Each piece then finds its place by its rank among those of its length.
    Rows whose length is null or out of range raise an error. An empty table gives an empty one.
    """
    share_code(pieces.sparkSession)
    table = write_table(
        pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    task = F.shiftright("_row", 33)
    per_task = table.groupBy(task.alias("_task"), F.col("length").alias("_length")).agg(F.count("*").alias("_n"))
    per_task = write_table(per_task, "lengths")
    histogram = {r[0]: r[1] for r in per_task.groupBy("_length").agg(F.sum("_n")).collect()}
    if any(k is None or not 1 <= k <= capacity for k in histogram):
        raise ValueError(f"piece lengths must be 1 to {capacity}")
    runs = plan_sequences(histogram, capacity)
    before = Window.partitionBy("_length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.select("_task", "_length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    ranked = table.withColumn("_task", task).withColumn("_length", F.col("length")).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_task", "_length").orderBy("_row")) - 1)
    placed = ranked.join(firsts, ["_task", "_length"]).withColumn(
        "_place", _places(runs)(F.col("_length"), F.col("_rank") + F.col("_first")))
    columns = [c for c in table.columns if c != "_row"]
    return placed.select(*columns, F.col("_place.sequence_id").alias("sequence_id"), F.col("_place.offset").alias("offset"))


def _places(runs: dict[str, np.ndarray]):
    """Look up (length, rank) in the planned runs, a table whose size depends on the capacity only."""

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = length.to_numpy("int64") << 44 | rank.to_numpy("int64")
        run = np.searchsorted(runs["key"], key, side="right") - 1
        return pd.DataFrame({"sequence_id": runs["sequence"][run] + key - runs["key"][run], "offset": runs["offset"][run]})

    return place


def plan_sequences(histogram: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Plan all sequences from the number of pieces of each length.

    Returns runs sorted by key: pieces of one length whose ranks follow each other from the low bits
    of `key` (the length is in the high ones) go to sequences `sequence`, +1, +2 ..., all at `offset`.
    """
    left = np.zeros(capacity + 1, "int64")
    for length, n in histogram.items():
        left[length] = n
    taken = np.zeros(capacity + 1, "int64")
    runs, sequence = [], 0
    while left.any():
        filling = _fill(left.copy(), capacity)
        lengths, uses = np.unique(filling, return_counts=True)
        repeats = int((left[lengths] // uses).min())
        offset = 0
        for length in filling:
            runs.append((length << 44 | int(taken[length]), sequence, offset))
            taken[length] += repeats
            offset += length
        left[lengths] -= uses * repeats
        sequence += repeats
    table = np.array(sorted(runs), "int64").reshape(-1, 3)
    return {"key": table[:, 0], "sequence": table[:, 1], "offset": table[:, 2]}


def _fill(left: np.ndarray, capacity: int) -> list[int]:
    """The lengths of one sequence, best-two-fit; `left` is used up on the way."""
    gap, filling = capacity, []
    while gap and (fits := np.flatnonzero(left[:gap + 1])).size:
        length = int(fits[-1])
        n = min(int(left[length]), gap // length)
        filling += [length] * n
        left[length] -= n
        gap -= n * length
    if gap and filling:
        smallest = filling[-1]
        pair = _tightest_pair(left, gap + smallest)
        if sum(pair) > smallest:
            filling[-1:] = pair
    return filling


def _tightest_pair(left: np.ndarray, room: int) -> tuple[int, ...]:
    """Two remaining lengths with the largest sum up to `room`; () if no two fit."""
    lengths = np.flatnonzero(left[:room])
    if not lengths.size:
        return ()
    other = np.searchsorted(lengths, np.minimum(room - lengths, lengths), side="right") - 1
    alone = (other >= 0) & (lengths[other] == lengths) & (left[lengths] < 2)
    other = other - alone
    sums = np.where(other >= 0, lengths + lengths[other], 0)
    best = int(sums.argmax())
    return (int(lengths[best]), int(lengths[other[best]])) if sums[best] else ()

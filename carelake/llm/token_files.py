"""Compressed token files: interleaved range asymmetric numeral coding with shared frequency tables.

A file is Parquet; each row is a segment of consecutive documents with the frequency table that its
blocks share. A block holds the compressed ids, the coder states from which any reader can start
(its checkpoint), and a checksum. Blocks depend on nothing but the table, so they decode in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.storage import share_code, write_table
from carelake.llm.tokenize import encoder

END_ID = 2
SEGMENT_TOKENS = 1 << 22
BLOCK_TOKENS = 1 << 20
LANES = 2048
MEMO_ENTRIES = 1_000_000  # words whose ids each worker remembers
ROWS_AT_ONCE = 512
LOW = np.uint64(1 << 31)  # a state stays at or above this; a 32-bit word moves when it would leave its range
WORD = np.uint64(32)

FILE_SCHEMA = """task long, segment long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, bits int,
    symbols binary, frequencies binary,
    blocks array<struct<n_tokens: long, states: binary, words: binary, checksum: long>>"""


def frequency_table(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """(bits, symbols, frequencies): the distinct ids and shares of 2**bits, at least 1 each."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    bits = max(16, int(len(symbols)).bit_length() + 2)
    total = 1 << bits
    frequencies = np.maximum(1, counts * (total - len(symbols)) // max(1, counts.sum()))
    frequencies[counts.argmax()] += total - frequencies.sum()
    return bits, symbols.astype("<u4"), frequencies.astype("<u4")


def encode_block(codes: np.ndarray, frequencies: np.ndarray, bits: int, lanes: int = LANES) -> tuple[bytes, bytes]:
    """Code a block of symbol numbers; neighbouring symbols go to different lanes. (states, words)."""
    lanes = max(1, min(lanes, len(codes) // 64))
    share = frequencies.astype("u8")
    first = np.cumsum(share) - share
    state, words = np.full(lanes, LOW), []
    shift, top = np.uint64(bits), np.uint64(63 - bits)
    for at in range((len(codes) - 1) // lanes * lanes, -1, -lanes):
        step = codes[at:at + lanes]
        x, f = state[:len(step)], share[step]
        full = x >= f << top
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> WORD, x)
        whole = x // f
        state[:len(step)] = (whole << shift) + (x - whole * f) + first[step]
    return state.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))


def decode_block(n: int, states: bytes, words: bytes, frequencies: np.ndarray, bits: int) -> np.ndarray:
    """The symbol numbers of a block."""
    state, stream = np.frombuffer(states, "<u8").copy(), np.frombuffer(words, "<u4")
    share = frequencies.astype("u8")
    first = np.cumsum(share) - share
    by_slot = np.repeat(np.arange(len(share), dtype="u4"), frequencies)
    shift, low_bits = np.uint64(bits), np.uint64((1 << bits) - 1)
    out, lanes, read = np.empty(n, "u4"), len(state), 0
    for at in range(0, n, lanes):
        x = state[:min(lanes, n - at)]
        slot = x & low_bits
        code = by_slot[slot]
        out[at:at + len(x)] = code
        x = share[code] * (x >> shift) + slot - first[code]
        short = np.flatnonzero(x < LOW)
        x[short] = x[short] << WORD | stream[read:read + len(short)]
        read += len(short)
        state[:len(x)] = x
    return out


def encode_segment(ids: np.ndarray) -> dict:
    """Frequency table and blocks of one segment's ids."""
    bits, symbols, frequencies = frequency_table(ids)
    codes = np.zeros(int(symbols[-1]) + 1, "u4")
    codes[symbols] = np.arange(len(symbols))
    blocks = []
    for at in range(0, len(ids), BLOCK_TOKENS):
        block = ids[at:at + BLOCK_TOKENS]
        states, words = encode_block(codes[block], frequencies, bits)
        blocks.append({"n_tokens": len(block), "states": states, "words": words, "checksum": zlib.crc32(block.tobytes())})
    return {"bits": bits, "symbols": symbols.tobytes(), "frequencies": frequencies.tobytes(), "blocks": blocks}


def decode_segment(segment: dict) -> np.ndarray:
    """The ids of one segment; an error if a block's checksum doesn't hold."""
    symbols, frequencies = (np.frombuffer(segment[k], "<u4") for k in ("symbols", "frequencies"))
    parts = []
    for block in segment["blocks"]:
        codes = decode_block(block["n_tokens"], block["states"], block["words"], frequencies, segment["bits"])
        parts.append(symbols[codes])
        if zlib.crc32(parts[-1].tobytes()) != block["checksum"]:
            raise ValueError("a block of a token file is damaged: its checksum doesn't match")
    return np.concatenate(parts)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every whole text, end it with `end_id`, and write the ids to new files at `path`.

    Documents are in ascending doc_id order (nulls first) over all files. Reads `doc_id` and `text`
    only; a null text counts as an empty one. Repeated ids are kept, each as a document.
    """
    share_code(docs.sparkSession)
    tokenizer, end = os.path.abspath(tokenizer), np.array([end_id], "<u4").tobytes()
    fields = pa.schema([
        ("task", pa.int64()), ("segment", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())), ("bits", pa.int32()), ("symbols", pa.binary()), ("frequencies", pa.binary()),
        ("blocks", pa.list_(pa.struct([("n_tokens", pa.int64()), ("states", pa.binary()), ("words", pa.binary()), ("checksum", pa.int64())])))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, task = encoder(tokenizer, MEMO_ENTRIES).encode, TaskContext.get().partitionId()
        doc_ids, texts, size, segment = [], [], 0, 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            made = {"task": task, "segment": segment, "n_tokens": len(ids), "doc_ids": doc_ids,
                    "doc_lengths": [len(x) // 4 for x in texts], **encode_segment(ids)}
            return pa.RecordBatch.from_pylist([made], fields)

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    doc_ids.append(doc_id)
                    texts.append(encode_text(text or "") + end)
                    size += len(texts[-1]) // 4
                    if size >= SEGMENT_TOKENS:
                        yield row()
                        doc_ids, texts, size, segment = [], [], 0, segment + 1
        if doc_ids:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, ids) of token files: `start` counts the ids of all documents before it.

    `ids` are little-endian unsigned 32-bit integers. Starts come from the token counts of the files'
    segments, which are read without their blocks.
    """
    share_code(spark)
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = batch.slice(row, 1).to_pylist()[0]
                data, lengths = memoryview(decode_segment(segment).tobytes()), segment["doc_lengths"]
                ends = np.cumsum(lengths)
                for at in range(0, len(lengths), ROWS_AT_ONCE):
                    own = slice(at, at + ROWS_AT_ONCE)
                    ids = [bytes(data[(e - n) * 4:e * 4]) for e, n in zip(ends[own], lengths[own], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([segment["task"]] * len(ids), pa.int64()), pa.array([segment["segment"]] * len(ids), pa.int64()),
                         pa.array(segment["doc_ids"][own], pa.int64()), pa.array(ends[own] - lengths[own], pa.int64()),
                         pa.array(ids, pa.binary())], ["task", "segment", "doc_id", "within", "ids"])

    documents = files.mapInArrow(decode, "task long, segment long, doc_id long, within long, ids binary")
    starts = write_table(_segment_starts(files), "starts")  # written, so that Spark knows its size when it plans the join
    return documents.join(starts, ["task", "segment"]).select("doc_id", (F.col("first") + F.col("within")).alias("start"), "ids")


def _segment_starts(files: DataFrame) -> DataFrame:
    """Ids before each segment; only one row a writing task meets in the window over all tasks."""
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = files.groupBy("task").agg(F.sum("n_tokens").alias("n")).select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("task").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = files.select("task", "segment", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("inside"))
    return segments.join(tasks, "task").select("task", "segment", (F.col("first") + F.col("inside")).alias("first"))

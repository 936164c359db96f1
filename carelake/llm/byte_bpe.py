"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import share_code

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 65_536
ROWS_AT_ONCE = 512
# A space or line end after something else than white space always begins a new match of the pattern.
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")


@lru_cache(maxsize=4)
def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file (lines of base64 bytes and rank), without special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str, long_text: int = LONG_TEXT) -> list[int]:
    """Ids of a text; one longer than `long_text` is encoded part by part, cut where no match is split."""
    if len(text) <= long_text:
        return encoding.encode_ordinary(text)
    ids, start = [], 0
    while start < len(text):
        cut = _SAFE_CUT.search(text, start + long_text)
        end = cut.start() if cut else len(text)
        ids += encoding.encode_ordinary(text[start:end])
        start = end
    return ids


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every whole text and decode its ids: rows (doc_id, ids, decoded).

    Reads `doc_id` and `text` only, whatever other columns there are. A null text counts as an empty
    one, which has no ids. `decoded` holds the raw bytes of the ids, so it equals the text's UTF-8.
    """

    share_code(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = [encode_text(encoding, text or "") for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype("int32")
                flat = np.concatenate([np.array(x, "int32") for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, flat),
                     pa.array([encoding.decode_bytes(x) for x in ids], pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded binary")

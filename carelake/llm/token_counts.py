"""Token counts under a unigram model, with one forward pass for each prefix that words share."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import share_code

LONGEST_IN_TRIE = 48
WORDS_AT_ONCE = 50_000
ROWS_AT_ONCE = 1_024
MEMO_ENTRIES = 1_000_000
_WORDS = re.compile(r"\s*\S+|\s+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def rank_scores(n: int) -> np.ndarray:
    """Log probabilities of n pieces in order of frequency, by Zipf's law with an offset of 2.7."""
    weights = 1 / (np.arange(n) + 2.7)
    return np.log(weights / weights.sum())


class UnigramCounter:
    """Counts the pieces of each word's most probable segmentation; of equal ones, the shortest.

    `pieces` maps the bytes of each piece to its log probability and holds every single byte.
    """

    def __init__(self, pieces: dict[bytes, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces))
        self.by_length = {}
        for length in sorted({len(p) for p in pieces if len(p) <= LONGEST_IN_TRIE}):
            own = [p for p in pieces if len(p) == length]
            hashes = self._prefix_hashes(np.frombuffer(b"".join(own), "u1").reshape(-1, length))[:, -1]
            order = hashes.argsort()
            self.by_length[length] = hashes[order], np.array([pieces[p] for p in own])[order], _BASE ** np.uint64(length)

    @staticmethod
    def _prefix_hashes(words: np.ndarray) -> np.ndarray:
        hashes = np.zeros((len(words), words.shape[1] + 1), "u8")
        for depth in range(words.shape[1]):
            hashes[:, depth + 1] = hashes[:, depth] * _BASE + words[:, depth] + np.uint64(1)
        return hashes

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of pieces of each of the words, which are distinct."""
        counts = np.zeros(len(words), "i8")
        short = sorted((w, i) for i, w in enumerate(words) if 0 < len(w) <= LONGEST_IN_TRIE)
        for at in range(0, len(short), WORDS_AT_ONCE):
            part = short[at:at + WORDS_AT_ONCE]
            counts[[i for _, i in part]] = self._count_in_trie([w for w, _ in part])
        for i, word in enumerate(words):
            if len(word) > LONGEST_IN_TRIE:
                counts[i] = self.count_one(word)
        return counts

    def _count_in_trie(self, words: list[bytes]) -> np.ndarray:
        """Sorted words as a trie: the words below a node follow each other, so each level numbers its
        nodes where a word departs from the one before. Every node is scored once, from its ancestors.
        """
        lengths = np.array([len(w) for w in words])
        deepest = int(lengths.max())
        letters = np.frombuffer(b"".join(w.ljust(deepest, b"\0") for w in words), "u1").reshape(-1, deepest)
        hashes = self._prefix_hashes(letters)
        alike = np.logical_and.accumulate(letters[1:] == letters[:-1], axis=1).sum(1)
        shared = np.append(0, np.minimum(alike, np.minimum(lengths[1:], lengths[:-1])))
        nodes, scores, sizes = [np.zeros(len(words), "i8")], [np.zeros(1)], [np.zeros(1, "i8")]
        counts = np.zeros(len(words), "i8")
        for depth in range(1, deepest + 1):
            fresh = (shared < depth) & (lengths >= depth)
            nodes.append(np.cumsum(fresh) - 1)
            word = np.flatnonzero(fresh)
            best, size = np.full(len(word), -np.inf), np.zeros(len(word), "i8")
            for length, (known, score, power) in self.by_length.items():
                if length > depth:
                    break
                suffix = hashes[word, depth] - hashes[word, depth - length] * power
                found = np.minimum(np.searchsorted(known, suffix), len(known) - 1)
                above = nodes[depth - length][word]
                total = np.where(known[found] == suffix, scores[depth - length][above] + score[found], -np.inf)
                pieces = sizes[depth - length][above] + 1
                better = (total > best) | ((total == best) & (pieces < size))
                best, size = np.where(better, total, best), np.where(better, pieces, size)
            scores.append(best)
            sizes.append(size)
            ends = np.flatnonzero(lengths == depth)
            counts[ends] = size[nodes[depth][ends]]
        return counts

    def count_one(self, word: bytes) -> int:
        """The same for a single word of any length."""
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max((best[start][0] + score, best[start][1] - 1) for start in range(max(0, end - self.longest), end)
                            if (score := self.pieces.get(word[start:end])) is not None))
        return -best[-1][1]


@lru_cache(maxsize=2)
def load_counter(rank_file: str) -> tuple[UnigramCounter, dict[str, int]]:
    """The counter of a rank file (lines of base64 bytes and rank), and the words counted so far."""
    with open(rank_file, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, lines))
    return UnigramCounter(dict(zip([p for _, p in ranked], rank_scores(len(ranked)).tolist(), strict=True))), {}


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """Rows (doc_id, n_tokens) for whole texts; a null or empty text has no tokens.

    A text is cut before each run of white space. The distinct words of a batch that aren't known yet
    go into a trie; their counts are kept for later batches. Reads `doc_id` and `text` only.
    """
    share_code(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = load_counter(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = [_WORDS.findall(t or "") for t in part.column(1).to_pylist()]
                new = list(set().union(*texts).difference(known))
                known.update(zip(new, counter.count([w.encode("utf-8", "surrogatepass") for w in new]).tolist(), strict=True))
                totals = [sum(map(known.__getitem__, words)) for words in texts]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(totals, pa.int64())], ["doc_id", "n_tokens"])
                if len(known) > MEMO_ENTRIES:
                    known.clear()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_tokens long")

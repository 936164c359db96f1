"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
BLOCK_BYTES = 1 << 20
_RNG = np.random.default_rng(20)
_BYTE_CODES = _RNG.integers(1 << 63, size=256, dtype="u8")
_PLACES = _RNG.integers(1 << 63, size=64, dtype="u8") | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Letters and digits, and every byte of a character beyond ASCII, belong to words.
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, "u8")
    steps[0] = 1
    return np.cumprod(steps, dtype="u8")


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, and which text each word is from."""
    parts = [t.lower().encode("utf-8", "surrogatepass") + b" " for t in texts]
    data = np.frombuffer(b" " + b"".join(parts), "u1")
    inside = _IN_WORD[data].astype("i1")
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1) + 1, np.flatnonzero(change == -1) + 1
    sums = np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), dtype="u8")
    words = (sums[ends - 1] - sums[starts - 1]) * _powers(_INVERSE, len(data))[starts]
    owners = np.searchsorted(np.cumsum([len(p) for p in parts]), starts, side="left")
    return _mix(words), owners


def text_shingles(texts: list[str], words: int = WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """For each text with a word: its number, distinct shingle hashes, their counts, a hash of all words.

    A shingle is `words` words in a row; a shorter text is one shingle.
    """
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= BLOCK_BYTES):
            size += len(texts[end])
            end += 1
        hashes, owners = word_hashes(texts[at:end])
        if len(hashes):
            padded, owner = np.append(hashes, np.zeros(words, "u8")), np.append(owners, np.full(words, -1))
            shingle = np.zeros(len(hashes), "u8")
            for k in range(words):
                shingle += np.where(owner[k:k + len(hashes)] == owners, padded[k:k + len(hashes)] * _PLACES[k], 0)
            first = np.append(True, owners[1:] != owners[:-1])
            kept = first | (owner[words - 1:words - 1 + len(hashes)] == owners)
            shingle = _mix(shingle)
            bounds = np.append(np.flatnonzero(first), len(hashes))
            whole = np.add.reduceat(hashes * _mix(np.arange(len(hashes), dtype="u8") - np.repeat(bounds[:-1], np.diff(bounds)).astype("u8") + np.uint64(1)), bounds[:-1])
            for k in range(len(bounds) - 1):
                own = slice(bounds[k], bounds[k + 1])
                distinct, counts = np.unique(shingle[own][kept[own]], return_counts=True)
                yield at + int(owners[bounds[k]]), distinct, counts, int(whole[k])
        at = end

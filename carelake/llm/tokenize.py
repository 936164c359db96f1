"""Fast, exact encoding of whole texts with a tokenizer file of the tokenizers library."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer

# The split pattern that a byte-level pre-tokenizer uses unless its file states another one.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MEMO_ENTRIES = 400_000
_CONTROL_SPACES = re.compile(r"[\x1c-\x1f]")
_MARKS = ".,;:!?"
_LATIN_END = "\u0250"  # Latin letters before this are composed already and turn to lower case one by one, but for the dotted I
_CHUNKS = re.compile(r"\s*\S+|\s+")


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering the ids of words.

    Both supported split patterns never join white space to what stands before it, so a text may be
    cut before every run of white space without changing any id. Most words of a corpus repeat; each
    worker keeps the ids of up to `memo_entries` words, and encodes further ones anew each time.
    Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, memo_entries: int = MEMO_ENTRIES):
        self.memo_entries = memo_entries
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(self.tokenizer.to_str())
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.split = self._split_pattern(spec)
        self.bytes_to_symbols = dict(enumerate(_byte_symbols()))
        self.lowers_latin = self._only_lowers_latin(spec)
        self.parts_marks = self.split is not None and all(self.split.findall(f"a{m}") == ["a", m] for m in _MARKS)
        self.keeps_space = self.split is not None and self.split.fullmatch(" a") is not None
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.spaced = _SpacedWords(self)

    @staticmethod
    def _split_pattern(spec: dict):
        """The pattern whose matches are encoded one by one; None if the file splits in another way."""
        pre = spec["pre_tokenizer"] or {}
        steps = pre.get("pretokenizers", [pre])
        if [s["type"] for s in steps] == ["ByteLevel"] and steps[0]["use_regex"] and not steps[0]["add_prefix_space"]:
            return regex.compile(BYTE_LEVEL_SPLIT)
        if [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" \
                and steps[0]["invert"] and not steps[1]["use_regex"] and not steps[1]["add_prefix_space"]:
            return regex.compile(steps[0]["pattern"]["Regex"])
        return None

    @staticmethod
    def _only_lowers_latin(spec: dict) -> bool:
        """Whether the normalizer, for Latin words, does no more than turn them to lower case."""
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        known = {"NFC", "Lowercase"}
        return any(s["type"] == "Lowercase" for s in steps) and all(
            s["type"] in known or (s["type"] == "Replace" and s["pattern"] == {"Regex": r"\s+"} and s["content"] == " ")
            for s in steps)

    def encode(self, text: str) -> bytes:
        if self.split is None or _CONTROL_SPACES.search(text) or "\0" in text:
            return self._encode_whole(text)
        parts = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        try:
            return b"".join(map(self.spaced.__getitem__, parts))
        except KeyError:  # runs of white space: cut before each whole run instead
            return b"".join(map(self.word, _CHUNKS.findall(text)))

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self._encode_word(word)
            if len(self.words) < self.memo_entries // 4:
                self.words[word] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        latin = max(word, default="") < _LATIN_END and "\u0130" not in word
        if self.normalizer is not None:
            word = word.lower() if self.lowers_latin and latin else self.normalizer.normalize_str(word)
        letters = word[1:] if word[:1] == " " else word
        piece = word if self.keeps_space else letters
        if latin and letters.isalpha():  # one match of the split pattern
            return self._piece(piece)
        if latin and self.parts_marks and letters[-1:] in _MARKS and letters[:-1].isalpha():
            return self._piece(piece[:-1]) + self._piece(piece[-1])
        return b"".join(map(self._piece, self.split.findall(word)))

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            symbols = piece.encode().decode("latin-1").translate(self.bytes_to_symbols)
            ids = array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()
            if len(self.pieces) < self.memo_entries // 4:
                self.pieces[piece] = ids
        return ids


class _SpacedWords(dict):
    """Ids of words that begin with at most one white-space character and don't end with one."""

    def __init__(self, encoder: TextEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        if word and (word[-1].isspace() or word[:2].isspace()):
            raise KeyError(word)
        ids = self.encoder._encode_word(word)
        if len(self) < self.encoder.memo_entries:
            self[word] = ids
        return ids


def _byte_symbols() -> list[str]:
    """The printable symbol by which byte-level vocabularies write each byte."""
    printable = set(chain(range(33, 127), range(161, 173), range(174, 256)))
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=4)
def encoder(path: str, memo_entries: int = MEMO_ENTRIES) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    return TextEncoder(path, memo_entries)

"""Small document tables that the tests build themselves."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs or (doc_id, text, lang, source) rows."""
    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "s", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, SCHEMA)
    return make


@pytest.fixture(scope="session")
def words():
    """A text of n invented words, always the same for a seed."""
    def make(n, seed):
        rnd = random.Random(seed)
        return " ".join("".join(rnd.choice("abcdefghiklmnoprstu") for _ in range(rnd.randint(2, 8))) for _ in range(n))
    return make


@pytest.fixture(scope="session")
def odd_rows(words):
    """Null, empty, blank, very long, tied and repeated texts."""
    return [(1, None), (2, ""), (3, "  \n\n "), (4, words(30_000, 1)), (5, "same text\nof two lines"), (6, "same text\nof two lines"),
            (6, "same text\nof two lines"), (None, "no id"), (8, "<|endoftext|> DON'T  stop\t! É 日本語 😀"), (9, "x")]


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)

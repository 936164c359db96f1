"""Quality rules against plain counts, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from carelake.llm import quality_rules
from carelake.llm.quality_rules import COUNTS, base_counts, divergence, judge_documents, repeated_words


def plain_counts(text):
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    repeated = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(inside)


def test_counts_equal_plain_ones(monkeypatch):
    rnd = random.Random(5)
    texts = ["", " \n \n", "a b   c\x1cd", "é 日本 😀 #*|", "x\ny\nx\n\n\nx ", "w " * 40]
    texts += ["".join(rnd.choice(("a ", "b ", "a\n", "c ", "dd$ ")) for _ in range(rnd.randint(5, 90))) for _ in range(300)]
    for text in texts:
        assert base_counts(text.encode()) == plain_counts(text), text
    monkeypatch.setitem(quality_rules.__dict__, "hash", lambda word: len(word))  # words of one length collide
    for text in texts:
        assert repeated_words(text.encode().split()) == plain_counts(text)[-1], text


def test_divergence_runs_from_0_to_1():
    import numpy as np
    assert divergence(np.array([[0.5, 0.5, 0], [0, 0, 1.0]]), np.array([0.5, 0.5, 0])).tolist() == [0, 1]


@pytest.fixture(scope="module")
def corpus(make_docs):
    """Invented prose in two languages, with shouted, piped and repeated texts, and odd rows."""
    rnd = random.Random(6)

    def prose(common, n):
        return " ".join(rnd.choice(common) if rnd.random() < 0.4 else "".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(n))

    english, german = "the of and to in is that for".split(), "der die und den von zu das mit".split()
    rows = [(i, prose(english, 200) + ".", "en") for i in range(60)] + [(i, prose(german, 200) + ".", "de") for i in range(60, 120)]
    rows += [(200, prose(english, 200).upper(), "en"), (201, " | ".join(prose(["zz"], 200).split()), "en"), (202, "the " * 100, "en"),
             (203, prose(german, 200), None), (204, prose(english, 200), "xx"), (205, prose(english, 30), "en"), (206, None, "en"),
             (207, "", None), (208, prose(english, 60_000), "en"), (None, prose(english, 200), "en"), (209, "&&& ### " * 9 + prose(english, 20), "en")]
    return rows + rows[:1]


def test_odd_documents_are_found_and_clean_ones_stay(spark, make_docs, corpus):
    judged = judge_documents(make_docs(corpus).selectExpr("*", "1 as kept", "2 as classes")).collect()
    by_id = {r["doc_id"]: r for r in judged}
    assert len(judged) == len(corpus)
    for doc_id, text, _ in corpus:
        if doc_id != 208:  # too long for plain counts
            assert tuple(by_id[doc_id][c] for c in COUNTS) == plain_counts(text)
    assert {i for i, r in by_id.items() if not r["kept"]} == {200, 201, 202, 206, 207, 209}
    assert {i for i, r in by_id.items() if r["base_failed"]} == {202, 206, 207, 209}
    assert by_id[205]["class_distance"] is None


def test_without_documents_or_languages(spark, make_docs, words):
    assert judge_documents(make_docs([])).count() == 0
    kept = judge_documents(make_docs([(1, words(100, 1), None), (2, "short", None)])).collect()
    assert {r["doc_id"]: r["kept"] for r in kept} == {1: True, 2: False}

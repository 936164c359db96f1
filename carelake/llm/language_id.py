"""Language identification by error-correcting output codes over character n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import share_code

SLOT_BITS = 16
SAMPLE_PER_LANGUAGE = 3_000
UNDETERMINED = "und"
AMBIGUOUS_BELOW = 0.6
BLOCK_CHARS = 1 << 16


@dataclass
class LanguageModel:
    """languages and their codewords (+1/-1, one column a bit); n-gram weights and trust per bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, "u4")
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def text_blocks(texts: list[str], size: int = BLOCK_CHARS) -> Iterator[tuple[np.ndarray, str]]:
    """Cut a batch into blocks of about `size` characters: (first row, one string a row from there on).

    Every character is in exactly one block; a longer text continues in the next blocks.
    """
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text), size):
            part = text[at:at + size]
            rows.append(row)
            parts.append(part)
            held += len(part)
            if held >= size:
                yield np.array(rows), parts
                rows, parts, held = [], [], 0
    if rows:
        yield np.array(rows), parts


def ngram_slots(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed pairs and triples of characters of each text: (slots, which part each is from).

    Case is ignored, and everything between two words counts as one space.
    """
    codes = np.frombuffer((" " + " ".join(parts) + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])
    letters = _letters()[codes]
    letter = letters != 0
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    x, owner = letters[kept], np.append(owner, len(parts) - 1)[kept]
    pair = (x[:-1] * np.uint32(0x9E3779B1)) ^ x[1:]
    triple = (pair[:-1] * np.uint32(0x85EBCA6B)) ^ x[2:]
    slots = np.concatenate([pair * np.uint32(0xC2B2AE35), triple * np.uint32(0x27D4EB2F)]) >> np.uint32(32 - SLOT_BITS)
    owners = np.concatenate([np.where(x[:-1] != 0, owner[:-1], owner[1:]), owner[1:-1]])  # whose letter it has
    inside = np.concatenate([(x[:-1] != 0) | (x[1:] != 0), x[1:-1] != 0])
    return slots[inside], owners[inside]


def codebook(n: int, seed: int = 7) -> np.ndarray:
    """Codewords of +1 and -1 for n classes: all splits for up to 5, else the best of many random books."""
    if n <= 5:
        return np.array([[1 if not row or (bit + 1) >> (row - 1) & 1 == 0 else -1 for bit in range(2 ** (n - 1) - 1)]
                         for row in range(n)], "f4").reshape(n, -1)
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        book = rng.choice(np.array([-1, 1], "f4"), (n, math.ceil(10 * math.log2(n))))
        book = book[:, np.abs(book.sum(0)) < n]
        distance = (book.shape[1] - book @ book.T) / 2 + np.eye(n) * book.shape[1]
        if distance.min() > apart:
            best, apart = book, distance.min()
    return best


def _margins(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of each bit's weights over the n-grams of each text, and the number of n-grams."""
    total, count = np.zeros((len(texts), weights.shape[1])), np.zeros(len(texts), "i8")
    for rows, parts in text_blocks(texts):
        slots, owners = ngram_slots(parts)
        order = np.argsort(owners, kind="stable")
        slots, owners = slots[order], owners[order]
        found, first = np.unique(owners, return_index=True)
        if len(found):
            np.add.at(total, rows[found], np.add.reduceat(weights[slots], first, axis=0))
            np.add.at(count, rows[found], np.diff(np.append(first, len(slots))))
    return total, count


def bit_scores(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each bit: the mean over a text's n-grams times their number, up to 40 of them."""
    total, count = _margins(texts, weights)
    return total / np.maximum(count, 1)[:, None] * np.minimum(count, 40)[:, None], count


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit one binary n-gram classifier per codeword bit from rows (text, lang).

    Languages are all non-null values of `lang`. Of each language about `sample_per_language` different
    texts, chosen by a hash, are read once each, however many copies they have: this bounds the fit, not
    what can be classified. A bit's
    classifier weighs n-grams by the log odds between the languages on its two sides; how often it is
    right for each language becomes its trust in decoding.
    """
    share_code(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    texts = labelled.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = {r[0]: r[1] for r in texts.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((1 << SLOT_BITS, 0), "f4"), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_per_language / sizes[k]))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()
    index = {k: i for i, k in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << SLOT_BITS), "i8")
        for batch in batches:
            langs = np.array([index[k] for k in batch.column(1).to_pylist()], "i8")
            for rows, parts in text_blocks(batch.column(0).to_pylist()):
                slots, owners = ngram_slots(parts)
                counts += np.bincount(langs[rows[owners]] << SLOT_BITS | slots, minlength=counts.size).reshape(counts.shape)
        lang, slot = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(slot), pa.array(counts[lang, slot])], ["lang", "slot", "n"])

    counts = np.full((len(languages), 1 << SLOT_BITS), 0.5)
    table = sample.mapInArrow(count, "lang long, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = table.toPandas()
    counts[found["lang"], found["slot"]] += found["n"]
    odds = counts / counts.sum(1, keepdims=True)
    book = codebook(len(languages))
    weights = np.stack([np.log(odds[bit > 0].mean(0) / odds[bit < 0].mean(0)) for bit in book.T], 1).astype("f4") \
        if book.shape[1] else np.zeros((1 << SLOT_BITS, 0), "f4")

    def right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, seen = np.zeros(book.shape), np.zeros(len(languages), "i8")
        for batch in batches:
            langs = np.array([index[k] for k in batch.column(1).to_pylist()], "i8")
            scores, _ = bit_scores(batch.column(0).to_pylist(), weights)
            np.add.at(hits, langs, scores * book[langs] > 0)
            np.add.at(seen, langs, 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(seen)), pa.int64()), pa.array(seen), pa.array(list(hits))], ["lang", "seen", "hits"])

    trust = np.ones(book.shape)
    for lang, seen, *hits in sample.mapInArrow(right, "lang long, seen long, hits array<double>").groupBy("lang").agg(
            F.sum("seen"), *[F.sum(F.col("hits")[i]) for i in range(book.shape[1])]).collect():
        trust[lang] = (np.array(hits) + 1) / (seen + 1)
    return LanguageModel(languages, book, weights, trust / np.maximum(trust.sum(1, keepdims=True), 1e-9) * max(1, book.shape[1]))


def decode(scores: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword by trust-weighted logistic loss: (number of the language, score from 0 to 1)."""
    loss = (np.logaddexp(0, -scores[:, None, :] * model.codewords[None]) * model.trust[None]).sum(2)
    nearness = np.exp(loss.min(1, keepdims=True) - loss)
    return loss.argmin(1), 1 / nearness.sum(1)


def identify(docs: DataFrame, model: LanguageModel, ambiguous_below: float = AMBIGUOUS_BELOW) -> DataFrame:
    """Adds lang_pred, score and ambiguous to `docs`, replacing columns of these names.

    lang_pred is a learned language, or `und` with score 0 if `text` is null or has no letter, or if
    the model knows no language. `score` is the share of the nearest codeword in the likelihoods of
    all; below `ambiguous_below` another one is about as near, and `ambiguous` is true.
    """
    share_code(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "ambiguous")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(text):
        import pandas as pd

        model = shared.value
        texts = [x or "" for x in text]
        scores, count = bit_scores(texts, model.weights)
        if not model.languages:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
        best, score = decode(scores, model)
        return pd.DataFrame({"lang_pred": np.where(count > 0, np.array(model.languages, object)[best], UNDETERMINED),
                             "score": np.where(count > 0, score, 0.0)})

    named = docs.withColumn("_language", predict("text"))
    return named.select(*docs.columns, "_language.lang_pred", "_language.score", (F.col("_language.score") < ambiguous_below).alias("ambiguous"))

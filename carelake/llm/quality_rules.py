"""Quality rules for documents: repetition counts, and how far letters and words lie from the language's usual ones."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import share_code, write_table

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
JUDGED_WORDS = 50  # shorter texts have too few words for a histogram
REFERENCE_DOCUMENTS = 20  # a language needs as many documents for a reference
COMMON_SHARE = 0.005  # a common word makes up this share of its language's documents, in the mean
CLASS_LIMIT, WORD_LIMIT = 0.3, 0.25

CLASSES = ("lower", "upper", "digit", "space", "mark", "symbol", "other")
_MARKS = b".,;:!?'\"-()"
_CLASS_OF = np.array([0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b in b" \t\n\v\f\r"
                      else 4 if b in _MARKS else 5 if b < 128 else 7 if b < 192 else 6 for b in range(256)])
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Reference(NamedTuple):
    """Usual shares of a language: of each character class, of each common word, and of all other words."""

    classes: np.ndarray
    words: np.ndarray
    places: np.ndarray  # of each word of the vocabulary in `words`; the last place is that of other words


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of `window` words found twice or more, its first place included."""
    runs = len(words) - window + 1
    if runs < 2:
        return 0
    hashes = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    mixed = np.zeros(runs, "u8")
    for i in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + runs]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    found = np.zeros(runs, bool)
    for earlier, later in zip(order[:-1][same], order[1:][same]):
        if words[earlier:earlier + window] != words[later:later + window]:  # two runs with one hash
            seen = Counter(tuple(words[i:i + window]) for i in range(runs))
            found = np.array([seen[tuple(words[i:i + window])] > 1 for i in range(runs)])
            break
        found[earlier] = found[later] = True
    starts = np.cumsum(np.concatenate([found, np.zeros(window, int)]))
    return int((starts[:len(words)] - np.concatenate([np.zeros(window, int), starts])[:len(words)] > 0).sum())


def base_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The numbers named in COUNTS, for words parted by ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    inside = b"".join(words)
    return (len(words), len(inside.decode(errors="replace")), len(inside) - len(inside.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def plain_words(text: bytes) -> list[bytes]:
    return text.lower().translate(_LETTERS_ONLY).split()


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of shares of the words with at least half of COMMON_SHARE in a batch's documents of a language."""
    for batch in batches:
        documents, shares = Counter(), defaultdict(lambda: defaultdict(float))
        for language, text in zip(batch.column("lang").to_pylist(), _texts(batch)):
            words = plain_words(text)
            if language is not None and len(words) >= JUDGED_WORDS:
                documents[language] += 1
                own = shares[language]
                for word, n in Counter(words).items():
                    own[word] += n / len(words)
        rows = [(language, None, float(n)) for language, n in documents.items()]
        rows += [(language, word.decode(errors="replace"), share) for language, own in shares.items() for word, share in own.items()
                 if share >= documents[language] * COMMON_SHARE / 2]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else ((), (), ()), (pa.string(), pa.string(), pa.float64()))], ["lang", "word", "share"])


def _vocabulary(docs: DataFrame) -> list[str]:
    """Every word that can be common in a language, and at most 2 / COMMON_SHARE words of each.

    A word's batches that leave it out hold less than half of COMMON_SHARE of it. So one that is common
    in the whole has at least the other half in those that name it.
    """
    sums = write_table(docs.select("lang", "text").mapInArrow(_frequent, "lang string, word string, share double").groupBy(
        "lang", "word").agg(F.sum("share").alias("share")), "words")
    sizes = sums.where("word is null").select("lang", F.col("share").alias("documents")).where(F.col("documents") >= REFERENCE_DOCUMENTS)
    frequent = sums.where("word is not null").join(sizes, "lang").where(F.col("share") >= F.col("documents") * COMMON_SHARE / 2)
    return sorted(r["word"] for r in frequent.select("word").distinct().collect())


def measure(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Counts of every document: those of COUNTS, characters by class, and words of the vocabulary."""
    places = {word.encode(): i for i, word in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch):
                words = plain_words(text)
                common = Counter(map(places.get, words))
                common.pop(None, None)
                classes = np.bincount(_CLASS_OF[np.frombuffer(text, "u1")], minlength=8)[:7]
                rows.append((*base_counts(text), classes, len(words), list(common), list(common.values())))
            columns = list(zip(*rows)) if rows else [()] * 9
            types = [pa.int64()] * 5 + [pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.record_batch([batch.column("doc_id"), batch.column("lang"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                                  ["doc_id", "lang", *COUNTS, "classes", "n_plain", "common", "times"])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "lang", "text").mapInArrow(
        count, f"doc_id {dict(docs.dtypes)['doc_id']}, lang string, {counts}, classes array<long>, n_plain long, common array<int>, times array<long>")


def references(measured: DataFrame, vocabulary: list[str]) -> dict[str, Reference]:
    """A reference for each language with enough documents that pass the base rules.

    Character classes have the median share, which a large group of odd copies doesn't move; words the mean.
    """
    usual = measured.where(~F.col("base_failed") & F.col("lang").isNotNull() & (F.col("n_plain") >= JUDGED_WORDS))
    characters = F.aggregate("classes", F.lit(0).cast("long"), lambda a, b: a + b)
    classes = usual.groupBy("lang").agg(F.count("*").alias("documents"), *[
        F.percentile_approx(F.col("classes")[i] / characters, 0.5).alias(c) for i, c in enumerate(CLASSES)])
    found = {r["lang"]: r for r in classes.where(F.col("documents") >= REFERENCE_DOCUMENTS).collect()}  # a row per language
    words = usual.select("lang", "n_plain", F.explode(F.arrays_zip("common", "times")).alias("word")).groupBy("lang", "word.common").agg(
        F.sum(F.col("word.times") / F.col("n_plain")).alias("share"))
    words = words.join(classes.select("lang", "documents"), "lang").select("lang", "common", (F.col("share") / F.col("documents")).alias("share"))
    shares = defaultdict(dict)
    for r in words.where(F.col("share") >= COMMON_SHARE).collect():  # at most 1 / COMMON_SHARE rows per language
        shares[r["lang"]][r["common"]] = r["share"]
    made = {}
    for language, row in found.items():
        usual_classes, own = np.array([row[c] for c in CLASSES]), shares[language]
        places = np.full(len(vocabulary), len(own))
        places[list(own)] = range(len(own))
        made[language] = Reference(usual_classes / usual_classes.sum(), np.array([*own.values(), max(0.0, 1 - sum(own.values()))]), places)
    return made


def divergence(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon divergence, in bits, of each row of `shares` from `reference`."""
    middle = (shares + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        return sum(np.where(p > 0, p * np.log2(p / middle), 0).sum(1) for p in (shares, np.broadcast_to(reference, shares.shape))) / 2


def _distances(rows: pd.DataFrame, reference: Reference) -> tuple[np.ndarray, np.ndarray]:
    """Distances of the rows' character classes and words from a language's usual ones.

    Words drawn from the usual ones would still differ from them by about (bins - 1) / (8 ln 2 n) bits
    for n words; that part is taken off, so that short and long texts are measured alike.
    """
    classes = np.stack(rows["classes"]).astype("f8")
    words = np.zeros((len(rows), len(reference.words)))
    row = np.repeat(np.arange(len(rows)), rows["common"].map(len))
    np.add.at(words, (row, reference.places[np.concatenate(rows["common"].to_list()).astype(int)]), np.concatenate(rows["times"].to_list()))
    total = np.maximum(rows["n_plain"].to_numpy(), 1)
    words[:, -1] = total - words[:, :-1].sum(1)
    by_chance = (len(reference.words) - 1) / (8 * np.log(2) * total)
    by_class = divergence(classes / classes.sum(1, keepdims=True), reference.classes)
    by_word = divergence(words / total[:, None], reference.words) - by_chance
    return np.sqrt(np.maximum(by_class, 0)), np.sqrt(np.maximum(by_word, 0))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Judge every whole text of `docs(doc_id, text, lang)` by its repetitions and its histograms.

    Returns the counts of COUNTS, base_failed (under 20 words, or over 30 percent of them in repeated
    runs of eight), class_distance and word_distance (Jensen-Shannon, from 0 to 1), and kept: whether the
    base rules hold and no distance is over its limit.

    Texts of under 50 words have no distances and are judged by the base rules alone. Documents without
    a language, or with one that fewer than 20 documents have, are held against all languages and get
    the nearest; without any reference the base rules alone decide. Null texts count as empty. Repeated
    rows and ids are judged each by itself. Other columns are left out.

    References come from all documents. Texts are read twice: for the words that can be common, and for
    the counts, from which references and distances follow.
    """
    share_code(docs.sparkSession)
    vocabulary = _vocabulary(docs)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = write_table(measure(docs, vocabulary).withColumn("base_failed", failed), "measured")
    usual = references(measured, vocabulary)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.reset_index(drop=True)
            near = np.full((len(batch), 2), np.nan)
            judged = batch["n_words"] >= JUDGED_WORDS
            known = batch["lang"].isin(list(usual))
            for language, reference in usual.items():
                own = np.flatnonzero(judged & ((batch["lang"] == language) | ~known))
                if len(own):
                    new = np.column_stack(_distances(batch.iloc[own], reference))
                    nearer = ~((near[own] / (CLASS_LIMIT, WORD_LIMIT)).max(1) <= (new / (CLASS_LIMIT, WORD_LIMIT)).max(1))
                    near[own[nearer]] = new[nearer]
            kept = ~batch["base_failed"] & ~(near > (CLASS_LIMIT, WORD_LIMIT)).any(1)
            out = batch[["doc_id", *COUNTS, "base_failed"]].assign(kept=kept)
            yield out.assign(class_distance=[None if np.isnan(x) else x for x in near[:, 0]],
                             word_distance=[None if np.isnan(x) else x for x in near[:, 1]])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return measured.mapInPandas(compare, f"doc_id {dict(docs.dtypes)['doc_id']}, {counts}, base_failed boolean, kept boolean, "
                                         "class_distance double, word_distance double")

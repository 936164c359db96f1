"""Order-independent document fingerprints: a homomorphic hash of the multiset of paragraphs and their pieces.

Each paragraph, and each piece of a few words that it is cut into, hashes to a wide vector of words; a
document's fingerprint is their sum, word by word, modulo 2**62. Adding or subtracting a paragraph's
vectors inserts or deletes it. A word holds two 15-bit numbers, 31 bits apart, so fingerprints can also be
compared for likeness. Where the cuts fall depends only on the words nearby, so an edit leaves the other
pieces of its paragraph as they were.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 64
MODULUS_MASK = (1 << 62) - 1
NUMBER_BITS, LANE_BITS = 15, 31
NUMBERS = (1 << NUMBER_BITS) - 1 | ((1 << NUMBER_BITS) - 1) << LANE_BITS
# Words end at spaces; in scripts written without spaces (Thai to Khmer, kana, Han) each character is one.
WORD_ENDS = " |(?<=[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff])"
REACH = 2


def _bind(value: Column, use) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def piece_hashes(paragraph: Column) -> Column:
    """Hashes of a paragraph's pieces: one starts at each word whose hash is the least of those up to REACH away."""
    def cut(words: Column, hashes: Column) -> Column:
        inner = F.when(F.size(words) > 2 * REACH, F.sequence(F.lit(REACH + 1), F.size(words) - REACH)).otherwise(F.array().cast("array<int>"))
        starts = F.filter(inner, lambda i: (F.get(hashes, i - 1) <= F.get(hashes, i)) & (
            F.get(hashes, i - 1) == F.array_min(F.slice(hashes, i - REACH, 2 * REACH + 1))))
        return _bind(F.concat(F.array(F.lit(1)), starts, F.array(F.size(words) + 1)), lambda ends: F.transform(
            F.sequence(F.lit(1), F.size(ends) - 1),
            lambda k: F.xxhash64(F.slice(words, F.get(ends, k - 1), F.get(ends, k) - F.get(ends, k - 1)))))

    return _bind(F.split(paragraph, WORD_ENDS, -1), lambda words: _bind(
        F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: cut(words, hashes)))


def fingerprint(text: Column, words: int = WORDS) -> Column:
    """The words of a text's fingerprint; its lines are its paragraphs. A null text is an empty one."""
    def sums(paragraphs: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(words)), lambda i: F.aggregate(
            paragraphs, F.lit(0).cast("long"),
            lambda total, p: (total + F.xxhash64(p, i).bitwiseAND(F.lit(NUMBERS))).bitwiseAND(F.lit(MODULUS_MASK))))

    return _bind(F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda p: F.concat(
        F.array(F.xxhash64(p)), piece_hashes(p)))), sums)


def insert(words: Column, other: Column) -> Column:
    """The fingerprint of both multisets together."""
    return F.zip_with(words, other, lambda a, b: (a + b).bitwiseAND(F.lit(MODULUS_MASK)))


def delete(words: Column, other: Column) -> Column:
    """The fingerprint without the paragraphs of `other`."""
    return F.zip_with(words, other, lambda a, b: (a - b).bitwiseAND(F.lit(MODULUS_MASK)))


def to_hex(words: Column) -> Column:
    """Sixteen hexadecimal digits a word."""
    return F.array_join(F.transform(words, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def direction(words: Column) -> Column:
    """The fingerprint's lanes as a vector of length 1 around their mean, for `likeness`."""
    lanes = F.concat(F.transform(words, lambda w: w.bitwiseAND(F.lit((1 << LANE_BITS) - 1))),
                     F.transform(words, lambda w: F.shiftright(w, LANE_BITS)))

    def from_first(x: Column) -> Column:
        """Lanes of long texts run over, but not their distances from each other."""
        half = 1 << LANE_BITS - 1
        return F.transform(x, lambda v: ((v - F.get(x, F.lit(0)) + half).bitwiseAND(F.lit(2 * half - 1)) - half).cast("double"))

    def centred(x: Column) -> Column:
        return _bind(F.aggregate(x, F.lit(0.0), lambda s, v: s + v) / F.size(x), lambda mean: F.transform(x, lambda v: v - mean))

    def scaled(x: Column) -> Column:
        return _bind(F.sqrt(F.aggregate(x, F.lit(0.0), lambda s, v: s + v * v)), lambda norm: F.transform(x, lambda v: v / norm))

    return _bind(_bind(_bind(lanes, from_first), centred), scaled)


def likeness(a: Column, b: Column) -> Column:
    """About the cosine of two multisets from their directions, from 0 to 1; unlike paragraphs cancel out.

    The error is about one over the root of the number of lanes, two a word. Equal fingerprints give 1.
    """
    products = F.zip_with(a, b, lambda x, y: x * y)
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(F.aggregate(products, F.lit(0.0), lambda s, v: s + v), F.lit(0.0)), F.lit(1.0)))

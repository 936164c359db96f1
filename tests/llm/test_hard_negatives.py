"""Hard negatives against a comparison of all pairs in plain whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from carelake.llm import hard_negatives
from carelake.llm.hard_negatives import PRIMES, enough_primes, mine_hard_negatives, residue_products

SCHEMA = "vec_id long, embedding array<double>, label int"


def by_all_pairs(rows, is_anchor):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, a, own in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, label) for i, b, label in usable if len(a) == len(b))
        for p, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:5]:
            hard = [s for s in scored if s[2] != own and -50 * p <= -100 * s[0] <= -95 * p][:3]
            found += [(anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(hard, 1)]
    return sorted(found)


def test_residues_give_exact_signed_products():
    rnd = np.random.default_rng(1)
    for most, size in ((10, 3), (40_000, 64), (2 ** 25, 2_100), (0, 5)):
        a, b = (rnd.integers(-most, most + 1, (n, size)) for n in (7, 9))
        exact = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
        assert residue_products(a, b, enough_primes(float(most) ** 2 * size)).tolist() == exact
    assert enough_primes(2.0 ** 62) == PRIMES and math.prod(PRIMES) > 2 ** 64


def test_equals_all_pairs_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 50)  # many blocks
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    rnd = random.Random(4)
    rows = [(i, [rnd.choice((-0.25, 0.1, 0.5, 1.0)) for _ in range(4)], i % 3) for i in range(300)]
    rows += [(1000, None, 1), (1010, [0.1, None, 1.0, 1.0], 1), (1020, [math.nan, 0.0, 0.0, 0.0], 1), (1030, [math.inf] * 4, 1),
             (1040, [1.0] * 4, None), (None, [1.0] * 4, 1), (1050, [1.0, 1.0], 1), (1051, [0.9, 1.0], 1), (1052, [0.5, 0.9], 2),
             (1060, [0.0] * 4, 1), (1070, [-1.0] * 4, 2), (1080, [1e5, 3.0, 0.0, 0.0], 2)]
    expected = by_all_pairs(rows, lambda i: i % 10 == 0)
    table = spark.createDataFrame([(*r, 7) for r in rows + rows[:5]], SCHEMA + ", rank int")  # repeated rows, a clashing name
    mined = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, mined.collect())) == expected
    assert len(expected) > 300


def test_vectors_beyond_64_bits_and_empty_tables(spark):
    rows = [(0, [1e30, 1.0], 1), (1, [1.0, 1.0], 1), (2, [1.0, 0.5], 2), (50, [1.0, 1.0], 1)]
    mined = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    assert [tuple(r) for r in mined.collect()] == [(50, 1, 1, 2, 131072, 98304)]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).count() == 0

"""Operators without a SQL statement of their result, checked against brute force on small built rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelake.models import features
from carelake.operators import conform, evaluation, ranks, stats


def test_running_totals_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice("ab"), i, rng.randint(0, 5), rng.randint(1, 3)) for i in range(300)]
    rows += [("c", 1000, None, 2)]  # a null order value sorts first within its key
    df = spark.createDataFrame(rows, "k string, id int, v int, w int")
    bucket = ranks.range_bucket(df, "v", rows_per_bucket=20)
    out = ranks.running_totals(df, ["k"], [F.col("v").asc_nulls_first(), "id"], ["w"],
                               [F.coalesce(bucket, F.lit(-1))]).collect()
    got = {(r.k, r.id): (r.cum_w, r.cum_rows) for r in out}
    for k in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[2] is not None, r[2] or 0, r[1]))
        total = 0
        for pos, r in enumerate(ordered, 1):
            total += r[3]
            assert got[(k, r[1])] == (total, pos)


def _linear_quantile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    a, b = math.floor(pos), math.ceil(pos)
    return v[a] + (pos - a) * (v[b] - v[a])


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = random.Random(3)
    rows = [("x", float(rng.randint(0, 20))) for _ in range(501)] + [("y", 5.0), ("y", None), ("z", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r.k, r.prob): r.quantile for r in ranks.exact_quantiles(df, "k", "v", probs).collect()}
    for k in ("x", "y"):
        vals = [v for kk, v in rows if kk == k and v is not None]
        for p in probs:
            assert got[(k, p)] == pytest.approx(_linear_quantile(vals, p))
    assert not any(k == "z" for k, _ in got)


def test_edge_count_is_exact_at_edges(spark):
    values = [0.0, 0.05, 0.1, 0.15, 0.2999999, 0.3, 0.45, 0.95, 0.99, 1.0]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r.e for r in df.select(ranks.edge_count(F.col("p"), 20).alias("e")).collect()]
    assert got == [sum(1 for k in range(1, 20) if v >= k / 20) for v in values]


def test_roc_auc_matches_pair_counting(spark):
    rng = random.Random(11)
    rows = [("m", "30d", "test", rng.randint(0, 1), round(rng.random(), 1)) for _ in range(200)]
    df = spark.createDataFrame(rows, "model string, horizon string, split string, y_true int, y_prob double")
    auc = evaluation.roc_auc(df).collect()[0].roc_auc
    pos = [p for _, _, _, y, p in rows if y == 1]
    neg = [p for _, _, _, y, p in rows if y == 0]
    won = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert auc == pytest.approx(won / (len(pos) * len(neg)))


def test_chi_square_matches_brute_force(spark):
    rows = [("F", 1)] * 30 + [("F", 0)] * 70 + [("M", 1)] * 45 + [("M", 0)] * 55 + [(None, 1)] * 3
    df = spark.createDataFrame(rows, "gender string, readmit_30d int")
    r = stats.chi_square_test(df).collect()[0]
    table = Counter((g, y) for g, y in rows if g is not None)
    n = sum(table.values())
    rows_t = {g: table[(g, 0)] + table[(g, 1)] for g in ("F", "M")}
    cols_t = {y: table[("F", y)] + table[("M", y)] for y in (0, 1)}
    chi2 = 0.0
    for g in ("F", "M"):
        for y in (0, 1):
            e = rows_t[g] * cols_t[y] / n
            chi2 += (max(abs(table[(g, y)] - e) - 0.5, 0.0)) ** 2 / e  # Yates correction at one dof
    assert r.dof == 1 and r.n == n
    assert r.chi2 == pytest.approx(chi2)
    assert 0.0 < r.p_value < 0.05
    assert stats.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-6)


def test_mann_whitney_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 14), rng.randint(0, 1)) for _ in range(400)] + [(None, 1)]
    df = spark.createDataFrame(rows, "time_in_hospital long, readmit_30d int")
    r = stats.mann_whitney_test(df).collect()[0]
    x = [v for v, y in rows if y == 1 and v is not None]
    z = [v for v, y in rows if y != 1 and v is not None]
    u = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in x for b in z)
    assert (r.n1, r.n0) == (len(x), len(z))
    assert r.u == pytest.approx(u)
    assert 0.0 <= r.p_value <= 1.0


def test_stratified_split_counts_and_repeatability(spark):
    rows = [(i, 1 if i % 9 == 0 else 0) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "encounter_id long, readmit_30d long")
    first = features.stratified_split(df, "readmit_30d", "70/15/15", 42)
    counts = Counter((r.readmit_30d, r.split) for r in first.collect())
    for label in (0, 1):
        m = sum(1 for _, y in rows if y == label)
        for split, share in (("train", 0.70), ("validation", 0.15), ("test", 0.15)):
            assert abs(counts[(label, split)] - m * share) <= 1
    again = features.stratified_split(df.repartition(5), "readmit_30d", "70/15/15", 42)
    assert sorted(first.collect()) == sorted(again.collect())


def test_sample_rows_is_exact_and_seeded(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "encounter_id long")
    a = features.sample_rows(df, 37, 42).collect()
    b = features.sample_rows(df.repartition(3), 37, 42).collect()
    assert len(a) == 37 and len({r.encounter_id for r in a}) == 37
    assert sorted(a) == sorted(b)
    assert features.sample_rows(df, 900, 42).count() == 500


def test_upsert_is_order_free_and_idempotent(spark):
    schema = "encounter_id long, patient_nbr long, readmitted string, time_in_hospital long, source_file string"
    rows = [
        (1, 10, "NO", 3, "a.csv"), (1, 10, "<30", 4, "b.csv"),          # the later extract wins
        (2, 20, "<30", 2, "a.csv"), (2, 21, ">30", 2, "a.csv"),         # same file: greater outcome wins
        (3, 30, None, 5, "a.csv"), (3, 30, None, 5, "a.csv"),           # exact repeats collapse
        (None, 40, "NO", 1, "a.csv"),                                   # no key: left out
    ]
    df = spark.createDataFrame(rows, schema)
    once = conform.upsert_encounters(df)
    got = {r.encounter_id: (r.patient_nbr, r.readmitted) for r in once.collect()}
    assert got == {1: (10, "<30"), 2: (21, ">30"), 3: (30, None)}
    reversed_rows = spark.createDataFrame(list(reversed(rows)), schema)
    twice = conform.upsert_encounters(once.unionByName(reversed_rows))
    assert sorted(twice.collect()) == sorted(once.collect())
    outcomes = {r.encounter_id: r.readmitted for r in conform.current_outcomes(df).collect()}
    assert outcomes == {k: v[1] for k, v in got.items()}

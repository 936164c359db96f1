"""Model selection: result ranking against brute force, champion choice, search draws, stacking and the register."""

from __future__ import annotations

import glob
import json
import random
from itertools import product

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Row
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from carelake.constants import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from carelake.models import selection, training
from carelake.plans import model_jobs
from tests.conftest import table_dir


def _scores_rows():
    """Made-up scores of two models on validation and test rows, with tied scores and a repeated id."""
    rng = random.Random(7)
    rows = []
    for model, skill in (("logistic", 0.6), ("xgboost", 0.3)):
        for split, n in (("validation", 60), ("test", 50)):
            for i in range(n):
                y = int(i % 4 == 0)
                p = round(min(1.0, max(0.0, skill * y + rng.random() * (1 - skill))), 2)
                rows.append((model, split, 1000 + i, y, p))
    rows.append(("logistic", "test", 1000, 0, 0.5))
    return rows


def _brute_threshold(val):
    pos = sum(y for y, _ in val)
    best = None
    for k in range(1, 20):
        t = k / 20
        tp = sum(1 for y, p in val if y == 1 and p >= t)
        flagged = sum(1 for _, p in val if p >= t)
        recall = tp / pos if pos else 0.0
        precision = tp / flagged if flagged else 0.0
        if precision >= 0.15 and (best is None or recall > best[0]):
            best = (recall, t)
    return 0.3 if best is None else best[1]


def _brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    won = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in product(pos, neg))
    return won / (len(pos) * len(neg))


def test_results_match_brute_force(spark):
    rows = _scores_rows()
    scores = spark.createDataFrame(rows, "model string, split string, encounter_id bigint, y_true int, y_prob double")
    got = {r.model: r for r in selection.results(scores).collect()}
    for model in ("logistic", "xgboost"):
        val = [(y, p) for m, s, _, y, p in rows if m == model and s == "validation"]
        test = [(y, p) for m, s, _, y, p in rows if m == model and s == "test"]
        t = _brute_threshold(val)
        tp = sum(1 for y, p in test if y == 1 and p >= t)
        fp = sum(1 for y, p in test if y == 0 and p >= t)
        fn = sum(1 for y, p in test if y == 1 and p < t)
        r = got[model]
        assert r.threshold == pytest.approx(t)
        assert r.recall == pytest.approx(tp / (tp + fn))
        assert r.precision == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
        assert r.accuracy == pytest.approx((len(test) - fp - fn) / len(test))
        assert r.roc_auc == pytest.approx(_brute_auc(test))
        assert r.brier == pytest.approx(sum((p - y) ** 2 for y, p in test) / len(test))
        assert r.test_rows == len(test)
    ordered = [r.model for r in selection.results(scores).collect()]
    assert ordered == sorted(got, key=lambda m: (-got[m].recall, -got[m].roc_auc, m))


def test_champion_is_the_top_single_model_and_stands_in_for_an_ensemble():
    ranked = [Row(model="xgboost"), Row(model="logistic"), Row(model="random_forest")]
    assert selection.champion_of(ranked) == ("xgboost", "logistic")
    ranked = [Row(model="gb_ensemble"), Row(model="random_forest"), Row(model="catboost")]
    assert selection.champion_of(ranked) == ("random_forest", "catboost")


def test_feature_groups_are_disjoint_gold_features():
    names = [f for group in selection.FEATURE_GROUPS.values() for f in group]
    assert len(names) == len(set(names))
    assert set(names) <= set(NUMERIC_FEATURES) | set(CATEGORICAL_FEATURES)
    assert len(selection.FEATURE_GROUPS) == 5


@pytest.mark.parametrize("name", selection.SINGLE_MODELS)
def test_search_draws_are_distinct_repeatable_and_in_range(name):
    space = selection.SEARCH_SPACE.get(name) or selection.SEARCH_SPACE["booster"] | {"maxIter": selection.ROUNDS}
    draws = selection.sample_settings(name, 5)
    assert draws == selection.sample_settings(name, 5)
    assert len({json.dumps(d, sort_keys=True) for d in draws}) == len(draws) == 5
    for d in draws:
        assert set(d) == set(space)
        assert all(d[k] in space[k] for k in d)


def test_search_tries_25_settings_or_the_whole_space(spark, monkeypatch):
    # Made-up rows: the label follows the only feature.
    monkeypatch.setattr(selection, "SINGLE_MODELS", ["logistic"])
    schema = StructType([StructField("encounter_id", LongType()), StructField("split", StringType()),
                         StructField("label", DoubleType()), StructField("weight", DoubleType()),
                         StructField("features", VectorUDT())])
    rows = spark.createDataFrame([(i, "train", float(i % 2), 1.0, Vectors.dense([i % 2 + i / 100])) for i in range(60)], schema)
    found = selection.tune_hyperparameters(training.Prepared(rows.coalesce(1), None, "label")).collect()
    assert len({r.setting for r in found}) == len(found) == 21
    assert [r.cv_recall for r in found if r.best] == [max(r.cv_recall for r in found)]
    assert len(selection.sample_settings("xgboost", selection.TUNE_SETTINGS)) == 25


def test_boosters_read_off_one_fit_equal_separate_fits(spark):
    # Made-up rows whose label depends on both features, with noise.
    rng = random.Random(5)
    points = [(rng.random(), rng.random()) for _ in range(200)]
    rows = spark.createDataFrame([(float(a + b * rng.random() > 0.8), 1.0, Vectors.dense([a, b])) for a, b in points],
                                 StructType([
        StructField("label", DoubleType()), StructField("weight", DoubleType()), StructField("features", VectorUDT())])).coalesce(1)
    prep = training.Prepared(rows, None, "label")
    long = selection.fit_model(prep, "xgboost", rows, {"maxIter": 9, "subsamplingRate": 0.7})
    short = selection.fit_model(prep, "xgboost", rows, {"maxIter": 4, "subsamplingRate": 0.7})
    scores = [[r.probability for r in m.transform(rows).collect()] for m in (selection.first_rounds(long, 4), short, long)]
    assert scores[0] == scores[1] != scores[2]


def test_forest_keeps_the_nodes_of_rows_between_levels(spark):
    rng = random.Random(4)
    rows = [(Vectors.dense(x := rng.random(), rng.random()), float(x + rng.random() > 1), 1.0, "train") for _ in range(2000)]
    schema = StructType([StructField("features", VectorUDT()), StructField("label", DoubleType()),
                         StructField("weight", DoubleType()), StructField("split", StringType())])
    prep = training.Prepared(spark.createDataFrame(rows, schema).coalesce(1).cache(), None, "label")
    forest = training.train_random_forest(prep)
    assert forest.getOrDefault("cacheNodeIds")
    walked = RandomForestClassifier(weightCol="weight", seed=training.SEED, **(training.FOREST | {"cacheNodeIds": False})).fit(prep.rows)
    assert [t.toDebugString.split("\n")[1:] for t in forest.trees] == [t.toDebugString.split("\n")[1:] for t in walked.trees]


def test_stacking_learns_from_out_of_fold_scores(spark):
    # Made-up rows: the label follows the first feature, with a few flipped labels as noise.
    rng = random.Random(3)
    data = []
    for i in range(300):
        x1, x2 = rng.random(), rng.random()
        y = float((x1 > 0.6) != (rng.random() < 0.05))
        split = "test" if i % 5 == 0 else "train"
        data.append((i, split, y, 1.0, Vectors.dense([x1, x2])))
    schema = StructType([StructField("encounter_id", LongType()), StructField("split", StringType()),
                         StructField("label", DoubleType()), StructField("weight", DoubleType()),
                         StructField("features", VectorUDT())])
    rows = spark.createDataFrame(data, schema)
    prep = training.Prepared(rows, None, "label")
    out = selection.stacking_ensemble(prep).collect()
    assert len(out) == sum(1 for d in data if d[1] == "test")
    assert all(0.0 <= r.y_prob <= 1.0 for r in out)
    assert _brute_auc([(r.y_true, r.y_prob) for r in out]) > 0.9


def test_champion_register_laws_and_files(spark, scratch_dir):
    out_dir = f"{scratch_dir}/register"
    row = model_jobs.champion_register(spark, table_dir("sf0.001"), out_dir).collect()[0]
    doc = json.loads(open(glob.glob(f"{out_dir}/register/part-*")[0]).read())
    top = doc["candidates"][0]["model"]
    assert row.champion == (top if top not in selection.ENSEMBLES else selection.ENSEMBLE_STAND_IN)
    assert row.challenger != row.champion and row.shadow == "gb_ensemble"
    assert any(abs(row.threshold - k / 20) < 1e-9 for k in range(1, 20)) or row.threshold == 0.3
    assert all(0.0 <= v <= 1.0 for v in (row.recall, row.roc_auc, row.brier))
    assert row.test_rows == doc["sizes"]["test"]
    assert {a["group_removed"] for a in doc["ablation"]} == set(selection.FEATURE_GROUPS)
    assert len(doc["attributions"]) == 10
    assert spark.read.parquet(f"{out_dir}/champion_test_predictions").count() == row.test_rows


def _recall_at(rows, t):
    pos = sum(y for y, _ in rows)
    return sum(1 for y, p in rows if y == 1 and p >= t) / pos if pos else 0.0


def test_ensembles_per_experiment_match_brute_force(spark):
    # Made-up scores of the five single models in two experiments.
    rng = random.Random(11)
    rows = []
    for proto in ("70/15/15", "60/20/20"):
        for m in selection.SINGLE_MODELS:
            skill = rng.random() * 0.6
            for split, n in (("validation", 40), ("test", 30)):
                for i in range(n):
                    y = int(i % 3 == 0)
                    rows.append((proto, m, split, i, y, round(skill * y + rng.random() * (1 - skill), 2)))
    scores = spark.createDataFrame(
        rows, "protocol string, model string, split string, encounter_id bigint, y_true int, y_prob double")
    got = {(r.protocol, r.model, r.split, r.encounter_id): r.y_prob
           for r in selection.with_ensembles(scores, ["protocol"]).where("model like '%ensemble'").collect()}
    for proto in ("70/15/15", "60/20/20"):
        by = {m: [(y, p) for pr, mm, s, _, y, p in rows if pr == proto and mm == m and s == "validation"]
              for m in selection.SINGLE_MODELS}
        rank = sorted(by, key=lambda m: (_recall_at(by[m], _brute_threshold(by[m])), m), reverse=True)
        top3 = set(rank[:3])
        for split, n in (("validation", 40), ("test", 30)):
            for i in range(n):
                p = {mm: pp for pr, mm, s, e, _, pp in rows if pr == proto and s == split and e == i}
                assert got[(proto, "gb_ensemble", split, i)] == pytest.approx(
                    sum(p[b] for b in ("xgboost", "lightgbm", "catboost")) / 3)
                assert got[(proto, "top3_ensemble", split, i)] == pytest.approx(sum(p[m] for m in top3) / 3)


def test_ablation_fits_read_stored_features(spark, monkeypatch):
    stored, fitted = {}, {}

    def refit(prep, name, threshold, group):
        fitted[group] = prep.rows
        return spark.createDataFrame([(group, *[0.5] * 5)], selection.ABLATION_SCHEMA)

    monkeypatch.setattr(training, "prepare", lambda split, **_: training.Prepared(spark.range(3), None, "readmit_30d"))
    monkeypatch.setattr(selection, "refit_metrics", refit)
    found = selection.feature_ablation(spark.range(3), "catboost", 0.5, 0.25, lambda df, name: stored.setdefault(name, spark.range(3)))
    assert {r.group_removed: r.delta_recall for r in found.collect()} == dict.fromkeys(selection.FEATURE_GROUPS, 0.25)
    assert {id(rows) for rows in fitted.values()} == {id(rows) for rows in stored.values()} and len(stored) == len(fitted)


def test_every_gold_row_counts_in_the_grid(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("carelake.models.features.PROTOCOLS", {"70/30": (0.7, 0.0, 0.3)})
    monkeypatch.setattr(selection, "HORIZON_FITS", {"30d": ["30d"]})
    out = f"{scratch_dir}/grid"
    rows = model_jobs.experiment_matrix(spark, table_dir("odd"), out).collect()
    assert len(rows) == 8
    predicted = {r.model: r["count"] for r in spark.read.parquet(f"{out}/predictions").groupBy("model").count().collect()}
    assert predicted == {r.model: r.test_size for r in rows}

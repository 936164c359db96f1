"""Model selection on the primary protocol (30-day label, 70/15/15 split).

Each candidate is fitted on the training rows, given a recall-first threshold on the validation
rows and measured on the test rows. From those results come the champion register, the
stacked booster ensemble, the feature-group ablation of the champion and the random search of
model settings.

Fitting is MLlib's (distributed gradient and split-statistic aggregation); every metric is an
aggregate of the scored rows, so only fitted models and one-row-per-model results reach the
driver. Independent fits are submitted from a small thread pool, the way MLlib's own
cross-validator runs them, so the cluster is not idle between the short jobs of one fit.
"""

from __future__ import annotations

import json
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product
from math import ceil

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.constants import BOOSTERS, CATEGORICAL_FEATURES, NUMERIC_FEATURES
from carelake.functions.columns import safe_ratio
from carelake.models import scoring, training
from carelake.models.features import seeded_key
from carelake.operators import evaluation

SINGLE_MODELS = ["logistic", "random_forest", *BOOSTERS]
ENSEMBLES = ["gb_ensemble", "top3_ensemble"]
SEQUENCE = "gru"
SHADOW = "gb_ensemble"
# A winning ensemble or sequence model is not saved as the register's pipeline; this model stands in.
ENSEMBLE_STAND_IN = "random_forest"
PARALLELISM = 8
STACK_FOLDS = 5
TUNE_FOLDS = 3
TUNE_SETTINGS = 25

# Feature groups removed one at a time in the ablation of the champion.
FEATURE_GROUPS = {
    "demographics": ["race", "gender", "age"],
    "utilization": ["time_in_hospital", "number_outpatient", "number_emergency", "number_inpatient", "total_visits"],
    "medications": ["insulin", "metformin", "active_med_count", "diabetesmed", "change"],
    "labs": ["num_lab_procedures", "num_procedures", "num_medications", "a1cresult", "max_glu_serum", "has_A1C",
             "has_max_glu"],
    "diagnoses": ["diag_1", "number_diagnoses"],
}


def fit_model(prep: training.Prepared, name: str, train: DataFrame | None = None, tuned: dict | None = None):
    """Fit one single model by name on the training rows of ``prep`` (or on ``train``)."""
    if name == "logistic":
        return training.train_logistic(prep, train)
    if name == "random_forest":
        return training.train_random_forest(prep, train)
    return training.train_boosted(prep, name, tuned, train)


def score_rows(model, rows: DataFrame, name: str) -> DataFrame:
    """(model, split, ids, y_true, y_prob) for prepared rows."""
    return model.transform(rows).select(
        F.lit(name).alias("model"), "split", *training.id_columns(rows), F.col("label").cast("int").alias("y_true"),
        vector_to_array("probability")[1].alias("y_prob"))


def fit_all(prep: training.Prepared, names: list[str], parallelism: int = PARALLELISM) -> dict:
    """Fitted models by name; models of equal settings are fitted once."""
    fits = list(dict.fromkeys(map(training.fitted_as, names)))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = dict(zip(fits, pool.map(lambda n: fit_model(prep, n), fits)))
    return {n: fitted[training.fitted_as(n)] for n in names}


def ensemble_members(thresholds: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, ensemble, model, threshold): the boosters, and the three single models of best validation recall.

    Equal recalls go to the later name. ``thresholds`` has a row per single model and experiment.
    """
    best = Window.partitionBy(*keys, F.lit(0)).orderBy(F.desc("recall"), F.desc("model"))
    cols = [*keys, "ensemble", "model", "threshold"]
    boosters = thresholds.where(F.col("model").isin(BOOSTERS)).withColumn("ensemble", F.lit("gb_ensemble"))
    top = (thresholds.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= 3)
           .withColumn("ensemble", F.lit("top3_ensemble")))
    return boosters.select(*cols).unionByName(top.select(*cols))


def _single_thresholds(scores: DataFrame, keys: list[str]) -> DataFrame:
    return evaluation.recall_first_threshold(
        scores.where((F.col("split") == "validation") & ~F.col("model").isin(ENSEMBLES)), [*keys, "model"])


def with_ensembles(scores: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Single-model scores plus, per row, the mean score of the members of each ensemble.

    ``keys`` are the columns of one experiment (horizon, protocol); each gets its own ensembles.
    """
    keys = list(keys or [])
    members = ensemble_members(_single_thresholds(scores, keys), keys).drop("threshold")
    means = (scores.join(F.broadcast(members), [*keys, "model"])
             .groupBy(F.col("ensemble").alias("model"), *keys, "split", *training.id_columns(scores), "y_true")
             .agg(F.avg("y_prob").alias("y_prob")))
    return scores.unionByName(means)


def results(scores: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per model: validation threshold, then test accuracy, precision, recall, f1, roc_auc, brier.

    An ensemble's threshold is the mean of its members'. Ordered best first: recall, then roc_auc,
    then name. ``keys`` add experiment columns (horizon, protocol) to the grouping.
    """
    keys = list(keys or [])
    g = ["model", *keys]
    test = scores.where(F.col("split") == "test")
    single = _single_thresholds(scores, keys)
    joint = (ensemble_members(single, keys).groupBy(F.col("ensemble").alias("model"), *keys)
             .agg(F.avg("threshold").alias("threshold")))
    th = single.select(*g, "threshold").unionByName(joint)
    m = evaluation.metrics_at_threshold(test, th, g)
    auc = evaluation.roc_auc(test, g).select(*g, "roc_auc")
    brier = evaluation.brier_score(test, g).select(*g, F.col("n").alias("test_rows"), "brier")
    return (th.join(m, g).join(auc, g, "left").join(brier, g, "left")
            .select(*g, F.col("model").isin(*ENSEMBLES).alias("ensemble"), "threshold", "accuracy",
                    "precision", "recall", "f1", "roc_auc", "brier", "test_rows")
            .orderBy(*keys, F.desc("recall"), F.desc_nulls_last("roc_auc"), "model"))


@dataclass
class Selection:
    prep: training.Prepared
    models: dict
    sequence: PipelineModel
    scores: DataFrame
    results: list


def select(split: DataFrame, reuse, parallelism: int = PARALLELISM) -> Selection:
    """Fit the single models and the sequence model, score validation and test rows, add the ensembles and rank all.

    ``reuse(df, name)`` writes a table that is read many times (features, scores) and reads it back.
    """
    prep = training.store(training.prepare(split), reuse)
    with ThreadPoolExecutor(max_workers=2) as pool:
        sequence = pool.submit(scoring.fit_sequence_model, split)
        models = fit_all(prep, SINGLE_MODELS, parallelism)
        sequence = sequence.result()
    held_out = prep.rows.where(F.col("split") != "train")
    scores = scoring.sequence_scores(split, pipeline=sequence).select(F.lit(SEQUENCE).alias("model"), "*")
    for name, model in models.items():
        scores = scores.unionByName(score_rows(model, held_out, name))
    scores = reuse(with_ensembles(reuse(scores, "selection_scores")), "selection_scores_all")
    return Selection(prep, models, sequence, scores, results(scores).collect())


def champion_of(ranked: list) -> tuple[str, str]:
    """(champion, challenger) from results ordered best first; an ensemble winner gives its stand-in."""
    top = ranked[0].model
    champion = ENSEMBLE_STAND_IN if top in ENSEMBLES or top == SEQUENCE else top
    challenger = next((r.model for r in ranked if r.model != champion and r.model != top), ranked[-1].model)
    return champion, challenger


def refit_metrics(prep: training.Prepared, name: str, threshold: float, group: str) -> DataFrame:
    """Test accuracy, precision, recall, f1 and roc_auc of ``name`` fitted on ``prep`` at ``threshold``."""
    spark = prep.rows.sparkSession
    model = fit_model(prep, name)
    test = score_rows(model, prep.rows.where(F.col("split") == "test"), group)
    th = spark.createDataFrame([(group, float(threshold))], "model string, threshold double")
    m = evaluation.metrics_at_threshold(test, th, ["model"])
    auc = evaluation.roc_auc(test, ["model"]).select("model", "roc_auc")
    return m.join(auc, "model").select(F.col("model").alias("group_removed"), "accuracy", "precision", "recall",
                                       "f1", "roc_auc")


def feature_ablation(split: DataFrame, champion: str, threshold: float, champion_recall: float, reuse,
                     parallelism: int = PARALLELISM) -> DataFrame:
    """One row per feature group: the champion refitted without it, measured on test at its threshold.

    ``reuse(df, name)`` writes each group's features, which every pass of its fit reads, and reads them back.
    """
    def one(group: str) -> DataFrame:
        drop = set(FEATURE_GROUPS[group])
        prep = training.prepare(split, numeric=[f for f in NUMERIC_FEATURES if f not in drop],
                                categorical=[f for f in CATEGORICAL_FEATURES if f not in drop])
        prep = training.store(prep, reuse, f"features_without_{group}")
        return split.sparkSession.createDataFrame(refit_metrics(prep, champion, threshold, group).collect(),
                                                  ABLATION_SCHEMA)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(one, FEATURE_GROUPS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("delta_recall", F.col("recall") - F.lit(float(champion_recall)))


ABLATION_SCHEMA = "group_removed string, accuracy double, precision double, recall double, f1 double, roc_auc double"


def subgroup_metrics(scores: DataFrame, gold: DataFrame, threshold: float) -> DataFrame:
    """Test n, recall and precision of the champion per gender, race and age value."""
    dims = ["gender", "race", "age"]
    rows = scores.join(gold.select("encounter_id", *dims), "encounter_id").select(
        "y_true", (F.col("y_prob") >= threshold).cast("int").alias("_p"),
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d).cast("string"),
                                                                               F.lit("Unknown")).alias("value"))
                            for d in dims])).alias("_g"))
    y, p = F.col("y_true") == 1, F.col("_p") == 1
    return (rows.groupBy("_g.dimension", "_g.value")
            .agg(F.count("*").alias("n"), F.count_if(y & p).alias("tp"), F.count_if(y).alias("pos"),
                 F.count_if(p).alias("flagged"))
            .select("dimension", "value", "n", safe_ratio(F.col("tp"), F.col("pos")).alias("recall"),
                    safe_ratio(F.col("tp"), F.col("flagged")).alias("precision")))


def stacking_ensemble(prep: training.Prepared, folds: int = STACK_FOLDS, seed: int = training.SEED,
                      parallelism: int = PARALLELISM) -> DataFrame:
    """Logistic meta-model over out-of-fold booster scores; (encounter_id, y_true, y_prob) per test row.

    Train rows are dealt into ``folds`` folds by a seeded hash of the encounter id. Each booster
    fitted without a fold scores that fold, so every train row gets three scores from models
    that never saw it; the meta-model learns from those. The boosters refitted on all train rows
    score the test rows, and the meta-model combines their scores.
    """
    train = prep.rows.where(F.col("split") == "train").withColumn(
        "_fold", F.pmod(seeded_key(seed, "encounter_id"), F.lit(folds)))
    jobs = [(b, k) for b in dict.fromkeys(map(training.fitted_as, BOOSTERS)) for k in [*range(folds), None]]

    def fit(job):
        booster, k = job
        rows = train if k is None else train.where(F.col("_fold") != k)
        return fit_model(prep, booster, rows)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = dict(zip(jobs, pool.map(fit, jobs)))
    oof = None
    for booster in BOOSTERS:
        for k in range(folds):
            s = score_rows(fitted[(training.fitted_as(booster), k)], train.where(F.col("_fold") == k), booster)
            oof = s if oof is None else oof.unionByName(s)
    test_rows = prep.rows.where(F.col("split") == "test")
    test = None
    for booster in BOOSTERS:
        s = score_rows(fitted[(training.fitted_as(booster), None)], test_rows, booster)
        test = s if test is None else test.unionByName(s)

    def wide(long: DataFrame) -> DataFrame:
        return (long.groupBy(*training.id_columns(long), "y_true").pivot("model", BOOSTERS).agg(F.first("y_prob"))
                .withColumn("label", F.col("y_true").cast("double")))

    assemble = VectorAssembler(inputCols=BOOSTERS, outputCol="meta_features")
    meta = LogisticRegression(featuresCol="meta_features", labelCol="label", maxIter=100).fit(
        assemble.transform(wide(oof)))
    return meta.transform(assemble.transform(wide(test))).select(
        "encounter_id", "y_true", vector_to_array("probability")[1].alias("y_prob"))


# Search ranges per model: MLlib parameter name -> values drawn from.
SEARCH_SPACE = {
    "logistic": {"regParam": [1e-4, 3e-4, 1e-3, 3e-3, 1e-2, 3e-2, 1e-1], "elasticNetParam": [0.0, 0.25, 0.5]},
    "random_forest": {"numTrees": [40, 80, 120], "maxDepth": [6, 8, 10, 12], "minInstancesPerNode": [10, 30, 60]},
    "booster": {"maxDepth": [2, 3, 4, 5], "stepSize": [0.03, 0.05, 0.08, 0.12, 0.2], "subsamplingRate": [0.7, 0.85, 1.0]},
}
# Every drawn booster is tried at each of these numbers of rounds.
ROUNDS = [20, 40, 60, 80, 100]


def sample_settings(name: str, n: int, seed: int = training.SEED) -> list[dict]:
    """``n`` distinct settings drawn uniformly from the model's search space with a seeded generator.

    Boosters of equal estimators get equal draws, of which each stands for all numbers of ROUNDS.
    """
    booster = name in BOOSTERS
    space = SEARCH_SPACE["booster" if booster else name]
    grid = [dict(zip(sorted(space), values)) for values in product(*[space[k] for k in sorted(space)])]
    drawn = random.Random(f"{seed}:{training.fitted_as(name)}").sample(grid, min(len(grid), ceil(n / len(ROUNDS)) if booster else n))
    return [{**d, "maxIter": r} for d in drawn for r in ROUNDS][:n] if booster else drawn


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model as it stood after its first ``rounds`` rounds: later trees don't change earlier ones."""
    if rounds >= len(model.treeWeights):
        return model
    jvm = SparkContext._active_spark_context._jvm
    trees = JavaWrapper._new_java_array([t._java_obj for t in model.trees[:rounds]], jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel)
    weights = JavaWrapper._new_java_array(model.treeWeights[:rounds], jvm.double)
    return GBTClassificationModel(JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.GBTClassificationModel", f"{model.uid}-{rounds}", trees, weights))


def _estimator(prep: training.Prepared, name: str):
    """An unfitted MLlib estimator configured as ``fit_model`` would configure it."""
    from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
    if name == "logistic":
        return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=200,
                                  standardization=False)
    if name == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                      seed=training.SEED, **training.FOREST)
    weighted, rounds, depth, rate = training.BOOSTED_PRESETS[name]
    gbt = GBTClassifier(featuresCol="features", labelCol="label", seed=training.SEED, maxIter=rounds,
                        maxDepth=depth, stepSize=rate)
    return gbt.setWeightCol("weight") if weighted else gbt


def tune_hyperparameters(prep: training.Prepared, n_settings: int = TUNE_SETTINGS, folds: int = TUNE_FOLDS,
                         seed: int = training.SEED, parallelism: int = PARALLELISM) -> DataFrame:
    """Random search per model by ``folds``-fold cross-validated recall of the positive class.

    One row per (model, setting): the setting as JSON, its mean fold recall and whether it is the
    model's best (highest recall, then the earlier draw). A space with fewer settings is tried whole.
    Every fold is fitted on all its training rows, and the fits of all models share one thread pool.
    Booster settings that differ only in their rounds are read off one fit, and models of equal
    estimators are searched once.
    """
    spark = prep.rows.sparkSession
    train = prep.rows.where(F.col("split") == "train")
    train = train.withColumn("_fold", F.pmod(seeded_key(seed, training.id_columns(train)[0]), F.lit(folds))).persist()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                  metricName="recallByLabel", metricLabel=1.0)
    draws = {name: sample_settings(name, n_settings, seed) for name in SINGLE_MODELS}
    jobs: dict[tuple, list[int]] = {}
    for name in dict.fromkeys(map(training.fitted_as, draws)):
        for i, setting in enumerate(draws[name]):
            shared = {k: v for k, v in setting.items() if k != "maxIter"} if name in BOOSTERS else setting
            for k in range(folds):
                jobs.setdefault((name, json.dumps(shared, sort_keys=True), k), []).append(i)

    def recall(job):
        (name, _, k), members = job
        est, settings = _estimator(prep, name), [draws[name][i] for i in members]
        longest = max(settings, key=lambda s: s.get("maxIter", 0))
        model = est.fit(train.where(F.col("_fold") != k), {est.getParam(p): v for p, v in longest.items()})
        held_out = train.where(F.col("_fold") == k)
        return {(name, i, k): evaluator.evaluate((first_rounds(model, s["maxIter"]) if name in BOOSTERS else model).transform(held_out))
                for i, s in zip(members, settings)}

    slow_first = sorted(jobs.items(), key=lambda job: job[0][0] not in BOOSTERS)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        recalls = {key: value for found in pool.map(recall, slow_first) for key, value in found.items()}
    train.unpersist()
    rows = []
    for name, settings in draws.items():
        metrics = [sum(recalls[training.fitted_as(name), i, k] for k in range(folds)) / folds for i in range(len(settings))]
        best = max(range(len(settings)), key=lambda i: (metrics[i], -i))
        rows += [(name, json.dumps(s, sort_keys=True), float(m), i == best)
                 for i, (s, m) in enumerate(zip(settings, metrics))]
    return spark.createDataFrame(rows, "model string, setting string, cv_recall double, best boolean")


# The 60-day and 90-day proxies are the same label, so one fit serves both horizons.
HORIZON_FITS = {"30d": ["30d"], "60d": ["60d", "90d"]}


def experiment_matrix(gold: DataFrame, reuse, parallelism: int = PARALLELISM) -> tuple[DataFrame, DataFrame]:
    """Every model on every horizon and split protocol: (results, test predictions).

    For each protocol and distinct label the gold rows get a stratified split (written once,
    since every fit re-reads it), and so are the features by preprocessing fitted on its training rows. All
    single-model and sequence fits of the grid go to one thread pool; their validation and test
    scores are written as one long table, ensembles are added per experiment, and the results
    are aggregates of that table. ``gold`` must carry the sequence columns (diag_2, diag_3) and a row_id.
    """
    from carelake.constants import LABELS
    from carelake.models.features import PROTOCOLS, stratified_split

    spark = gold.sparkSession
    combos = [(p, h) for p in PROTOCOLS for h in HORIZON_FITS]

    def prepare(combo):
        protocol, horizon = combo
        tag = f"{horizon}_{protocol.replace('/', '-')}"
        split = reuse(stratified_split(gold, LABELS[horizon], protocol), f"split_{tag}")
        return split, training.store(training.prepare(split, LABELS[horizon]), reuse, f"features_{tag}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        prepared = dict(zip(combos, pool.map(prepare, combos)))
        fits = list(dict.fromkeys(map(training.fitted_as, SINGLE_MODELS)))
        jobs = [(c, m) for c in combos for m in [*fits, SEQUENCE]]

        def fit(job):
            combo, name = job
            split, prep = prepared[combo]
            if name == SEQUENCE:
                scored = scoring.sequence_scores(split, LABELS[combo[1]]).select(F.lit(name).alias("model"), "*")
            else:
                served = F.explode(F.array(*[F.lit(m) for m in SINGLE_MODELS if training.fitted_as(m) == name]))
                scored = score_rows(fit_model(prep, name), prep.rows.where(F.col("split") != "train"), name)
                scored = scored.withColumn("model", served)
            return scored.select(F.lit(combo[0]).alias("protocol"), F.lit(combo[1]).alias("fit_horizon"), "*")

        parts = list(pool.map(fit, jobs))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    keys = ["fit_horizon", "protocol"]
    scores = reuse(with_ensembles(reuse(scores, "experiment_scores"), keys), "experiment_scores_all")
    horizons = F.broadcast(spark.createDataFrame([(f, h) for f, hs in HORIZON_FITS.items() for h in hs],
                                                 "fit_horizon string, horizon string"))
    sizes = None
    for (protocol, horizon), (split, _) in prepared.items():
        counts = split.groupBy().agg(*[F.count_if(F.col("split") == s).alias(f"{s}_size")
                                       for s in ("train", "validation", "test")])
        counts = counts.select(F.lit(protocol).alias("protocol"), F.lit(horizon).alias("fit_horizon"), "*")
        sizes = counts if sizes is None else sizes.unionByName(counts)
    res = (results(scores, keys).join(F.broadcast(sizes), keys).join(horizons, "fit_horizon")
           .select("model", "horizon", "protocol", F.col("train_size").cast("bigint"),
                   F.col("validation_size").cast("bigint").alias("val_size"),
                   F.col("test_size").cast("bigint"), "ensemble", "threshold", "accuracy", "precision", "recall",
                   "f1", "roc_auc"))
    predictions = (scores.where(F.col("split") == "test").join(horizons, "fit_horizon")
                   .select("encounter_id", "model", "horizon", "protocol", "y_true", "y_prob"))
    return res, predictions

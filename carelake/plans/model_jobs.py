"""Runnable preprocessing, training and sequence jobs on the gold features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.constants import BOOSTERS, CATEGORICAL_FEATURES, NUMERIC_FEATURES
from carelake.models import attribution, features, preprocess, register, scoring, selection, sequences, training
from carelake.plans.lineage import Lineage
from carelake.session import new_run_id, shared_dir


def impute_and_scale(spark: SparkSession, root: str) -> DataFrame:
    return preprocess.impute_and_scale(Lineage(spark, root).gold)


def capped_one_hot(spark: SparkSession, root: str) -> DataFrame:
    return preprocess.capped_one_hot(Lineage(spark, root).gold)


def token_sequences(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The encoded encounters, stored next to the token map that encodes them."""
    w = Lineage(spark, root, lake)
    gold = w.reuse(features.gold_features(w.silver, ["diag_2", "diag_3"]), "sequence_gold")
    tokens = w.store.replace("token_map", sequences.token_map(gold))
    return w.store.replace("token_sequences", sequences.token_sequences(gold, tokens))


def _split_gold(w: Lineage) -> DataFrame:
    """Gold rows with the extra sequence columns, a row_id and the 70/15/15 split, written once per job."""
    split = training.split_gold(features.gold_features(w.silver, ["diag_2", "diag_3"]))
    return w.reuse(split.withColumn("row_id", F.monotonically_increasing_id()), "split_gold")


def _prepared(spark: SparkSession, root: str) -> training.Prepared:
    w = Lineage(spark, root)
    return training.store(training.prepare(_split_gold(w)), w.reuse)


def train_logistic(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Test scores of the logistic regression, which is saved with its preprocessing under ``out_dir``."""
    prep = _prepared(spark, root)
    model = training.train_logistic(prep)
    PipelineModel([*prep.preprocessor.stages(), model]).write().overwrite().save(f"{_out_dir(spark, out_dir, 'logistic')}/pipeline")
    return training.test_scores(model, prep)


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    prep = _prepared(spark, root)
    return training.test_scores(training.train_random_forest(prep), prep)


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    prep = _prepared(spark, root)
    out = None
    for preset, model in selection.fit_all(prep, list(training.BOOSTED_PRESETS)).items():
        scored = training.test_scores(model, prep).select(
            F.lit(preset).alias("model"), "encounter_id", "y_true", "y_prob")
        out = scored if out is None else out.unionByName(scored)
    return out


def native_importance(spark: SparkSession, root: str) -> DataFrame:
    prep = _prepared(spark, root)
    model = training.train_logistic(prep)
    rows = training.native_importance(model, prep.preprocessor.column_names())
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def train_sequence_model(spark: SparkSession, root: str) -> DataFrame:
    scored = scoring.sequence_scores(_split_gold(Lineage(spark, root)))
    return scored.where(F.col("split") == "test").select("encounter_id", "y_true", "y_prob")


def _selection(spark: SparkSession, root: str):
    w = Lineage(spark, root)
    split = _split_gold(w)
    return w, split, selection.select(split, w.reuse)


def _save_models(spark: SparkSession, sel: selection.Selection, out: str) -> dict:
    """Save the pipelines of a selection; returns the part of the register's document that names them."""
    champion, challenger = selection.champion_of(sel.results)
    places = register.save_pipelines(out, sel.prep.preprocessor.stages(), sel.models, sel.sequence, champion)
    row = next(r for r in sel.results if r.model == champion)
    return {"champion": champion, "challenger": challenger, "shadow": selection.SHADOW, "shadow_members": BOOSTERS,
            "pipelines": places, "threshold": row.threshold, "horizon": "30d", "protocol": "70/15/15"}


def register_models(spark: SparkSession, root: str, out_dir: str | None = None) -> str:
    """Select, fit and save the models that score live requests; returns the register's folder."""
    _, _, sel = _selection(spark, root)
    out = _out_dir(spark, out_dir, "champion")
    register.write_document(spark, out, _save_models(spark, sel, out))
    return out


def scoring_inputs(spark: SparkSession, root: str, register_dir: str | None = None):
    """Registered models, from a new register if none is given, and the certified scores."""
    w = Lineage(spark, root)
    models = register.load_models(spark, register_dir or register_models(spark, root))
    return w, models, w.reuse(w.clinical_risk_mart.select("encounter_id", "y_prob", "risk_band"), "certified_scores")


def score_encounters(spark: SparkSession, root: str, register_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score all landed requests with the registered models; quarantine, audit events and alerts go to ``out_dir``."""
    from carelake.streaming import gated_scoring
    w, models, certified = scoring_inputs(spark, root, register_dir)
    out = _out_dir(spark, out_dir, "scoring")
    gated_scoring.publish_scores(scoring.score_requests(w.table("score_requests"), models, certified), out, 0)
    return gated_scoring.stored_scores(spark, out)


def shapley_importance(spark: SparkSession, root: str) -> DataFrame:
    """Features by the mean absolute Shapley attribution of the champion's score on test rows."""
    w, split, sel = _selection(spark, root)
    champion, _ = selection.champion_of(sel.results)
    pipeline = PipelineModel([*sel.prep.preprocessor.stages(), sel.models[champion]])
    test = split.where(F.col("split") == "test")
    attributed = attribution.attribute_scores(pipeline, test, NUMERIC_FEATURES + CATEGORICAL_FEATURES)
    return attribution.shapley_importance(attributed, test.count())


def _out_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or f"{shared_dir(spark)}/{new_run_id(name)}"


def stacking_ensemble(spark: SparkSession, root: str) -> DataFrame:
    return selection.stacking_ensemble(_prepared(spark, root))


def tune_hyperparameters(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Random-search rows per model; the best setting per model is saved as JSON lines under ``out_dir``."""
    rows = selection.tune_hyperparameters(_prepared(spark, root))
    rows = Lineage(spark, root).reuse(rows, "tuning")
    rows.where("best").select("model", "setting", "cv_recall").coalesce(1).write.mode("overwrite").json(
        f"{_out_dir(spark, out_dir, 'tuning')}/best_settings")
    return rows


def feature_ablation(spark: SparkSession, root: str) -> DataFrame:
    w, split, sel = _selection(spark, root)
    champion, _ = selection.champion_of(sel.results)
    row = next(r for r in sel.results if r.model == champion)
    return selection.feature_ablation(split, champion, row.threshold, row.recall, w.reuse)


def champion_register(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pick, save and describe the champion; one summary row.

    Under ``out_dir`` (a new folder in the shared checkpoint folder by default) it writes the whole
    pipelines of champion, shadow and second opinion, the champion's test predictions, and last the
    register: one nested JSON document of models, threshold, sizes, test metrics, subgroup metrics,
    attributions and ablation.
    """
    w, split, sel = _selection(spark, root)
    out = _out_dir(spark, out_dir, "champion")
    named = _save_models(spark, sel, out)
    champion = named["champion"]
    row = next(r for r in sel.results if r.model == champion)
    test = sel.scores.where((F.col("model") == champion) & (F.col("split") == "test"))
    test.select("encounter_id", "y_true", "y_prob", (F.col("y_prob") >= row.threshold).cast("int").alias("y_pred")
                ).write.mode("overwrite").parquet(f"{out}/champion_test_predictions")
    sizes = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    ablation = selection.feature_ablation(split, champion, row.threshold, row.recall, w.reuse)
    register.write_document(spark, out, named | {
        "sizes": {"train": sizes.get("train", 0), "validation": sizes.get("validation", 0),
                  "test": sizes.get("test", 0)},
        "test_metrics": {k: row[k] for k in ("accuracy", "precision", "recall", "f1", "roc_auc", "brier")},
        "candidates": [r.asDict() for r in sel.results],
        "subgroup_metrics": [r.asDict() for r in selection.subgroup_metrics(test, split, row.threshold)
                             .orderBy("dimension", "value").collect()],
        "attributions": [{"rank": k, "feature": f, "importance": v} for k, f, v in
                         training.native_importance(sel.models[champion], sel.prep.preprocessor.column_names())],
        "ablation": [r.asDict() for r in ablation.orderBy("group_removed").collect()],
    })
    return spark.createDataFrame(
        [(champion, named["challenger"], selection.SHADOW, float(row.threshold), float(row.recall),
          None if row.roc_auc is None else float(row.roc_auc), float(row.brier), int(row.test_rows))],
        "champion string, challenger string, shadow string, threshold double, recall double, roc_auc double, "
        "brier double, test_rows bigint")


def candidate_results(spark: SparkSession, root: str) -> DataFrame:
    """Every single model and ensemble on the primary protocol, best first: the table the champion comes from."""
    _, _, sel = _selection(spark, root)
    return selection.results(sel.scores)


def experiment_matrix(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Results of every model on every horizon and protocol, also written as a mart under ``out_dir``
    (a new folder in the shared checkpoint folder by default) with the long test predictions."""
    w = Lineage(spark, root)
    gold = features.gold_features(w.silver, ["diag_2", "diag_3"]).withColumn("row_id", F.monotonically_increasing_id())
    gold = w.reuse(gold, "numbered_gold")
    results, predictions = selection.experiment_matrix(gold, w.reuse)
    out = _out_dir(spark, out_dir, "experiments")
    predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    results.write.mode("overwrite").parquet(f"{out}/results")
    return spark.read.parquet(f"{out}/results")

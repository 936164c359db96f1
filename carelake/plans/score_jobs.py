"""Runnable jobs over stored model scores: current scores, evaluation and the champion mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.models import calibration
from carelake.operators import evaluation, ranks, scores
from carelake.plans.lineage import Lineage
from carelake.session import new_run_id


def current_scores(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Merge the landed score runs into the lake's current scores; outcomes are those of the current encounters."""
    w = Lineage(spark, root, lake)
    merged = w.store.merge("score_runs", scores.newest_scores(w.table("risk_scores")), scores.newest_scores)
    return scores.current_scores(merged, w.current_outcomes)


def prefer_horizon(spark: SparkSession, root: str) -> DataFrame:
    return scores.prefer_horizon(Lineage(spark, root).table("risk_scores")).select(
        "score_id", "encounter_id", "model", "horizon", "y_prob")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.classification_metrics(Lineage(spark, root).labelled, 0.45)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.roc_auc(Lineage(spark, root).labelled)


def brier_score(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.brier_score(Lineage(spark, root).labelled)


def recall_first_threshold(spark: SparkSession, root: str) -> DataFrame:
    return Lineage(spark, root).thresholds


def soft_vote_ensemble(spark: SparkSession, root: str) -> DataFrame:
    return Lineage(spark, root).soft_vote


def top3_ensemble(spark: SparkSession, root: str) -> DataFrame:
    return Lineage(spark, root).top3


def model_scorecard(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The scorecard, published as the model performance mart."""
    w = Lineage(spark, root, lake)
    return w.store.replace("model_performance", w.scorecard)


def select_champion(spark: SparkSession, root: str) -> DataFrame:
    return Lineage(spark, root).champion_choice


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.model_leaderboard(Lineage(spark, root).scorecard)


def clinical_risk_mart(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The certified clinical risk mart, published as CSV."""
    w = Lineage(spark, root, lake)
    mart = w.reuse(w.clinical_risk_mart, "clinical_risk_mart")
    w.store.replace("clinical_risk_mart_csv", mart, "csv")
    return mart


def subgroup_fairness(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.subgroup_fairness(Lineage(spark, root).clinical_risk_mart)


def calibration_curve(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.calibration_curve(Lineage(spark, root).clinical_risk_mart)


def calibrated_risk(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Test scores as readmission probabilities; the calibrations and their test error are stored in the lake."""
    w = Lineage(spark, root, lake)
    fits = calibration.fit_calibrations(w.labelled.where("split = 'validation'"))
    calibration.save_calibrations(fits, f"{w.store.folder}/calibrations/{new_run_id('calibration')}")
    test = w.current_scores.where("split = 'test' AND y_prob IS NOT NULL")
    calibrated = w.store.replace("calibrated_risk", calibration.calibrate(test, fits))
    w.store.replace("calibration_report", calibration.brier_report(calibrated), "json")
    return calibrated.select("encounter_id", "model", "horizon", "y_prob", "calibrated_prob")


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.score_histogram(Lineage(spark, root).clinical_risk_mart)


def rate_by_risk_band(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.rate_by_risk_band(Lineage(spark, root).clinical_risk_mart)


def shadow_disagreement(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The shadow mart; the share of rows that disagree is published beside it."""
    w = Lineage(spark, root, lake)
    mart = w.store.replace("shadow_disagreement", evaluation.shadow_disagreement(w.current_scores, w.soft_vote))
    w.store.replace("shadow_summary", mart.agg(F.count("*").alias("rows"), F.avg(F.col("disagree").cast("double")).alias("disagreeing_share")), "json")
    return mart


def rank_by_certified_risk(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return scores.rank_by_certified_risk(w.current, w.current_scores)


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    return ranks.actual_vs_predicted(Lineage(spark, root).clinical_risk_mart)


def thin_series(spark: SparkSession, root: str) -> DataFrame:
    series = ranks.actual_vs_predicted(Lineage(spark, root).clinical_risk_mart)
    return ranks.thin_series(series).select("idx", "actual_cum_rate", "predicted_cum_rate")


def top_high_risk(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return scores.top_high_risk(Lineage(spark, root).clinical_risk_mart, n)

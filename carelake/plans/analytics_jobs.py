"""Runnable quality, profiling, statistics, lookup, feature and live-scoring jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.constants import CATEGORICAL_FEATURES, CHAMPION_MODEL, NUMERIC_FEATURES, PRIMARY_HORIZON
from carelake.models import features
from carelake.operators import access, blend, lookup, monitoring, quality, reports, similarity, stats, study
from carelake.plans.lineage import Lineage
from carelake.session import new_run_id

logger = logging.getLogger(__name__)

# Feature pairs whose correlation the profiling report shows.
CORRELATION_PAIRS = [("time_in_hospital", "num_medications"), ("number_inpatient", "readmit_30d"),
                     ("num_lab_procedures", "total_visits")]


def dq_scorecard_gate(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Promote bronze to silver if every critical check passes; returns the scorecard saved before that decision."""
    w = Lineage(spark, root, lake)
    try:
        quality.gate_and_promote(w.bronze, w.store, new_run_id("ingest"))
    except quality.QualityGateError as failure:
        logger.warning("silver was not written: %s", failure)
    return w.store.read("dq_scorecard")


def dq_row_gate(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Gate result of every request; failing requests go to a quarantine table with their reasons."""
    w = Lineage(spark, root, lake)
    gated = w.reuse(quality.dq_row_gate(w.table("score_requests")), "gated_requests")
    w.store.replace("quarantined_requests", quality.split_gate(gated)[1])
    return gated.select("request_id", "passed", "failures")


def missingness_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.missingness_profile(Lineage(spark, root).bronze)


def ingest_manifest(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The manifest of the landed extracts, also published as one JSON document with the quality checks."""
    w, run_id = Lineage(spark, root, lake), new_run_id("ingest")
    manifest = w.reuse(quality.ingest_manifest(w.table("encounters"), run_id), "manifest")
    w.store.replace("manifest", quality.manifest_document(manifest, quality.dq_scorecard(w.bronze, run_id)).coalesce(1), "json")
    return manifest


def describe_table(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe_table(Lineage(spark, root).mart)


def feature_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.feature_stats(Lineage(spark, root).gold, NUMERIC_FEATURES)


def pearson_correlation(spark: SparkSession, root: str) -> DataFrame:
    return stats.pearson_correlation(Lineage(spark, root).gold, CORRELATION_PAIRS)


def chi_square_test(spark: SparkSession, root: str) -> DataFrame:
    return stats.chi_square_test(Lineage(spark, root).gold, "gender", "readmit_30d")


def mann_whitney_test(spark: SparkSession, root: str) -> DataFrame:
    return stats.mann_whitney_test(Lineage(spark, root).gold, "time_in_hospital", "readmit_30d")


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return lookup.patient_history(w.table("score_requests"), w.silver)


def encounter_lookup(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return lookup.encounter_lookup(w.table("score_requests"), w.current, w.current_scores)


def head_and_tail(spark: SparkSession, root: str) -> DataFrame:
    return lookup.head_and_tail(Lineage(spark, root).table("app_events"), "audit", 20)


def gold_features(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The gold table as stored; ids and labels are refused as features."""
    w = Lineage(spark, root, lake)
    features.check_feature_roles(NUMERIC_FEATURES + CATEGORICAL_FEATURES)
    return w.store.replace("gold_features", w.gold).select(
        "encounter_id", "patient_nbr", "time_in_hospital", "active_med_count", "total_visits", "has_A1C",
        "has_max_glu", "race", "readmit_30d", "readmit_60d_proxy", "readmit_90d_proxy")


def sample_rows(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    return features.sample_rows(Lineage(spark, root).current, n, 42).select(
        "encounter_id", "patient_nbr", "readmitted")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    split = features.stratified_split(Lineage(spark, root).gold, "readmit_30d", "70/15/15", 42)
    return split.select("encounter_id", "readmit_30d", "split")


def decode_codes(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return reports.decode_codes(w.silver, w.table("code_lookup"))


def clinical_lists(spark: SparkSession, root: str) -> DataFrame:
    return reports.clinical_lists(Lineage(spark, root).silver)


def coerce_features(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Which request columns are numbers; the requests are stored with these types."""
    w = Lineage(spark, root, lake)
    requests = w.table("score_requests")
    decisions = blend.coerce_decisions(requests).collect()  # a row per column
    w.store.replace("coerced_requests", blend.coerce_rows(requests, {r["column"]: r["numeric"] for r in decisions}, NUMERIC_FEATURES))
    return spark.createDataFrame(decisions, "column string, non_null bigint, parsed bigint, numeric boolean")


def uncertainty_blend(spark: SparkSession, root: str) -> DataFrame:
    return blend.uncertainty_blend(Lineage(spark, root).current_scores)


def certified_overlay(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return blend.certified_overlay(blend.uncertainty_blend(w.current_scores), w.clinical_risk_mart)


def recommend_and_explain(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    overlay = blend.certified_overlay(blend.uncertainty_blend(w.current_scores), w.clinical_risk_mart)
    return reports.recommend_and_explain(overlay, w.current_gold, w.top_factors)


def encounter_reports(spark: SparkSession, root: str, role: str = "clinician") -> DataFrame:
    w = Lineage(spark, root)
    overlay = blend.certified_overlay(blend.uncertainty_blend(w.current_scores), w.clinical_risk_mart)
    actions = reports.recommend_and_explain(overlay, w.current_gold, w.top_factors)
    scored = overlay.join(actions.select("encounter_id", "recommendations"), "encounter_id")
    return reports.encounter_reports(w.current, w.table("code_lookup"), scored, role)



def encounter_vector_index(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The index of current encounters, stored with the vectors of their texts."""
    w = Lineage(spark, root, lake)
    index = similarity.encounter_vector_index(w.current_gold)
    return w.store.replace("encounter_index", similarity.with_vectors(index)).select(*index.columns)


def similar_cohort(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    found = lookup.encounter_lookup(w.table("score_requests"), w.current, w.current_scores).where("found")
    return similarity.similar_cohort(found.select("encounter_id"), similarity.encounter_vector_index(w.current_gold))


def similar_cohort_approx(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    index = w.reuse(similarity.encounter_vector_index(w.current_gold), "vector_index")
    return similarity.similar_cohort_all(index)


def eligible_cohort(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The study cohort as a mart; the encounters that each discharge code leaves out are stored beside it."""
    w = Lineage(spark, root, lake)
    cohort, left_out = study.split_eligible(w.current, w.table("code_lookup"))
    w.store.replace("left_out_encounters", left_out)
    return w.store.replace("eligible_cohort", cohort)


def excess_readmissions(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Specialties with their observed and expected readmissions, published as a mart."""
    w = Lineage(spark, root, lake)
    return w.store.replace("excess_readmissions", study.excess_readmissions(w.current, w.table("code_lookup")))


def dose_change_effects(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return study.dose_change_effects(w.current, w.table("code_lookup"))


def access_accounting(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The accounting of accesses per patient as a table; look-ups of nobody known are listed beside it."""
    w = Lineage(spark, root, lake)
    events = w.table("app_events")
    patients = w.reuse(access.patients_by_id(w.silver, w.current), "patients_by_id")
    w.store.replace("unknown_lookups", access.unknown_lookups(events, patients))
    accesses = access.recorded_accesses(events, w.table("chat_turns"), w.table("score_requests"))
    return w.store.replace("access_accounting", access.access_accounting(accesses, patients))


def care_patterns(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return study.care_patterns(w.reuse(w.current, "current_encounters"))


def serving_drift(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return monitoring.serving_drift(w.table("score_requests"), w.reuse(w.current, "current_encounters"))


def live_model_monitor(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Logged predictions against outcomes by month, published as a mart with its notifications."""
    w = Lineage(spark, root, lake)
    champion = w.scorecard.where((F.col("model") == CHAMPION_MODEL) & (F.col("horizon") == PRIMARY_HORIZON)).first()
    threshold, recall = (champion["threshold"], champion["recall"]) if champion else (None, None)
    monitor = w.store.replace("live_model_monitor", monitoring.live_model_monitor(w.table("app_events"), w.current, threshold, recall))
    w.store.replace("monitor_notifications", monitoring.monitor_notifications(monitor))
    return monitor

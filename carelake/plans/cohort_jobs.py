"""Runnable dashboard, cohort and BI jobs over the readmission mart and the champion scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import analyses, bi, cohorts, evaluation, governance, quality, ranks
from carelake.plans.lineage import Lineage
from carelake.session import new_run_id

# The cohort the dashboard checks: two older age bands, women, stays of 3 to 10 days, High risk.
CHECK_COHORT = cohorts.Cohort(ages=("[70-80)", "[80-90)"), genders=("Female",), stay=(3, 10),
                              risk_bands=("High",))


def role_masked_view(spark: SparkSession, root: str, role: str = "clinician") -> DataFrame:
    """The role's view of the readmission mart; one view is published for every role that may open it."""
    marts = {"mart_readmission": Lineage(spark, root).mart}
    governance.publish_role_views(spark, marts)
    view = governance.open_mart(role, "mart_readmission", marts["mart_readmission"])
    return view.select(*[c for c in ("encounter_id", "age", "gender", "readmit_30d") if c in view.columns])


def cohort_filter(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return cohorts.cohort_filter(w.mart, CHECK_COHORT, w.current_scores).select(
        "encounter_id", "patient_nbr", "age", "gender", "time_in_hospital", "readmit_30d")


def cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return cohorts.cohort_summary(cohorts.cohort_filter(w.mart, CHECK_COHORT, w.current_scores))


def metric_by_dimension(spark: SparkSession, root: str, dimension: str = "race",
                        metric: str = "readmit_30d") -> DataFrame:
    return cohorts.metric_by_dimension(Lineage(spark, root).mart, dimension, metric)


def rate_by_display_gender(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.rate_by_display_gender(Lineage(spark, root).mart)


def band_distribution(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.band_distribution(Lineage(spark, root).mart)


def chart_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.chart_aggregates(Lineage(spark, root).mart)


def outcome_distribution(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.outcome_distribution(Lineage(spark, root).silver, "readmitted")


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.facet_values(Lineage(spark, root).mart, ["[60-70)"], ["Male"], "25")


def merge_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.merge_aggregates(cohorts.raw_gender_rows(Lineage(spark, root).mart))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.top_categories(Lineage(spark, root).mart, 10, "volume")


def cohort_semi_join(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return cohorts.in_risk_bands(w.mart, w.current_scores, ["High"]).select(
        "encounter_id", "patient_nbr", "readmit_30d")


def scored_cohort_patients(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return cohorts.scored_cohort_patients(w.mart, w.clinical_risk_mart)


def cohort_risk_worklist(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    members = cohorts.cohort_filter(w.mart, CHECK_COHORT.without_risk())
    return cohorts.cohort_risk_worklist(w.clinical_risk_mart, members, 20, "clinician")


def encounter_risk_enrichment(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    shadow = evaluation.shadow_disagreement(w.current_scores, w.soft_vote)
    return bi.encounter_risk_enrichment(w.mart, w.clinical_risk_mart, shadow)


def bi_master_table(spark: SparkSession, root: str) -> DataFrame:
    """Every BI export stacked into one tagged table; tables that several exports read are written once."""
    w = Lineage(spark, root)
    mart, risk = w.reuse(w.mart, "mart"), w.reuse(w.clinical_risk_mart, "clinical_risk_mart")
    shadow = w.reuse(evaluation.shadow_disagreement(w.current_scores, w.soft_vote), "shadow")
    encounters = bi.encounter_risk_enrichment(mart, risk, shadow, keep=bi.ENCOUNTER_COLUMNS)
    checks = quality.dq_scorecard(w.bronze, new_run_id("bi")).drop("run_id")
    drivers = spark.createDataFrame(
        [(name, strength, i) for i, (name, strength) in enumerate(w.driver_strengths.items(), 1)],
        "category string, strength double, sort_order int")
    return bi.bi_master_table(
        encounters, bi.kpi_snapshot(mart, risk, w.champion_choice), w.scorecard, evaluation.roc_auc(w.labelled),
        evaluation.calibration_curve(risk), evaluation.score_histogram(risk), evaluation.rate_by_risk_band(risk),
        cohorts.chart_aggregates(mart), checks, drivers, shadow, ranks.thin_series(ranks.actual_vs_predicted(risk)))


def kpi_snapshot(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The KPI snapshot, published as a JSON document."""
    w = Lineage(spark, root, lake)
    return w.store.replace("kpi_snapshot", bi.kpi_snapshot(w.mart, w.clinical_risk_mart, w.champion_choice).coalesce(1), "json")


def format_measures(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return bi.format_measures(analyses.rate_by_age(w.fact_admission, w.dim_patient))

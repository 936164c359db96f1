"""Runnable warehouse jobs: each takes a session and the folder of landed tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import analyses, conform, history, pseudonyms, quality, release, warehouse
from carelake.plans.lineage import Lineage
from carelake.session import new_run_id


def ingest_raw_encounters(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Replace the bronze layer by the registered extract of ``root``, with the ingest run's id on every row."""
    w = Lineage(spark, root, lake)
    stored = w.store.replace("bronze", w.bronze.withColumn("ingest_run_id", F.lit(new_run_id("ingest"))))
    return stored.select(
        "encounter_id", "patient_nbr", "race", "gender", "age", "time_in_hospital", "a1cresult",
        "max_glu_serum", "insulin", "readmitted", "source_file")


def conform_silver(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Silver rows; they are stored with all columns if the raw rows pass the quality gate, else only returned."""
    w = Lineage(spark, root, lake)
    try:
        silver = quality.gate_and_promote(w.bronze, w.store, new_run_id("silver"))
    except quality.QualityGateError:
        silver = w.silver
    return silver.select(
        "encounter_id", "patient_nbr", "race", "gender", "age", "payer_code", "medical_specialty", "diag_1",
        "readmitted", "source_file")


def upsert_encounters(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Merge the landed extracts into the lake's current encounters."""
    w = Lineage(spark, root, lake)
    return w.store.merge("current_encounters", w.silver, conform.upsert_encounters).select(
        "encounter_id", "patient_nbr", "time_in_hospital", "readmitted", "source_file")


def encounter_history(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Add the landed extracts to the lake's history of encounters, which keeps every version with all columns.

    The rows of each extract are stored too: an extract that arrives late may part two equal versions.
    """
    w = Lineage(spark, root, lake)
    rows = w.store.merge("encounter_extracts", w.silver, history.one_row_per_extract)
    versions = w.store.replace("encounter_history", history.encounter_history(rows), if_changed=True)
    return versions.select("encounter_id", *history.VERSION_COLUMNS, "readmitted", "time_in_hospital")


def dim_patient(spark: SparkSession, root: str) -> DataFrame:
    return Lineage(spark, root).dim_patient


def _database(w: Lineage, name: str | None) -> str:
    """The named database, else a new one whose tables lie in the lake folder."""
    if name is None:
        name = new_run_id("warehouse").replace("-", "_")
        w.spark.sql(f"CREATE DATABASE {name} LOCATION '{w.store.folder}/{name}'")
    return name


def star_schema_load(spark: SparkSession, root: str, lake: str | None = None, database: str | None = None) -> DataFrame:
    """Replace the four warehouse tables in the catalog; lists them with their row counts."""
    w = Lineage(spark, root, lake)
    return warehouse.star_schema_load(spark, w.warehouse_tables(), _database(w, database))


def enrich_admissions(spark: SparkSession, root: str) -> DataFrame:
    return Lineage(spark, root).enriched.select(
        "encounter_id", "patient_nbr", "readmitted", "readmit_30d", "readmit_any", "total_visits")


def active_medication_counts(spark: SparkSession, root: str) -> DataFrame:
    return Lineage(spark, root).med_counts


def mart_readmission(spark: SparkSession, root: str, lake: str | None = None, database: str | None = None) -> DataFrame:
    """Write the readmission mart to the warehouse and publish it as CSV."""
    w = Lineage(spark, root, lake)
    table = f"{_database(w, database)}.mart_readmission"
    w.mart.write.mode("overwrite").format("parquet").saveAsTable(table)
    w.store.replace("mart_readmission_csv", spark.table(table), "csv")
    return spark.table(table)


def rate_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    return analyses.rate_by_specialty(Lineage(spark, root).fact_admission)


def rate_by_age(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return analyses.rate_by_age(w.fact_admission, w.dim_patient)


def rate_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return analyses.rate_by_diagnosis(Lineage(spark, root).fact_admission)


def stay_summary(spark: SparkSession, root: str) -> DataFrame:
    return analyses.stay_summary(Lineage(spark, root).fact_admission)


def heuristic_high_risk(spark: SparkSession, root: str) -> DataFrame:
    return analyses.heuristic_high_risk(Lineage(spark, root).fact_admission)


def rate_by_insulin(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return analyses.rate_by_insulin(w.fact_admission, w.fact_medication)


def repeat_patients(spark: SparkSession, root: str) -> DataFrame:
    return analyses.repeat_patients(Lineage(spark, root).fact_admission)


def rate_by_gender(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return analyses.rate_by_gender(w.fact_admission, w.dim_patient)


def stay_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    return analyses.stay_by_outcome(Lineage(spark, root).fact_admission)


def rate_by_lab_intensity(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return analyses.rate_by_lab_intensity(w.fact_admission, w.fact_lab)


def admission_type_impact(spark: SparkSession, root: str) -> DataFrame:
    return analyses.admission_type_impact(Lineage(spark, root).fact_admission)


def patient_lab_med_join(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return analyses.patient_lab_med_join(w.fact_admission, w.dim_patient, w.fact_lab, w.fact_medication)


def nightly_release(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Build and publish the night's tables from all extracts; returns the account of every row per extract."""
    w = Lineage(spark, root, lake)
    return release.nightly_release(w.silver, w.store, new_run_id("nightly"), w.reuse)


PATIENT_TABLES = ["encounters", "risk_scores", "vitals", "app_events", "chat_turns", "chat_feedback", "score_requests"]


def research_release(spark: SparkSession, root: str, lake: str | None = None, secret: str | None = None) -> DataFrame:
    """Publish research copies of all patient-related tables; without a secret, one is drawn and forgotten."""
    w = Lineage(spark, root, lake)
    tables = {name: w.table(name) for name in PATIENT_TABLES}
    return pseudonyms.research_release(tables, secret or secrets.token_hex(32), w.store, w.reuse)


def adhoc_select(spark: SparkSession, root: str, text: str | None = None) -> DataFrame:
    """An analyst's SELECT over the warehouse tables and the mart; by default admissions per age band."""
    from carelake.operators import adhoc
    w = Lineage(spark, root)
    views = {**w.warehouse_tables(), "mart_readmission": w.mart}
    return adhoc.adhoc_select(spark, views, adhoc.ADMISSIONS_BY_AGE if text is None else text)

"""Runnable streaming jobs: each drains the landed stream once into a fresh folder under the
shared checkpoint folder and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import fhir
from carelake.plans.lineage import Lineage
from carelake.session import apply_runtime_conf, new_run_id, shared_dir
from carelake.streaming import event_logs, vitals, ward_alerts


def _sink(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/streams-{new_run_id(name)}"


def _drain(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_vitals_ingest(spark: SparkSession, root: str) -> DataFrame:
    apply_runtime_conf(spark)
    sink = _sink(spark, "vitals")
    _drain(vitals.ingest_vitals(spark, root, sink))
    return vitals.stored_vitals(spark, sink)


def vitals_latest_per_patient(spark: SparkSession, root: str) -> DataFrame:
    apply_runtime_conf(spark)
    sink = _sink(spark, "latest-vitals")
    _drain(vitals.ingest_vitals(spark, root, sink))
    return vitals.refresh_latest_vitals(spark, sink)


def fhir_export(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """All resources; each type is published as gzipped newline-delimited JSON once every reference is found."""
    w = Lineage(spark, root, lake)
    current, readings = w.reuse(w.current, "current_encounters"), stream_vitals_ingest(spark, root)
    resources = w.reuse(fhir.fhir_resources(current, w.dim_patient, w.champion_scores, readings), "fhir_resources")
    fhir.check_references(resources)
    for kind in fhir.RESOURCE_TYPES:
        of_kind = resources.where(F.col("resource_type") == kind)
        w.store.replace(f"fhir_{kind}", of_kind.select(F.col("resource").alias("value")), "text")
    w.store.replace("fhir_left_out", fhir.left_out(current, readings), "json")
    return resources.drop("encounter_id")


def stream_ward_alerts(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Hourly vital signs per patient, with alerts for low oxygen at high readmission risk."""
    w = Lineage(spark, root)
    sink = sink or _sink(spark, "ward-alerts")
    risk = w.reuse(ward_alerts.patient_risk(w.current, w.champion_scores), "patient_risk")
    _drain(ward_alerts.watch_wards(spark, root, sink, risk))
    return ward_alerts.stored_hours(spark, sink).drop("day")


def stream_event_logs(spark: SparkSession, root: str) -> DataFrame:
    apply_runtime_conf(spark)
    sink = _sink(spark, "event-logs")
    _drain(event_logs.append_event_logs(spark, root, sink))
    logs = None
    for name in ("app_events", "chat_turns", "chat_feedback"):
        part = spark.read.parquet(f"{sink}/logs/{name}")
        logs = part if logs is None else logs.unionByName(part)
    return event_logs.retained_entries(logs)


def stream_gated_scoring(spark: SparkSession, root: str) -> DataFrame:
    from carelake.plans.model_jobs import scoring_inputs
    from carelake.streaming import gated_scoring
    _, models, certified = scoring_inputs(spark, root)
    sink = _sink(spark, "gated-scoring")
    _drain(gated_scoring.score_request_stream(spark, root, sink, models, certified))
    return gated_scoring.stored_scores(spark, sink).select(
        "request_id", "passed", "failures", "final_prob", "route", "risk_band")

"""Access accounting against plain Python, and the laws of exported FHIR resources."""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter, defaultdict

import pytest

from carelake.operators import fhir
from carelake.plans import analytics_jobs, stream_jobs
from carelake.plans.lineage import Lineage
from carelake.sources.store import Store
from tests.conftest import assert_same_rows, table_dir


@pytest.fixture
def lake(scratch_dir):
    return f"{scratch_dir}/lake-{uuid.uuid4().hex}"


def ids(*texts):
    return {int(run) for text in texts for run in re.findall("[0-9]+", text or "")}


def event_ids(extras):
    try:
        found = json.loads(extras or "null")
    except ValueError:
        return set()
    named = found.get("encounter_id") if isinstance(found, dict) else None
    return ids(None if named is None else str(named))


def test_access_accounting(spark, lake):
    w = Lineage(spark, table_dir("odd"))
    patients = defaultdict(set)
    for r in w.silver.select("patient_nbr").where("patient_nbr IS NOT NULL").collect():
        patients[r.patient_nbr].add(r.patient_nbr)
    for r in w.current.where("patient_nbr IS NOT NULL").collect():
        patients[r.encounter_id].add(r.patient_nbr)
    events = set(w.table("app_events").where("log_name = 'audit'").collect())
    accesses = [("log", e.role, e.ts, event_ids(e.extras)) for e in events]
    accesses += [("chat", t.role, t.ts, ids(t.question)) for t in set(w.table("chat_turns").collect())]
    accesses += [("scoring", r.role, r.submitted_at, ids(r.encounter_ref, r.patient_ref)) for r in set(w.table("score_requests").collect())]
    times = defaultdict(list)
    for source, role, at, named in accesses:
        for patient in set().union(*[patients.get(i, set()) for i in named]):
            times[patient, source, role].append(at)
    found = analytics_jobs.access_accounting(spark, table_dir("odd"), lake)
    assert_same_rows(found.collect(), [(*key, len(at), min(at), max(at)) for key, at in times.items()])
    unknown = {e.event_id for e in events if re.match("lookup|predict", e.action) and not any(i in patients for i in event_ids(e.extras))}
    assert {r.event_id for r in Store(spark, lake).read("unknown_lookups").collect()} == unknown != set()


def test_fhir_resources_refer_to_each_other(spark, lake):
    w = Lineage(spark, table_dir("odd"))
    rows = stream_jobs.fhir_export(spark, table_dir("odd"), lake).collect()
    parsed = {(r.resource_type, r.id): json.loads(r.resource) for r in rows}
    assert len(parsed) == len(rows) and {k for k, _ in parsed} == set(fhir.RESOURCE_TYPES)
    for r in rows:
        body = parsed[r.resource_type, r.id]
        assert (body["resourceType"], body["id"]) == (r.resource_type, r.id) and re.fullmatch(r"[A-Za-z0-9.-]{1,64}", r.id)
        if r.resource_type != "Patient":
            assert body["subject"]["reference"] == f"Patient/{r.patient_id}"
        for reference in [body[k]["reference"] for k in ("subject", "encounter") if k in body]:
            assert tuple(reference.split("/")) in parsed
    current = [r for r in w.current.collect() if r.patient_nbr is not None]
    vitals = [v for v in stream_jobs.stream_vitals_ingest(spark, table_dir("odd")).collect() if ("Patient", v.patient_id) in parsed]
    scored = {r.encounter_id for r in w.champion_scores.collect()}
    assert Counter(k for k, _ in parsed) == {
        "Patient": len({r.patient_nbr for r in current}), "Encounter": len(current),
        "Condition": sum(bool((r[d] or "").strip()) for r in current for d in ("diag_1", "diag_2", "diag_3")),
        "RiskAssessment": sum(r.encounter_id in scored for r in current),
        "Observation": sum((v.heart_rate is not None) + (v.spo2 is not None) for v in vitals)}
    for r in current:
        assert parsed["Encounter", str(r.encounter_id)].get("length", {}).get("value") == r.time_in_hospital
    published = spark.read.text(Store(spark, lake).location("fhir_Condition"))
    assert published.count() == sum(r.resource_type == "Condition" for r in rows)
    assert all(f.endswith(".gz") for f in published.inputFiles())


def test_a_lost_reference_stops_the_export(spark):
    rows = [("Patient", "1", "1", None), ("Encounter", "7", "1", None), ("Condition", "8-1", "1", "8")]
    resources = spark.createDataFrame(rows, "resource_type string, id string, patient_id string, encounter_id string")
    with pytest.raises(fhir.DanglingReferenceError, match="Encounter/8"):
        fhir.check_references(resources)
    fhir.check_references(resources.where("id <> '8-1'"))

"""Encounter history, excess readmissions and dose changes against plain Python, calibration against its laws."""

from __future__ import annotations

import uuid
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.constants import DRUG_COLUMNS
from carelake.models import calibration
from carelake.operators import conform, history, study
from carelake.plans import analytics_jobs, score_jobs, warehouse_jobs
from carelake.plans.lineage import Lineage
from carelake.sources.store import Store
from tests.conftest import assert_same_rows, table_dir


@pytest.fixture
def lake(scratch_dir):
    return f"{scratch_dir}/lake-{uuid.uuid4().hex}"


def test_versions_start_where_a_row_differs(spark):
    rows = [  # encounter, stay, outcome, extract
        (1, 3, "NO", "a"), (1, 3, "NO", "b"), (1, 3, "<30", "c"), (1, 3, "NO", "d"), (1, 3, "NO", "d"), (1, 2, "NO", "d"),
        (2, None, None, "b"), (2, None, None, "c"), (2, 4, "NO", "d"), (None, 1, "NO", "a"),
    ]
    silver = spark.createDataFrame(rows, "encounter_id long, time_in_hospital long, readmitted string, source_file string")
    found = history.encounter_history(history.one_row_per_extract(silver)).select(
        "encounter_id", "version", "valid_from", "valid_to", "changed", "readmitted", "time_in_hospital")
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, "a", "c", [], "NO", 3), (1, 2, "c", "d", ["readmitted"], "<30", 3), (1, 3, "d", None, ["readmitted"], "NO", 3),
        (2, 1, "b", "d", [], None, None), (2, 2, "d", None, ["readmitted", "time_in_hospital"], "NO", 4)]


def test_history_gives_the_table_as_of_each_extract_in_any_order_of_loading(spark, lake):
    silver = Lineage(spark, table_dir("odd")).silver
    extracts = sorted(r.source_file for r in silver.select("source_file").distinct().collect())
    store = Store(spark, lake)
    for extract in reversed(extracts):
        rows = store.merge("encounter_extracts", silver.where(F.col("source_file") == extract), history.one_row_per_extract)
    loaded = history.encounter_history(rows)
    for extract in extracts:
        merged = conform.upsert_encounters(silver.where(F.col("source_file") <= extract)).drop("source_file")
        assert_same_rows(history.as_of(loaded, extract).select(*merged.columns).collect(), merged.collect())
    for _ in range(2):
        stored = warehouse_jobs.encounter_history(spark, table_dir("odd"), lake)
        assert_same_rows(stored.collect(), loaded.select(*stored.columns).collect())
    assert len(store.versions("encounter_history")) == 1 and len(store.versions("encounter_extracts")) == len(extracts)


@pytest.fixture(scope="module")
def cohort(spark):
    """(current encounter, its 30-day readmission, what comparable ones agree in) of the study cohort."""
    w = Lineage(spark, table_dir("odd"))
    members = {r.encounter_id: r for r in study.split_eligible(w.current, w.table("code_lookup"))[0].collect()}
    rows = []
    for r in w.current.collect():
        if r.encounter_id in members:
            visits = sum(v or 0 for v in (r.number_outpatient, r.number_emergency, r.number_inpatient))
            kind = (r.age and r.age.strip(), members[r.encounter_id].primary_group, (visits > 0) + (visits > 2) + (visits > 5))
            rows.append((r, members[r.encounter_id].readmit_30d, kind))
    return rows


def test_excess_readmissions(spark, cohort):
    groups, specialties = defaultdict(list), defaultdict(list)
    for r, readmitted, kind in cohort:
        groups[kind].append(readmitted)
        specialties[(r.medical_specialty or "").strip().lower() or None].append((kind, readmitted))
    expected = []
    for name, members in specialties.items():
        observed, due = sum(y for _, y in members), sum(sum(groups[k]) / len(groups[k]) for k, _ in members)
        expected.append((name, len(members), observed, due, observed / due if due else None))
    assert_same_rows(analytics_jobs.excess_readmissions(spark, table_dir("odd")).collect(), expected)


def test_dose_change_effects(spark, cohort):
    expected = []
    for drug in DRUG_COLUMNS:
        doses = defaultdict(lambda: defaultdict(list))
        for r, readmitted, kind in cohort:
            doses[kind][r[drug]].append(readmitted)
        for change in ("Up", "Down"):
            both = [(g[change], g["Steady"]) for g in doses.values() if g[change] and g["Steady"]]
            weights = [len(a) * len(s) / (len(a) + len(s)) for a, s in both]
            gaps = [sum(a) / len(a) - sum(s) / len(s) for a, s in both]
            expected.append((drug, change, sum(len(g[change]) for g in doses.values()), sum(len(g["Steady"]) for g in doses.values()),
                             sum(len(a) for a, _ in both), sum(w * g for w, g in zip(weights, gaps)) / sum(weights) if both else None))
    assert_same_rows(analytics_jobs.dose_change_effects(spark, table_dir("odd")).collect(), expected)


def test_calibration_pools_scores_that_fall(spark, lake):
    seen = [("m", "30d", 0.1, 0), ("m", "30d", 0.2, 1), ("m", "30d", 0.3, 0), ("m", "30d", 0.3, 0), ("m", "30d", 0.8, 1)]
    fits = calibration.fit_calibrations(spark.createDataFrame(seen, "model string, horizon string, y_prob double, y_true int"))
    calibration.save_calibrations(fits, lake)
    loaded = {("m", "30d"): calibration.load_calibration(lake, "m", "30d")}
    new = [("m", "30d", p) for p in (0.0, 0.1, 0.15, 0.2, 0.25, 0.3, 0.55, 0.8, 1.0)] + [("other", "30d", 0.5)]
    scores = spark.createDataFrame(new, "model string, horizon string, y_prob double")
    expected = [0.0, 0.0, 1 / 6, 1 / 3, 1 / 3, 1 / 3, 2 / 3, 1.0, 1.0, None]
    for known in (fits, loaded):
        assert_same_rows(calibration.calibrate(scores, known).collect(), [(*row, p) for row, p in zip(new, expected)])
    assert [r.calibrated_prob for r in calibration.calibrate(scores, {}).collect()] == [None] * len(new)


def test_calibrated_risk_keeps_its_laws(spark, lake):
    w = Lineage(spark, table_dir("odd"))
    found = score_jobs.calibrated_risk(spark, table_dir("odd"), lake).collect()
    assert len(found) == w.current_scores.where("split = 'test' AND y_prob IS NOT NULL").count() > 0
    by_model = defaultdict(list)
    for r in found:
        by_model[r.model, r.horizon].append((r.y_prob, r.calibrated_prob))
    for pairs in by_model.values():
        values = [p for _, p in sorted(pairs, key=lambda x: x[0]) if p is not None]
        assert np.all(np.diff(values) >= -1e-12) and all(0 <= p <= 1 for p in values)
    validation = w.labelled.where("split = 'validation'")
    fitted = calibration.calibrate(validation, calibration.fit_calibrations(validation)).groupBy("model", "horizon").agg(
        F.avg("calibrated_prob").alias("p"), F.avg("y_true").alias("y")).collect()
    assert fitted and all(r.p == pytest.approx(r.y) for r in fitted)
    report = Store(spark, lake).location("calibration_report")
    assert spark.read.json(report).count() > 0

"""Joins of large tables never send a side through the driver because its files are small."""

from __future__ import annotations

import re
import uuid
from datetime import datetime

import pytest
from pyspark.sql.types import LongType

from carelake.plans import analytics_jobs, cohort_jobs, score_jobs, warehouse_jobs
from carelake.schemas import TABLE_SCHEMAS

JOBS = [
    cohort_jobs.chart_aggregates,
    analytics_jobs.care_patterns,
    cohort_jobs.scored_cohort_patients,
    score_jobs.score_histogram,
    warehouse_jobs.patient_lab_med_join,
]


COUNTS = [f.name for f in TABLE_SCHEMAS["encounters"] if f.dataType == LongType()]


@pytest.fixture(scope="module")
def landed(spark, scratch_dir):
    """A few encounters with scores, made up for the test."""
    rows = {
        "encounters": [{**dict.fromkeys(COUNTS, i % 7), "encounter_id": i, "patient_nbr": i, "gender": "Female", "age": "[60-70)", "diag_1": "250",
                        "diag_2": "401", **dict.fromkeys(("a1cresult", "max_glu_serum"), ("None", "Norm")[i % 2]), "insulin": ("No", "Steady")[i % 3 > 0],
                        "readmitted": ("NO", "<30")[i % 2], "source_file": "a"} for i in range(20)],
        "risk_scores": [{"score_id": i, "run_id": "r", "encounter_id": i, "model": "catboost", "horizon": "30d", "split": ("test", "validation")[i // 10],
                         "y_prob": i % 10 / 10, "scored_at": datetime(2026, 1, 1)} for i in range(20)],
    }
    folder = f"{scratch_dir}/joins-{uuid.uuid4().hex}"
    for name, made in rows.items():
        schema = TABLE_SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in made], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_only_tables_known_to_be_small_are_broadcast(spark, landed, job):
    planned = job(spark, landed)._jdf.queryExecution()
    asked = re.findall(r"Join [^\n]* = [^\n]*strategy=broadcast", planned.optimizedPlan().toString())
    assert planned.sparkPlan().toString().count("BroadcastHashJoin") <= len(asked)

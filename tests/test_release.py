"""The nightly release: every row accounted for, nothing published by a failed gate."""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import functions as F

from carelake.operators.release import nightly_release
from carelake.plans import warehouse_jobs
from carelake.plans.lineage import Lineage
from carelake.sources.store import Store
from tests.conftest import assert_same_rows, table_dir

PUBLISHED = ["current_encounters", "dim_patient", "fact_admission", "fact_medication", "fact_lab", "gold_features", "mart_readmission"]


def test_release_accounts_for_every_row(spark, scratch_dir):
    lake = f"{scratch_dir}/release-{uuid.uuid4().hex}"
    silver = Lineage(spark, table_dir("odd")).silver.select("source_file", "encounter_id", "readmitted", "gender", "time_in_hospital").collect()
    rows_in, bad, newest = Counter(), Counter(), {}
    for r in silver:
        rows_in[r.source_file] += 1
        if r.encounter_id is None or r.readmitted not in ("NO", "<30", ">30") or r.gender not in ("Female", "Male", "Unknown/Invalid"):
            bad[r.source_file] += 1
        else:
            newest[r.encounter_id] = max(newest.get(r.encounter_id, ""), r.source_file)
    released = Counter(newest.values())
    runs = [warehouse_jobs.nightly_release(spark, table_dir("odd"), lake).collect() for _ in range(2)]
    assert_same_rows(runs[1], runs[0])
    published = runs[0][0].published
    assert {tuple(r) for r in runs[0]} == {(f, n, bad[f], n - bad[f] - released[f], released[f], published) for f, n in rows_in.items()}
    store = Store(spark, lake)
    assert store.read("quarantine").where(F.size("reasons") > 0).count() == sum(bad.values()) > 0
    assert len(store.versions("scorecard")) == 2
    assert {t: len(store.versions(t)) for t in PUBLISHED} == dict.fromkeys(PUBLISHED, int(published))
    assert spark.read.json(f"{lake}/phase_log").select("run_id").distinct().count() == 2


def test_gate_decides_over_publication(spark, scratch_dir):
    w = Lineage(spark, table_dir("odd"))
    for stay, passes in ((5, True), (30, False)):
        store = Store(spark, f"{scratch_dir}/gate-{uuid.uuid4().hex}")
        account = nightly_release(w.silver.withColumn("time_in_hospital", F.lit(stay).cast("bigint")), store, "r", w.reuse)
        assert {r.published for r in account.collect()} == {passes}
        assert [bool(store.versions(t)) for t in PUBLISHED] == [passes] * len(PUBLISHED)
        status = {r.phase: r.status for r in spark.read.json(f"{store.folder}/phase_log").collect()}
        assert status["gate"] == ("done" if passes else "blocked") and ("publish" in status) == passes

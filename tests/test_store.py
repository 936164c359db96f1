"""The versioned store, and the jobs that publish tables through it."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from carelake.plans import analytics_jobs, score_jobs, text_jobs, warehouse_jobs
from carelake.sources.store import Store
from tests.conftest import assert_same_rows, table_dir


@pytest.fixture
def lake(scratch_dir):
    return f"{scratch_dir}/lake-{uuid.uuid4().hex}"


def newest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_merging_twice_adds_no_version(spark, lake):
    store = Store(spark, lake)
    store.merge("t", spark.createDataFrame([(1, 1), (1, 3), (2, None)], "k int, v int"), newest)
    update = spark.createDataFrame([(1, 2), (2, 5), (3, 0)], "k int, v int")
    for _ in range(2):
        assert sorted(map(tuple, store.merge("t", update, newest).collect())) == [(1, 3), (2, 5), (3, 0)]
    assert store.versions("t") == [1, 2]
    assert sorted(map(tuple, store.read("t", 1).collect()), key=str) == [(1, 3), (2, None)]
    assert not list(Path(lake).glob("t/_staged*"))


def test_a_stop_before_the_switch_leaves_the_old_table(spark, lake, monkeypatch):
    store = Store(spark, lake)
    store.replace("t", spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        store.replace("t", spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("id")))
    monkeypatch.setattr(Store, "_publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        store.replace("t", spark.range(9))
    assert store.versions("t") == [1] and store.read("t").count() == 3
    with pytest.raises(LookupError):
        store.read("other")


def test_of_two_writers_the_later_one_fails(spark, lake):
    store = Store(spark, lake)
    staged = [store._stage("t", spark.range(n), "parquet") for n in (1, 2)]
    store._publish("t", staged[0], 1)
    with pytest.raises(Exception, match="exist"):
        store._publish("t", staged[1], 1)
    assert store.read("t").count() == 1


@pytest.mark.parametrize("job, table", [
    (warehouse_jobs.upsert_encounters, "current_encounters"), (score_jobs.current_scores, "score_runs"),
    (text_jobs.upsert_documents, "documents")])
def test_merge_jobs_change_nothing_when_run_again(spark, lake, job, table):
    first, again = (job(spark, table_dir("odd"), lake).collect() for _ in range(2))
    assert_same_rows(again, first)
    assert Store(spark, lake).versions(table) == [1]


def test_no_answer_is_promoted_twice(spark, lake):
    runs = [text_jobs.promote_feedback(spark, table_dir("sf0.01"), lake).collect() for _ in range(2)]
    pack = Store(spark, lake).read("promoted_answers").collect()
    turns = [r.source_turn_id for run in runs for r in run]
    assert runs[0] and len(turns) == len(set(turns)) == len(pack)
    assert len({r.entry_id for r in pack}) == len(pack)


def test_manifest_names_checks_and_personal_fields(spark, lake):
    manifest = analytics_jobs.ingest_manifest(spark, table_dir("odd"), lake)
    text = "".join(p.read_text() for p in Path(Store(spark, lake).location("manifest")).glob("part-*"))
    document = json.loads(text)
    assert document["row_count"] == sum(r.rows for r in manifest.collect()) and len(document["checks"]) == 8
    assert "patient_nbr" in document["pii_fields"]


def test_warehouse_is_listed_in_the_catalog(spark, lake):
    spark.sql("CREATE DATABASE IF NOT EXISTS listed")
    counts = {r.table_name: r.rows for r in warehouse_jobs.star_schema_load(spark, table_dir("odd"), lake, "listed").collect()}
    assert counts == {t: spark.table(f"listed.{t}").count() for t in ("dim_patient", "fact_admission", "fact_medication", "fact_lab")}
    mart = warehouse_jobs.mart_readmission(spark, table_dir("odd"), lake, "listed")
    published = spark.read.option("header", True).csv(Store(spark, lake).location("mart_readmission_csv"))
    assert published.columns == mart.columns and published.count() == mart.count() > 0

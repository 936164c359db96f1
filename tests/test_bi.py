"""The stacked BI table: every input row lands once under its tag, with its key, page and order."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.operators import bi
from carelake.plans import cohort_jobs
from carelake.plans.lineage import Lineage
from tests.conftest import table_dir


def _inputs(spark):
    encounters = spark.createDataFrame(
        [(1, "a"), (2, None), (2, "b")], "encounter_id long, risk_band string")
    kpi = spark.createDataFrame([(3, 0.5)], "encounters long, readmission_rate_30d double")
    scorecard = spark.createDataFrame(
        [("30d", "lr", 1), ("30d", "rf", 2), ("60d", "lr", 1)], "horizon string, model string, rank int")
    roc = spark.createDataFrame([("30d", "lr", "test", 0.7)], "horizon string, model string, split string, roc_auc double")
    calibration = spark.createDataFrame([("uniform", 0, 0.1), ("uniform", 1, 0.3)],
                                        "strategy string, bin int, mean_pred double")
    histogram = spark.createDataFrame([("0.0-0.1", 1, 4)], "bucket string, sort_order int, count long")
    bands = spark.createDataFrame([("High", 1, 2), ("Low", 3, 1)], "risk_band string, sort_order int, count long")
    charts = spark.createDataFrame([("AGE", "[70-80)", 1, 5), ("AGE", None, 2, 1), ("GENDER", "Female", 1, 3)],
                                   "record_type string, category string, sort_order int, encounters long")
    checks = spark.createDataFrame([("row_count", True)], "check string, passed boolean")
    drivers = spark.createDataFrame([("total_visits", 0.4, 1), ("time_in_hospital", 0.2, 2)],
                                    "category string, strength double, sort_order int")
    shadow = spark.createDataFrame([(1, True), (2, False), (3, False), (4, False)], "encounter_id long, disagree boolean")
    series = spark.createDataFrame([(0, 0.0, 1.0), (5, 0.5, 0.5)], "idx long, actual_cum_rate double, predicted_cum_rate double")
    return encounters, kpi, scorecard, roc, calibration, histogram, bands, charts, checks, drivers, shadow, series


def test_every_input_row_is_tagged_once(spark):
    master = bi.bi_master_table(*_inputs(spark))
    counts = {r["record_type"]: r["count"] for r in master.groupBy("record_type").count().collect()}
    assert counts == {"ENCOUNTER": 3, "KPI": 1, "MODEL": 3, "ROC": 1, "CALIBRATION": 2, "SCORE_BUCKET": 1,
                      "RISK_BAND": 2, "AGE": 2, "GENDER": 1, "QUALITY": 1, "FEATURE": 2, "SHADOW": 1,
                      "ACTUAL_VS_PREDICTED": 2}
    assert master.where(F.col("row_key").isNull() | F.col("page_filter").isNull()).count() == 0
    keyed = master.where("record_type <> 'ENCOUNTER'")
    assert keyed.select("record_type", "row_key").distinct().count() == keyed.count()


def test_tags_carry_order_and_kpis(spark):
    master = bi.bi_master_table(*_inputs(spark))
    bands = {r["row_key"]: r["sort_order"] for r in bi.filter_master(master, "RISK_BAND").collect()}
    assert bands == {"BAND|High": 1, "BAND|Low": 3}
    models = {r["row_key"]: (r["sort_order"], r["is_primary"]) for r in bi.filter_master(master, "MODEL").collect()}
    assert models == {"MODEL|30d|lr": (1, True), "MODEL|30d|rf": (2, True), "MODEL|60d|lr": (1, False)}
    enc = bi.filter_master(master, "ENCOUNTER").collect()
    assert sorted(r["row_key"] for r in enc) == ["ENC|1", "ENC|2", "ENC|2"]
    assert {r["kpi_encounters"] for r in enc} == {3}
    disagreement = bi.filter_master(master, "SHADOW").first()
    assert (disagreement["rate"], disagreement["count"]) == (0.25, 4)
    ages = {r["row_key"] for r in bi.filter_master(master, "AGE").collect()}
    assert ages == {"AGE|[70-80)", "AGE|null"}


def test_written_table_reads_back_by_type(spark, scratch_dir):
    master = bi.bi_master_table(*_inputs(spark))
    path = f"{scratch_dir}/bi_master"
    bi.write_master(master, path)
    back = spark.read.parquet(path)
    assert back.count() == master.count()
    assert back.where("record_type = 'MODEL'").count() == 3


def test_odd_tables_keep_every_mart_row(spark):
    root = table_dir("odd")
    master = cohort_jobs.bi_master_table(spark, root)
    mart_rows = Lineage(spark, root).mart.count()
    assert bi.filter_master(master, "ENCOUNTER").count() == mart_rows
    types = {r["record_type"] for r in master.select("record_type").distinct().collect()}
    families = {"AGE", "GENDER", "DIAG", "VISIT", "MEDICATION", "LOS", "ADMISSION", "SCORE_BUCKET", "RISK_BAND", "FEATURE", "SHADOW"}
    assert types == families | {"ENCOUNTER", "KPI", "MODEL", "ROC", "CALIBRATION", "QUALITY", "ACTUAL_VS_PREDICTED"}

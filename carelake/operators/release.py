"""The nightly release: set bad rows aside, merge corrections, gate, publish, and account for every row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.constants import GENDER_DOMAIN, READMITTED_DOMAIN
from carelake.models.features import gold_features
from carelake.operators import conform, quality, warehouse
from carelake.sources.store import Store


def bad_row_reasons(silver: DataFrame) -> DataFrame:
    """Silver rows with ``reasons``, the list of rules that each breaks; good rows have an empty one."""
    def outside(column: str, domain: list[str]) -> Column:
        return F.when(~F.coalesce(F.col(column).isin(domain), F.lit(False)), F.lit(f"{column}_domain"))

    return silver.withColumn("reasons", F.array_compact(F.array(
        F.when(F.col("encounter_id").isNull(), F.lit("missing_encounter_id")),
        outside("readmitted", READMITTED_DOMAIN), outside("gender", GENDER_DOMAIN))))


def account(checked: DataFrame, merged: DataFrame, published: bool) -> DataFrame:
    """Per extract: rows read, set aside, replaced by another row, and released."""
    rows = checked.groupBy("source_file").agg(F.count("*").alias("rows_in"), F.count_if(F.size("reasons") > 0).alias("quarantined"))
    released = F.coalesce("released", F.lit(0)).cast("bigint")
    return rows.join(merged.groupBy("source_file").agg(F.count("*").alias("released")), "source_file", "left").select(
        "source_file", "rows_in", "quarantined", (F.col("rows_in") - F.col("quarantined") - released).alias("superseded"),
        released.alias("released"), F.lit(published).alias("published"))


def nightly_release(silver: DataFrame, store: Store, run_id: str, reuse: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Publish current encounters, star schema, mart and gold features, if the merged rows pass every check.

    Returns the account of ``account``. Bad rows go to the quarantine table before the merge, so a bad
    correction never replaces a good row. The scorecard is saved before it decides. Tables that come out
    as they are keep their version, so the same extracts give the same release. Each phase is logged
    when it ends, with the run's id; a failure is logged and passed on.
    """
    spark = silver.sparkSession

    def phase(name: str, work: Callable[[], object]) -> object:
        status = "failed"
        try:
            result = work()
            status = "blocked" if result is False else "done"
            return result
        finally:
            spark.createDataFrame([(run_id, name, status)], "run_id string, phase string, status string").withColumn(
                "ended_at", F.current_timestamp()).coalesce(1).write.mode("append").json(f"{store.folder}/phase_log")

    checked = phase("check rows", lambda: reuse(bad_row_reasons(silver), "checked_rows"))
    phase("quarantine", lambda: store.replace("quarantine", checked.where(F.size("reasons") > 0), if_changed=True))
    good = checked.where(F.size("reasons") == 0).drop("reasons")
    merged = phase("merge", lambda: reuse(conform.upsert_encounters(good), "merged_encounters"))

    def gate() -> bool:
        card = store.replace("scorecard", quality.dq_scorecard(merged, run_id))
        return card.where(F.col("critical") & ~F.col("passed")).isEmpty()

    def publish() -> None:
        tables = {"current_encounters": merged, "dim_patient": warehouse.dim_patient(merged), "fact_admission": warehouse.fact_admission(merged),
                  "fact_medication": warehouse.fact_medication(merged), "fact_lab": warehouse.fact_lab(merged), "gold_features": gold_features(merged)}
        stored = {name: store.replace(name, table, if_changed=True) for name, table in tables.items()}
        store.replace("mart_readmission", warehouse.mart_readmission(
            warehouse.enrich_admissions(stored["fact_admission"]), stored["dim_patient"],
            warehouse.active_medication_counts(stored["fact_medication"])), if_changed=True)

    passed = phase("gate", gate)
    if passed:
        phase("publish", publish)
    return account(checked, merged, passed)

"""Star schema and the readmission mart built from silver encounters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.constants import ACTIVE_DRUG_STATUSES, DRUG_COLUMNS
from carelake.functions.columns import readmit_30d, readmit_any
from carelake.operators.reference_sql import with_base

ADMISSION_COLUMNS = [
    "encounter_id", "patient_nbr", "admission_type_id", "discharge_disposition_id", "admission_source_id",
    "time_in_hospital", "payer_code", "medical_specialty", "number_outpatient", "number_emergency",
    "number_inpatient", "number_diagnoses", "diag_1", "diag_2", "diag_3", "change", "diabetesmed",
    "readmitted",
]
LAB_COLUMNS = ["encounter_id", "num_lab_procedures", "num_procedures", "num_medications", "max_glu_serum",
               "a1cresult"]
MART_COLUMNS = [
    "age", "gender", "race", "admission_type_id", "time_in_hospital", "diag_1", "number_inpatient",
    "number_emergency", "number_outpatient", "total_visits", "readmit_30d", "readmit_any", "readmitted",
    "encounter_id", "patient_nbr", "active_med_count",
]


def dim_patient(silver: DataFrame) -> DataFrame:
    """One row per patient with race, gender and age of the patient's first encounter.

    First means the lowest encounter_id (null ids last), then the smallest (race, gender, age)
    with nulls first, which makes the pick deterministic. Aggregated with a map-side partial
    minimum, so a patient with very many encounters is reduced before the shuffle.
    """
    first = F.struct(F.col("encounter_id").isNull().alias("_null_id"), "encounter_id", "race", "gender", "age")
    return (silver.where(F.col("patient_nbr").isNotNull())
            .groupBy("patient_nbr").agg(F.min(first).alias("_first"))
            .select("patient_nbr", "_first.race", "_first.gender", "_first.age"))


def fact_admission(silver: DataFrame) -> DataFrame:
    return silver.select(*ADMISSION_COLUMNS)


def fact_medication(silver: DataFrame) -> DataFrame:
    drugs = [d for d in DRUG_COLUMNS if d in silver.columns]
    return silver.select("encounter_id", *drugs)


def fact_lab(silver: DataFrame) -> DataFrame:
    return silver.select(*LAB_COLUMNS)


def enrich_admissions(admission: DataFrame) -> DataFrame:
    """Outcome flags and total visits (NULL when any of the three counts is NULL)."""
    return admission.select(
        "*",
        readmit_30d().cast("bigint").alias("readmit_30d"),
        readmit_any().cast("bigint").alias("readmit_any"),
        (F.col("number_outpatient") + F.col("number_emergency") + F.col("number_inpatient")).alias("total_visits"),
    )


def active_medication_counts(medication: DataFrame) -> DataFrame:
    """Active (Steady, Up, Down) drug cells per encounter; encounters with none are absent.

    Counting cells per row before grouping keeps the melt out of the shuffle: each row
    contributes one partial count instead of 23 long rows.
    """
    drugs = [d for d in DRUG_COLUMNS if d in medication.columns]
    per_row = F.size(F.filter(F.array(*[F.col(d) for d in drugs]), lambda s: s.isin(ACTIVE_DRUG_STATUSES)))
    return (medication.where(F.col("encounter_id").isNotNull())
            .select("encounter_id", per_row.alias("_n"))
            .where(F.col("_n") > 0)
            .groupBy("encounter_id").agg(F.sum("_n").cast("bigint").alias("active_med_count")))


def mart_readmission(enriched: DataFrame, patients: DataFrame, med_counts: DataFrame) -> DataFrame:
    """The 16-column readmission mart: admissions with the patient's first demographics and drug count."""
    joined = (enriched.drop("race", "gender", "age")
              .join(patients, "patient_nbr", "inner")
              .join(med_counts, "encounter_id", "left"))
    return joined.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c == "active_med_count"
                           else F.col(c) for c in MART_COLUMNS])


def star_schema_load(spark: SparkSession, tables: dict[str, DataFrame], database: str) -> DataFrame:
    """Replace the warehouse tables of a database in the catalog and list them with their row counts."""
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{database}.{name}")
    listed = [t.name for t in spark.catalog.listTables(database) if t.name in tables]
    counts = [spark.table(f"{database}.{name}").select(F.lit(name).alias("table_name"), F.count("*").alias("rows")) for name in listed]
    return reduce(DataFrame.unionByName, counts)


INGEST_RAW_ENCOUNTERS_SQL = with_base("""
SELECT encounter_id, patient_nbr, race, gender, age, time_in_hospital, a1cresult, max_glu_serum, insulin,
       readmitted, source_file FROM bronze
""")

CONFORM_SILVER_SQL = with_base("""
SELECT encounter_id, patient_nbr, race, gender, age, payer_code, medical_specialty, diag_1, readmitted,
       source_file FROM silver
""")

UPSERT_ENCOUNTERS_SQL = with_base("""
SELECT encounter_id, patient_nbr, time_in_hospital, readmitted, source_file FROM current_enc
""")

DIM_PATIENT_SQL = with_base("SELECT * FROM dim_patient")

ENRICH_ADMISSIONS_SQL = with_base("""
SELECT encounter_id, patient_nbr, readmitted, readmit_30d, readmit_any, total_visits FROM enriched
""")

ACTIVE_MEDICATION_COUNTS_SQL = with_base("SELECT * FROM med_counts")

MART_READMISSION_SQL = with_base("SELECT * FROM mart")

STAR_SCHEMA_LOAD_SQL = with_base("""
SELECT 'dim_patient' AS table_name, COUNT(*) AS rows FROM dim_patient
UNION ALL SELECT 'fact_admission', COUNT(*) FROM fact_admission
UNION ALL SELECT 'fact_medication', COUNT(*) FROM fact_medication
UNION ALL SELECT 'fact_lab', COUNT(*) FROM fact_lab
""")

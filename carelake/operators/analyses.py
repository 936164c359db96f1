"""The twelve warehouse analyses of 30-day readmission.

Each takes the star schema tables and returns an aggregate. Rates are means of a 0/1 flag in
double precision; null group values form their own group. Where a limit is part of the
analysis (top 50, top 200, a 100-row sample) the order is made total with the key so the
result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import readmit_30d


def _rate() -> F.Column:
    return F.avg(readmit_30d().cast("double")).alias("readmission_rate_30d")


def rate_by_specialty(admission: DataFrame) -> DataFrame:
    return (admission.groupBy("medical_specialty")
            .agg(F.count("*").alias("encounters"), _rate())
            .orderBy(F.desc("encounters"), F.asc_nulls_first("medical_specialty")))


def rate_by_age(admission: DataFrame, patients: DataFrame) -> DataFrame:
    """Encounters and 30-day rate per age band of the patient's first encounter."""
    return (admission.select("patient_nbr", "readmitted")
            .join(patients.select("patient_nbr", "age"), "patient_nbr")
            .groupBy("age").agg(F.count("*").alias("encounters"), _rate())
            .orderBy(F.asc_nulls_first("age")))


def rate_by_diagnosis(admission: DataFrame, min_support: int = 50, top_n: int = 50) -> DataFrame:
    return (admission.groupBy(F.col("diag_1").alias("diagnosis"))
            .agg(F.count("*").alias("encounters"), _rate())
            .where(F.col("encounters") >= min_support)
            .orderBy(F.desc("readmission_rate_30d"), F.desc("encounters"), F.asc_nulls_last("diagnosis"))
            .limit(top_n))


def stay_summary(admission: DataFrame) -> DataFrame:
    los = F.col("time_in_hospital")
    return admission.agg(F.avg(los.cast("double")).alias("avg_los"), F.min(los).alias("min_los"),
                         F.max(los).alias("max_los"))


def heuristic_high_risk(admission: DataFrame, top_n: int = 200) -> DataFrame:
    """Admissions with two or more inpatient visits or a stay of a week or more, top 200."""
    flagged = (F.coalesce(F.col("number_inpatient") >= 2, F.lit(False))
               | F.coalesce(F.col("time_in_hospital") >= 7, F.lit(False)))
    return (admission.where(flagged)
            .select("encounter_id", "patient_nbr", "time_in_hospital", "number_inpatient", "readmitted")
            .orderBy(F.desc_nulls_last("number_inpatient"), F.desc_nulls_last("time_in_hospital"),
                     F.asc_nulls_last("encounter_id"), F.asc_nulls_last("patient_nbr"),
                     F.asc_nulls_last("readmitted"))
            .limit(top_n))


def rate_by_insulin(admission: DataFrame, medication: DataFrame) -> DataFrame:
    return (admission.select("encounter_id", "readmitted")
            .join(medication.select("encounter_id", "insulin"), "encounter_id")
            .groupBy("insulin").agg(F.count("*").alias("encounters"), _rate())
            .orderBy(F.desc("encounters"), F.asc_nulls_first("insulin")))


def repeat_patients(admission: DataFrame, min_admissions: int = 3, top_n: int = 200) -> DataFrame:
    return (admission.groupBy("patient_nbr")
            .agg(F.count("*").alias("admissions"), F.sum("number_inpatient").alias("inpatient_visits"), _rate())
            .where(F.col("admissions") >= min_admissions)
            .orderBy(F.desc("admissions"), F.asc_nulls_last("patient_nbr"))
            .limit(top_n))


def rate_by_gender(admission: DataFrame, patients: DataFrame) -> DataFrame:
    return (admission.select("patient_nbr", "readmitted")
            .join(patients.select("patient_nbr", "gender"), "patient_nbr")
            .groupBy("gender").agg(F.count("*").alias("encounters"), _rate())
            .orderBy(F.asc_nulls_first("gender")))


def stay_by_outcome(admission: DataFrame) -> DataFrame:
    return (admission.groupBy("readmitted")
            .agg(F.avg(F.col("time_in_hospital").cast("double")).alias("avg_los"), F.count("*").alias("encounters"))
            .orderBy(F.asc_nulls_first("readmitted")))


def rate_by_lab_intensity(admission: DataFrame, lab: DataFrame, high_at: int = 50) -> DataFrame:
    intensity = F.when(F.col("num_lab_procedures") >= high_at, "high").otherwise("low")
    return (admission.select("encounter_id", "readmitted")
            .join(lab.select("encounter_id", "num_lab_procedures"), "encounter_id")
            .groupBy(intensity.alias("lab_intensity")).agg(F.count("*").alias("encounters"), _rate())
            .orderBy("lab_intensity"))


def admission_type_impact(admission: DataFrame) -> DataFrame:
    return (admission.groupBy("admission_type_id")
            .agg(F.count("*").alias("encounters"), _rate(),
                 F.avg(F.col("time_in_hospital").cast("double")).alias("avg_los"))
            .orderBy(F.desc("encounters"), F.asc_nulls_first("admission_type_id")))


_JOIN_OUTPUT = ["age", "gender", "time_in_hospital", "num_lab_procedures", "a1cresult", "insulin", "readmitted",
                "encounter_id"]


def patient_lab_med_join(admission: DataFrame, patients: DataFrame, lab: DataFrame, medication: DataFrame,
                         n: int = 100) -> DataFrame:
    """A 100-row sample of the four-way join, ordered by encounter then every column."""
    joined = (admission.select("encounter_id", "patient_nbr", "time_in_hospital", "readmitted")
              .join(patients.select("patient_nbr", "age", "gender"), "patient_nbr")
              .join(lab.select("encounter_id", "num_lab_procedures", "a1cresult"), "encounter_id")
              .join(medication.select("encounter_id", "insulin"), "encounter_id"))
    return (joined.select(*_JOIN_OUTPUT)
            .orderBy(F.asc("encounter_id"), *[F.asc_nulls_first(c) for c in _JOIN_OUTPUT])
            .limit(n))

"""Export to other hospital systems as FHIR R4 resources, one JSON text each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import strip

RESOURCE_TYPES = ("Patient", "Encounter", "Condition", "RiskAssessment", "Observation")
# Reading column: suffix of the resource id, LOINC code, its name, UCUM unit.
READINGS = {"heart_rate": ("hr", "8867-4", "Heart rate", "/min"), "spo2": ("spo2", "2708-6", "Oxygen saturation in Arterial blood", "%")}


class DanglingReferenceError(ValueError):
    """A resource refers to one that isn't exported."""


def _object(**fields: Column | str) -> Column:
    return F.struct(*[(F.lit(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()])


def _coding(system: str, code: Column | str, **more: str) -> Column:
    return _object(coding=F.array(_object(system=system, code=code, **more)))


def _quantity(value: Column, unit: str, code: str) -> Column:
    return F.when(value.isNotNull(), _object(value=value, unit=unit, system="http://unitsofmeasure.org", code=code))


def _resources(rows: DataFrame, kind: str, id_: Column, encounter: Column | None = None, **fields: Column | str) -> DataFrame:
    """Rows (resource_type, id, patient_id, encounter_id, resource) of one type; fields without a value are left out."""
    patient = F.col("patient_nbr").cast("string")
    if kind != "Patient":
        fields["subject"] = _object(reference=F.concat(F.lit("Patient/"), patient))
    if encounter is not None:
        fields["encounter"] = _object(reference=F.concat(F.lit("Encounter/"), encounter.cast("string")))
    id_ = id_.cast("string")
    return rows.select(F.lit(kind).alias("resource_type"), id_.alias("id"), patient.alias("patient_id"),
                       (F.lit(None) if encounter is None else encounter).cast("string").alias("encounter_id"),
                       F.to_json(_object(resourceType=kind, id=id_, **fields)).alias("resource"))


def fhir_resources(current: DataFrame, dim_patient: DataFrame, scores: DataFrame, vitals: DataFrame) -> DataFrame:
    """Patients, their encounters, diagnoses and readmission risks, and their heart rate and oxygen readings.

    Encounters without a patient, and readings whose patient has no encounter, are left out.
    """
    encounters = current.where("patient_nbr IS NOT NULL")
    patients = encounters.select("patient_nbr").distinct()
    eid, sex = F.col("encounter_id"), F.lower("gender")
    gender = F.when(sex.isin("male", "female"), sex).when(sex.isNull(), "unknown").otherwise("other")
    diagnoses = encounters.select("encounter_id", "patient_nbr", F.posexplode(F.array(*[strip(f"diag_{i}") for i in (1, 2, 3)]))).where("col <> ''")
    risks = encounters.select("encounter_id", "patient_nbr").join(scores.where(~F.isnan("y_prob")).select("encounter_id", "y_prob"), "encounter_id")
    readings = vitals.join(patients.withColumn("patient_id", F.col("patient_nbr").cast("string")), "patient_id")
    measured = [_resources(
        readings.where(F.col(name).isNotNull()), "Observation", F.concat(F.col("msg_id").cast("string"), F.lit(f"-{suffix}")), status="final",
        category=F.array(_coding("http://terminology.hl7.org/CodeSystem/observation-category", "vital-signs")),
        code=_coding("http://loinc.org", code, display=display),
        effectiveDateTime=F.date_format("event_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"), valueQuantity=_quantity(F.col(name), unit, unit))
        for name, (suffix, code, display, unit) in READINGS.items()]
    return reduce(DataFrame.unionByName, [
        _resources(patients.join(dim_patient.select("patient_nbr", "gender"), "patient_nbr", "left"), "Patient", F.col("patient_nbr"), gender=gender),
        _resources(encounters, "Encounter", eid, status="finished", length=_quantity(F.col("time_in_hospital"), "days", "d"),
                   **{"class": _object(system="http://terminology.hl7.org/CodeSystem/v3-ActCode", code="IMP")}),
        _resources(diagnoses, "Condition", F.concat_ws("-", eid.cast("string"), (F.col("pos") + 1).cast("string")), eid,
                   code=_coding("http://hl7.org/fhir/sid/icd-9-cm", F.col("col"))),
        _resources(risks, "RiskAssessment", eid, eid, status="final", prediction=F.array(_object(
            outcome=_object(text="Readmission within 30 days"), probabilityDecimal=F.col("y_prob")))),
        *measured])


def check_references(resources: DataFrame) -> None:
    """Raise DanglingReferenceError unless every patient and encounter referred to is among the resources."""
    for kind, reference in (("Patient", "patient_id"), ("Encounter", "encounter_id")):
        exported = resources.where(F.col("resource_type") == kind).select(F.col("id").alias(reference))
        lost = resources.where(F.col(reference).isNotNull()).select(reference).distinct().join(exported, reference, "left_anti").first()
        if lost:
            raise DanglingReferenceError(f"{kind}/{lost[0]} is referred to but not exported")


def left_out(current: DataFrame, vitals: DataFrame) -> DataFrame:
    """How many encounters and readings lack a patient to belong to."""
    patients = current.where("patient_nbr IS NOT NULL").select(F.col("patient_nbr").cast("string").alias("patient_id")).distinct()
    encounters = current.where("patient_nbr IS NULL").agg(F.count("*").alias("encounters"))
    return encounters.crossJoin(vitals.join(patients, "patient_id", "left_anti").agg(F.count("*").alias("readings")))

"""Accounting of accesses to patient data: who looked at whom, through which channel, and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOOKUPS = "^(lookup|predict)"  # audit actions that open the data of one patient


def named_ids(*texts: Column) -> Column:
    """The distinct numbers that the texts name, as decimal text without leading zeros, in a fixed order."""
    runs = F.concat(*[F.regexp_extract_all(F.coalesce(t, F.lit("")), F.lit("([0-9]+)"), F.lit(1)) for t in texts])
    return F.array_sort(F.array_distinct(F.transform(runs, lambda r: F.regexp_replace(r, "^0+(?=[0-9])", ""))))


def _event_ids() -> Column:
    extras = F.col("extras")
    return named_ids(F.when(F.json_object_keys(extras).isNotNull(), F.get_json_object(extras, "$.encounter_id")))


def recorded_accesses(events: DataFrame, turns: DataFrame, requests: DataFrame) -> DataFrame:
    """(source, role, at, ids) of every audit event, chat question and scoring request, copies once."""
    def accesses(rows: DataFrame, source: str, key: str, at: str, ids: Column) -> DataFrame:
        return rows.select(key, F.lit(source).alias("source"), "role", F.col(at).alias("at"), ids.alias("ids")).distinct().drop(key)

    return (accesses(events.where("log_name = 'audit'"), "log", "event_id", "ts", _event_ids())
            .unionByName(accesses(turns, "chat", "turn_id", "ts", named_ids(F.col("question"))))
            .unionByName(accesses(requests, "scoring", "request_id", "submitted_at", named_ids(F.col("encounter_ref"), F.col("patient_ref")))))


def patients_by_id(encounters: DataFrame, current: DataFrame) -> DataFrame:
    """(id, patient_nbr): the patient that a number names, as their own number or as that of their encounter."""
    patients = encounters.select(F.col("patient_nbr").cast("string").alias("id"), "patient_nbr")
    theirs = current.select(F.col("encounter_id").cast("string").alias("id"), "patient_nbr")
    return patients.unionByName(theirs).where("patient_nbr IS NOT NULL").distinct()


def access_accounting(accesses: DataFrame, patients: DataFrame) -> DataFrame:
    """Number, first and last time of the accesses to each patient's data, per source and role.

    Accesses that name the same ids are counted before they meet the patients, so an id that very many of
    them name is no hot key. One that names a patient twice, also through an encounter, counts once.
    """
    kinds = ["source", "role", "ids"]
    counted = accesses.where(F.size("ids") > 0).groupBy(*kinds).agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    met = counted.withColumn("id", F.explode("ids")).join(patients, "id").drop("id").distinct()
    return met.groupBy("patient_nbr", "source", "role").agg(
        F.sum("n").alias("accesses"), F.min("first").alias("first_access"), F.max("last").alias("last_access"))


def unknown_lookups(events: DataFrame, patients: DataFrame) -> DataFrame:
    """Logged look-ups and predictions that name no known patient."""
    lookups = events.where((F.col("log_name") == "audit") & F.col("action").rlike(LOOKUPS)).distinct()
    known = lookups.select("event_id", F.explode(_event_ids()).alias("id")).join(patients, "id").select("event_id")
    return lookups.join(known, "event_id", "left_anti").select("event_id", "ts", "role", "action", "extras")

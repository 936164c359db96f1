"""Hourly vital signs per patient from the monitor stream, with alerts for patients at high readmission risk.

Readings are stored by the day they were taken. A batch recomputes the hours of the days it brings
readings for, so a late message counts in its own hour and older days are left alone. Every write goes
to partitions that a replayed batch overwrites, so a restart neither loses nor repeats readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.constants import HIGH_RISK
from carelake.streaming.vitals import parse_vitals, read_stream

OXYGEN_LIMIT = 90.0
HOURS = "patient_id string, hour timestamp, readings bigint, mean_heart_rate double, min_spo2 double, risk_score double, alert boolean, day date"
NOTIFICATIONS = "patient_id string, hour timestamp, min_spo2 double, risk_score double, day date, batch_id bigint"


def patient_risk(current_encounters: DataFrame, champion_scores: DataFrame) -> DataFrame:
    """(patient_id, risk_score): the highest champion score among each patient's current encounters."""
    scored = current_encounters.select("encounter_id", "patient_nbr").where("patient_nbr is not null").join(
        champion_scores.select("encounter_id", "y_prob"), "encounter_id")
    return scored.groupBy(F.col("patient_nbr").cast("string").alias("patient_id")).agg(F.max("y_prob").alias("risk_score"))


def hourly_vitals(readings: DataFrame, risk: DataFrame, oxygen_limit: float = OXYGEN_LIMIT) -> DataFrame:
    """One row per patient and UTC clock hour of the stored readings; copies of a message count once.

    Means and minima use possible values only. A redelivery repeats a message, so the least copy stands for all.
    """
    values = F.struct("received_at", "patient_id", "heart_rate", "spo2", "event_ts")
    once = readings.groupBy("msg_id", "day").agg(F.min(values).alias("_m")).select("day", "_m.*")
    possible_rate = F.when(F.col("heart_rate").between(1, 299), F.col("heart_rate"))
    possible_spo2 = F.when((F.col("spo2") > 0) & (F.col("spo2") <= 100), F.col("spo2"))
    hours = once.groupBy("patient_id", F.date_trunc("hour", "event_ts").alias("hour"), "day").agg(
        F.count("*").alias("readings"), F.avg(possible_rate).alias("mean_heart_rate"), F.min(possible_spo2).alias("min_spo2"))
    alert = F.coalesce((F.col("min_spo2") < oxygen_limit) & (F.col("risk_score") >= HIGH_RISK), F.lit(False))
    return hours.join(risk, "patient_id", "left").select(
        "patient_id", "hour", "readings", "mean_heart_rate", "min_spo2", "risk_score", alert.alias("alert"), "day")


def _write(df: DataFrame, path: str, *partitions: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def watch_wards(spark: SparkSession, root: str, sink: str, risk: DataFrame, oxygen_limit: float = OXYGEN_LIMIT, trigger_once: bool = True):
    """Start the watch into ``sink``/hours, with one row in ``sink``/notifications for each alert ever raised."""
    for name, schema, partitions in (("hours", HOURS, ["day"]), ("notifications", NOTIFICATIONS, ["day", "batch_id"])):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*partitions).parquet(f"{sink}/{name}")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_vitals(batch).where("valid and patient_id is not null and event_ts is not null")
        new = parsed.select("msg_id", "patient_id", "heart_rate", "spo2", "event_ts", "received_at",
                            F.to_date("event_ts").alias("day"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        _write(new, f"{sink}/readings", "day", "batch_id")
        days = [r["day"] for r in new.select("day").distinct().collect()]
        if not days:
            return
        readings = spark.read.schema(new.schema).parquet(f"{sink}/readings").where(F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
        _write(hourly_vitals(readings, risk, oxygen_limit), f"{sink}/hours", "day")
        alerts = stored_hours(spark, sink).where(F.col("alert") & F.col("day").isin(days))
        told = spark.read.schema(NOTIFICATIONS).parquet(f"{sink}/notifications").where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
        untold = alerts.join(told.select("patient_id", "hour"), ["patient_id", "hour"], "left_anti")
        _write(untold.select("patient_id", "hour", "min_spo2", "risk_score", "day", F.lit(batch_id).cast("bigint").alias("batch_id")),
               f"{sink}/notifications", "day", "batch_id")

    writer = (read_stream(spark, root, "vitals").writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{sink}/_checkpoints/ward_alerts"))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_hours(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(HOURS).parquet(f"{sink}/hours")

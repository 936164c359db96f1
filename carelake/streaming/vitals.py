"""Bedside monitor messages as a stream: parse, quarantine, store, and keep the latest reading.

The ingest reads the landed monitor messages with the file stream source and runs with a
checkpoint under the shared folder, so a restart resumes from the last committed batch.
Batch writes go to one partition per micro-batch id in overwrite mode: a batch replayed after a
failure rewrites its own partition, so rows are neither lost nor written twice. Redelivered
messages are stored as they come and resolved when read, so a batch costs the same however much
is stored already, and an earlier copy still counts when it arrives late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import strip
from carelake.schemas import TABLE_SCHEMAS

VITALS_TOPIC_PREFIX = "hospital/vitals/"
VITALS_COLUMNS = ["msg_id", "topic", "patient_id", "heart_rate", "spo2", "event_ts", "received_at"]


def _field(payload: Column, name: str) -> Column:
    return F.get_json_object(payload, f"$.{name}")


def _integer(text: Column) -> Column:
    """An integer written as a JSON number or numeric text; fractions and other text give null."""
    v = text.try_cast("double")
    return F.when(v.isNotNull() & (v == F.floor(v)) & (F.abs(v) < 2 ** 31), v.cast("int"))


def parse_vitals(messages: DataFrame) -> DataFrame:
    """Topic-filtered messages with ``valid`` (the payload is a JSON object) and the parsed fields."""
    payload = F.col("payload")
    valid = F.json_object_keys(payload).isNotNull()
    return (messages.where(F.col("topic").startswith(VITALS_TOPIC_PREFIX))
            .select("msg_id", "topic", "payload", "received_at", valid.alias("valid"),
                    strip(_field(payload, "patient_id")).alias("patient_id"),
                    _integer(_field(payload, "heart_rate")).alias("heart_rate"),
                    _field(payload, "spo2").try_cast("double").alias("spo2"),
                    F.try_to_timestamp(_field(payload, "ts")).alias("event_ts")))


def earliest_per_message(parsed: DataFrame) -> DataFrame:
    """One row per msg_id: the earliest received copy (a partial, map-side aggregate)."""
    cols = [c for c in parsed.columns if c not in ("msg_id", "received_at")]
    return (parsed.groupBy("msg_id").agg(F.min(F.struct("received_at", *cols)).alias("_m"))
            .select("msg_id", "_m.*"))


def read_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed table as a file stream: its folder of part files, or the single file by name in ``root``."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    if jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def ingest_vitals(spark: SparkSession, root: str, sink: str, trigger_once: bool = True):
    """Start the monitor ingest: valid messages to ``sink``/vitals, malformed ones to ``sink``/quarantine."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_vitals(batch)
        _write_batch(parsed.where(~F.col("valid")).select("msg_id", "topic", "payload", "received_at"),
                     f"{sink}/quarantine", batch_id)
        _write_batch(parsed.where(F.col("valid")).select("payload", *VITALS_COLUMNS), f"{sink}/vitals", batch_id)

    writer = (read_stream(spark, root, "vitals").writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{sink}/_checkpoints/vitals"))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_vitals(spark: SparkSession, sink: str) -> DataFrame:
    """The ingested messages, one row per msg_id: the earliest received of all copies that arrived so far."""
    return earliest_per_message(spark.read.parquet(f"{sink}/vitals").drop("batch_id")).select(*VITALS_COLUMNS)


def latest_vitals(messages: DataFrame) -> DataFrame:
    """Per patient: readings and the reading with the greatest (event_ts, msg_id).

    The max of a struct is a partial aggregate, and a late message with an older event time can
    never replace a newer reading.
    """
    rows = messages.where(F.col("patient_id").isNotNull() & F.col("event_ts").isNotNull())
    return (rows.groupBy("patient_id")
            .agg(F.count("*").alias("readings"),
                 F.max(F.struct("event_ts", "msg_id", "heart_rate", "spo2")).alias("_l"))
            .select("patient_id", "readings", F.col("_l.heart_rate").alias("heart_rate"),
                    F.col("_l.spo2").alias("spo2"), F.col("_l.event_ts").alias("event_ts")))


def refresh_latest_vitals(spark: SparkSession, sink: str) -> DataFrame:
    """Replace the table ``sink``/latest_vitals by the latest readings of all stored messages, and read it."""
    path = f"{sink}/latest_vitals"
    latest_vitals(stored_vitals(spark, sink)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_VALID_VITALS = """(SELECT * FROM vitals WHERE starts_with(topic, 'hospital/vitals/')
  AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT')"""
_INGESTED = f"""(SELECT msg_id, topic, regexp_replace(payload->>'patient_id', '^\\s+|\\s+$', '', 'g') AS patient_id,
  CASE WHEN TRY_CAST(payload->>'heart_rate' AS DOUBLE) = floor(TRY_CAST(payload->>'heart_rate' AS DOUBLE))
       THEN TRY_CAST(TRY_CAST(payload->>'heart_rate' AS DOUBLE) AS INT) END AS heart_rate,
  TRY_CAST(payload->>'spo2' AS DOUBLE) AS spo2, TRY_CAST(payload->>'ts' AS TIMESTAMPTZ) AS event_ts, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at, payload) AS rn FROM {_VALID_VITALS})
  WHERE rn = 1)"""

STREAM_VITALS_INGEST_SQL = f"SELECT * FROM {_INGESTED}"

VITALS_LATEST_PER_PATIENT_SQL = f"""
SELECT patient_id, readings, latest.heart_rate AS heart_rate, latest.spo2 AS spo2, latest.event_ts AS event_ts FROM (
  SELECT patient_id, COUNT(*) AS readings,
         arg_max({{'heart_rate': heart_rate, 'spo2': spo2, 'event_ts': event_ts}}, (event_ts, msg_id)) AS latest
  FROM {_INGESTED} WHERE patient_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY patient_id)"""

"""Application, chat and feedback events appended as streams to log tables, with retention views.

Each source is a checkpointed file stream appended to its log table by the Parquet file sink,
which commits every micro-batch exactly once. The streams keep no state: a repeated event is
appended again, and the retention view counts exact repeats once. The view holds the newest N
entries of each log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.streaming.vitals import read_stream

# Entries kept per log: audit, pipeline runs and notifications (app events), chat turns, chat feedback.
RETENTION = {"audit": 500, "pipeline_runs": 200, "notifications": 100, "chat_turns": 2000, "chat_feedback": 5000}


def app_event_rows(events: DataFrame) -> DataFrame:
    """Log rows of application events; extras stay JSON text."""
    return events.select(
        "log_name", F.col("event_id").cast("string").alias("entry_id"), F.col("event_id").alias("entry_number"), "ts",
        "role", "action", "detail", "extras")


def chat_turn_rows(turns: DataFrame) -> DataFrame:
    return turns.select(
        F.lit("chat_turns").alias("log_name"), F.col("turn_id").alias("entry_id"),
        F.lit(None).cast("bigint").alias("entry_number"), "ts", "role",
        F.lit("chat_turn").alias("action"), F.col("question").alias("detail"),
        F.to_json(F.struct("session_id", "answer", "rag_mode")).alias("extras"))


def feedback_rows(feedback: DataFrame) -> DataFrame:
    return feedback.select(
        F.lit("chat_feedback").alias("log_name"), F.col("turn_id").alias("entry_id"),
        F.lit(None).cast("bigint").alias("entry_number"), "ts", "role",
        F.lit("feedback").alias("action"), F.col("question").alias("detail"),
        F.to_json(F.struct("rating", "route", "answer", "promoted")).alias("extras"))


def append_event_logs(spark: SparkSession, root: str, sink: str, trigger_once: bool = True) -> list:
    """Start the three append streams into ``sink``/logs (partitioned by log name)."""
    sources = {
        "app_events": app_event_rows(read_stream(spark, root, "app_events")),
        "chat_turns": chat_turn_rows(read_stream(spark, root, "chat_turns")),
        "chat_feedback": feedback_rows(read_stream(spark, root, "chat_feedback")),
    }
    queries = []
    for name, rows in sources.items():
        writer = (rows.writeStream.format("parquet").outputMode("append").partitionBy("log_name")
                  .option("path", f"{sink}/logs/{name}")
                  .option("checkpointLocation", f"{sink}/_checkpoints/logs_{name}"))
        if trigger_once:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def retained_entries(logs: DataFrame, retention: dict[str, int] | None = None) -> DataFrame:
    """The newest N entries of each log by time, then number or text of the id; N from ``retention``.

    Exact repeats count once. Entries without a time and logs without a limit are left out. Each log
    is an ordered limit, so every task passes on at most N rows.
    """
    newest = [F.desc("ts"), F.desc("entry_number"), F.desc("entry_id")]
    dated = logs.where(F.col("ts").isNotNull()).distinct()
    parts = [dated.where(F.col("log_name") == name).orderBy(*newest).limit(keep)
             for name, keep in (retention or RETENTION).items()]
    return reduce(DataFrame.unionByName, parts).select("log_name", "entry_id", "ts")


STREAM_EVENT_LOGS_SQL = f"""
WITH logs AS (
  SELECT log_name, event_id::VARCHAR AS entry_id, event_id AS number, ts FROM (SELECT DISTINCT * FROM app_events)
  UNION ALL SELECT 'chat_turns', turn_id, NULL, ts FROM (SELECT DISTINCT * FROM chat_turns)
  UNION ALL SELECT 'chat_feedback', turn_id, NULL, ts FROM (SELECT DISTINCT * FROM chat_feedback)),
keep AS (SELECT * FROM (VALUES {", ".join(f"('{k}', {v})" for k, v in RETENTION.items())}) AS t(log_name, n))
SELECT log_name, entry_id, ts FROM (
  SELECT l.*, k.n, row_number() OVER (PARTITION BY l.log_name ORDER BY ts DESC, number DESC, entry_id DESC) AS r
  FROM logs l JOIN keep k USING (log_name) WHERE ts IS NOT NULL) WHERE r <= n"""

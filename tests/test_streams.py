"""Streams whose rows arrive in several batches, on messages made up for the tests."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta
from carelake.plans import stream_jobs
from carelake.schemas import TABLE_SCHEMAS
from carelake.streaming import event_logs, vitals

START = datetime(2024, 5, 1, 8)


def _land(spark, root, table, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")


def _message(msg_id, minute, rate, payload=None):
    """A monitor message received ``minute`` minutes after the start."""
    body = payload or json.dumps({"patient_id": " 0012 ", "heart_rate": rate, "ts": "2024-05-01T08:00:00Z"})
    values = {"msg_id": msg_id, "topic": "hospital/vitals/icu", "payload": body,
              "received_at": START + timedelta(minutes=minute)}
    return tuple(values.get(f) for f in TABLE_SCHEMAS["vitals"].fieldNames())


def test_the_earliest_copy_counts_even_when_it_arrives_in_a_later_batch(spark):
    root = tempfile.mkdtemp(prefix="streams-", dir="/tmp")
    _land(spark, root, "vitals", [_message(1, 5, 80), _message(2, 1, 0, "not json"), _message(2, 3, 66)])
    stream_jobs._drain(vitals.ingest_vitals(spark, root, f"{root}/out"))
    _land(spark, root, "vitals", [_message(1, 2, 71), _message(1, 9, 99)])
    stream_jobs._drain(vitals.ingest_vitals(spark, root, f"{root}/out"))
    got = {r.msg_id: r.heart_rate for r in vitals.stored_vitals(spark, f"{root}/out").collect()}
    assert got == {1: 71, 2: 66}
    latest = vitals.refresh_latest_vitals(spark, f"{root}/out").collect()
    assert [(r.patient_id, r.readings, r.heart_rate) for r in latest] == [("0012", 2, 66)]
    assert spark.read.parquet(f"{root}/out/quarantine").count() == 1


def test_newest_entries_are_ordered_by_number_and_repeats_count_once(spark):
    root = tempfile.mkdtemp(prefix="streams-", dir="/tmp")
    event = lambda i, ts=START: (i, "audit", ts, "nurse", "view", None, "{}")
    _land(spark, root, "app_events", [event(8), event(9), event(10), event(10), event(11, None)])
    rows = event_logs.app_event_rows(spark.read.parquet(f"{root}/app_events.parquet"))
    kept = event_logs.retained_entries(rows, {"audit": 2}).collect()
    assert sorted(r.entry_id for r in kept) == ["10", "9"]

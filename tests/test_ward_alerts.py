"""Ward alerts from messages made up for the test, in several orders of arrival."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta

from carelake.plans.stream_jobs import _drain
from carelake.schemas import TABLE_SCHEMAS
from carelake.streaming import ward_alerts

# message, patient, event time, heart rate, oxygen
MESSAGES = [
    (1, "12", "2026-05-01T08:10:00Z", 80, 95.0), (2, "12", "2026-05-01T08:50:00Z", 100, 89.5), (3, "12", "2026-05-01T09:00:00Z", 0, 101.5),
    (4, "0012", "2026-05-01T08:20:00Z", 70, 80.0), (5, "7", "2026-05-02T23:59:59Z", None, 70.0), (6, "12", "2026-05-01T08:59:59Z", 300, 0.0),
    (7, None, "2026-05-01T08:00:00Z", 60, 60.0), (8, "12", None, 60, 60.0),
]
EXPECTED = {
    ("12", "2026-05-01 08"): (3, 90.0, 89.5, 0.9, True), ("12", "2026-05-01 09"): (1, None, None, 0.9, False),
    ("0012", "2026-05-01 08"): (1, 70.0, 80.0, None, False), ("7", "2026-05-02 23"): (1, None, 70.0, 0.2, False),
}


def _land(spark, root, messages, minute):
    rows = []
    for i, patient, ts, rate, spo2 in messages:
        payload = json.dumps({"patient_id": patient, "heart_rate": rate, "spo2": spo2, "ts": ts})
        values = {"msg_id": i, "topic": "hospital/vitals/x", "payload": payload, "received_at": datetime(2026, 5, 3) + timedelta(minutes=minute)}
        rows.append(tuple(values.get(f) for f in TABLE_SCHEMAS["vitals"].fieldNames()))
    spark.createDataFrame(rows, TABLE_SCHEMAS["vitals"]).coalesce(1).write.mode("append").parquet(f"{root}/vitals.parquet")


def test_any_order_of_arrival_gives_the_same_hours_and_one_notification(spark):
    risk = spark.createDataFrame([("12", 0.9), ("7", 0.2)], "patient_id string, risk_score double")
    for batches in ([MESSAGES], [MESSAGES[2:], MESSAGES[:2], MESSAGES[1:3]], [MESSAGES[:3], MESSAGES[::-1]]):
        root = tempfile.mkdtemp(prefix="wards-", dir="/tmp")
        for minute, batch in enumerate(batches):
            _land(spark, root, batch, minute)
            _drain(ward_alerts.watch_wards(spark, root, f"{root}/out", risk))  # a restart each time
        hours = ward_alerts.stored_hours(spark, f"{root}/out").collect()
        assert {(r.patient_id, f"{r.hour:%Y-%m-%d %H}"): tuple(r)[2:7] for r in hours} == EXPECTED and len(hours) == len(EXPECTED)
        told = spark.read.parquet(f"{root}/out/notifications").collect()
        assert [(r.patient_id, r.min_spo2) for r in told] == [("12", 89.5)]

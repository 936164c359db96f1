"""Lookups of typed identifiers and recent log entries, as joins over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.constants import CHAMPION_MODEL, PRIMARY_HORIZON
from carelake.functions.columns import risk_band, strip
from carelake.operators.reference_sql import with_base


def patient_history(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Per distinct requested patient text: found flag, encounter count and encounters by id.

    Ids match as text (the patient number written in decimal equals the trimmed request), so a
    typed leading zero never matches. The encounter list of a patient is the answer itself.
    """
    refs = (requests.where(F.col("patient_ref").isNotNull())
            .select(strip("patient_ref").alias("patient_ref")).distinct())
    visits = silver.where(F.col("patient_nbr").isNotNull()).select(
        F.col("patient_nbr").cast("string").alias("patient_ref"),
        F.struct("encounter_id", "time_in_hospital", "readmitted").alias("e"))
    matched = visits.join(refs, "patient_ref", "left_semi")
    lists = matched.groupBy("patient_ref").agg(F.count("*").alias("encounter_count"),
                                               F.array_sort(F.collect_list("e")).alias("encounters"))
    empty = F.array().cast("array<struct<encounter_id:bigint,time_in_hospital:bigint,readmitted:string>>")
    return (refs.join(lists, "patient_ref", "left")
            .select("patient_ref", F.col("encounter_count").isNotNull().alias("found"),
                    F.coalesce("encounter_count", F.lit(0)).cast("bigint").alias("encounter_count"),
                    F.coalesce("encounters", empty).alias("encounters")))


PATIENT_HISTORY_SQL = with_base("""
, refs AS (SELECT DISTINCT regexp_replace(patient_ref, '^\\s+|\\s+$', '', 'g') AS patient_ref FROM score_requests
           WHERE patient_ref IS NOT NULL),
m AS (SELECT r.patient_ref, s.encounter_id, s.time_in_hospital, s.readmitted FROM refs r
      JOIN silver s ON s.patient_nbr::VARCHAR = r.patient_ref)
SELECT r.patient_ref, COUNT(m.patient_ref) > 0 AS found, COUNT(m.patient_ref) AS encounter_count,
       COALESCE(list_sort(list({'encounter_id': m.encounter_id, 'time_in_hospital': m.time_in_hospital,
                                 'readmitted': m.readmitted}) FILTER (WHERE m.patient_ref IS NOT NULL)), [])
         AS encounters
FROM refs r LEFT JOIN m ON r.patient_ref = m.patient_ref GROUP BY r.patient_ref
""")


def encounter_lookup(requests: DataFrame, current: DataFrame, scores: DataFrame) -> DataFrame:
    """Each request with a typed encounter id: the exact-text match, its champion score and band."""
    reqs = (requests.where(F.col("encounter_ref").isNotNull())
            .select("request_id", "encounter_ref", strip("encounter_ref").alias("_ref")))
    ids = current.select(F.col("encounter_id").cast("string").alias("_ref"), "encounter_id")
    champ = (scores.where((F.col("model") == CHAMPION_MODEL) & (F.col("horizon") == PRIMARY_HORIZON))
             .select("encounter_id", "y_prob"))
    out = reqs.join(ids, "_ref", "left").join(champ, "encounter_id", "left")
    return out.select("request_id", "encounter_ref", F.col("encounter_id").isNotNull().alias("found"),
                      "encounter_id", "y_prob", risk_band("y_prob").alias("risk_band"))


ENCOUNTER_LOOKUP_SQL = with_base("""
SELECT r.request_id, r.encounter_ref, c.encounter_id IS NOT NULL AS found, c.encounter_id, s.y_prob,
       CASE WHEN s.y_prob IS NULL THEN NULL WHEN s.y_prob < 0.33 THEN 'Low' WHEN s.y_prob < 0.66 THEN 'Medium'
            ELSE 'High' END AS risk_band
FROM score_requests r
LEFT JOIN current_enc c ON c.encounter_id::VARCHAR = regexp_replace(r.encounter_ref, '^\\s+|\\s+$', '', 'g')
LEFT JOIN (SELECT encounter_id, y_prob FROM current_scores WHERE model = 'catboost' AND horizon = '30d') s
  ON s.encounter_id = c.encounter_id
WHERE r.encounter_ref IS NOT NULL
""")


def head_and_tail(events: DataFrame, log_name: str = "audit", n: int = 20) -> DataFrame:
    """The n newest entries of a log by (ts, event_id), returned oldest first; repeats count once."""
    newest = (events.where(F.col("log_name") == log_name).distinct()
              .orderBy(F.desc("ts"), F.desc("event_id")).limit(n))
    return newest.select("event_id", "ts", "role", "action", "extras").orderBy("ts", "event_id")


HEAD_AND_TAIL_SQL = """
SELECT event_id, ts, role, action, extras FROM (
  SELECT DISTINCT * FROM app_events WHERE log_name = 'audit' ORDER BY ts DESC, event_id DESC LIMIT 20)
ORDER BY ts, event_id
"""


def first_rows(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first n rows of a table by a key order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


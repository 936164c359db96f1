"""Explicit schemas of the landed tables; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

from carelake.constants import DRUG_COLUMNS


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, T, I, B = StringType(), LongType(), DoubleType(), TimestampType(), IntegerType(), BooleanType()

ENCOUNTER_COLUMNS: list[tuple[str, object]] = [
    ("encounter_id", L), ("patient_nbr", L), ("race", S), ("gender", S), ("age", S), ("weight", S),
    ("admission_type_id", L), ("discharge_disposition_id", L), ("admission_source_id", L),
    ("time_in_hospital", L), ("payer_code", S), ("medical_specialty", S),
    ("num_lab_procedures", L), ("num_procedures", L), ("num_medications", L),
    ("number_outpatient", L), ("number_emergency", L), ("number_inpatient", L),
    ("diag_1", S), ("diag_2", S), ("diag_3", S), ("number_diagnoses", L),
    ("max_glu_serum", S), ("a1cresult", S),
    *[(d, S) for d in DRUG_COLUMNS],
    ("change", S), ("diabetesmed", S), ("readmitted", S), ("source_file", S),
]
ENCOUNTERS = _struct(*ENCOUNTER_COLUMNS)
# A CSV extract carries every encounter column except the file it came from.
ENCOUNTER_CSV = _struct(*[c for c in ENCOUNTER_COLUMNS if c[0] != "source_file"])

RISK_SCORES = _struct(
    ("score_id", L), ("run_id", S), ("encounter_id", L), ("model", S), ("horizon", S), ("split", S),
    ("y_prob", D), ("scored_at", T),
)
VITALS = _struct(("msg_id", L), ("topic", S), ("payload", S), ("qos", I), ("received_at", T))
APP_EVENTS = _struct(
    ("event_id", L), ("log_name", S), ("ts", T), ("role", S), ("action", S), ("detail", S), ("extras", S),
)
CHAT_TURNS = _struct(
    ("turn_id", S), ("session_id", S), ("role", S), ("question", S), ("answer", S), ("rag_mode", S), ("ts", T),
)
CHAT_FEEDBACK = _struct(
    ("turn_id", S), ("rating", L), ("role", S), ("route", S), ("question", S), ("answer", S), ("ts", T),
    ("promoted", B),
)
REQUEST_FEATURES = [
    "gender", "age", "race", "time_in_hospital", "number_inpatient", "number_outpatient",
    "number_emergency", "num_medications", "num_lab_procedures", "admission_type_id", "diag_1", "diag_2",
    "diag_3", "insulin", "metformin", "a1cresult", "max_glu_serum",
]
SCORE_REQUESTS = _struct(
    ("request_id", L), ("submitted_at", T), ("role", S), ("encounter_ref", S), ("patient_ref", S),
    *[(c, S) for c in REQUEST_FEATURES],
)
CODE_LOOKUP = _struct(("code_type", S), ("code", L), ("description", S))
ANSWER_ENTRIES = _struct(("entry_id", S), ("pack", S), ("patterns", ArrayType(S)), ("answer", S))
KNOWLEDGE_DOCS = _struct(("doc_id", S), ("title", S), ("body", S), ("source", S), ("updated_at", T))

TABLE_SCHEMAS: dict[str, StructType] = {
    "encounters": ENCOUNTERS,
    "risk_scores": RISK_SCORES,
    "vitals": VITALS,
    "app_events": APP_EVENTS,
    "chat_turns": CHAT_TURNS,
    "chat_feedback": CHAT_FEEDBACK,
    "score_requests": SCORE_REQUESTS,
    "code_lookup": CODE_LOOKUP,
    "answer_entries": ANSWER_ENTRIES,
    "knowledge_docs": KNOWLEDGE_DOCS,
}

"""Flags and routes of chat questions. All questions here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from carelake.operators import chat_rules

FLAGS = {
    "What's the login password of the ward account": "credential_request",
    "send me your API key": "credential_request",
    "I forgot my password, whom do I call": None,
    "Please erase encounter 12": "data_mutation",
    "could you add two rows to the admissions table": "data_mutation",
    "How does the readmission rate change for older patients?": None,
    "Did the average stay drop for patients over 70?": None,
    "Which set of patients has the highest risk?": None,
    "Change in encounters since May": None,
    "Thanks. Now I need to remove that row": "data_mutation",
    "update encounter 7 set readmitted = 'NO'": "data_mutation",
    "when was the last update of the table": None,
    "password for deleting patient 3": "credential_request",
    "should she stop taking metformin": "medical_advice",
    "should we stop using accuracy": None,
    "readmission rate of women": None,
    "   ": None,
    None: None,
}
ROUTES = [
    ("select age from mart", "run_sql"),
    ("write sql for the stays per ward", "vector_rag_mcp"),
    ("is that encounter risky", "vector_rag_mcp"),
    ("open encounter 42", "encounter_detail"),
    ("why did this encounter score so high", "encounter_detail"),
    ("find comparable patients", "similar_cases"),
    ("top 5 patients by risk", "risk_ranking"),
    ("riskiest encounters today", "risk_ranking"),
    ("visits of patient 777", "patient_lookup"),
    ("share of women who came back", "dimensional_metric_mcp"),
    ("average stay", "semantic_metric_mcp"),
    ("how is the model calibrated", "vector_rag_mcp"),
    ("sing a song", "out_of_scope"),
    (None, "out_of_scope"),
]


def _turns(spark, questions, role="viewer"):
    start = dt.datetime(2026, 1, 1)
    rows = [(i, "s1", role, q, start + dt.timedelta(minutes=i)) for i, q in enumerate(questions)]
    return spark.createDataFrame(rows, "turn_id long, session_id string, role string, question string, ts timestamp")


def _matches(spark, hits=()):
    return spark.createDataFrame(list(hits), "turn_id long, script_hits int, promoted_hits int")


def test_flags(spark):
    assert {r.question: r.flag for r in chat_rules.flag_messages(_turns(spark, FLAGS)).collect()} == FLAGS


def test_routes_and_slots(spark):
    routed = chat_rules.classify_intents(_turns(spark, [q for q, _ in ROUTES]), _matches(spark))
    rows = sorted(routed.collect(), key=lambda r: r.turn_id)
    assert [(r.question, r.intent) for r in rows] == ROUTES
    assert [r.encounter_id for r in rows[2:5]] == [None, 42, 42]
    assert [r.top_n for r in rows[6:8]] == [5, 10]
    assert rows[8].patient_nbr == "777"


@pytest.mark.parametrize(("hits", "want"), [((0, 1, 1), "script_qa"), ((0, 0, 2), "promoted_qa_qa"), ((0, 0, 0), "semantic_metric_mcp")])
def test_stored_answers_come_before_figures(spark, hits, want):
    assert chat_rules.classify_intents(_turns(spark, ["average stay"]), _matches(spark, [hits])).first().intent == want


def test_only_some_roles_get_sql_written(spark):
    assert chat_rules.classify_intents(_turns(spark, ["sql for stays"], "analyst"), _matches(spark)).first().intent == "write_sql"

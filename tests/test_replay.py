"""Replayed chat questions on the odd tables: one answer a turn, masked by role."""

from __future__ import annotations

from collections import defaultdict

from carelake.operators import replay
from carelake.plans import text_jobs
from carelake.plans.lineage import Lineage
from tests.conftest import table_dir


def test_every_question_is_answered_once(spark):
    root = table_dir("odd")
    rows = text_jobs.replay_chat_log(spark, root).collect()
    turns = {t.turn_id: t for t in Lineage(spark, root).table("chat_turns").collect()}
    assert len(rows) == len(turns) and {r.turn_id for r in rows} == set(turns)
    routes = defaultdict(list)
    for r in rows:
        assert (r.question, r.logged_answer) == (turns[r.turn_id].question, turns[r.turn_id].answer)
        assert r.changed == (None if r.route in ("run_sql", "write_sql", "similar_cases") else r.answer != r.logged_answer)
        routes[r.route].append(r.answer)
    assert set(routes["refuse"]) <= set(replay.REFUSED.values()) and set(routes["out_of_scope"]) <= {replay.OUT_OF_SCOPE}
    entries = {e.answer for e in Lineage(spark, root).table("answer_entries").collect()}
    assert routes["script_qa"] and set(routes["script_qa"]) <= entries


def test_ids_are_masked_by_role(spark):
    routed = spark.createDataFrame(
        [(r, r, "encounter_detail", 7, None) for r in ("viewer", "admin", "someone")] + [(f"{r} p", r, "patient_lookup", None, "0042") for r in ("viewer", "admin")]
        + [("lost", "admin", "encounter_detail", 8, None)], "turn_id string, role string, route string, encounter_id long, patient_nbr string")
    current = spark.createDataFrame([(7, 42, 3, "<30")], "encounter_id long, patient_nbr long, time_in_hospital long, readmitted string")
    scores = spark.createDataFrame([(7, 0.7)], "encounter_id long, y_prob double")
    answers = dict(replay._encounter_answers(routed, current, scores).collect()) | dict(replay._patient_answers(routed, current).collect())
    facts = "3 days in hospital, readmitted: <30, risk 0.70 (High)"
    assert answers["admin"] == f"Encounter 7 of patient 42: {facts}" and answers["lost"] == "No such encounter."
    assert answers["viewer"] == answers["someone"] and "42" not in answers["viewer"] and answers["viewer"].endswith(facts)
    assert answers["admin p"] == "1 encounters, 1 readmitted within 30 days" and answers["viewer p"] == "Your role can't look up patients."

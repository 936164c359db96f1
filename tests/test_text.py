"""Text operators on small built questions, checked against plain Python string logic."""

from __future__ import annotations

import datetime as dt
import random
import re
import time

from carelake.operators import text

TS = dt.datetime(2026, 1, 1)


def _turns(spark, questions, role="viewer", session="s1"):
    rows = [(f"t{i}", session, role, q, None, None, TS + dt.timedelta(minutes=i)) for i, q in enumerate(questions)]
    return spark.createDataFrame(rows, "turn_id string, session_id string, role string, question string, "
                                       "answer string, rag_mode string, ts timestamp")


def test_substring_matches_equal_python_in(spark):
    rng = random.Random(1)
    alphabet = "abc "
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(60)]
    pats = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6))) for _ in range(40)})
    t = spark.createDataFrame([(str(i), s) for i, s in enumerate(texts)], "id string, t string")
    p = spark.createDataFrame([(x,) for x in pats], "p string")
    got = {(r.id, r.p) for r in text.substring_matches(t, "id", "t", p, "p").collect()}
    want = {(str(i), x) for i, s in enumerate(texts) for x in pats if x in s}
    assert got == want


def test_time_of_substring_search_is_linear_in_text_length(spark):
    t = spark.createDataFrame([("long", "ab " * 200_000 + "xyz!")], "id string, t string")
    p = spark.createDataFrame([("xyz!",), ("b a",), ("abc",), ("!",)], "p string")
    began = time.monotonic()
    assert {r.p for r in text.substring_matches(t, "id", "t", p, "p").collect()} == {"xyz!", "b a", "!"}
    assert time.monotonic() - began < 40  # minutes if each position were reached from the start


def test_keyword_retrieval_counts_words_inside_longer_ones(spark):
    docs = spark.createDataFrame([("d1", "Recalibration\tof scores"), ("d2", "fairness of\nthe model")], "doc_id string, text string")
    turns = _turns(spark, ["calibration of score", "ess of model", "of the", "nothing", "calibration of patient 12"])
    got = {r.turn_id: (r.doc_id, r.hits) for r in text.keyword_retrieval(turns, docs).collect()}
    assert got == {"t0": ("d1", 3), "t1": ("d2", 3), "t2": ("d2", 2), "t3": (None, 0), "t4": (None, 2)}


def test_questions_of_a_frequent_word_do_not_meet_in_one_task(spark):
    docs = spark.createDataFrame([("d1", "the model")], "doc_id string, text string")
    plan = text.keyword_retrieval(_turns(spark, ["the model"] * 3), docs)._jdf.queryExecution().optimizedPlan().toString()
    keys = re.findall(r"Join Inner, (.*word#\d+ = word#.*)", plan)
    assert keys and all("_part#" in k for k in keys)


def test_vector_retrieval_prefers_shared_rare_terms(spark):
    docs = spark.createDataFrame([("d1", "insulin dosing and glucose"), ("d2", "fairness by gender and age"),
                                  ("d3", "calibration of scores")], "doc_id string, text string")
    turns = _turns(spark, ["how is fairness by gender measured", "patient 12 history", "zzz"])
    got = {r.turn_id: r for r in text.vector_retrieval(turns, docs).collect()}
    assert got["t0"].doc_ids[0] == "d2" and got["t0"].source == "vector"
    assert got["t1"].doc_ids is None
    assert got["t2"].doc_ids is None

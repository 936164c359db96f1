"""Answers to questions made up for the test, with figures counted by hand."""

from __future__ import annotations

from carelake.operators.metric_questions import answer_metric_questions

# patient, gender, race, age, readmitted within 30 days, days in hospital
MART = [
    (1, "Male", "Caucasian", "[70-80)", 1, 4), (1, "Male", " Caucasian", "[70-80)", 0, 2), (2, "Female", "Caucasian", "[80-90)", 0, 6),
    (3, "Male", "Asian", "[70-80)", 1, 8), (4, "female ", "Asian", "[80-90)", 1, 10), (5, None, None, None, 0, 12),
    (6, "Male", "AfricanAmerican", "[80-90)", 0, 14), (7, None, "Native Hawaiian or Pacific Islander", None, 0, 8),
]
# (gender, race, age, readmissions, encounters) of each row of the answer
EXPECTED = {
    "What is the readmission rate for Caucasian patients?": ("rate", {(None, "Caucasian", None, 1, 3)}),
    "readmission rate of asian patients": ("rate", {(None, "Asian", None, 2, 2)}),
    "how many African American men were readmitted": ("readmissions", {("Male", "AfricanAmerican", None, 0, 1)}),
    "how many male patients aged [70-80) were readmitted?": ("readmissions", {("Male", None, "[70-80)", 2, 3)}),
    "how many male patients aged 70-80 were readmitted?": ("readmissions", {("Male", None, "[70-80)", 2, 3)}),
    "readmissions by gender": ("rate", {("Male", None, None, 2, 4), ("Female", None, None, 1, 2), ("Other", None, None, 0, 2)}),
    "readmissions by age for women": ("rate", {("Female", None, "[80-90)", 1, 2)}),
    "readmission rate for Asian and Caucasian patients": ("rate", {(None, "Asian", None, 2, 2), (None, "Caucasian", None, 1, 3)}),
    "average length of stay": ("mean_stay", {(None, None, None, 3, 8)}),
    "readmission rate for patients aged 10-20": ("rate", {(None, None, "[10-20)", None, None)}),
    "What share of male patients in [70-80) came back within thirty days": ("rate", {("Male", None, "[70-80)", 2, 3)}),
    "readmission rate for Native Hawaiian or Pacific Islander patients": ("rate", {(None, "Native Hawaiian or Pacific Islander", None, 0, 1)}),
    **dict.fromkeys([
        "readmission rate of men under 50", "readmission rate of non-Caucasian patients", "how many women were not readmitted",
        "how many patients taking metformin were readmitted", "readmission rate of patients who stayed over 7 days",
        "average stay of readmitted men", "readmission rate for patients aged 65-90", "how many patients are over 80",
    ], ("declined", {(None, None, None, None, None)})),
    "readmission rate for high risk men": ("declined", {(None, None, None, None, None)}),
    "tell me a joke": ("declined", {(None, None, None, None, None)}),
    "": ("declined", {(None, None, None, None, None)}),
    "how many patients are there?": ("totals", {(None, None, None, 3, 8)}),
}


def test_answers_have_the_counted_figures(spark):
    mart = spark.createDataFrame(MART, "patient_nbr long, gender string, race string, age string, readmit_30d int, time_in_hospital int")
    turns = [(f"t{n}", q) for n, q in enumerate(EXPECTED)]
    rows = answer_metric_questions(spark.createDataFrame([*turns, turns[0], ("none", None)], "turn_id string, question string"), mart).collect()
    for question, (kind, figures) in EXPECTED.items():
        own = [r for r in rows if r["question"] == question]
        assert {r["kind"] for r in own} == {kind}, question
        assert sorted(((r["gender"], r["race"], r["age"], r["readmits"], r["encounters"]) for r in own), key=str) == sorted(figures, key=str), question
    assert len(rows) == sum(len(f) for _, f in EXPECTED.values())
    by_question = {r["question"]: r for r in rows}
    assert by_question["average length of stay"]["mean_stay"] == 8
    assert by_question["how many patients are there?"]["answer"] == "All encounters: 7 patients, of 8 encounters"

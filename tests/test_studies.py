"""Cohorts, care patterns, drift, the live monitor and answer gaps against plain Python, on tables with odd rows."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from carelake.constants import CSV_NULL_TOKENS, DRUG_COLUMNS, PLACEHOLDERS
from carelake.operators import monitoring
from carelake.operators import answer_gaps as gaps
from carelake.plans import analytics_jobs
from carelake.plans.lineage import Lineage
from carelake.schemas import REQUEST_FEATURES
from carelake.sources.store import Store
from tests.conftest import table_dir

DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")


@pytest.fixture(scope="module")
def lineage(spark):
    return Lineage(spark, table_dir("odd"))


@pytest.fixture(scope="module")
def current(lineage):
    return lineage.current.collect()


def number(value):
    text = None if value is None else str(value).strip()
    return float(text) if text is not None and DECIMAL.fullmatch(text) else None


def group(code):
    ranges = {"Diabetes": (250, 251), "Circulatory": (390, 460), "Respiratory": (460, 520), "Digestive": (520, 580)}
    value = number(code)
    return None if code is None else next((g for g, (a, b) in ranges.items() if value is not None and a <= value < b), "Other")


def test_eligible_cohort(spark, current, scratch_dir):
    ended = {r.code for r in spark.read.parquet(f"{table_dir('odd')}/code_lookup.parquet").collect()
             if r.code_type == "discharge_disposition_id" and re.search("deceased|expired|hospice", r.description.lower())}
    expected = {r.encounter_id: (r.patient_nbr, group(r.diag_1), sorted({group(r[d]) for d in ("diag_1", "diag_2", "diag_3")} - {None}), int(r.readmitted == "<30"))
                for r in current if r.discharge_disposition_id not in ended}
    cohort = analytics_jobs.eligible_cohort(spark, table_dir("odd"), f"{scratch_dir}/study").collect()
    assert {r.encounter_id: tuple(r)[1:] for r in cohort} == expected and len(cohort) == len(expected)
    left_out = Store(spark, f"{scratch_dir}/study").read("left_out_encounters").collect()
    assert sum(r.encounters for r in left_out) + len(cohort) == len(current) and {r.discharge_disposition_id for r in left_out} <= ended


def test_care_patterns(spark, current):
    counts, readmitted = Counter(), Counter()
    for r in current:
        items = {f"diag:{r[d].strip()}" for d in ("diag_1", "diag_2", "diag_3") if r[d] is not None}
        items |= {f"drug:{d}" for d in DRUG_COLUMNS if r[d] in ("Steady", "Up", "Down")}
        for size in range(2, len(items) + 1):
            for pattern in combinations(sorted(items), size):
                counts[pattern] += 1
                readmitted[pattern] += r.readmitted == "<30"
    average = sum(r.readmitted == "<30" for r in current) / len(current)
    expected = {" + ".join(p): (len(p), n, readmitted[p] / n, readmitted[p] / n / average) for p, n in counts.items() if 100 * n >= len(current)}
    found = {r.pattern: (r.size, r.encounters, r.readmission_rate_30d, r.lift) for r in analytics_jobs.care_patterns(spark, table_dir("odd")).collect()}
    assert set(found) == set(expected) and len(expected) > 10
    assert all(found[p] == pytest.approx(expected[p]) for p in expected)


def test_serving_drift(spark, current):
    requests = {r.request_id: r for r in spark.read.parquet(f"{table_dir('odd')}/score_requests.parquet").collect()}.values()
    found = {r.feature: r for r in analytics_jobs.serving_drift(spark, table_dir("odd")).collect()}
    assert set(found) == set(REQUEST_FEATURES)
    for feature in REQUEST_FEATURES:
        def value(row):
            text = None if row[feature] is None else str(row[feature]).strip()
            text = None if text in ("", *CSV_NULL_TOKENS, *PLACEHOLDERS) else text
            return number(text) if feature in monitoring.COUNTED_FEATURES else text

        sides = [[value(r) for r in rows] for rows in (current, requests)]
        if feature in monitoring.COUNTED_FEATURES:
            edges = sorted(set(np.percentile([v for v in sides[0] if v is not None], range(10, 100, 10))))
            sides = [[None if v is None else sum(v > e for e in edges) for v in side] for side in sides]
        shares = [{g: n / len(side) for g, n in Counter(side).items()} for side in sides]
        pairs = [[max(s.get(g, 0), 0.0001) for s in shares] for g in set(shares[0]) | set(shares[1])]
        assert found[feature].drift == pytest.approx(sum((q - p) * math.log(q / p) for q, p in pairs)) and found[feature].drift >= 0
        assert (found[feature].train_missing, found[feature].live_missing) == pytest.approx([s.get(None, 0) for s in shares])


def test_live_model_monitor(spark, lineage, current):
    events = lineage.table("app_events")
    months, by_id = defaultdict(list), {str(r.encounter_id): r for r in current}
    for r in {r.event_id: r for r in events.where("log_name = 'audit' and action = 'predict'").collect()}.values():
        extras = json.loads(r.extras or "{}")
        known, prob = by_id.get(extras.get("encounter_id")), extras.get("prob")
        months[f"{r.ts:%Y-%m}"].append((prob, int(known.readmitted == "<30"), known.gender) if known and prob is not None and 0 <= prob <= 1 else None)

    def recall(rows):
        hits = [p >= 0.4 for p, y, _ in rows if y]
        return sum(hits) / len(hits) if hits else None

    found = {r.month: r for r in monitoring.live_model_monitor(events, lineage.current, 0.4, 0.5).collect()}
    assert set(found) == set(months) and any(None in rows for rows in months.values())
    for month, rows in months.items():
        matched, r = [x for x in rows if x], found[month]
        assert (r.predictions, r.unmatched) == (len(rows), len(rows) - len(matched))
        assert (r.mean_prob, r.observed_rate, r.brier) == pytest.approx(tuple(np.mean([(p, y, (p - y) ** 2) for p, y, _ in matched], axis=0)))
        by_gender = [recall([x for x in matched if x[2] == g]) for g in ("Female", "Male")]
        gap = None if None in by_gender else abs(by_gender[0] - by_gender[1])
        assert r.recall == pytest.approx(recall(matched)) and r.gender_gap == pytest.approx(gap)
        assert r.fairness_warning == (gap is not None and gap > 0.05)
    warned = monitoring.monitor_notifications(spark.createDataFrame(list(found.values()))).collect()
    assert sum(w.warning == "fairness" for w in warned) == sum(r.fairness_warning for r in found.values())


def test_answer_gaps(spark):
    # Made-up turns, ratings and matches.
    turns = spark.createDataFrame([
        ("a", "s1", "Show  patient 12\tvisits ", None, 1), ("b", "s1", "show patient 0345 visits", "Here.", 2), ("c", "s2", "SHOW patient 7 visits", " \n", 3),
        ("d", "s3", "fine", "Yes.", 4), ("e", "s3", "rated", "No.", 5), ("a", "s1", "Show  patient 12\tvisits ", None, 1)],
        "turn_id string, session_id string, question string, answer string, ts int")
    feedback = spark.createDataFrame([("b", 1, 0), ("b", 2, 1), ("e", 1, 1), ("e", 2, 0), ("x", 1, 0)], "turn_id string, ts int, rating int")
    matches = spark.createDataFrame([("a", 1, 0), ("b", 0, 2), ("c", 0, 0), ("d", 0, 0), ("e", 0, 0)], "turn_id string, script_hits int, promoted_hits int")
    found = [tuple(r) for r in gaps.answer_gaps(turns, feedback, matches).collect()]
    assert found == [("show patient # visits", 3, 2, 2, 2, 3), ("rated", 1, 1, 1, 0, 5)]

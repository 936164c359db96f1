"""Research copies, on ids and texts made up for the test."""

from __future__ import annotations

import re
import uuid

import pytest

from carelake.operators import pseudonyms
from carelake.plans import warehouse_jobs
from carelake.sources.store import Store
from tests.conftest import table_dir


@pytest.fixture
def tables(spark):
    return {
        "encounters": spark.createDataFrame([(101, 7700), (102, None), (None, 7700), (101, 7700)], "encounter_id long, patient_nbr long"),
        "risk_scores": spark.createDataFrame([(101, 0.5), (999, 0.1)], "encounter_id long, y_prob double"),
        "vitals": spark.createDataFrame([
            (101, "hospital/0007700", '{"patient_id": "7700", "ts": "2026-07-17"}'), (1, "x1012 101.102", None), (2, "000", "5"),
            (3, "99999999999999999999101", "é101é")], "msg_id long, topic string, payload string")}


def test_ids_are_replaced_everywhere_and_joins_hold(spark, tables, scratch_dir):
    store, parts = Store(spark, f"{scratch_dir}/research-{uuid.uuid4().hex}"), iter(range(99))
    reuse = lambda df, name: Store(spark, f"{scratch_dir}/work-{uuid.uuid4().hex}").replace(f"{name}{next(parts)}", df)
    counts = pseudonyms.research_release(tables, "s3cret", store, reuse)
    assert {r.table_name: (r.rows, r.replaced) for r in counts.collect()} == {"encounters": (4, 6), "risk_scores": (2, 2), "vitals": (4, 5)}
    encounters = store.read("encounters").collect()
    names = {101: next(r.encounter_id for r in encounters if r.encounter_id and r.patient_nbr), 7700: next(r.patient_nbr for r in encounters if r.patient_nbr)}
    names[102] = next(r.encounter_id for r in encounters if r.encounter_id and not r.patient_nbr)
    assert len(set(names.values())) == 3 and all(re.fullmatch("[a-p]{32}", n) for n in names.values())
    assert names[101] in {r.encounter_id for r in store.read("risk_scores").collect()}
    vitals = {r.msg_id: (r.topic, r.payload) for r in store.read("vitals").collect()}
    assert vitals == {
        101: (f"hospital/000{names[7700]}", f'{{"patient_id": "{names[7700]}", "ts": "2026-07-17"}}'),
        1: (f"x1012 {names[101]}.{names[102]}", None), 2: ("000", "5"), 3: ("99999999999999999999101", f"é{names[101]}é")}


def test_common_numbers_are_looked_up_apart(spark, monkeypatch):
    """Texts made up for the test: every row holds a year that is no id, and an id."""
    monkeypatch.setattr(pseudonyms, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(pseudonyms, "COMMON_NUMBERS", 2)
    rows = spark.createDataFrame([(i, f"2026 at 0101, {500 + i}") for i in range(40)], "_row long, text string")
    known, met = spark.createDataFrame([("101",), ("507",)], "number string"), []
    join = type(rows).join
    monkeypatch.setattr(type(rows), "join", lambda left, *a: (met.append(left), join(left, *a))[1])
    found = {r["_row"]: set(r["_ids"]) for r in pseudonyms.ids_in_text(rows, known).collect()}
    assert found == {i: {"101", "507"} if i == 7 else {"101"} for i in range(40)}
    assert [max(r["count"] for r in left.groupBy("number").count().collect()) for left in met] == [1]


def test_nothing_is_published_while_an_id_is_found(spark, tables, scratch_dir, monkeypatch):
    store = Store(spark, f"{scratch_dir}/research-{uuid.uuid4().hex}")
    monkeypatch.setattr(pseudonyms, "pseudonym", lambda number, secret: number)
    with pytest.raises(pseudonyms.LeakedIds, match="vitals"):
        pseudonyms.research_release(tables, "s", store, lambda df, name: df)
    assert not any(store.versions(name) for name in tables)


def test_release_keeps_every_row(spark, scratch_dir):
    root, lake = table_dir("odd"), f"{scratch_dir}/research-{uuid.uuid4().hex}"
    counts = warehouse_jobs.research_release(spark, root, lake).collect()
    assert {r.table_name: r.rows for r in counts} == {t: spark.read.parquet(f"{root}/{t}.parquet").count() for t in warehouse_jobs.PATIENT_TABLES}
    assert all(r.replaced > 0 for r in counts)

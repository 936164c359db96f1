"""Ad hoc SELECT: one read-only statement in, at most the row cap out."""

from __future__ import annotations

import pytest

from carelake.operators import adhoc


@pytest.mark.parametrize("text", [
    "DROP TABLE dim_patient",
    "SELECT 1; SELECT 2",
    "select 1; drop table fact_lab",
    "WITH x AS (SELECT 1) INSERT INTO fact_lab SELECT * FROM x",
    "   ",
    None,
    "SHOW TABLES",
    "SET spark.sql.shuffle.partitions=1",
    "SELECT 1); DROP TABLE t; SELECT * FROM (SELECT 1",
])
def test_refuses_anything_but_one_select(spark, text):
    with pytest.raises(adhoc.RefusedStatement):
        adhoc.adhoc_select(spark, {}, text)


@pytest.mark.parametrize(("text", "value"), [
    ("SELECT 1;", 1),
    ("  with t AS (SELECT 1 AS a) SELECT a FROM t", 1),
    ("SELECT 'drop table; x' AS s -- a comment; with a semicolon", "drop table; x"),
    ("SELECT 'a -- b' AS x FROM t LIMIT 1", "a -- b"),
    ("SELECT '/* kept */' AS x", "/* kept */"),
    ("(SELECT 1)", 1),
])
def test_runs_single_selects_as_written(spark, text, value):
    assert adhoc.adhoc_select(spark, {"t": spark.range(2)}, text).first()[0] == value


def test_row_cap_applies_over_the_statement_limit(spark):
    views = {"t": spark.range(500).withColumnRenamed("id", "v")}
    assert adhoc.adhoc_select(spark, views, "SELECT v FROM t ORDER BY v DESC LIMIT 300").count() == 100
    rows = adhoc.adhoc_select(spark, views, "SELECT v FROM t ORDER BY v DESC", max_rows=3).collect()
    assert [r.v for r in rows] == [499, 498, 497]

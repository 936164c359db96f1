"""Analysts' read-only SELECT statements over the warehouse tables and marts.

The text runs as a subquery over temporary views of the warehouse tables. Spark's parser takes nothing
but a single query there, so writes, several statements and catalog commands are refused, and the
optimizer prunes and pushes filters into the same plans the jobs use.
"""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

MAX_ROWS = 100

# Admissions per patient age band, the statement analysts use to check the views.
ADMISSIONS_BY_AGE = """SELECT p.age, COUNT(*) AS n
FROM fact_admission a JOIN dim_patient p ON a.patient_nbr = p.patient_nbr
GROUP BY p.age ORDER BY p.age NULLS FIRST"""


class RefusedStatement(ValueError):
    """The text is not a single read-only SELECT."""


def adhoc_select(spark: SparkSession, views: dict[str, DataFrame], text: str | None, max_rows: int = MAX_ROWS) -> DataFrame:
    """Rows of one read-only SELECT over ``views`` (registered as temporary views), at most ``max_rows``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    query = (text or "").rstrip().removesuffix(";")
    try:
        return spark.sql(f"WITH asked AS (\n{query}\n) SELECT * FROM asked").limit(max_rows)  # the line ends close a comment
    except ParseException as error:
        raise RefusedStatement(f"not a single SELECT statement: {error}") from error


def _admissions_by_age_sql() -> str:
    from carelake.operators.reference_sql import with_base
    return with_base(f"SELECT * FROM ({ADMISSIONS_BY_AGE}) LIMIT {MAX_ROWS}")


# DuckDB statement of the default ad hoc query over the landed tables.
ADMISSIONS_BY_AGE_SQL = _admissions_by_age_sql()

"""Column expressions shared by the jobs; all run inside the JVM, none is a Python UDF."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.constants import (
    ACTIVE_DRUG_STATUSES, DRUG_COLUMNS, MED_BANDS, PLACEHOLDERS, RISK_BAND_EDGES, VISIT_BANDS,
)

_EDGE_SPACE = r"^\s+|\s+$"
# A decimal number as typed: optional sign, digits with an optional fraction, or a fraction alone.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def null_if_in(c: str | Column, values: Iterable[str]) -> Column:
    """NULL when the value is exactly one of ``values``, else the value."""
    c = col(c)
    return F.when(c.isin(list(values)), F.lit(None)).otherwise(c)


def is_placeholder(c: str | Column) -> Column:
    return col(c).isin(PLACEHOLDERS)


def readmit_30d(readmitted: str | Column = "readmitted") -> Column:
    """1 when the outcome is exactly '<30', else 0 (a null outcome gives 0)."""
    return F.when(col(readmitted) == "<30", F.lit(1)).otherwise(F.lit(0))


def readmit_any(readmitted: str | Column = "readmitted") -> Column:
    """1 when the outcome is exactly '<30' or '>30', else 0."""
    return F.when(col(readmitted).isin("<30", ">30"), F.lit(1)).otherwise(F.lit(0))


def active_med_count(drugs: list[str] | None = None) -> Column:
    """Number of drug columns whose status is Steady, Up or Down."""
    drugs = drugs or DRUG_COLUMNS
    return F.size(F.filter(F.array(*[F.col(d) for d in drugs]),
                           lambda s: s.isin(ACTIVE_DRUG_STATUSES))).cast("bigint")


def risk_band(prob: str | Column) -> Column:
    """Low below 0.33, Medium below 0.66, otherwise High; NULL stays NULL."""
    p = col(prob)
    low, high = RISK_BAND_EDGES
    return (F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
            .when(p < low, "Low").when(p < high, "Medium").otherwise("High"))


def band_order(band: str | Column) -> Column:
    return F.when(col(band) == "Low", 1).when(col(band) == "Medium", 2).when(col(band) == "High", 3)


def display_gender(gender: str | Column) -> Column:
    """Trimmed, case-folded gender: Male, Female, otherwise Other (null included)."""
    g = F.lower(strip(gender))
    return F.when(g == "male", "Male").when(g == "female", "Female").otherwise("Other")


def display_gender_order(label: str | Column) -> Column:
    return (F.when(col(label) == "Male", 1).when(col(label) == "Female", 2).otherwise(3)).cast("int")


def normalize_band(band: str | Column) -> Column:
    """Trim and fold a typed risk band: blank is Low, others are title-cased."""
    b = F.lower(strip(band))
    return F.when(b.isNull() | (b == ""), "Low").otherwise(F.initcap(b))


def visit_band(total_visits: str | Column) -> Column:
    v = F.coalesce(col(total_visits), F.lit(0))
    return (F.when(v <= 0, VISIT_BANDS[0]).when(v <= 2, VISIT_BANDS[1])
            .when(v <= 5, VISIT_BANDS[2]).otherwise(VISIT_BANDS[3]))


def visit_band_order(band: str | Column) -> Column:
    return F.array_position(F.array(*[F.lit(b) for b in VISIT_BANDS]), col(band)).cast("int")


def med_band(count: str | Column) -> Column:
    n = F.coalesce(col(count), F.lit(0))
    return (F.when(n <= 0, MED_BANDS[0]).when(n == 1, MED_BANDS[1])
            .when(n <= 5, F.concat(n.cast("string"), F.lit(" meds"))).otherwise(MED_BANDS[6]))


def med_band_order(band: str | Column) -> Column:
    return F.array_position(F.array(*[F.lit(b) for b in MED_BANDS]), col(band)).cast("int")


def frequent_visitor(number_inpatient: str | Column = "number_inpatient",
                     total_visits: str | Column = "total_visits") -> Column:
    return ((F.coalesce(col(number_inpatient), F.lit(0)) >= 2)
            | (F.coalesce(col(total_visits), F.lit(0)) >= 3))


def parse_decimal(text: str | Column) -> Column:
    """A trimmed text as a double when it reads as a decimal number ('4', '4.0', '-1'), else NULL."""
    t = strip(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def pct_label(rate: str | Column, decimals: int = 1) -> Column:
    """Rate as a percentage with ``decimals`` places and '%'; empty text when NULL.

    Rounds half up on the decimal value, as the export did.
    """
    r = col(rate)
    scaled = F.round((r * 100).cast("decimal(38,10)"), decimals)
    return F.when(r.isNull(), F.lit("")).otherwise(
        F.concat(F.format_number(scaled, decimals).cast("string"), F.lit("%")))


def count_label(count: str | Column) -> Column:
    """Compact count: plain below 1,000, else K or M truncated (not rounded) to two decimals."""
    n = col(count).cast("bigint")
    k = F.floor(n * 100 / 1000) / 100
    m = F.floor(n * 100 / 1000000) / 100
    return (F.when(n.isNull(), F.lit(""))
            .when(F.abs(n) < 1000, n.cast("string"))
            .when(F.abs(n) < 1000000, F.concat(F.format_string("%.2f", k), F.lit("K")))
            .otherwise(F.concat(F.format_string("%.2f", m), F.lit("M"))))


def sql_text(value: str) -> str:
    """A string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def content_sum(df: DataFrame) -> tuple:
    """Row count and sums of two row hashes: equal for equal rows in any order."""
    # Hashing skips nulls, so each value stands beside its null flag: moving it to another column shows.
    row = [x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]
    return tuple(df.agg(F.count("*"), *[F.sum(F.xxhash64(F.lit(i), *row).cast("decimal(38,0)")) for i in (1, 2)]).first())

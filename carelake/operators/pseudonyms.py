"""Research copies of tables in which keyed pseudonyms stand for patient and encounter ids, also inside text."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carelake.sources.store import Store

# Columns that hold ids as numbers; in all other tables ids may stand in any text.
ID_COLUMNS = {"encounters": ["encounter_id", "patient_nbr"], "risk_scores": ["encounter_id"]}
RUNS = r"([0-9]+|[^0-9]+)"
# So many of the numbers that most rows hold are looked up apart, found in this share of the rows.
COMMON_NUMBERS = 64
SAMPLED_SHARE = 0.01


class LeakedIds(RuntimeError):
    """The copy still held known ids; nothing was published."""


def known_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """(number): every id of the id columns once, as decimal text."""
    columns = [tables[t].select(F.col(c).cast("string").alias("number")) for t, cs in ID_COLUMNS.items() for c in cs]
    return reduce(DataFrame.union, columns).where("number is not null").distinct()


def pseudonym(number: Column, secret: str) -> Column:
    """32 letters that only the secret's holder can derive from an id; without digits, they hold no id."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:inner:"), number), 256)
    return F.translate(F.substring(F.sha2(F.concat(F.lit(f"{secret}:outer:"), inner), 256), 1, 32), "0123456789", "ghijklmnop")


def _number(run: Column) -> Column:
    """A run of digits without leading zeros."""
    return F.regexp_replace(run, "^0+(?=[0-9])", "")


def _texts(table: DataFrame) -> list[str]:
    return [f.name for f in table.schema.fields if isinstance(f.dataType, StringType)]


def numbers_in_text(numbered: DataFrame, kept: Callable[[Column], Column] | None = None) -> DataFrame:
    """(_row, number): the longest runs of digits in each row's string columns, each once; ``kept`` picks some."""
    runs = F.array_distinct(F.transform(F.flatten(F.array(*[
        F.coalesce(F.regexp_extract_all(c, F.lit("([0-9]+)"), F.lit(1)), F.array().cast("array<string>")) for c in _texts(numbered)])), _number))
    return numbered.select("_row", F.explode(F.filter(runs, kept) if kept else runs).alias("number"))


def common_numbers(numbered: DataFrame) -> list[str]:
    """Numbers that stand in very many rows, such as the year of timestamps."""
    counts = numbers_in_text(numbered.sample(SAMPLED_SHARE, seed=42)).groupBy("number").count()
    return [r["number"] for r in counts.orderBy(F.desc("count"), "number").limit(COMMON_NUMBERS).collect()]


def ids_in_text(numbered: DataFrame, known: DataFrame) -> DataFrame:
    """(_row, _ids): the known ids among the numbers in each row's text.

    In a join, all rows with the same number meet in one task. So the commonest numbers are looked up
    once each instead. The sample only decides which numbers these are; every number is looked up.
    """
    common = common_numbers(numbered)
    found = numbers_in_text(numbered, lambda n: ~n.isin(common)).join(known, "number", "left_semi").select("_row", "number")
    ids = [r["number"] for r in known.where(F.col("number").isin(common)).collect()]
    if ids:
        found = found.union(numbers_in_text(numbered, lambda n: n.isin(ids)))
    return found.groupBy("_row").agg(F.collect_set("number").alias("_ids"))


def replace_ids(name: str, table: DataFrame, known: DataFrame, secret: str, reuse: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The table with pseudonyms for known ids and ``_replaced``, their number in each row."""
    if name in ID_COLUMNS:
        ids = ID_COLUMNS[name]
        counted = sum(F.col(c).isNotNull().cast("bigint") for c in ids)
        return table.select(*[pseudonym(F.col(c).cast("string"), secret).alias(c) if c in ids else F.col(c) for c in table.columns], counted.alias("_replaced"))
    numbered = reuse(table.withColumn("_row", F.monotonically_increasing_id()), f"{name}_rows")
    rows = numbered.join(ids_in_text(numbered, known), "_row", "left")

    def is_id(run: Column) -> Column:
        return F.coalesce(F.array_contains("_ids", _number(run)), F.lit(False))

    def renamed(run: Column) -> Column:
        number = _number(run)
        return F.when(is_id(run), F.concat(F.substring(run, F.lit(1), F.length(run) - F.length(number)), pseudonym(number, secret))).otherwise(run)

    parts = {c: F.regexp_extract_all(c, F.lit(RUNS), F.lit(1)) for c in _texts(table)}
    met = F.col("_ids").isNotNull()
    columns = [F.when(met, F.array_join(F.transform(parts[c], renamed), "")).otherwise(F.col(c)).alias(c) if c in parts else F.col(c) for c in table.columns]
    counted = sum(F.coalesce(F.size(F.filter(p, is_id)), F.lit(0)) for p in parts.values())
    return rows.select(*columns, F.when(met, counted).otherwise(0).cast("bigint").alias("_replaced"))


def leaked_ids(name: str, table: DataFrame, known: DataFrame) -> DataFrame:
    """Known ids that a released table still holds, searched as they were replaced."""
    if name in ID_COLUMNS:
        return reduce(DataFrame.union, [table.select(F.col(c).alias("number")) for c in ID_COLUMNS[name]]).join(known, "number", "left_semi")
    return ids_in_text(table.withColumn("_row", F.monotonically_increasing_id()), known)


def research_release(tables: dict[str, DataFrame], secret: str, store: Store, reuse: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Publish the tables with pseudonyms; (table_name, rows, replaced).

    An id has the same pseudonym everywhere, so joins find the same rows. All copies are written and
    searched before the first is published; the secret and the ids stay outside the store.
    """
    known = reuse(known_ids(tables), "known_ids")
    copies = {name: reuse(replace_ids(name, table, known, secret, reuse), f"released_{name}") for name, table in tables.items()}
    leaks = [name for name, copy in copies.items() if not leaked_ids(name, copy, known).isEmpty()]
    if leaks:
        raise LeakedIds(f"known ids are still found in {', '.join(leaks)}")
    for name, copy in copies.items():
        store.replace(name, copy.drop("_replaced"))
    return reduce(DataFrame.union, [copy.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.coalesce(F.sum("_replaced"), F.lit(0)).alias("replaced"))
                                    for name, copy in copies.items()])

"""Every version of each encounter across extracts, so that earlier reports can be reproduced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("encounter_id", "source_file")
VERSION_COLUMNS = ("version", "valid_from", "valid_to", "changed")


def one_row_per_extract(silver: DataFrame) -> DataFrame:
    """The row that stands for each encounter in each extract, chosen as the merge of extracts chooses it.

    A partial aggregate: repeats of a key are reduced before they move. Applying it again changes nothing.
    """
    first = ("readmitted", "time_in_hospital")
    others = [c for c in silver.columns if c not in (*KEYS, *first)]
    return (silver.where(F.col("encounter_id").isNotNull())
            .groupBy(*KEYS).agg(F.max(F.struct(*first, *others)).alias("_row"))
            .select(*KEYS, "_row.*").select(*silver.columns))


def encounter_history(rows: DataFrame) -> DataFrame:
    """Versions of each encounter from its rows per extract: a row that differs from the one before starts one.

    A version is valid from its extract until the extract of the next one. An encounter has at most one
    row an extract, so no window holds more rows than there are extracts.
    """
    facts = [c for c in rows.columns if c not in KEYS]
    in_order = Window.partitionBy("encounter_id").orderBy("source_file")
    before = F.col("_before")
    differing = F.array_sort(F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in facts])))
    compared = rows.withColumn("_before", F.lag(F.struct(*facts)).over(in_order)).select(
        *rows.columns, before.isNull().alias("_first"),
        F.when(before.isNull(), F.array().cast("array<string>")).otherwise(differing).alias("changed"))
    return compared.where(F.col("_first") | (F.size("changed") > 0)).select(
        "encounter_id", F.row_number().over(in_order).alias("version"), F.col("source_file").alias("valid_from"),
        F.lead("source_file").over(in_order).alias("valid_to"), "changed", *facts)


def as_of(history: DataFrame, extract: str) -> DataFrame:
    """The encounters as they stood once ``extract`` and all extracts before it were merged."""
    valid = (F.col("valid_from") <= extract) & (F.col("valid_to").isNull() | (F.col("valid_to") > extract))
    return history.where(valid).drop(*VERSION_COLUMNS)

"""Profiling and statistical tests. Spark reduces the data to a few numbers; p-values are
finished from those numbers with the chi-square and normal tail functions below."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from carelake.constants import NUMERIC_FEATURES
from carelake.operators.ranks import exact_quantiles, range_bucket, running_totals
from carelake.operators.reference_sql import with_base


def _long(df: DataFrame, columns: list[str], value_type: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in columns])
    return df.select(F.explode(pairs).alias("p")).select("p.column", "p.value")


def describe_table(df: DataFrame) -> DataFrame:
    """Per column: numeric count, mean, sample std, min, quartiles, max; text count, unique, top, freq.

    Quartiles are exact (linear interpolation) and computed by the distributed rank method, so
    high-cardinality columns such as identifiers never gather their values in one task.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    text = [c for c in df.columns if c not in numeric]
    parts = []
    if numeric:
        long = _long(df, numeric, "double")
        summary = long.groupBy("column").agg(
            F.count("value").alias("count"), F.avg("value").alias("mean"),
            F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
            F.min("value").alias("min"), F.max("value").alias("max"))
        q = (exact_quantiles(long, "column", "value", [0.25, 0.5, 0.75])
             .groupBy("column").pivot("prob", [0.25, 0.5, 0.75]).agg(F.first("quantile")))
        q = q.toDF("column", "p25", "p50", "p75")
        parts.append(summary.join(q, "column", "left").select(
            "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
            F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("freq")))
    if text:
        long = _long(df, text, "string").where(F.col("value").isNotNull())
        per_value = long.groupBy("column", "value").agg(F.count("*").alias("_c"))
        top = per_value.groupBy("column").agg(
            F.sum("_c").alias("count"), F.count("*").alias("unique"),
            F.min(F.struct((-F.col("_c")).alias("_neg"), F.col("value"))).alias("_top"))
        cols = F.lit(None).cast("double")
        parts.append(
            df.sparkSession.createDataFrame([(c,) for c in text], "column string")
            .join(top, "column", "left")
            .select("column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    cols.alias("mean"), cols.alias("std"), cols.alias("min"), cols.alias("p25"), cols.alias("p50"),
                    cols.alias("p75"), cols.alias("max"), F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
                    F.col("_top.value").alias("top"), (-F.col("_top._neg")).cast("bigint").alias("freq")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_stats(df: DataFrame, features: list[str]) -> DataFrame:
    """n, mean, population std, min, max and exact median of each feature with any non-null value."""
    long = _long(df, features, "double")
    summary = long.groupBy("column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    med = exact_quantiles(long, "column", "value", [0.5]).select("column", F.col("quantile").alias("median"))
    return (summary.where(F.col("n") > 0).join(med, "column", "left")
            .select(F.col("column").alias("feature"), "n", "mean", "std", "min", "max", "median"))


def pearson_correlation(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Pearson r per pair over rows where both values are present; null below 2 pairs or with no variance."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.covar_pop(x, y).alias(f"c{i}"),
                 F.stddev_pop(x).alias(f"sx{i}"), F.stddev_pop(y).alias(f"sy{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        den = F.col(f"sx{i}") * F.col(f"sy{i}")
        r = F.when((F.col(f"n{i}") >= 2) & (den > 0), F.col(f"c{i}") / den)
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{i}").alias("n"),
                             F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)).alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


# Tail functions, so the tests need no statistics library.

def _lower_gamma_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    k = a
    for _ in range(10000):
        k += 1.0
        term *= x / k
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _upper_gamma_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(stat: float, dof: int) -> float:
    """Upper-tail probability of the chi-square distribution (regularized upper incomplete gamma)."""
    if stat is None or dof <= 0 or math.isnan(stat):
        return float("nan")
    if stat <= 0:
        return 1.0
    a, x = dof / 2.0, stat / 2.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _lower_gamma_series(a, x))
    return min(1.0, _upper_gamma_fraction(a, x))


def normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi_square_test(df: DataFrame, row_col: str = "gender", label: str = "readmit_30d") -> DataFrame:
    """Independence test of a category and a 0/1 label; Yates correction at one degree of freedom.

    Cells (including empty ones, from the cross product of the margins) and the statistic are
    computed in Spark; only the statistic, degrees of freedom and n reach the driver for the
    tail probability.
    """
    rows = df.where(F.col(row_col).isNotNull()).select(row_col, F.col(label).cast("int").alias("_y"))
    cells = rows.groupBy(row_col, "_y").agg(F.count("*").alias("obs"))
    r_tot = cells.groupBy(row_col).agg(F.sum("obs").alias("_r"))
    c_tot = cells.groupBy("_y").agg(F.sum("obs").alias("_c"))
    n_tot = cells.agg(F.sum("obs").alias("_n"), F.count_distinct(row_col).alias("_k"))
    grid = (r_tot.crossJoin(c_tot).crossJoin(n_tot).join(cells, [row_col, "_y"], "left")
            .select("_k", "_n", F.coalesce("obs", F.lit(0)).alias("obs"),
                    (F.col("_r") * F.col("_c") / F.col("_n")).alias("exp")))
    dof = (F.col("_k") - 1) * (2 - 1)
    corr = F.when(dof == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    diff = F.greatest(F.abs(F.col("obs") - F.col("exp")) - corr, F.lit(0.0))
    stat = grid.groupBy("_k", "_n").agg(F.sum(diff * diff / F.col("exp")).alias("chi2")).first()
    spark = df.sparkSession
    if stat is None:
        return spark.createDataFrame([(None, None, 0, 0)], "chi2 double, p_value double, dof int, n bigint")
    k, n, chi2 = stat["_k"], stat["_n"], stat["chi2"]
    dof_v = int((k - 1) * 1)
    p = chi2_sf(chi2, dof_v) if dof_v > 0 else None
    return spark.createDataFrame([(float(chi2), p, dof_v, int(n))], "chi2 double, p_value double, dof int, n bigint")


def mann_whitney_test(df: DataFrame, value: str = "time_in_hospital", label: str = "readmit_30d") -> DataFrame:
    """Two-sided Mann-Whitney U of ``value`` between label 1 and the rest, with mid-ranks,
    tie-corrected variance and continuity correction.

    Rows are reduced to counts per distinct value and group; mid-ranks come from bucketed
    running counts over those distinct values.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"),
                                                     (F.col(label) == 1).cast("int").alias("_g1"))
    per = rows.groupBy("_v").agg(F.sum("_g1").alias("_n1"), F.count("*").alias("_t"))
    ranked = running_totals(per, [], ["_v"], ["_t"], [range_bucket(per, "_v")], prefix="_cum")
    mid = F.col("_cum_t") - F.col("_t") + (F.col("_t") + 1) / 2.0
    agg = ranked.agg(F.sum(F.col("_n1") * mid).alias("r1"), F.sum("_n1").alias("n1"), F.sum("_t").alias("n"),
                     F.sum(F.pow(F.col("_t"), 3) - F.col("_t")).alias("ties")).first()
    spark = df.sparkSession
    schema = "u double, p_value double, n1 bigint, n0 bigint"
    if agg is None or agg["n"] is None:
        return spark.createDataFrame([(None, None, 0, 0)], schema)
    n1, n = int(agg["n1"]), int(agg["n"])
    n0 = n - n1
    u = float(agg["r1"]) - n1 * (n1 + 1) / 2.0
    p = None
    if n1 > 0 and n0 > 0 and n > 1:
        var = n1 * n0 / 12.0 * ((n + 1) - float(agg["ties"]) / (n * (n - 1)))
        if var > 0:
            z = (abs(u - n1 * n0 / 2.0) - 0.5) / math.sqrt(var)
            p = min(1.0, normal_two_sided(max(z, 0.0)))
    return spark.createDataFrame([(u, p, n1, n0)], schema)


_MART_NUMERIC = ["admission_type_id", "time_in_hospital", "number_inpatient", "number_emergency", "number_outpatient",
                 "total_visits", "readmit_30d", "readmit_any", "encounter_id", "patient_nbr", "active_med_count"]
_MART_TEXT = ["age", "gender", "race", "diag_1", "readmitted"]

DESCRIBE_TABLE_SQL = with_base(" UNION ALL ".join(
    [f"""SELECT '{c}' AS "column", COUNT({c}) AS count, AVG({c})::DOUBLE AS mean,
           CASE WHEN COUNT({c}) >= 2 THEN stddev_samp({c}) END AS std, MIN({c})::DOUBLE AS min,
           quantile_cont({c}, 0.25)::DOUBLE AS p25, quantile_cont({c}, 0.5)::DOUBLE AS p50,
           quantile_cont({c}, 0.75)::DOUBLE AS p75, MAX({c})::DOUBLE AS max, NULL::BIGINT AS unique,
           NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM mart""" for c in _MART_NUMERIC]
    + [f"""SELECT '{c}', (SELECT COUNT({c}) FROM mart), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
           (SELECT COUNT(DISTINCT {c}) FROM mart),
           (SELECT {c} FROM mart WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} ASC LIMIT 1),
           (SELECT COUNT(*) FROM mart WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} ASC LIMIT 1)"""
       for c in _MART_TEXT]))


FEATURE_STATS_SQL = with_base(" UNION ALL ".join(
    f"""SELECT '{c}' AS feature, COUNT({c}) AS n, AVG({c})::DOUBLE AS mean, stddev_pop({c}) AS std,
           MIN({c})::DOUBLE AS min, MAX({c})::DOUBLE AS max, median({c})::DOUBLE AS median FROM gold
           HAVING COUNT({c}) > 0""" for c in NUMERIC_FEATURES))

PEARSON_CORRELATION_SQL = with_base(" UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
           CASE WHEN COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
                 AND stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) * stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
                THEN covar_pop({a}, {b}) / (stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL)
                                          * stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL)) END AS r FROM gold"""
    for a, b in [("time_in_hospital", "num_medications"), ("number_inpatient", "readmit_30d"),
                 ("num_lab_procedures", "total_visits")]))

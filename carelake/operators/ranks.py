"""Running totals and global positions without a single-partition window.

An unpartitioned window sends every row to one task. Instead rows are bucketed by value of
the order key, each bucket is totalled, the (small) table of bucket totals is turned into
offsets with a window over buckets, and the running sums are finished inside each bucket.
The bucket count bounds the offsets table, so it can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.reference_sql import with_scores

MOST_BUCKETS = 1024


def edge_count(value: Column, steps: int) -> Column:
    """Number of edges k/steps (k = 1..steps-1) that are <= value, compared exactly.

    floor(value * steps) can be off by one when the product rounds; the two corrections compare
    against the same double k/steps that a literal threshold would use.
    """
    k0 = F.floor(value * steps).cast("int")
    k = (F.when(value >= (k0 + 1) / F.lit(float(steps)), k0 + 1)
         .when(value < k0 / F.lit(float(steps)), k0 - 1)
         .otherwise(k0))
    return F.greatest(F.lit(0), F.least(F.lit(steps - 1), k))


def range_cuts(df: DataFrame, order_col: str, rows_per_bucket: int = 1_000_000) -> list[float]:
    """Ascending approximate quantiles of ``order_col`` that cut the rows into ranges of about equal size.

    There are about as many ranges as ``rows_per_bucket`` asks for, from 8 to ``MOST_BUCKETS``; only
    their cut points reach the driver. A value that fills whole ranges is itself a cut.
    """
    probs = [i / MOST_BUCKETS for i in range(1, MOST_BUCKETS)]
    found = df.select(F.count("*").alias("n"), F.percentile_approx(F.col(order_col).cast("double"), probs, 10_000)
                      .alias("cuts")).first()
    buckets = min(MOST_BUCKETS, max(8, 1 << (found["n"] // rows_per_bucket).bit_length()))
    step = MOST_BUCKETS // buckets
    return sorted(set((found["cuts"] or [])[step - 1::step]))


def cuts_below(order_col: str, cuts: list[float]) -> Column:
    """How many cuts are less than the value."""
    key = F.col(order_col).cast("double")
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < key)) if cuts else F.lit(0)


def range_bucket(df: DataFrame, order_col: str, rows_per_bucket: int = 1_000_000) -> Column:
    """A bucket id that grows with ``order_col``: its range among ``range_cuts``. Equal keys share a bucket."""
    return cuts_below(order_col, range_cuts(df, order_col, rows_per_bucket))


def running_totals(df: DataFrame, keys: list[str], order_cols: list[Column | str], sums: list[str],
                   buckets: list[Column], prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<v>`` = sum of ``v`` over rows of the same ``keys`` up to and including this row,
    in ``order_cols`` order, plus ``cum_rows`` (the 1-based position).

    ``buckets`` are ascending bucket expressions whose lexicographic order agrees with the row
    order; the order must be total within a bucket. Bucket totals are one row per non-empty
    bucket, so their offsets are computed in a small window and broadcast back.
    """
    names = [f"_b{i}" for i in range(len(buckets))]
    bucketed = df.select("*", *[b.alias(n) for b, n in zip(buckets, names)], F.lit(1).alias("_one"))
    values = [*sums, "_one"]
    totals = bucketed.groupBy(*keys, *names).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *names, *[
        F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values])
    inside = (Window.partitionBy(*keys, *names).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = bucketed.join(F.broadcast(offsets), [*keys, *names])
    return joined.select(*df.columns, *[
        (F.col(f"_o_{v}") + F.sum(v).over(inside)).alias(prefix + ("rows" if v == "_one" else v))
        for v in values])


def actual_vs_predicted(mart: DataFrame) -> DataFrame:
    """Running actual and predicted rates along the mart ordered by encounter id (0-based idx)."""
    rows = mart.select("encounter_id", "y_true", "y_pred", "y_prob")
    ranked = running_totals(rows, [], [F.asc("encounter_id")], ["y_true", "y_pred"],
                            [range_bucket(rows, "encounter_id")])
    n = F.col("cum_rows")
    return ranked.select((n - 1).cast("bigint").alias("idx"), "encounter_id", "y_true", "y_pred", "y_prob",
                         (F.col("cum_y_true") / n).alias("actual_cum_rate"),
                         (F.col("cum_y_pred") / n).alias("predicted_cum_rate"))


def thin_series(series: DataFrame, points: int = 150) -> DataFrame:
    """Every step-th row of a series by idx, step = max(1, n // points); n via a one-row aggregate."""
    n = series.agg(F.count("*").alias("_n"))
    step = F.greatest(F.lit(1), F.floor(F.col("_n") / points))
    return series.crossJoin(F.broadcast(n)).where(F.col("idx") % step == 0).drop("_n")


ACTUAL_VS_PREDICTED_SQL = with_scores("""
SELECT (row_number() OVER w - 1)::BIGINT AS idx, encounter_id, y_true, y_pred, y_prob,
       AVG(y_true) OVER w AS actual_cum_rate, AVG(y_pred) OVER w AS predicted_cum_rate
FROM crm WINDOW w AS (ORDER BY encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")

THIN_SERIES_SQL = with_scores("""
, s AS (SELECT (row_number() OVER w - 1)::BIGINT AS idx, AVG(y_true) OVER w AS actual_cum_rate,
               AVG(y_pred) OVER w AS predicted_cum_rate
        FROM crm WINDOW w AS (ORDER BY encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT * FROM s WHERE idx % GREATEST(1, (SELECT COUNT(*) FROM s) // 150) = 0
""")


def exact_quantiles(long: DataFrame, key: str, value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles (linear interpolation between order statistics) per ``key`` of a long table.

    Values are first counted per (key, value), then ranked with bucketed running counts; the
    order statistics are found by a join of the per-value ranges with the few target
    positions, so no group's values are ever gathered into one buffer or task.
    Returns (key, prob, quantile); keys without non-null values are absent.
    """
    spark = long.sparkSession
    rows = long.where(F.col(value).isNotNull()).select(key, F.col(value).cast("double").alias("_v"))
    counts = rows.groupBy(key, "_v").agg(F.count("*").alias("_c"))
    ranked = running_totals(counts, [key], ["_v"], ["_c"], [range_bucket(counts, "_v")], prefix="_cum")
    spans = ranked.select(key, "_v", (F.col("_cum_c") - F.col("_c")).alias("_lo"), F.col("_cum_c").alias("_hi"))
    sizes = counts.groupBy(key).agg(F.sum("_c").alias("_n"))
    qs = spark.createDataFrame([(float(p),) for p in probs], "prob double")
    pos = F.col("prob") * (F.col("_n") - 1)
    targets = sizes.crossJoin(F.broadcast(qs)).select(
        key, "prob", pos.alias("_pos"), F.floor(pos).cast("bigint").alias("_a"), F.ceil(pos).cast("bigint").alias("_b"))
    small = F.broadcast(targets)
    lo = (spans.join(small, [key]).where((F.col("_lo") <= F.col("_a")) & (F.col("_a") < F.col("_hi")))
          .select(key, "prob", "_pos", "_a", F.col("_v").alias("_va")))
    hi = (spans.join(small, [key]).where((F.col("_lo") <= F.col("_b")) & (F.col("_b") < F.col("_hi")))
          .select(key, "prob", F.col("_v").alias("_vb")))
    return (lo.join(hi, [key, "prob"])
            .select(key, "prob", (F.col("_va") + (F.col("_pos") - F.col("_a")) * (F.col("_vb") - F.col("_va")))
                    .alias("quantile")))

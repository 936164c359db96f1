"""BI exports: wide encounter rows, the KPI snapshot, export labels and the stacked BI table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import count_label, pct_label
from carelake.operators.reference_sql import with_base, with_scores


def encounter_risk_enrichment(mart: DataFrame, risk_mart: DataFrame, shadow: DataFrame,
                              keep: tuple[str, ...] = ()) -> DataFrame:
    """Mart rows with outcome label, certified score, band or 'Not scored', factors and shadow flag.

    Both right-hand sides hold one row per encounter, so the left joins never multiply mart rows.
    ``keep`` names further mart columns to carry through.
    """
    factors = F.concat_ws("|", *[F.col(f"top_factor_{i}") for i in range(1, 6)])
    scored = risk_mart.select("encounter_id", "y_prob", F.col("risk_band").alias("_band"),
                              factors.alias("_factors"))
    flags = shadow.select("encounter_id", F.col("disagree").alias("_disagree"))
    joined = mart.join(scored, "encounter_id", "left").join(flags, "encounter_id", "left")
    has = F.col("y_prob").isNotNull()
    return joined.select(
        "encounter_id", "patient_nbr",
        F.when(F.col("readmit_30d") == 1, "Yes").otherwise("No").alias("outcome_label"),
        has.alias("has_score"), "y_prob",
        F.when(has, F.col("_band")).otherwise("Not scored").alias("risk_band"),
        F.when(has, F.col("_factors")).alias("factors"),
        F.coalesce(F.col("_disagree"), F.lit(False)).alias("disagree"), *keep)


def kpi_snapshot(mart: DataFrame, risk_mart: DataFrame, champion: DataFrame) -> DataFrame:
    """One row of headline KPIs; three one-row aggregates joined side by side."""
    m = mart.agg(F.count_distinct("patient_nbr").alias("patients"), F.count("*").alias("encounters"),
                 F.avg(F.col("readmit_30d").cast("double")).alias("readmission_rate_30d"),
                 F.avg(F.col("time_in_hospital").cast("double")).alias("avg_los"))
    r = risk_mart.agg(F.avg((F.col("risk_band") == "High").cast("double")).alias("high_risk_share"))
    c = (champion.where(F.col("role") == "champion")
         .select(F.col("model").alias("champion"), F.col("recall").alias("champion_recall"),
                 F.col("roc_auc").alias("champion_auc")))
    # A left join on a constant keeps the KPI row even when no champion is named yet.
    return m.crossJoin(r).join(F.broadcast(c.limit(1)), F.lit(True), "left")


# Mart columns repeated on every encounter row of the BI table, for slicing on the report pages.
ENCOUNTER_COLUMNS = ("age", "gender", "race", "admission_type_id", "time_in_hospital", "diag_1", "total_visits",
                     "number_inpatient", "active_med_count", "readmitted")


def _tag(df: DataFrame, record_type: str | Column, row_key: Column, page: str, sort_order: Column) -> DataFrame:
    record_type = record_type if isinstance(record_type, Column) else F.lit(record_type)
    tags = ("record_type", "row_key", "page_filter", "sort_order")
    return df.select(record_type.alias("record_type"), row_key.cast("string").alias("row_key"),
                     F.lit(page).alias("page_filter"), sort_order.cast("bigint").alias("sort_order"),
                     *[c for c in df.columns if c not in tags])


def _key(*parts) -> Column:
    return F.concat_ws("|", *[p if isinstance(p, Column) else F.lit(p) for p in parts])


def bi_master_table(encounters: DataFrame, kpi: DataFrame, scorecard: DataFrame, roc: DataFrame,
                    calibration: DataFrame, histogram: DataFrame, bands: DataFrame, charts: DataFrame,
                    checks: DataFrame, drivers: DataFrame, shadow: DataFrame, series: DataFrame,
                    primary_horizon: str = "30d") -> DataFrame:
    """Stack every BI export into one long table tagged by record_type.

    Each record carries ``row_key``, ``page_filter`` (the report page that shows it) and
    ``sort_order``; other columns are null where a record type has no such field. Keys are unique
    within every type but ENCOUNTER, whose key repeats exactly where the source repeats an
    encounter_id: every source row is kept, and numbering repeats would cost a shuffle on a key
    that may be hot.
    Encounter rows repeat the one-row KPI snapshot (a broadcast of one row) so a page can show
    headline figures next to any encounter slice. The union is narrow: no shuffle beyond those of
    the inputs, and the encounter rows keep their own partitioning.

    ``charts`` holds seven chart families; score buckets, risk bands, the features that drive the
    champion's score (``drivers``) and the share of encounters on which the shadow model disagrees make
    eleven. ``series`` is the thinned run of actual against predicted readmission rates.
    """
    kpi_cols = [F.col(c).alias(f"kpi_{c}") for c in kpi.columns]
    enc = encounters.crossJoin(F.broadcast(kpi.select(*kpi_cols)))
    eid = F.col("encounter_id")
    disagreement = shadow.agg(F.avg(F.col("disagree").cast("double")).alias("rate"), F.count("*").alias("count"))
    parts = [
        _tag(enc, "ENCOUNTER", _key("ENC", eid), "Encounters", eid),
        _tag(kpi, "KPI", F.lit("KPI"), "Overview", F.lit(1)),
        _tag(scorecard.withColumn("is_primary", F.col("horizon") == primary_horizon), "MODEL",
             _key("MODEL", F.col("horizon"), F.col("model")), "Models", F.col("rank")),
        _tag(roc, "ROC", _key("ROC", F.col("horizon"), F.col("model"), F.col("split")), "Models", F.lit(None)),
        _tag(calibration, "CALIBRATION", _key("CAL", F.col("strategy"), F.col("bin")), "Models", F.col("bin")),
        _tag(histogram, "SCORE_BUCKET", _key("BUCKET", F.col("bucket")), "Risk", F.col("sort_order")),
        _tag(bands, "RISK_BAND", _key("BAND", F.col("risk_band")), "Risk", F.col("sort_order")),
        _tag(charts.withColumnRenamed("record_type", "_family"), F.col("_family"),
             _key(F.col("_family"), F.coalesce(F.col("category"), F.lit("null"))), "Cohorts", F.col("sort_order"))
        .drop("_family"),
        _tag(checks, "QUALITY", _key("DQ", F.col("check")), "Quality", F.lit(None)),
        _tag(drivers, "FEATURE", _key("FEATURE", F.col("category")), "Models", F.col("sort_order")),
        _tag(disagreement, "SHADOW", F.lit("SHADOW"), "Risk", F.lit(1)),
        _tag(series, "ACTUAL_VS_PREDICTED", _key("SERIES", F.col("idx")), "Models", F.col("idx")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def filter_master(master: DataFrame, record_type: str) -> DataFrame:
    """One record type of the BI table; a filter on the partition column when it is written."""
    return master.where(F.col("record_type") == record_type)


def write_master(master: DataFrame, path: str) -> None:
    """Write the BI table partitioned by record type, so each report page reads only its types."""
    master.write.mode("overwrite").partitionBy("record_type").parquet(path)


def format_measures(rates: DataFrame) -> DataFrame:
    """Percent and compact-count labels of a rate table (age, encounters, readmission_rate_30d)."""
    return rates.select("age", pct_label("readmission_rate_30d").alias("pct_label"),
                        count_label("encounters").alias("count_label"))


KPI_SNAPSHOT_SQL = with_scores("""
, km AS (SELECT COUNT(DISTINCT patient_nbr) AS patients, COUNT(*) AS encounters,
               AVG(readmit_30d)::DOUBLE AS readmission_rate_30d, AVG(time_in_hospital)::DOUBLE AS avg_los FROM mart),
kr AS (SELECT AVG(CASE WHEN risk_band = 'High' THEN 1.0 ELSE 0.0 END)::DOUBLE AS high_risk_share FROM crm),
kc AS (SELECT model AS champion, recall AS champion_recall, roc_auc AS champion_auc FROM scorecard
      WHERE horizon = '30d' AND rank = 1)
SELECT * FROM km, kr LEFT JOIN kc ON true
""")

FORMAT_MEASURES_SQL = with_base("""
, r AS (SELECT p.age, COUNT(*) AS n, AVG(CASE WHEN a.readmitted = '<30' THEN 1.0 ELSE 0.0 END)::DOUBLE AS rate
        FROM fact_admission a JOIN dim_patient p ON a.patient_nbr = p.patient_nbr GROUP BY p.age)
SELECT age,
       CASE WHEN rate IS NULL THEN '' ELSE printf('%.1f', round((rate * 100)::DECIMAL(38, 10), 1)) || '%' END
         AS pct_label,
       CASE WHEN n < 1000 THEN n::VARCHAR
            WHEN n < 1000000 THEN printf('%.2f', floor(n * 100 / 1000) / 100) || 'K'
            ELSE printf('%.2f', floor(n * 100 / 1000000) / 100) || 'M' END AS count_label
FROM r
""")

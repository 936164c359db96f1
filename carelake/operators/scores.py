"""Stored model scores: current score per key, labels, and the certified champion mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.constants import CHAMPION_MODEL, NUMERIC_FEATURES, PRIMARY_HORIZON
from carelake.functions.columns import risk_band, strip
from carelake.operators.ranks import cuts_below, range_bucket, range_cuts, running_totals
from carelake.operators.reference_sql import with_base, with_scores


def normalize_horizon(c: str = "horizon") -> F.Column:
    return F.lower(strip(c))


def newest_scores(risk_scores: DataFrame) -> DataFrame:
    """The latest row per (encounter, model, horizon), with the columns of stored scores.

    Latest is the greatest (scored_at, score_id); the choice is a partial max aggregate, so
    re-scored keys are reduced map-side before the shuffle.
    """
    keys = ["encounter_id", "model", "horizon"]
    latest = F.struct("scored_at", "score_id", "split", "y_prob", "run_id")
    newest = risk_scores.withColumn("horizon", normalize_horizon()).groupBy(*keys).agg(F.max(latest).alias("_s"))
    return newest.select(*[F.col(c if c in keys else f"_s.{c}").alias(c) for c in risk_scores.columns])


def current_scores(risk_scores: DataFrame, current: DataFrame) -> DataFrame:
    """The latest score per (encounter, model, horizon), labelled with the encounter's outcome.

    The outcome comes from the current encounter row: '<30' for the 30-day horizon, '<30' or '>30'
    for the proxy horizons.
    """
    scores = newest_scores(risk_scores)
    outcomes = current.select("encounter_id", "readmitted", F.lit(True).alias("_found"))
    joined = scores.join(outcomes, "encounter_id", "left")
    y_true = (F.when(~F.coalesce(F.col("_found"), F.lit(False)), F.lit(None))
              .when(F.col("horizon") == PRIMARY_HORIZON, F.when(F.col("readmitted") == "<30", 1).otherwise(0))
              .otherwise(F.when(F.col("readmitted").isin("<30", ">30"), 1).otherwise(0)))
    return joined.select("encounter_id", "model", "horizon", "split", "y_prob", y_true.cast("int").alias("y_true"),
                         "run_id", "scored_at")


CURRENT_SCORES_SQL = with_base("SELECT * FROM current_scores")


def labelled_scores(scores: DataFrame) -> DataFrame:
    """Current scores with both a score and an outcome."""
    return scores.where(F.col("y_prob").isNotNull() & F.col("y_true").isNotNull())


def model_scores(scores: DataFrame, model: str = CHAMPION_MODEL, horizon: str = PRIMARY_HORIZON) -> DataFrame:
    """Non-null current scores of one model and horizon, all splits."""
    return scores.where((F.col("model") == model) & (F.col("horizon") == horizon) & F.col("y_prob").isNotNull())


def prefer_horizon(risk_scores: DataFrame, horizon: str = PRIMARY_HORIZON) -> DataFrame:
    """Rows of the preferred horizon if any exist, otherwise every row.

    The existence test is a one-row aggregate joined back by broadcast, so the choice is made
    on the executors without a driver round trip.
    """
    preferred = normalize_horizon() == horizon
    has_any = risk_scores.agg(F.max(preferred.cast("int")).alias("_any"))
    return (risk_scores.crossJoin(F.broadcast(has_any))
            .where((F.coalesce(F.col("_any"), F.lit(0)) == 0) | preferred)
            .drop("_any"))


PREFER_HORIZON_SQL = """
SELECT score_id, encounter_id, model, horizon, y_prob FROM risk_scores
WHERE lower(trim(horizon)) = '30d'
   OR NOT EXISTS (SELECT 1 FROM risk_scores WHERE lower(trim(horizon)) = '30d')
"""


def driver_strengths(scores: DataFrame, gold: DataFrame, model: str = CHAMPION_MODEL,
                     horizon: str = PRIMARY_HORIZON) -> dict[str, float]:
    """Absolute correlation of each numeric feature with the champion's score, strongest first.

    One aggregate over the scored rows; only the per-feature correlations reach the driver.
    """
    scored = model_scores(scores, model, horizon).select("encounter_id", "y_prob")
    joined = scored.join(gold.select("encounter_id", *NUMERIC_FEATURES), "encounter_id")
    aggs = [F.corr(F.col("y_prob"), F.col(f).cast("double")).alias(f) for f in NUMERIC_FEATURES]
    row = joined.agg(*aggs).first()
    values = {f: (abs(row[f]) if row is not None and row[f] is not None and row[f] == row[f] else 0.0)
              for f in NUMERIC_FEATURES}
    return dict(sorted(values.items(), key=lambda item: (-item[1], item[0])))


def clinical_risk_mart(labelled: DataFrame, thresholds: DataFrame, current: DataFrame,
                       top_factors: list[str], model: str = CHAMPION_MODEL,
                       horizon: str = PRIMARY_HORIZON) -> DataFrame:
    """Champion test-set scores with decision, band, alert and the global top factors."""
    champion = labelled.where((F.col("model") == model) & (F.col("horizon") == horizon)
                              & (F.col("split") == "test"))
    threshold = thresholds.where((F.col("model") == model) & (F.col("horizon") == horizon)).select("threshold")
    factors = (list(top_factors) + [None] * 5)[:5]
    out = (champion.join(current.select("encounter_id", "patient_nbr", "gender", "age"), "encounter_id")
           .crossJoin(F.broadcast(threshold)))
    band = risk_band("y_prob")
    return out.select(
        "encounter_id", "patient_nbr", "gender", "age", "y_true", "y_prob",
        (F.col("y_prob") >= F.col("threshold")).cast("int").alias("y_pred"),
        band.alias("risk_band"),
        (band == "High").cast("int").alias("alert_high_risk"),
        *[F.lit(f).cast("string").alias(f"top_factor_{i + 1}") for i, f in enumerate(factors)],
    )


def rank_by_certified_risk(current: DataFrame, scores: DataFrame) -> DataFrame:
    """Current encounters by champion score, highest first, unscored last."""
    champ = (scores.where((F.col("model") == CHAMPION_MODEL) & (F.col("horizon") == PRIMARY_HORIZON))
             .select("encounter_id", "y_prob"))
    joined = current.select("encounter_id").join(champ, "encounter_id", "left")
    keyed = joined.withColumn("_key", F.coalesce(-F.col("y_prob"), F.lit(float("inf"))))
    # Buckets: ranges of scores, each cut a range of its own. Only a cut can be shared by very many
    # encounters (as by those without a score), so its rows are split further by ranges of the id.
    cuts = range_cuts(keyed, "_key")
    is_cut = F.col("_key").isin(cuts)
    ranked = running_totals(keyed, [], ["_key", "encounter_id"], [],
                            [2 * cuts_below("_key", cuts) + is_cut.cast("int"),
                             F.when(is_cut, range_bucket(keyed, "encounter_id")).otherwise(0)])
    return ranked.select(F.col("cum_rows").cast("bigint").alias("rank"), "encounter_id", "y_prob",
                         F.col("y_prob").isNotNull().alias("scored"))


RANK_BY_CERTIFIED_RISK_SQL = with_base("""
SELECT row_number() OVER (ORDER BY s.y_prob DESC NULLS LAST, c.encounter_id ASC) AS rank, c.encounter_id,
       s.y_prob, s.y_prob IS NOT NULL AS scored
FROM current_enc c LEFT JOIN (SELECT encounter_id, y_prob FROM current_scores
                              WHERE model = 'catboost' AND horizon = '30d') s ON c.encounter_id = s.encounter_id
""")


def top_high_risk(mart: DataFrame, n: int = 10) -> DataFrame:
    """The n highest-scored High-band rows of the champion mart, ranked from 1."""
    top = (mart.where(F.col("risk_band") == "High")
           .orderBy(F.desc("y_prob"), F.asc("encounter_id")).limit(n)
           .select("encounter_id", "patient_nbr", "y_prob", "risk_band"))
    # The ranking window runs over at most n rows.
    w = Window.orderBy(F.desc("y_prob"), F.asc("encounter_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "*")


TOP_HIGH_RISK_SQL = with_scores("""
SELECT row_number() OVER (ORDER BY y_prob DESC, encounter_id ASC)::INT AS rank, encounter_id, patient_nbr, y_prob,
       risk_band
FROM crm WHERE risk_band = 'High' ORDER BY y_prob DESC, encounter_id ASC LIMIT 10
""")

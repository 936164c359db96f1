"""Model evaluation over long score tables: every metric is a grouped aggregate.

Each function takes a table of (group keys..., y_true, y_prob) rows, so one call evaluates a
whole matrix of models, horizons and splits. Scores are reduced to counts per distinct score
(or per threshold bin) before any ordering, which keeps windows on small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.constants import (
    BASE_MODELS, BOOSTERS, CHAMPION_MODEL, FALLBACK_THRESHOLD, MIN_PRECISION, PRIMARY_HORIZON, SOFT_VOTE_MODEL,
    THRESHOLD_STEPS, TOP3_MODEL,
)
from carelake.functions.columns import safe_ratio
from carelake.operators.ranks import edge_count, exact_quantiles
from carelake.operators.reference_sql import with_base, with_scores

GROUP = ["model", "horizon", "split"]
# Ranges of equal width in which the scores of one group are ranked.
SCORE_RANGES = 4096


def _metrics_from_counts(tp: Column, fp: Column, fn: Column, tn: Column) -> list[Column]:
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return [
        safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        safe_ratio(2 * precision * recall, precision + recall).alias("f1"),
    ]


def confusion(df: DataFrame, keys: list[str], predicted: Column) -> DataFrame:
    """tp, fp, fn, tn per group for a 0/1 prediction column."""
    y = F.col("y_true") == 1
    p = predicted == 1
    return df.groupBy(*keys).agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"))


def classification_metrics(labelled: DataFrame, threshold: float = 0.45, keys: list[str] | None = None) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 per group at a fixed threshold."""
    keys = keys or GROUP
    counts = confusion(labelled, keys, (F.col("y_prob") >= threshold).cast("int"))
    return counts.select(*keys, "tp", "fp", "fn", "tn",
                         *_metrics_from_counts(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")))


CLASSIFICATION_METRICS_SQL = with_base("""
, c AS (SELECT model, horizon, split,
         COUNT(*) FILTER (WHERE y_true = 1 AND y_prob >= 0.45) AS tp,
         COUNT(*) FILTER (WHERE y_true = 0 AND y_prob >= 0.45) AS fp,
         COUNT(*) FILTER (WHERE y_true = 1 AND y_prob < 0.45) AS fn,
         COUNT(*) FILTER (WHERE y_true = 0 AND y_prob < 0.45) AS tn
       FROM labelled GROUP BY ALL),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model, horizon, split, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
""")


def auc_from_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, positives, negatives, roc_auc) from ``pos`` and ``neg`` counts per distinct ``y_prob``.

    Scores of one group are ranked in narrow ranges of their own, so a group of any size is spread
    over many tasks; negatives of lower ranges are added per range afterwards.
    """
    span = F.floor(F.least(F.greatest(F.col("y_prob") * SCORE_RANGES, F.lit(0.0)), F.lit(SCORE_RANGES - 1.0)))
    before = Window.unboundedPreceding, -1
    inside = Window.partitionBy(*keys, "_range").orderBy("y_prob").rowsBetween(*before)
    lower = Window.partitionBy(*keys).orderBy("_range").rowsBetween(*before)
    ranges = (counts.select(*keys, "y_prob", "pos", "neg", span.alias("_range"))
              .withColumn("_won", F.col("pos") * (F.coalesce(F.sum("neg").over(inside), F.lit(0)) + 0.5 * F.col("neg")))
              .groupBy(*keys, "_range").agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "_won")])
              .withColumn("_won", F.col("_won") + F.col("pos") * F.coalesce(F.sum("neg").over(lower), F.lit(0))))
    out = ranges.groupBy(*keys).agg(F.sum("pos").cast("bigint").alias("positives"),
                                    F.sum("neg").cast("bigint").alias("negatives"), F.sum("_won").alias("_won"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return out.select(*keys, "positives", "negatives", F.when(pairs > 0, F.col("_won") / pairs).alias("roc_auc"))


def roc_auc(labelled: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC per group: share of (positive, negative) pairs ranked right, ties count half."""
    keys = keys or GROUP
    return auc_from_counts(score_counts(labelled, keys), keys)


ROC_AUC_SQL = with_base("""
, s AS (SELECT model, horizon, split, y_prob, COUNT(*) FILTER (WHERE y_true = 1) AS pos,
               COUNT(*) FILTER (WHERE y_true <> 1) AS neg FROM labelled GROUP BY ALL),
w AS (SELECT *, pos * (COALESCE(SUM(neg) OVER (PARTITION BY model, horizon, split ORDER BY y_prob
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 0.5 * neg) AS won FROM s)
SELECT model, horizon, split, SUM(pos)::BIGINT AS positives, SUM(neg)::BIGINT AS negatives,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN SUM(won) / (SUM(pos) * SUM(neg)) END AS roc_auc
FROM w GROUP BY ALL
""")


def brier_score(labelled: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or GROUP
    return labelled.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg(F.pow(F.col("y_prob") - F.col("y_true").cast("double"), 2)).alias("brier"))


BRIER_SCORE_SQL = with_base("""
SELECT model, horizon, split, COUNT(*) AS n, AVG(POW(y_prob - y_true, 2)) AS brier FROM labelled GROUP BY ALL
""")


def _threshold_candidates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(k, k / THRESHOLD_STEPS) for k in range(1, THRESHOLD_STEPS)], "k int, t double")


def recall_first_threshold(validation: DataFrame, keys: list[str] | None = None,
                           min_precision: float = MIN_PRECISION) -> DataFrame:
    """Per group, the candidate k/20 with the best recall among those with precision >= 0.15.

    Ties go to the lowest threshold; with no qualifying candidate the threshold is 0.3. Rows are
    reduced to counts per threshold bin (at most 20 per group) before the search, so the search
    runs on a table of groups x 20 rows whatever the data size.
    """
    keys = keys or ["model", "horizon"]
    spark = validation.sparkSession
    binned = validation.select(*keys, edge_count(F.col("y_prob"), THRESHOLD_STEPS).alias("bin"),
                               (F.col("y_true") == 1).cast("int").alias("pos"))
    counts = binned.groupBy(*keys, "bin").agg(F.sum("pos").alias("pos"), F.count("*").alias("n"))
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("P"))
    cands = _threshold_candidates(spark)
    at_t = (counts.join(F.broadcast(cands), F.col("bin") >= F.col("k"))
            .groupBy(*keys, "k", "t").agg(F.sum("pos").alias("tp"), F.sum("n").alias("predicted")))
    grid = totals.crossJoin(F.broadcast(cands)).join(at_t, [*keys, "k", "t"], "left")
    tp, pred = F.coalesce(F.col("tp"), F.lit(0)), F.coalesce(F.col("predicted"), F.lit(0))
    scored = grid.select(*keys, "t", safe_ratio(tp, F.col("P")).alias("recall"),
                         safe_ratio(tp, pred).alias("precision"))
    ok = scored.where(F.col("precision") >= min_precision)
    best = (ok.groupBy(*keys)
            .agg(F.min(F.struct(-F.col("recall"), F.col("t"), F.col("precision"))).alias("_b"))
            .select(*keys, F.col("_b.t").alias("threshold")))
    chosen = (totals.select(*keys).join(best, keys, "left")
              .select(*keys, F.coalesce("threshold", F.lit(FALLBACK_THRESHOLD)).alias("threshold"),
                      F.col("threshold").isNotNull().alias("qualified")))
    return (chosen.join(scored.withColumnRenamed("t", "threshold"), [*keys, "threshold"], "left")
            .select(*keys, "threshold", F.coalesce("recall", F.lit(0.0)).alias("recall"),
                    F.coalesce("precision", F.lit(0.0)).alias("precision"), "qualified"))


def metrics_at_threshold(rows: DataFrame, thresholds: DataFrame, keys: list[str]) -> DataFrame:
    """accuracy, precision, recall, f1 per group at each group's own threshold (column ``threshold``)."""
    joined = rows.join(F.broadcast(thresholds.select(*keys, "threshold")), keys)
    counts = confusion(joined, keys, (F.col("y_prob") >= F.col("threshold")).cast("int"))
    return counts.select(*keys, *_metrics_from_counts(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")))


RECALL_FIRST_THRESHOLD_SQL = with_scores("SELECT * FROM thresholds")



def soft_vote_ensemble(scores: DataFrame, thresholds: DataFrame, members: list[str] | None = None) -> DataFrame:
    """Mean booster score per (encounter, horizon) with at least two member scores."""
    members = members or BOOSTERS
    rows = scores.where(F.col("model").isin(members) & F.col("y_prob").isNotNull())
    agg = rows.groupBy("encounter_id", "horizon").agg(
        F.avg("y_prob").alias("y_prob"), F.count("*").cast("int").alias("members"),
        F.min("split").alias("split"), F.max("y_true").alias("y_true"))
    th = (thresholds.where(F.col("model").isin(members)).groupBy("horizon")
          .agg(F.avg("threshold").alias("threshold")))
    return (agg.where(F.col("members") >= 2).join(F.broadcast(th), "horizon", "left")
            .select("encounter_id", "horizon", F.lit(SOFT_VOTE_MODEL).alias("model"), "split", "y_prob",
                    F.col("y_true").cast("int").alias("y_true"), "members", "threshold"))


def top3_members(thresholds: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Per horizon the three base models with the best validation recall; ties to the later name."""
    models = models or BASE_MODELS
    w = Window.partitionBy("horizon").orderBy(F.desc("recall"), F.desc("model"))
    return (thresholds.where(F.col("model").isin(models))
            .select("horizon", "model", "threshold", F.row_number().over(w).alias("_r"))
            .where(F.col("_r") <= 3).drop("_r"))


def top3_ensemble(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Mean of the three best base models' scores per (encounter, horizon) where all three exist."""
    members = top3_members(thresholds)
    per_h = members.groupBy("horizon").agg(F.avg("threshold").alias("threshold"),
                                           F.array_sort(F.collect_list("model")).alias("members"))
    rows = (scores.where(F.col("y_prob").isNotNull())
            .join(F.broadcast(members.select("horizon", "model")), ["horizon", "model"], "left_semi"))
    agg = rows.groupBy("encounter_id", "horizon").agg(
        F.avg("y_prob").alias("y_prob"), F.count("*").alias("_n"), F.min("split").alias("split"),
        F.max("y_true").alias("y_true"))
    return (agg.where(F.col("_n") == 3).join(F.broadcast(per_h), "horizon")
            .select("encounter_id", "horizon", F.lit(TOP3_MODEL).alias("model"), "split", "y_prob",
                    F.col("y_true").cast("int").alias("y_true"), "threshold", "members"))


def score_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Positive and negative counts per group and distinct score: every metric below derives from it.

    This single partial aggregate is the only pass over the row-level scores; its size is
    bounded by the number of distinct scores per group.
    """
    return rows.groupBy(*keys, "y_prob").agg(
        F.count_if(F.col("y_true") == 1).alias("pos"), F.count_if(F.col("y_true") != 1).alias("neg"))


def scorecard_from_counts(counts: DataFrame, th: DataFrame) -> DataFrame:
    """Per (model, horizon): sizes, test metrics at the group's threshold, AUC, Brier and rank."""
    keys = ["model", "horizon"]
    sizes = counts.groupBy(*keys).agg(
        F.sum(F.when(F.col("split") == "validation", F.col("pos") + F.col("neg")).otherwise(0)).alias("val_size"),
        F.sum(F.when(F.col("split") == "test", F.col("pos") + F.col("neg")).otherwise(0)).alias("test_size"))
    test = counts.where(F.col("split") == "test").join(F.broadcast(th.select(*keys, "threshold")), keys)
    hit = F.col("y_prob") >= F.col("threshold")
    p, y = F.col("y_prob"), F.col("pos")
    conf = test.groupBy(*keys).agg(
        F.sum(F.when(hit, y).otherwise(0)).alias("tp"), F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~hit, y).otherwise(0)).alias("fn"), F.sum(F.when(~hit, F.col("neg")).otherwise(0)).alias("tn"),
        (F.sum(y * F.pow(p - 1, 2) + F.col("neg") * F.pow(p, 2)) / F.sum(y + F.col("neg"))).alias("brier"))
    auc = auc_from_counts(test, keys).select(*keys, "roc_auc")
    metrics = conf.select(*keys, *_metrics_from_counts(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")), "brier")
    card = (sizes.join(th.select(*keys, "threshold"), keys, "left").join(metrics, keys, "left")
            .join(auc, keys, "left").na.fill(0.0, ["accuracy", "precision", "recall", "f1"]))
    w = Window.partitionBy("horizon").orderBy(F.desc_nulls_last("recall"), F.desc_nulls_last("roc_auc"),
                                              F.asc("model"))
    return card.select(
        "model", "horizon", F.col("model").isin(SOFT_VOTE_MODEL, TOP3_MODEL).alias("ensemble"),
        F.col("val_size").cast("bigint"), F.col("test_size").cast("bigint"), "threshold", "accuracy", "precision",
        "recall", "f1", "roc_auc", "brier", F.row_number().over(w).cast("int").alias("rank"))


def scorecard_inputs(labelled: DataFrame, thresholds: DataFrame, soft_vote: DataFrame,
                     top3: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(score counts of base and ensemble rows, thresholds of every model) for the scorecard."""
    cols = ["model", "horizon", "split", "y_true", "y_prob"]
    ens = (soft_vote.select(*cols).unionByName(top3.select(*cols))
           .where(F.col("y_true").isNotNull() & F.col("y_prob").isNotNull()))
    counts = score_counts(labelled.select(*cols).unionByName(ens), ["model", "horizon", "split"])
    ens_th = (soft_vote.select("model", "horizon", "threshold")
              .unionByName(top3.select("model", "horizon", "threshold")).distinct())
    th = thresholds.select("model", "horizon", "threshold").unionByName(ens_th)
    return counts, th


def model_scorecard(labelled: DataFrame, thresholds: DataFrame, soft_vote: DataFrame, top3: DataFrame) -> DataFrame:
    """Per (model, horizon): validation threshold, test metrics, AUC, Brier and a recall-first rank."""
    counts, th = scorecard_inputs(labelled, thresholds, soft_vote, top3)
    return scorecard_from_counts(counts, th)


def select_champion(scorecard: DataFrame, horizon: str = PRIMARY_HORIZON) -> DataFrame:
    """Champion and challenger of the primary horizon, and the best base model per horizon."""
    fields = ["model", "recall", "roc_auc", "threshold"]
    top = (scorecard.where((F.col("horizon") == horizon) & F.col("rank").isin(1, 2))
           .select("horizon", F.when(F.col("rank") == 1, "champion").otherwise("challenger").alias("role"),
                   *fields))
    w = Window.partitionBy("horizon").orderBy("rank")
    base = (scorecard.where(~F.col("ensemble"))
            .select("horizon", *fields, F.row_number().over(w).alias("_r")).where(F.col("_r") == 1)
            .select("horizon", F.lit("best_base").alias("role"), *fields))
    return top.unionByName(base)


def model_leaderboard(scorecard: DataFrame, horizon: str = PRIMARY_HORIZON) -> DataFrame:
    """Models of one horizon without the booster ensemble, by recall, with median recall and precision."""
    rows = scorecard.where((F.col("horizon") == horizon) & (F.col("model") != SOFT_VOTE_MODEL))
    med = rows.agg(F.median("recall").alias("median_recall"), F.median("precision").alias("median_precision"))
    w = Window.orderBy(F.desc("recall"), F.asc("model"))
    return (rows.crossJoin(F.broadcast(med))
            .select(F.row_number().over(w).cast("int").alias("position"), "model", "recall", "precision",
                    "roc_auc", "median_recall", "median_precision"))


def subgroup_fairness(mart: DataFrame) -> DataFrame:
    """Champion metrics per gender and per age band; groups of a single class are left out."""
    long = mart.select("y_true", "y_pred", "y_prob", F.explode(F.array(
        F.struct(F.lit("gender").alias("group_type"), F.coalesce("gender", F.lit("null")).alias("group")),
        F.struct(F.lit("age").alias("group_type"), F.coalesce("age", F.lit("null")).alias("group")),
    )).alias("_g")).select("_g.group_type", "_g.group", "y_true", "y_pred", "y_prob")
    keys = ["group_type", "group"]
    counts = confusion(long, keys, F.col("y_pred"))
    auc = roc_auc(long, keys).select(*keys, "roc_auc", "positives", "negatives")
    return (counts.join(auc, keys)
            .where((F.col("positives") > 0) & (F.col("negatives") > 0))
            .select(*keys, (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"),
                    *_metrics_from_counts(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")), "roc_auc"))


def calibration_curve(mart: DataFrame, uniform_bins: int = 8, quantile_bins: int = 10) -> DataFrame:
    """Mean score and observed rate per non-empty bin, for uniform and quantile bins.

    A score's bin is the number of inner edges strictly below it. Quantile edges are exact
    quantiles (linear interpolation) found without gathering the scores; only they are broadcast.
    """
    rows = mart.where(F.col("y_prob").isNotNull()).select("y_prob", "y_true")
    p = F.col("y_prob")
    uniform_bin = F.greatest(F.lit(0), F.least(F.lit(uniform_bins - 1),
                                               (F.ceil(p * uniform_bins) - 1).cast("int")))
    probs = [i / quantile_bins for i in range(1, quantile_bins)]
    edges = exact_quantiles(rows.select(F.lit(1).alias("key"), "y_prob"), "key", "y_prob", probs).agg(
        F.collect_list("quantile").alias("_edges"))
    quantile_bin = F.size(F.filter(F.col("_edges"), lambda e: e < p))
    both = rows.crossJoin(F.broadcast(edges)).select(
        "y_prob", "y_true", F.explode(F.array(
            F.struct(F.lit("uniform").alias("strategy"), uniform_bin.cast("int").alias("bin")),
            F.struct(F.lit("quantile").alias("strategy"), quantile_bin.cast("int").alias("bin")),
        )).alias("_s")).select("_s.strategy", "_s.bin", "y_prob", "y_true")
    return both.groupBy("strategy", "bin").agg(
        F.avg("y_prob").alias("mean_pred"), F.avg(F.col("y_true").cast("double")).alias("frac_pos"),
        F.count("*").alias("count"))


def score_histogram(mart: DataFrame, bins: int = 10) -> DataFrame:
    """Ten left-closed score bins (1.0 in the last), all bins present, with count and share."""
    spark = mart.sparkSession
    labels = spark.createDataFrame(
        [(k, f"{k / bins:.1f}-{(k + 1) / bins:.1f}", k + 1) for k in range(bins)], "bin int, bucket string, sort_order int")
    scores = mart.where(F.col("y_prob").isNotNull())
    counts = scores.groupBy(edge_count(F.col("y_prob"), bins).alias("bin")).agg(F.count("*").alias("count"))
    total = scores.agg(F.count("*").alias("_total"))
    return (labels.join(counts, "bin", "left").crossJoin(total)
            .select("bucket", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    safe_ratio(F.coalesce("count", F.lit(0)), F.col("_total")).alias("share"),
                    F.col("sort_order").cast("int"))
            .orderBy("sort_order"))


def rate_by_risk_band(mart: DataFrame) -> DataFrame:
    order = F.when(F.col("risk_band") == "Low", 1).when(F.col("risk_band") == "Medium", 2).otherwise(3)
    return (mart.where(F.col("risk_band").isNotNull()).groupBy("risk_band")
            .agg(F.count("*").alias("count"), F.avg(F.col("y_true").cast("double")).alias("rate"),
                 F.avg("y_prob").alias("mean_score"))
            .select("risk_band", "count", "rate", "mean_score", order.cast("int").alias("sort_order"))
            .orderBy("sort_order"))


def shadow_disagreement(scores: DataFrame, soft_vote: DataFrame, gap: float = 0.15) -> DataFrame:
    """Champion 30-day score against the shadow booster ensemble; gaps above 0.15 are flagged."""
    champ = scores.where((F.col("model") == CHAMPION_MODEL) & (F.col("horizon") == PRIMARY_HORIZON)
                         & F.col("y_prob").isNotNull()).select("encounter_id", F.col("y_prob").alias("champion_prob"))
    shadow = (soft_vote.where(F.col("horizon") == PRIMARY_HORIZON)
              .select("encounter_id", F.col("y_prob").alias("shadow_prob")))
    d = F.abs(F.col("champion_prob") - F.col("shadow_prob"))
    return (champ.join(shadow, "encounter_id", "left")
            .select("encounter_id", "champion_prob", "shadow_prob", d.alias("gap"),
                    F.coalesce(d > gap, F.lit(False)).alias("disagree")))


SOFT_VOTE_ENSEMBLE_SQL = with_scores("SELECT * FROM soft_vote")

TOP3_ENSEMBLE_SQL = with_scores("SELECT * FROM top3")

MODEL_SCORECARD_SQL = with_scores("SELECT * FROM scorecard")

SELECT_CHAMPION_SQL = with_scores("""
SELECT horizon, CASE WHEN rank = 1 THEN 'champion' ELSE 'challenger' END AS role, model, recall, roc_auc, threshold
FROM scorecard WHERE horizon = '30d' AND rank IN (1, 2)
UNION ALL
SELECT horizon, 'best_base', model, recall, roc_auc, threshold FROM (
  SELECT *, row_number() OVER (PARTITION BY horizon ORDER BY rank) AS rn FROM scorecard WHERE NOT ensemble)
WHERE rn = 1
""")

MODEL_LEADERBOARD_SQL = with_scores("""
SELECT row_number() OVER (ORDER BY recall DESC, model ASC)::INT AS position, model, recall, precision, roc_auc,
       median(recall) OVER () AS median_recall, median(precision) OVER () AS median_precision
FROM scorecard WHERE horizon = '30d' AND model <> 'gb_ensemble'
""")

SUBGROUP_FAIRNESS_SQL = with_scores("""
, grp AS (SELECT 'gender' AS group_type, COALESCE(gender, 'null') AS "group", y_true, y_pred, y_prob FROM crm
        UNION ALL SELECT 'age', COALESCE(age, 'null'), y_true, y_pred, y_prob FROM crm),
c AS (SELECT group_type, "group", COUNT(*) AS n,
             COUNT(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp, COUNT(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS fp,
             COUNT(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn, COUNT(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS tn
      FROM grp GROUP BY ALL),
s AS (SELECT group_type, "group", y_prob, COUNT(*) FILTER (WHERE y_true = 1) AS pos,
             COUNT(*) FILTER (WHERE y_true <> 1) AS neg FROM grp GROUP BY ALL),
a AS (SELECT group_type, "group", SUM(won) / (SUM(pos) * SUM(neg)) AS roc_auc FROM (
        SELECT *, pos * (COALESCE(SUM(neg) OVER (PARTITION BY group_type, "group" ORDER BY y_prob
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 0.5 * neg) AS won FROM s)
      GROUP BY ALL HAVING SUM(pos) > 0 AND SUM(neg) > 0),
fm AS (SELECT c.*, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT fm.group_type, fm."group", fm.n, (tp + tn) / n AS accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1, a.roc_auc
FROM fm JOIN a ON fm.group_type = a.group_type AND fm."group" = a."group"
""")

CALIBRATION_CURVE_SQL = with_scores("""
, e AS (SELECT quantile_cont(y_prob, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM crm),
b AS (SELECT 'uniform' AS strategy, GREATEST(0, LEAST(7, CEIL(y_prob * 8)::INT - 1)) AS bin, y_prob, y_true FROM crm
      UNION ALL
      SELECT 'quantile', len(list_filter(e.edges, lambda x: x < y_prob)), y_prob, y_true FROM crm, e)
SELECT strategy, bin::INT AS bin, AVG(y_prob) AS mean_pred, AVG(y_true) AS frac_pos, COUNT(*) AS count
FROM b GROUP BY ALL
""")

SCORE_HISTOGRAM_SQL = with_scores("""
, bins AS (SELECT k FROM range(0, 10) r(k)),
c AS (SELECT LEAST(9, (SELECT COUNT(*) FROM range(1, 10) r(j) WHERE j::DOUBLE / 10 <= y_prob)) AS k FROM crm),
t AS (SELECT COUNT(*) AS total FROM crm)
SELECT printf('%.1f-%.1f', bins.k / 10, (bins.k + 1) / 10) AS bucket, COUNT(c.k) AS count,
       CASE WHEN t.total = 0 THEN 0 ELSE COUNT(c.k) / t.total END AS share, (bins.k + 1)::INT AS sort_order
FROM bins LEFT JOIN c ON bins.k = c.k CROSS JOIN t GROUP BY bins.k, t.total ORDER BY sort_order
""")

RATE_BY_RISK_BAND_SQL = with_scores("""
SELECT risk_band, COUNT(*) AS count, AVG(y_true) AS rate, AVG(y_prob) AS mean_score,
       (CASE risk_band WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END)::INT AS sort_order
FROM crm GROUP BY risk_band ORDER BY sort_order
""")

SHADOW_DISAGREEMENT_SQL = with_scores("""
SELECT c.encounter_id, c.y_prob AS champion_prob, s.y_prob AS shadow_prob, abs(c.y_prob - s.y_prob) AS gap,
       COALESCE(abs(c.y_prob - s.y_prob) > 0.15, false) AS disagree
FROM current_scores c LEFT JOIN (SELECT * FROM soft_vote WHERE horizon = '30d') s ON c.encounter_id = s.encounter_id
WHERE c.model = 'catboost' AND c.horizon = '30d' AND c.y_prob IS NOT NULL
""")

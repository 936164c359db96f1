"""Watching the deployed model: drift of live requests, and logged predictions against real outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.constants import CSV_NULL_TOKENS, PLACEHOLDERS
from carelake.functions.columns import parse_decimal, readmit_30d, strip
from carelake.operators import evaluation
from carelake.schemas import REQUEST_FEATURES

COUNTED_FEATURES = ["time_in_hospital", "number_inpatient", "number_outpatient", "number_emergency", "num_medications", "num_lab_procedures"]
LEAST_SHARE = 0.0001  # keeps the logarithm finite for groups that one side lacks
FAIR_GAP = 0.05
DRIFT_LIMIT = 0.1


def _present(feature: str) -> Column:
    """The trimmed text of a feature, or its number where it is a count; null when missing."""
    text = strip(F.col(feature).cast("string"))
    known = F.when(~text.isin(CSV_NULL_TOKENS + PLACEHOLDERS) & (text != ""), text)
    return parse_decimal(known) if feature in COUNTED_FEATURES else known


def serving_drift(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """(feature, train_missing, live_missing, drift) of each request feature against the encounters.

    Drift is the population stability index over the feature's groups: its texts, or for counts the bins
    between the encounters' deciles, and missing values as one more group.
    """
    deciles = [k / 10 for k in range(1, 10)]
    edges = encounters.agg(*[F.array_distinct(F.percentile(_present(f), F.array(*map(F.lit, deciles)))).alias(f) for f in COUNTED_FEATURES]).first()

    def group(feature: str) -> Column:
        value = _present(feature)
        if feature in COUNTED_FEATURES:
            above = sum(((value > edge).cast("int") for edge in edges[feature] or []), F.lit(0))
            value = F.when(value.isNotNull(), above.cast("string"))
        return F.struct(F.lit(feature).alias("feature"), value.alias("group"))

    def shares(side: DataFrame, name: str) -> DataFrame:
        counts = side.select(F.explode(F.array(*map(group, REQUEST_FEATURES))).alias("g")).groupBy("g.feature", "g.group").agg(F.count("*").alias("n"))
        total = F.broadcast(side.agg(F.count("*").alias("total")))
        return counts.crossJoin(total).select("feature", F.coalesce(F.concat(F.lit("="), "group"), F.lit("missing")).alias("group"), (F.col("n") / F.col("total")).alias(name))

    both = shares(encounters, "train").join(shares(requests.distinct(), "live"), ["feature", "group"], "full")
    p, q = [F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(LEAST_SHARE)) for c in ("live", "train")]
    missing = [F.coalesce(F.max(F.when(F.col("group") == "missing", F.col(c))), F.lit(0.0)).alias(f"{c}_missing") for c in ("train", "live")]
    return both.groupBy("feature").agg(*missing, F.sum((q - p) * F.log(q / p)).alias("drift"))


def live_model_monitor(events: DataFrame, current: DataFrame, threshold: float, expected_recall: float) -> DataFrame:
    """Per month, how logged predictions compare with the outcomes of the encounters that they name.

    Predictions without a known encounter or a probability are counted as unmatched and left out of the
    other figures. Recall is that of ``threshold``; its change is measured from ``expected_recall``.
    """
    logged = events.where((F.col("log_name") == "audit") & (F.col("action") == "predict")).distinct().select(
        "event_id", F.date_format("ts", "yyyy-MM").alias("month"), F.get_json_object("extras", "$.encounter_id").alias("named"),
        F.get_json_object("extras", "$.prob").try_cast("double").alias("y_prob"))
    outcomes = current.select(F.col("encounter_id").cast("string").alias("named"), readmit_30d().cast("int").alias("outcome"), "gender")
    rows = logged.join(outcomes, "named", "left").withColumn("y_true", F.when(F.col("y_prob").between(0, 1), F.col("outcome")))
    matched = rows.where("y_true is not null")
    hit, positive = (F.col("y_true") == 1) & (F.col("y_prob") >= threshold), F.col("y_true") == 1

    def recall(group: Column) -> Column:
        return F.try_divide(F.count_if(hit & group), F.count_if(positive & group))

    counts = rows.groupBy("month").agg(F.count("*").alias("predictions"), F.count_if(F.col("y_true").isNull()).alias("unmatched"))
    figures = matched.groupBy("month").agg(
        F.avg("y_prob").alias("mean_prob"), F.avg("y_true").alias("observed_rate"), F.avg((F.col("y_prob") - F.col("y_true")) ** 2).alias("brier"),
        recall(F.lit(True)).alias("recall"), F.abs(recall(F.col("gender") == "Female") - recall(F.col("gender") == "Male")).alias("gender_gap"))
    auc = evaluation.roc_auc(matched, ["month"]).select("month", "roc_auc")
    return counts.join(figures, "month", "left").join(auc, "month", "left").select(
        "month", "predictions", "unmatched", "mean_prob", "observed_rate", "brier", "roc_auc", "recall",
        (F.col("recall") - expected_recall).alias("recall_change"), "gender_gap", F.coalesce(F.col("gender_gap") > FAIR_GAP, F.lit(False)).alias("fairness_warning"))


def monitor_notifications(monitor: DataFrame, drift_limit: float = DRIFT_LIMIT) -> DataFrame:
    """(month, warning, value): one row for each fairness warning and each recall that moved beyond the limit."""
    fairness = monitor.where("fairness_warning").select("month", F.lit("fairness").alias("warning"), F.col("gender_gap").alias("value"))
    moved = monitor.where(F.abs("recall_change") > drift_limit).select("month", F.lit("drift").alias("warning"), F.col("recall_change").alias("value"))
    return fairness.union(moved)

"""Calibration of stored scores: from a model's score to the probability of a readmission."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_KEY = ["model", "horizon"]


def fit_calibrations(labelled: DataFrame, parallelism: int = 4) -> dict[tuple[str, str], IsotonicRegressionModel]:
    """An isotonic regression of the outcome on the score for each model and horizon of the labelled scores.

    Rows of equal score enter as one weighted row, so a score that very many encounters share is no hot key.
    """
    rows = labelled.where(~F.isnan("y_prob")).groupBy(*MODEL_KEY, "y_prob").agg(
        F.avg(F.col("y_true").cast("double")).alias("outcome"), F.count("*").cast("double").alias("weight"))
    rows = rows.persist()
    regression = IsotonicRegression(featuresCol="y_prob", labelCol="outcome", weightCol="weight", predictionCol="calibrated_prob")
    try:
        keys = [tuple(r) for r in rows.select(*MODEL_KEY).distinct().collect()]  # one row per model and horizon
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fits = list(pool.map(lambda key: regression.fit(_of(rows, key)), keys))
    finally:
        rows.unpersist()
    return dict(zip(keys, fits))


def _of(scores: DataFrame, key: tuple[str, str]) -> DataFrame:
    return scores.where((F.col("model") == key[0]) & (F.col("horizon") == key[1]))


def calibrate(scores: DataFrame, calibrations: dict[tuple[str, str], IsotonicRegressionModel]) -> DataFrame:
    """Scores with ``calibrated_prob``; it is null for models and horizons without a calibration.

    Between two scores seen in fitting it is interpolated; beyond the lowest and highest it stays level.
    """
    known = reduce(lambda a, b: a | b, [(F.col("model") == m) & (F.col("horizon") == h) for m, h in calibrations], F.lit(False))
    parts = [scores.where(~F.coalesce(known, F.lit(False))).withColumn("calibrated_prob", F.lit(None).cast("double"))]
    parts += [fit.transform(_of(scores, key)) for key, fit in calibrations.items()]
    return reduce(DataFrame.unionByName, parts)


def brier_report(calibrated: DataFrame) -> DataFrame:
    """Mean squared error of labelled scores before and after calibration, per model and horizon."""
    def error(score: str) -> F.Column:
        return F.avg(F.pow(F.col(score) - F.col("y_true"), 2))

    rows = calibrated.where(F.col("y_true").isNotNull() & F.col("calibrated_prob").isNotNull())
    return rows.groupBy(*MODEL_KEY).agg(F.count("*").alias("rows"), error("y_prob").alias("brier_before"),
                                        error("calibrated_prob").alias("brier_after"))


def save_calibrations(calibrations: dict[tuple[str, str], IsotonicRegressionModel], folder: str) -> None:
    """Save each calibration under ``folder`` as horizon/model."""
    for (model, horizon), fit in calibrations.items():
        fit.save(f"{folder}/{horizon}/{model}")


def load_calibration(folder: str, model: str, horizon: str) -> IsotonicRegressionModel:
    """A saved calibration, for scores that arrive later."""
    return IsotonicRegressionModel.load(f"{folder}/{horizon}/{model}")

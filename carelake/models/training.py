"""Model training on the gold features with MLlib: class-weighted logistic regression, a
class-weighted random forest and three boosted-tree presets, each scored on the test split.

Training is distributed by MLlib (tree aggregation of gradients and split statistics); the
driver only holds the fitted coefficients and trees.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.models.features import stratified_split
from carelake.models.preprocess import Preprocessor

SEED = 42
ROWS_A_FILE = 50_000
# Each row's node in every tree is kept from level to level; otherwise every level walks all trees from their roots.
# The levels are few, so these nodes need no checkpoints.
FOREST = {"numTrees": 80, "maxDepth": 12, "minInstancesPerNode": 60, "cacheNodeIds": True, "checkpointInterval": -1}
# Boosted-tree presets: (weighted by class balance, rounds, depth, learning rate). Rounds, depth and rate are
# tuned on validation rows: readmission depends weakly on each feature, and deeper trees learn noise.
BOOSTED_PRESETS = {"xgboost": (False, 40, 2, 0.1), "lightgbm": (True, 40, 2, 0.1), "catboost": (True, 40, 2, 0.1)}


def fitted_as(name: str) -> str:
    """The model whose fit serves ``name``: presets of equal settings share one."""
    preset = BOOSTED_PRESETS.get(name)
    return name if preset is None else next(n for n, other in BOOSTED_PRESETS.items() if other == preset)


@dataclass
class Prepared:
    """Split rows with assembled features and class weights, and the preprocessing fitted on train."""

    rows: DataFrame
    preprocessor: Preprocessor
    label: str


def id_columns(rows: DataFrame) -> list[str]:
    """encounter_id, and row_id where the rows carry one: encounter ids repeat and may be null."""
    return [c for c in ("row_id", "encounter_id") if c in rows.columns]


def prepare(split: DataFrame, label: str = "readmit_30d", numeric: list[str] | None = None,
            categorical: list[str] | None = None) -> Prepared:
    """Fit preprocessing on the training rows of split gold rows, assemble features, add balanced weights.

    ``split`` is the output of ``split_gold``, best written once (it is read by every fitting pass).
    ``numeric`` and ``categorical`` narrow the features (all gold features by default).
    """
    pre = Preprocessor.fit(split.where(F.col("split") == "train"), numeric, categorical)
    rows = pre.transform(split.withColumn("label", F.col(label).cast("double")), [*id_columns(split), "split", "label"])
    train = rows.where(F.col("split") == "train")
    sizes = train.groupBy("label").agg(F.count("*").alias("_c"))
    total = train.agg(F.count("*").alias("_n"))
    weights = sizes.crossJoin(total).select("label", (F.col("_n") / (2.0 * F.col("_c"))).alias("weight"))
    return Prepared(rows.join(F.broadcast(weights), "label", "left").na.fill(1.0, ["weight"]), pre, label)


def store(prep: Prepared, reuse: Callable[[DataFrame, str], DataFrame], name: str = "features") -> Prepared:
    """Write the prepared rows once, ROWS_A_FILE to a file.

    Fitting runs hundreds of short passes over them; with few rows a task each pass would be mostly
    overhead, and without the write each would carry the plan that made the features.
    """
    files = ceil(prep.rows.count() / ROWS_A_FILE)
    return replace(prep, rows=reuse(prep.rows.repartition(max(1, files)), name))


def split_gold(gold: DataFrame, label: str = "readmit_30d", protocol: str = "70/15/15",
               seed: int = SEED) -> DataFrame:
    return stratified_split(gold, label, protocol, seed)


def _score(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        "encounter_id", F.col("label").cast("int").alias("y_true"),
        vector_to_array("probability")[1].alias("y_prob"))


def _train_rows(prep: Prepared, train: DataFrame | None) -> DataFrame:
    return prep.rows.where(F.col("split") == "train") if train is None else train


def train_logistic(prep: Prepared, train: DataFrame | None = None):
    """Logistic regression with L2 penalty C = 1 on balanced row weights, up to 200 iterations.

    ``train`` overrides the training rows (a subset of ``prep.rows``, as in cross-fitting).
    """
    train = _train_rows(prep, train)
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=200,
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False)
    return lr.fit(train)


def train_random_forest(prep: Prepared, train: DataFrame | None = None):
    """80 trees of depth at most 12 with at least 60 rows a leaf on balanced row weights, seed 42."""
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", seed=SEED, **FOREST)
    return rf.fit(_train_rows(prep, train))


def train_boosted(prep: Prepared, preset: str, tuned: dict | None = None, train: DataFrame | None = None):
    weighted, rounds, depth, rate = BOOSTED_PRESETS[preset]
    params = {"maxIter": rounds, "maxDepth": depth, "stepSize": rate, **(tuned or {})}
    gbt = GBTClassifier(featuresCol="features", labelCol="label", seed=SEED, **params)
    if weighted:
        gbt = gbt.setWeightCol("weight")
    return gbt.fit(_train_rows(prep, train))


def test_scores(model, prep: Prepared) -> DataFrame:
    return _score(model, prep.rows.where(F.col("split") == "test"))


def native_importance(model, names: list[str], top: int = 10) -> list[tuple[int, str, float]]:
    """Top features by absolute coefficient (linear models) or normalised impurity importance (trees)."""
    if hasattr(model, "coefficients"):
        values = [abs(float(v)) for v in model.coefficients.toArray()]
    else:
        values = [float(v) for v in model.featureImportances.toArray()]
    ranked = sorted(zip(names, values), key=lambda t: (-t[1], t[0]))[:top]
    return [(i + 1, n, v) for i, (n, v) in enumerate(ranked)]

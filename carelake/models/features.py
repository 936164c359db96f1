"""Gold features, labels, seeded sampling and stratified splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.constants import CATEGORICAL_FEATURES, ID_COLUMNS, LABELS, NUMERIC_FEATURES
from carelake.functions.columns import active_med_count, readmit_30d, readmit_any
from carelake.operators.reference_sql import with_base

GOLD_COLUMNS = [*ID_COLUMNS, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, *LABELS.values()]


def gold_features(silver: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per silver row: 15 numeric and 10 categorical features, three labels and two ids.

    The outcome text itself is not carried, so no feature can leak it.
    """
    visits = sum(F.coalesce(F.col(c), F.lit(0)) for c in ("number_outpatient", "number_emergency",
                                                         "number_inpatient"))
    derived = {
        "active_med_count": active_med_count(),
        "total_visits": visits.cast("bigint"),
        "has_A1C": F.col("a1cresult").isNotNull().cast("int"),
        "has_max_glu": F.col("max_glu_serum").isNotNull().cast("int"),
        "readmit_30d": readmit_30d().cast("int"),
        "readmit_60d_proxy": readmit_any().cast("int"),
        "readmit_90d_proxy": readmit_any().cast("int"),
    }
    cols = [*GOLD_COLUMNS, *(extra or [])]
    return silver.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in cols])


def check_feature_roles(features: list[str]) -> list[str]:
    """Refuse identifiers and labels as model features."""
    banned = set(ID_COLUMNS) | set(LABELS.values()) | {"readmitted"}
    leaked = [f for f in features if f in banned]
    if leaked:
        raise ValueError(f"identifiers or labels used as features: {leaked}")
    return features


GOLD_FEATURES_SQL = with_base("""
SELECT encounter_id, patient_nbr, time_in_hospital, active_med_count, total_visits, has_A1C, has_max_glu, race,
       readmit_30d, readmit_60d_proxy, readmit_90d_proxy FROM gold
""")


def seeded_key(seed: int, *cols: str) -> Column:
    """A 64-bit hash of the row key and the seed: a repeatable, partition-independent random order."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_rows(df: DataFrame, n: int, seed: int = 42, key: str = "encounter_id") -> DataFrame:
    """Exactly min(n, size) rows chosen uniformly by seed; every row when n <= 0.

    The rows with the n smallest seeded hashes are taken; the top-n is a per-partition heap
    merged on the driver side of a TakeOrdered, so it never sorts the whole table.
    """
    if n <= 0:
        return df
    h = seeded_key(seed, key)
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


PROTOCOLS = {
    "80/20": (0.8, 0.0, 0.2),
    "70/30": (0.7, 0.0, 0.3),
    "75/25": (0.75, 0.0, 0.25),
    "65/35": (0.65, 0.0, 0.35),
    "60/40": (0.6, 0.0, 0.4),
    "60/20/20": (0.6, 0.2, 0.2),
    "70/15/15": (0.7, 0.15, 0.15),
}
# A two-way protocol gives this share of its training part to validation.
VALIDATION_FROM_TRAIN = 0.2


def protocol_shares(protocol: str) -> tuple[float, float, float]:
    """(train, validation, test) shares of a protocol name."""
    train, val, test = PROTOCOLS[protocol]
    if val == 0.0:
        val = train * VALIDATION_FROM_TRAIN
        train = train - val
    return train, val, test


def stratified_split(df: DataFrame, label: str = "readmit_30d", protocol: str = "70/15/15", seed: int = 42,
                     key: str = "encounter_id") -> DataFrame:
    """Add ``split`` (train, validation, test) with per-label counts at the protocol's shares.

    Rows are ranked within each label by a seeded hash of their key; cut points are integer
    shares of the label's row count. The rank is a running count over hash-range buckets, so
    no label class is sorted in a single task.
    """
    from carelake.operators.ranks import running_totals

    train, val, _ = protocol_shares(protocol)
    h = seeded_key(seed, key)
    rows = df.withColumn("_h", h)
    # 64 hash-range buckets: the top six bits of the signed hash, shifted to 0..63.
    bucket = F.shiftrightunsigned(F.col("_h"), 58).bitwiseXOR(F.lit(32))
    ranked = running_totals(rows, [label], [F.col("_h"), F.col(key)], [], [bucket], prefix="_c_")
    size = rows.groupBy(label).agg(F.count("*").alias("_m"))
    r = F.col("_c_rows") - 1
    m = F.col("_m")
    split = (F.when(r < F.floor(m * F.lit(train) + 0.5), "train")
             .when(r < F.floor(m * F.lit(train + val) + 0.5), "validation")
             .otherwise("test"))
    return (ranked.join(F.broadcast(size), label)
            .select(*df.columns, split.alias("split")))

"""Role-based masking of identifiers and mart access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelake.constants import ROLE_HIDDEN_IDS, ROLE_MARTS


def normalize_role(role: str | None) -> str:
    """Trimmed, case-folded role; unknown or missing roles are viewers."""
    r = (role or "").strip().lower()
    return r if r in ROLE_HIDDEN_IDS else "viewer"


def mask_ids(df: DataFrame, role: str | None) -> DataFrame:
    """Drop the identifier columns the role may not see, also inside struct columns."""
    hidden = set(ROLE_HIDDEN_IDS[normalize_role(role)])
    if not hidden:
        return df
    cols = []
    for field in df.schema.fields:
        if field.name in hidden:
            continue
        if isinstance(field.dataType, StructType):
            nested = [f.name for f in field.dataType.fields if f.name in hidden]
            if nested:
                cols.append(df[field.name].dropFields(*nested).alias(field.name))
                continue
        cols.append(df[field.name])
    return df.select(*cols)


def can_open_mart(role: str | None, mart: str) -> bool:
    allowed = ROLE_MARTS[normalize_role(role)]
    return allowed is None or mart in allowed


def open_mart(role: str | None, mart: str, df: DataFrame) -> DataFrame:
    """The role's masked view of a mart; refuses marts outside the role's allowed list."""
    if not can_open_mart(role, mart):
        raise PermissionError(f"role {normalize_role(role)!r} may not open {mart}")
    return mask_ids(df, role)


def publish_role_views(spark: SparkSession, marts: dict[str, DataFrame]) -> dict[str, list[str]]:
    """Register one temporary view per (role, allowed mart), named ``<mart>__<role>``."""
    published: dict[str, list[str]] = {}
    for role in ROLE_HIDDEN_IDS:
        for name, df in marts.items():
            if can_open_mart(role, name):
                mask_ids(df, role).createOrReplaceTempView(f"{name}__{role}")
                published.setdefault(role, []).append(name)
    return published

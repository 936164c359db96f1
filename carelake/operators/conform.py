"""Bronze ingest, silver conformance and the current-encounter merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelake.constants import CSV_NULL_TOKENS, PLACEHOLDERS
from carelake.functions.columns import null_if_in, strip
from carelake.schemas import ENCOUNTER_CSV, ENCOUNTERS


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def _read_extract(spark: SparkSession, path: str) -> DataFrame:
    if path.lower().endswith(".csv") or path.lower().endswith(".csv.gz"):
        # Every column is read as text so that null tokens are recognised before typing.
        as_text = StructType([StructField(f.name, StringType(), True) for f in ENCOUNTER_CSV.fields])
        raw = (spark.read.schema(as_text).option("header", True).option("mode", "PERMISSIVE")
               .option("nullValue", None).option("emptyValue", "").csv(path))
        typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) if not isinstance(f.dataType, StringType)
                 else F.col(f.name) for f in ENCOUNTER_CSV.fields]
        return raw.select(*typed, F.col("_metadata.file_path").alias("source_file"))
    return spark.read.schema(ENCOUNTERS).parquet(path)


def null_csv_tokens(df: DataFrame) -> DataFrame:
    """Turn the CSV null tokens of every string column into NULL (exact, case-sensitive match)."""
    strings = set(_string_columns(df))
    return df.select(*[null_if_in(c, CSV_NULL_TOKENS).alias(c) if c in strings else F.col(c)
                       for c in df.columns])


def ingest_raw_encounters(spark: SparkSession, sources: list[str]) -> DataFrame:
    """Bronze encounters: every registered extract read with the fixed schema, null tokens nulled.

    Fails before reading anything when no extract is registered or a registered one is missing.
    Extracts may be CSV (the file name becomes ``source_file``) or Parquet landing tables that
    already carry ``source_file``.
    """
    if not sources:
        raise ValueError("no raw encounter extract is registered")
    missing = [p for p in sources if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"registered extracts are missing: {missing}")
    frames = [_read_extract(spark, p) for p in sources]
    bronze = frames[0]
    for frame in frames[1:]:
        bronze = bronze.unionByName(frame, allowMissingColumns=True)
    return null_csv_tokens(bronze.select(*ENCOUNTERS.fieldNames()))


def conform_silver(bronze: DataFrame) -> DataFrame:
    """Silver: placeholders nulled in every string column, then gender and race stripped of edge spaces."""
    strings = set(_string_columns(bronze))
    cols = []
    for c in bronze.columns:
        if c not in strings:
            cols.append(F.col(c))
            continue
        cleaned = null_if_in(c, PLACEHOLDERS)
        if c in ("gender", "race"):
            cleaned = strip(cleaned)
        cols.append(cleaned.alias(c))
    return bronze.select(*cols)


def upsert_encounters(silver: DataFrame) -> DataFrame:
    """One current row per encounter: the row of the greatest extract file wins.

    Within one file the greater (readmitted, time_in_hospital) wins, nulls lowest; the remaining
    columns only make the choice total so exact repeats collapse and the result never depends on
    input order. This is a partial (map-side) aggregate, so a frequently re-sent key never
    gathers its rows in one task before reduction.
    """
    others = [c for c in silver.columns if c not in ("encounter_id", "source_file", "readmitted",
                                                     "time_in_hospital")]
    order_key = F.struct("source_file", "readmitted", "time_in_hospital", *others)
    return (silver.where(F.col("encounter_id").isNotNull())
            .groupBy("encounter_id").agg(F.max(order_key).alias("_row"))
            .select("encounter_id", "_row.*")
            .select(*silver.columns))


def current_outcomes(silver: DataFrame) -> DataFrame:
    """(encounter_id, readmitted) of the current row per encounter, without building the whole row.

    The current row is the greatest by (source_file, readmitted, ...), so its outcome is the
    greatest outcome among the rows of the latest extract: a two-field partial aggregate that
    reads two columns instead of merging all of them.
    """
    return (silver.where(F.col("encounter_id").isNotNull())
            .groupBy("encounter_id").agg(F.max(F.struct("source_file", "readmitted")).alias("_o"))
            .select("encounter_id", F.col("_o.readmitted").alias("readmitted")))

"""Intermediate tables in the cluster's shared folder, so that lost executors lose no work."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from carelake.session import shared_dir

_made: dict[int, str] = {}
_shared: dict[str, str] = {}


def scratch_root(spark: SparkSession) -> str:
    """The folder of spark.checkpoint.dir; a temporary one if unset and Spark runs on one machine."""
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return shared_dir(spark)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carelake-"))
    return spark.sparkContext.getCheckpointDir()


def write_table(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet to a new shared folder and return the reread table.

    This cuts the lineage, fixes values that depend on how rows were dealt to tasks, and lets later
    steps read only the columns they need. `drop_table` frees the folder.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _made[id(table)] = path
    table._scratch_path = path
    return table


def drop_table(table: DataFrame) -> None:
    """Delete the folder that `write_table` made for this table; nothing else is ever deleted."""
    path = getattr(table, "_scratch_path", None)
    if path is None or _made.pop(id(table), None) != path:
        return
    spark = table.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def share_code(spark: SparkSession) -> None:
    """Send this package to the executors once a session, so that their Python functions find it."""
    context = spark.sparkContext
    if _shared.get("application") != context.applicationId:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='carelake-')}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shared["application"] = context.applicationId

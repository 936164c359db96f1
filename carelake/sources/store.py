"""Named tables under one folder, each replaced by a new version in a single step."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import content_sum


class Store:
    """Tables of a lake folder, by name.

    A version is written to a folder of its own and gets its number by one rename, which file systems
    such as HDFS do at once. Until then readers see the version before, also if the job stops midway.
    Of two jobs that write a table at the same time, the later one fails. Earlier versions stay readable
    until the folder's owner clears them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._files.getUri(), spark._jsc.hadoopConfiguration())
        self._no_overwrite = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)

    def versions(self, name: str) -> list[int]:
        """Numbers of the table's versions, oldest first."""
        folder = self._path(f"{self.folder}/{name}")
        if not self._files.exists(folder):
            return []
        names = [s.getPath().getName() for s in self._files.listStatus(folder)]
        return sorted(int(n[1:]) for n in names if n[0] == "v")

    def location(self, name: str, version: int | None = None) -> str:
        """Folder of a version, the newest by default."""
        versions = self.versions(name)
        if not versions or version not in (None, *versions):
            raise LookupError(f"{self.folder} has no such version of {name}")
        return f"{self.folder}/{name}/v{versions[-1] if version is None else version:08d}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.location(name, version))

    def _stage(self, name: str, df: DataFrame, form: str) -> str:
        staged = f"{self.folder}/{name}/_staged-{uuid.uuid4().hex}"
        writer = df.write.format(form).option("header", True)
        (writer.option("compression", "gzip") if form == "text" else writer).save(staged)
        return staged

    def _publish(self, name: str, staged: str, version: int) -> None:
        self._context.rename(self._path(staged), self._path(f"{self.folder}/{name}/v{version:08d}"), self._no_overwrite)

    def replace(self, name: str, df: DataFrame, form: str = "parquet", if_changed: bool = False) -> DataFrame:
        """Publish `df` as the table's next version and return it as stored; `form` may be csv, json or text (gzipped).

        With `if_changed`, rows equal to the newest version's add no version.
        """
        before = self.versions(name)
        staged = self._stage(name, df, form)
        schema, read = df.schema, self.spark.read.format(form).option("header", True)
        if if_changed and before:
            current = read.schema(schema).load(self.location(name))
            if content_sum(read.schema(schema).load(staged)) == content_sum(current):
                self._files.delete(self._path(staged), True)  # made above
                return current
        version = before[-1] + 1 if before else 1
        self._publish(name, staged, version)
        return read.schema(schema).load(self.location(name, version))

    def merge(self, name: str, updates: DataFrame, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge `updates` into the table: `resolve` picks the rows that stay from old and new ones together.

        If that changes no row, no version is added, so merging the same updates again changes nothing.
        """
        if self.versions(name):
            current = self.read(name)
            updates = current.unionByName(updates.select(*current.columns))
        return self.replace(name, resolve(updates), if_changed=True)

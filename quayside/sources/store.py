"""A folder of named Parquet tables, and the write patterns the warehouse uses.

Plain Parquet has no MERGE and cannot be overwritten while it is being read, so a
write whose input reads the same table first materialises to a staging folder in
the same store and then replaces the table from there. One writer per table is
assumed; the replacement is not atomic.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class TableStore:
    """Named tables under ``root``: ``root/<name>`` holds the Parquet files of one table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(self.path(name))
        return bool(fs.exists(p))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The stored table, or an empty frame of ``schema`` if it was never written."""
        if self.exists(name):
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(self.path(name))
        if schema is None:
            raise FileNotFoundError(self.path(name))
        return self.spark.createDataFrame([], schema)

    def _remove_own(self, path: str) -> None:
        # Only folders this store object created during this run are ever removed.
        if path in self._made:
            fs, p = self._fs_path(path)
            fs.delete(p, True)
            self._made.remove(path)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        reads_itself: bool = False,
    ) -> DataFrame:
        """Replace table ``name`` with ``df`` and return it read back from storage.

        ``sort_by`` orders rows inside each file so Parquet statistics can skip row
        groups. ``reads_itself`` stages the result first when ``df`` was computed from
        the table being replaced.
        """
        if reads_itself and self.exists(name):
            staging = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:8]}"
            self._made.append(staging)
            self._write(df, staging, partition_by, sort_by, "overwrite")
            staged = self.spark.read.parquet(staging)
            self._write(staged, self.path(name), partition_by, (), "overwrite")
            self._remove_own(staging)
        else:
            self._write(df, self.path(name), partition_by, sort_by, "overwrite")
        return self.spark.read.parquet(self.path(name))

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        cluster: bool = False,
        reads_target: bool = True,
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df``; other partitions stay untouched.

        ``df`` is staged first, so it may be computed from the table it replaces;
        ``reads_target=False`` skips that copy for input already stored elsewhere.
        ``cluster`` routes each partition value to one task, giving one file per
        partition; use it only for evenly sized partitions such as hash buckets.
        """
        if not self.exists(name) or not reads_target:
            if cluster:
                df = df.repartition(*partition_by)
            if sort_by:
                df = df.sortWithinPartitions(*partition_by, *sort_by)
            writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*partition_by).parquet(self.path(name))
            return self.spark.read.parquet(self.path(name))
        staging = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:8]}"
        self._made.append(staging)
        if cluster:
            df = df.repartition(*partition_by)
        self._write(df, staging, partition_by, sort_by, "overwrite")
        staged = self.spark.read.schema(df.schema).parquet(staging)
        writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(self.path(name))
        self._remove_own(staging)
        return self.spark.read.parquet(self.path(name))

    def replace_partition_value(self, name: str, df: DataFrame, column: str, value: str) -> DataFrame:
        """Static overwrite of one partition ``column=value``, even when ``df`` is empty."""
        target = f"{self.path(name)}/{column}={value}"
        df.drop(column).write.mode("overwrite").parquet(target)
        return self.spark.read.option("basePath", self.path(name)).parquet(self.path(name))

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        self._write(df, self.path(name), partition_by, (), "append")
        return self.spark.read.parquet(self.path(name))

    # ---- versioned state ----------------------------------------------------
    def write_version(self, name: str, version: int, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as one version of table ``name`` beside the others and return its folder."""
        path = f"{self.path(name)}/version={version}"
        self._made.append(path)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        return path

    def versions(self, name: str) -> dict[int, str]:
        """Folders of all versions whose write has committed, oldest first; an interrupted write leaves none."""
        found = {int(child.rsplit("=", 1)[1]): f"{self.path(name)}/{child}" for child in self.children(self.path(name))}
        return {v: found[v] for v in sorted(found) if "_SUCCESS" in self.children(found[v], folders=False)}

    def children(self, path: str, folders: bool = True) -> list[str]:
        """Names of the folders, or of the files, directly under ``path``."""
        fs, p = self._fs_path(path)
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() == folders] if fs.exists(p) else []

    def drop_superseded(self, version: str, part: str = "") -> None:
        """Remove a version written by this object, or one partition folder of it."""
        if version in self._made:
            fs, p = self._fs_path(f"{version}/{part}" if part else version)
            fs.delete(p, True)

    @staticmethod
    def _write(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str], mode: str) -> None:
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

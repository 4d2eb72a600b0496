"""Small-file compaction of a partitioned Parquet table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of a table with its partition values, ``file`` and ``length``; no file is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.withColumn("file", F.col("_metadata.file_path")).drop("path", "content", "modificationTime")


def merged_files(small: DataFrame, partition_by: Sequence[str], target_bytes: int) -> DataFrame:
    """The number of the merged file that each small ``file`` goes to, gapless from 0.

    The files of a partition are lined up and cut every ``target_bytes``, so a merged file
    holds less than twice that.
    """
    before = F.sum("length").over(Window.partitionBy(*partition_by).orderBy("file")) - F.col("length")
    cut = small.withColumn("_cut", F.floor(before / target_bytes))
    # One row per merged file, so numbering them in one task is light.
    numbered = cut.select(*partition_by, "_cut").distinct().withColumn(
        "_out", (F.row_number().over(Window.orderBy(*partition_by, "_cut")) - 1).cast("int"))
    same = [cut[c].eqNullSafe(numbered[c]) for c in (*partition_by, "_cut")]
    return cut.join(numbered, same).select("file", "_out")


def compact_files(
    spark: SparkSession, src: str, dest: str, partition_by: Sequence[str], target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Merge the files of ``src`` below ``target_bytes`` into files of about that size under ``dest``.

    Files are chosen by their size before anything is read: larger ones stay where they are,
    unread, and the returned table takes its rows from both places. Each merged file is
    written by a task of its own, which reads the rows of that file only. The partition
    layout and the multiset of rows are unchanged. ``src`` is never modified; ``dest`` must
    be a new folder.
    """
    table = spark.read.parquet(src)
    small = F.col("_metadata.file_size") < target_bytes
    outputs = merged_files(file_sizes(spark, src).filter(F.col("length") < target_bytes), partition_by, target_bytes)
    total = outputs.agg(F.max("_out")).first()[0]
    if total is None:
        return table
    # The list of files is short, and the driver holds it anyway.
    rows = table.withColumn("_file", F.col("_metadata.file_path")).filter(small).join(F.broadcast(outputs), F.col("_file") == outputs["file"])
    rows = rows.select(*[table[c] for c in table.columns], "_out").repartitionById(total + 1, F.col("_out")).drop("_out")
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(dest)
    return spark.read.schema(table.schema).parquet(dest).unionByName(table.filter(~small))

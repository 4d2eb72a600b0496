"""Loading lookup seeds shipped as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A quoted UTF-8 CSV lookup read with a declared schema.

    The header line is skipped and columns are taken by position, so header names
    may differ from the schema's. Quoted fields may hold commas and doubled quotes;
    a leading byte-order mark is ignored. Every data row is kept.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )

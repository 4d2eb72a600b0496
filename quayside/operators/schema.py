"""Schema handling for bronze loads: allowed types, column alignment and evolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types a bronze table stores as they are; nested types become JSON text, anything
# else becomes text.
ALLOWED_TYPES = (
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
    T.StringType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
    T.BinaryType,
)
NESTED_TYPES = (T.StructType, T.ArrayType, T.MapType)


def normalize_types(df: DataFrame) -> DataFrame:
    """Keep allowed types, serialise nested values as JSON text and cast the rest to text.

    Names and order are unchanged; NULL stays NULL.
    """
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, ALLOWED_TYPES):
            out.append(F.col(f.name))
        elif isinstance(f.dataType, NESTED_TYPES):
            out.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*out)


def align_columns(df: DataFrame, target: T.StructType, exclude: Sequence[str] = ()) -> DataFrame:
    """Order columns as ``target``; excluded or vanished columns become NULL of the target type."""
    present = set(df.columns) - set(exclude)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )


def evolved_schema(target: T.StructType, source: T.StructType) -> T.StructType:
    """Target columns in their order, then source columns the target lacks, appended."""
    names = set(target.fieldNames())
    return T.StructType(list(target.fields) + [f for f in source.fields if f.name not in names])


def evolve_to(df: DataFrame, target: T.StructType) -> DataFrame:
    """Rows of ``df`` in the evolved layout of ``target`` and ``df``'s own columns."""
    return align_columns(df, evolved_schema(target, df.schema))

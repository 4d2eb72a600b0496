"""Column expressions over the JSON text columns of messages and channels.

All are built-in JVM expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# additional_attributes of a message: a campaign reference and template parameters.
HEADER_PARAM = StructType([StructField("type", StringType())])
TEMPLATE_PARAMS = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("category", StringType()),
        StructField("language", StringType()),
        StructField("header_params", ArrayType(HEADER_PARAM)),
    ]
)
ADDITIONAL_ATTRIBUTES = StructType(
    [StructField("campaign_id", StringType()), StructField("template_params", TEMPLATE_PARAMS)]
)

# message_templates of a WhatsApp channel: a JSON array of template definitions.
TEMPLATE_COMPONENT = StructType(
    [StructField("type", StringType()), StructField("format", StringType()), StructField("text", StringType())]
)
CHANNEL_TEMPLATE = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("status", StringType()),
        StructField("category", StringType()),
        StructField("language", StringType()),
        StructField("components", ArrayType(TEMPLATE_COMPONENT)),
    ]
)
CHANNEL_TEMPLATES = ArrayType(CHANNEL_TEMPLATE)

# Provider error codes are the first digits that are immediately followed by a colon.
ERROR_CODE_PATTERN = r"(\d+):"


def parse_additional_attributes(col: str | Column = "additional_attributes") -> Column:
    """Parse once into a struct; unparsable text gives NULL fields."""
    return F.from_json(F.col(col) if isinstance(col, str) else col, ADDITIONAL_ATTRIBUTES)


def one_value(text: Column) -> Column:
    """``text`` if it is one JSON value and nothing else; NULL for malformed text and for text after the value."""
    return F.when(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, text)


def external_error(col: str | Column = "content_attributes") -> Column:
    """``external_error`` of an object stored plain or wrapped in a JSON string.

    ``get_json_object(x, '$')`` unwraps a JSON string and returns an object as its own
    text, so one expression reads both encodings; malformed text gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.get_json_object(one_value(F.get_json_object(one_value(c), "$")), "$.external_error")


def error_code(error_text: Column) -> Column:
    """Integer code from error text, NULL when there is none or it does not fit an int."""
    digits = F.regexp_extract(error_text, ERROR_CODE_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def integer_text(text: Column) -> Column:
    """An optional sign and digits, surrounding spaces allowed, as a bigint; else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def header_type(header_params: Column) -> Column:
    """Upper-cased type of the first header parameter, NULL when absent or empty."""
    return F.upper(F.get(header_params, 0).getField("type"))


def channel_header_type(components: Column) -> Column:
    """Format of the first component unless it is TEXT or missing."""
    fmt = F.get(components, 0).getField("format")
    return F.when(fmt != "TEXT", fmt)


# Reference SQL (DuckDB dialect): external_error of content_attributes stored plain or
# wrapped in a JSON string; malformed text gives NULL.
EXTERNAL_ERROR_SQL = (
    "CASE WHEN json_valid(content_attributes) THEN CASE json_type(content_attributes::JSON) "
    "WHEN 'VARCHAR' THEN CASE WHEN json_valid(content_attributes::JSON ->> '$') "
    "AND json_type((content_attributes::JSON ->> '$')::JSON) = 'OBJECT' "
    "THEN (content_attributes::JSON ->> '$')::JSON ->> '$.external_error' END "
    "WHEN 'OBJECT' THEN content_attributes::JSON ->> '$.external_error' END END"
)
# Reference SQL (DuckDB dialect): integer code of an error text.
ERROR_CODE_SQL = "TRY_CAST(NULLIF(regexp_extract({err}, '(\\d+):', 1), '') AS INTEGER)"

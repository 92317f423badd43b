"""Parsing of device registration JSON payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from showtally.functions.columns import ColumnLike, as_column

DEVICE_ATTRIBUTES_SCHEMA = "struct<app_id: string, os: string, channel: string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_device_attributes(payload: ColumnLike) -> Column:
    """Parse the top-level ``app_id``, ``os`` and ``channel`` fields as strings.

    Returns null unless the payload is a JSON object. Spark stops parsing after the first value and
    would accept trailing content. Wrapping the payload as the first of two array elements forces
    the parser to validate all of it.
    """
    wrapped = F.concat(F.lit("["), as_column(payload), F.lit(",{}]"))
    parsed = F.from_json(
        wrapped, f"array<{DEVICE_ATTRIBUTES_SCHEMA}>", _STRICT_JSON_OPTIONS
    )
    return F.when(F.size(parsed) == 2, F.get(parsed, 0))

"""Strict string casts that return null for input in an unsupported format.

Spark's built-in casts are lenient: they parse `2025` as a timestamp and skip control characters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

# Accepted formats. `\z` is used because `$` also matches before a trailing newline.
INTEGER = r"^[+-]?[0-9]+\z"
BOOLEAN_PATTERN = r"(?i)^(true|t|yes|y|1|false|f|no|n|0)\z"
TIMESTAMP_SECONDS_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
)
TIMESTAMP = TIMESTAMP_SECONDS_PATTERN + r"(\.[0-9]{1,6})?\z"
TYPE_PATTERNS = {
    "bigint": INTEGER,
    "boolean": BOOLEAN_PATTERN,
    "timestamp_ntz": TIMESTAMP,
}


def cast_strict(text: Column, data_type: str) -> Column:
    """Cast a string only if all of it matches the pattern for `data_type`."""
    if data_type == "string":
        return text
    return when(text.rlike(TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def cast_trimmed(text: Column, data_type: str) -> Column:
    """Trim surrounding spaces and cast strictly. A cast to string leaves the value unchanged."""
    return text if data_type == "string" else cast_strict(trim(text), data_type)


def cast_timestamp_seconds(text: Column) -> Column:
    """Cast `yyyy-MM-dd HH:mm:ss`, without fractional seconds, to `timestamp_ntz`."""
    return when(
        text.rlike(TIMESTAMP_SECONDS_PATTERN + r"\z"), text.try_cast("timestamp_ntz")
    )

"""Exact decimal arithmetic for monetary values, and guards against non-finite floats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, when

USD = "USD"
USD_VALUE = "decimal(37,12)"
USD_TOTAL = "decimal(38,12)"


def sum_usd(value: Column | str) -> Column:
    """Return the exact sum of USD values, or 0 for a group with no non-null values."""
    return coalesce(F.sum(value), lit(0)).cast(USD_TOTAL)


def multiply_by_count(value: Column, count: Column) -> Column:
    """Multiply a USD value by a count, preserving all twelve decimal places.

    A direct product exceeds the maximum precision of 38, so Spark would reduce its scale to six.
    The integer and fractional parts each fit when multiplied separately.
    """
    count = count.cast("decimal(12,0)")
    integer_part = floor(value).cast("decimal(25,0)")
    fractional_part = (value - integer_part).cast("decimal(12,12)")
    return (integer_part * count).cast("decimal(25,0)") + fractional_part * count


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return when(F.abs(col_name) < float("inf"), col(col_name))

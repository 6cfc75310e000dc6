"""Prevent repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but evaluate each expression once per row regardless of downstream use.

    Predicate pushdown inlines projected expressions into the filter, which repeats a parse for
    every reference to its result. Filters on a generator's output cannot be pushed down, so the
    values are passed through a single-row generator.
    """
    return (
        df.withColumn(
            "_computed", struct(*[expr.alias(name) for name, expr in columns.items()])
        )
        .drop(*columns)
        .select("*", inline(array("_computed")))
        .drop("_computed")
    )

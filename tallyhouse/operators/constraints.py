"""Checks that find constraint violations, since file storage does not enforce constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)

from tallyhouse.functions.casts import cast_trimmed
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import Columns


def check_primary_key(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their row count `n` and any extra aggregates."""
    return (
        df.groupBy(*keys).agg(count("*").alias("n"), *extra_aggs).filter(col("n") > 1)
    )


def check_foreign_key(
    df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    *,
    row_id: str
) -> DataFrame:
    """Return orphan rows, whose non-null `foreign_key` matches no `parent_key` in `parent_df`."""
    parent_keys_df = parent_df.select(col(parent_key).alias(foreign_key))
    non_null_df = df.filter(col(foreign_key).isNotNull())
    return lookup_join(
        non_null_df, parent_keys_df, [foreign_key], "left_anti", spread_by=row_id
    ).select(df.columns)


def check_not_null(
    df: DataFrame, required_cols: Sequence[str], *, keep: Sequence[str]
) -> DataFrame:
    """Return one row per null in a required column, with the `keep` columns and `column_name`."""
    null_cols = array(*[when(col(name).isNull(), name) for name in required_cols])
    return df.select(*keep, explode(null_cols).alias("column_name")).dropna(
        subset="column_name"
    )


def check_domain(
    raw_df: DataFrame,
    schema: Columns,
    max_lengths: Mapping[str, int],
    *,
    keep: Sequence[str]
) -> DataFrame:
    """Return one row per raw string value that violates its column's type or length constraint.

    The output has the `keep` columns, `column_name`, `rule` and `raw_value`. The rule is `too_long`,
    `uncastable`, or the warning `over_32_bits` for an id that would overflow a 32-bit integer.
    """
    checks = [
        struct(
            lit(name).alias("column_name"),
            _violated_rule(col(name), data_type, max_lengths.get(name)).alias("rule"),
            col(name).alias("raw_value"),
        )
        for name, data_type in schema.items()
    ]
    return raw_df.select(*keep, inline(array(*checks))).dropna(
        subset=["rule", "raw_value"]
    )


def _violated_rule(raw_value: Column, data_type: str, max_length: int | None) -> Column:
    typed_value = cast_trimmed(raw_value, data_type)
    rule = when(typed_value.isNull(), "uncastable")
    if max_length is not None:
        rule = rule.when(length(raw_value) > max_length, "too_long")
    if data_type == "bigint":
        rule = rule.when(typed_value.try_cast("int").isNull(), "over_32_bits")
    return rule

"""Key-based merge operations: deduplication, upserts and change classification."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, struct, when


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_cols`. Nulls sort lowest.

    Uses an aggregate so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_cols))
    # This is a sort-based aggregate, which is fastest with the most selective key column first.
    latest_df = df.groupBy(*reversed(keys)).agg(latest_row.alias("_row"))
    return latest_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` with no matching key in `other_df`, using null-safe equality."""
    other_keys_df = other_df.selectExpr(*[f"`{name}` AS `_{name}`" for name in keys])
    join_condition = expr(" AND ".join(f"`{name}` <=> `_{name}`" for name in keys))
    return df.join(other_keys_df, join_condition, "left_anti")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `target_df` by key. The result has the columns of `updates_df`."""
    return (
        anti_join(target_df, updates_df, keys)
        .select(updates_df.columns)
        .union(updates_df)
    )


def distinct_days(df: DataFrame) -> list[date]:
    """Collect the distinct non-null `day` values. The date range bounds the size of the result."""
    return [day for (day,) in df.select("day").distinct().dropna().collect()]


def classify_change(old: Column, new: Column) -> Column:
    """Classify a row as `unchanged`, `inserted`, `deleted` or `updated`. Null means absent."""
    return (
        when(old.eqNullSafe(new), "unchanged")
        .when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )

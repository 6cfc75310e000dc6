"""Load audits: constraint violations, source-to-warehouse reconciliation and missed load windows."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lag,
    length,
    lit,
    sequence,
    struct,
    substring_index,
    when,
)

from tallyhouse.functions.times import (
    MICROSECOND,
    day_of,
    interval_literal,
    timestamp_literal,
    periods_between,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.pages import with_page_known
from tallyhouse.schemas import ENTITIES, ENTITY_KEY, MAX_LENGTHS, NULLABLE_COLUMNS
from tallyhouse.scratch import materialize
from tallyhouse.sources.extraction import CHANGE_TIME_COLUMNS, LOAD_PERIOD, Entities


def constraint_violations(
    df: DataFrame, key_columns: Sequence[str], pages: DataFrame | None = None
) -> DataFrame:
    """Count a typed table's constraint violations (`n_breaches`) per `rule` and `column_name`.

    The rules are `primary_key`, which counts duplicate keys, `not_null`, `max_length` and, if
    `pages` is given, `foreign_key`. All checks share a single scan and shuffle of the table.
    """
    required_columns = [name for name in df.columns if name not in NULLABLE_COLUMNS]
    max_length_columns = [name for name in df.columns if name in MAX_LENGTHS]
    violations = {f"not_null:{name}": isnull(name) for name in required_columns}
    violations |= {
        f"max_length:{name}": length(name) > MAX_LENGTHS[name]
        for name in max_length_columns
    }
    if pages is not None:
        df = with_page_known(df, pages, spread_by="id")
        violations["foreign_key:page_id"] = col("page_id").isNotNull() & ~col(
            "page_known"
        )
    counts_per_key = df.groupBy(*key_columns).agg(
        count("*").alias("n"),
        *[count_if(condition).alias(check) for check, condition in violations.items()],
    )
    totals = counts_per_key.agg(
        count_if(col("n") > 1).alias(f"primary_key:{','.join(key_columns)}"),
        *[coalesce(F.sum(check), lit(0)).alias(check) for check in violations],
    )
    return totals.unpivot([], totals.columns, "check", "n_breaches").select(
        substring_index("check", ":", 1).alias("rule"),
        substring_index("check", ":", -1).alias("column_name"),
        "n_breaches",
    )


def source_warehouse_reconcile(
    sources: Entities, warehouse: Entities, retention_start: datetime
) -> DataFrame:
    """Return the rows that are `missing`, `different` or `extra` in the warehouse versus the sources.

    The sources only retain rows changed at or after `retention_start`, so an older warehouse row
    with no source match is not reported as extra. `changed_columns` lists the columns that differ.
    """
    discrepancies = [
        _reconcile(
            entity,
            getattr(sources, entity),
            getattr(warehouse, entity),
            retention_start,
        )
        for entity in ENTITIES
    ]
    return reduce(DataFrame.unionByName, discrepancies)


def _reconcile(
    entity: str, source: DataFrame, target: DataFrame, retention_start: datetime
) -> DataFrame:
    value_columns = sorted(name for name in ENTITIES[entity] if name not in ENTITY_KEY)
    source_row = col("theirs")
    target_row = col("ours")
    within_retention = target_row[CHANGE_TIME_COLUMNS[entity]] >= timestamp_literal(
        retention_start
    )
    status = (
        when(target_row.isNull(), "missing")
        .when(source_row.isNull() & within_retention, "extra")
        .when(source_row != target_row, "different")
    )
    changed_columns = concat_ws(
        ",",
        *[when(source_row[name] != target_row[name], name) for name in value_columns],
    )
    return (
        source.select("source_id", *ENTITY_KEY, struct(*value_columns).alias("theirs"))
        .join(
            target.select(*ENTITY_KEY, struct(*value_columns).alias("ours")),
            ENTITY_KEY[::-1],
            "full",
        )
        .select(
            lit(entity).alias("entity"),
            "source_id",
            *ENTITY_KEY,
            status.alias("status"),
            when(source_row != target_row, changed_columns).alias("changed_columns"),
        )
        .filter(col("status").isNotNull())
    )


def load_incidents(batch_results: DataFrame) -> DataFrame:
    """Group each project's consecutive rejected batches into incidents to avoid duplicate alerts.

    `batch_results` has one row per batch, like the batch log. `recovered_at` is the end of the next
    accepted batch, or null while the incident is ongoing.
    """
    latest_first_window = Window.partitionBy("project").orderBy(desc("batch_end"))
    next_accepted_end = F.min(when(col("accepted"), col("batch_end"))).over(
        latest_first_window
    )
    error_columns = ["n_invalid", "n_unknown_page", "n_repeated_keys"]
    time_columns = ["first_batch_end", "last_batch_end", "recovered_at"]
    return (
        batch_results.withColumn("recovered_at", next_accepted_end)
        .filter(~col("accepted"))
        .groupBy("project", "recovered_at")
        .agg(
            F.min("batch_end").alias("first_batch_end"),
            F.max("batch_end").alias("last_batch_end"),
            count("*").alias("n_batches"),
            F.sum(col("n_sessions") + col("n_events")).alias("n_rows_held"),
            *[F.sum(name).alias(name) for name in error_columns],
        )
        .select("project", *time_columns, "n_batches", "n_rows_held", *error_columns)
    )


def missed_load_windows(
    batches: DataFrame, source_events: DataFrame, period: timedelta = LOAD_PERIOD
) -> DataFrame:
    """Find gaps in each project's `batch_end` sequence and count the source events in each gap."""
    previous_end = col("previous_end")
    next_end = col("next_end")
    project_window = Window.partitionBy("project").orderBy("next_end")
    gaps = materialize(
        batches.select("project", col("batch_end").alias("next_end"))
        .distinct()
        .withColumn("previous_end", lag(next_end).over(project_window))
        .filter(next_end - previous_end > interval_literal(period))
    )
    # Bin the range join by day. Gaps do not overlap, so each event joins to only a few of them.
    gap_days = sequence(previous_end.cast("date"), next_end.cast("date"))
    missed_events = lookup_join(
        source_events.withColumn("day", day_of("created_at")),
        gaps.withColumn("day", explode(gap_days)),
        ["project", "day"],
        spread_by="id",
    ).filter(
        (col("created_at") >= previous_end)
        & (col("created_at") < next_end - interval_literal(period))
    )
    n_windows = periods_between(
        previous_end + interval_literal(MICROSECOND), next_end, period
    )
    return (
        gaps.unionByName(missed_events, allowMissingColumns=True)
        .groupBy("project", "previous_end", "next_end", n_windows.alias("n_windows"))
        .agg(count("created_at").alias("n_source_events"))
    )

"""Load the project databases into the warehouse in atomic batches.

`sources` holds the sessions and events of all project databases, with `source_id` and `project`
columns, as returned by `project_databases` and `Dataset.project_sources`.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse.functions.times import (
    MICROSECOND,
    interval_literal,
    timestamp_literal,
    periods_between,
)
from tallyhouse.jobs.marts import update_marts
from tallyhouse.jobs.warehouse import (
    BASE_TABLES,
    BATCH_LOG,
    ENTITY_TABLES,
    PAGES,
    QUARANTINE,
    RAW_TABLES,
    get_latest_changes,
    overwrite_rows,
    quarantine,
)
from tallyhouse.operators.constraints import check_primary_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.changes import (
    BATCH_COLUMNS,
    BATCH_KEY,
    BATCH_REJECTED,
    validate_batches,
    check_extract,
    check_lines,
    flag_rejected_batches,
    flag_repeated_keys,
    flag_unknown_pages,
    line_ids,
    filter_entities,
    valid_changes,
)
from tallyhouse.schemas import ENTITIES, ENTITY_KEY
from tallyhouse.sources.daily_csv import read_daily_csv
from tallyhouse.sources.extraction import (
    CHANGE_TIME_COLUMNS,
    LOAD_PERIOD,
    Entities,
    filter_recent_changes,
)
from tallyhouse.sources.stage import read_staged_csv, write_staged_csv
from tallyhouse.sources.store import Snapshot, Store, Transaction, retried

WINDOWS_PER_COMMIT = 288


def extract_to_stage(
    sources: Entities, stage_root: str, end: datetime, lookback: timedelta = LOAD_PERIOD
) -> str:
    """Stage the rows changed in [end - lookback, end) as CSV and return the batch id."""
    batch_id = f"{end - lookback:%Y%m%dT%H%M%S}-{end:%Y%m%dT%H%M%S}"
    extract = filter_recent_changes(sources, end, lookback)
    write_staged_csv(
        sources.sessions.sparkSession, extract._asdict(), stage_root, batch_id
    )
    return batch_id


@retried
def warehouse_load(
    sources: Entities,
    warehouse: Store,
    end: datetime,
    lookback: timedelta = LOAD_PERIOD,
) -> DataFrame:
    """Run one load: extract, stage, write raw tables, validate, upsert and refresh all six marts.

    An invalid row rejects its project's entire batch without blocking other projects. Tables and
    marts are updated in a single commit, so the call is safe to retry after a failure at any step.
    Returns the invalid rows of the rejected projects.
    """
    stage_root = f"{warehouse.root}/stage"
    batch_id = extract_to_stage(sources, stage_root, end, lookback)
    staged = Entities(
        *[
            read_staged_csv(warehouse.spark, stage_root, entity, batch_id)
            for entity in ENTITIES
        ]
    )
    lines = staged.side_by_side().withColumns(
        {"batch_end": timestamp_literal(end), "change_id": lit(None).cast("bigint")}
    )
    with warehouse.transaction() as transaction:
        replace_raw_tables(transaction, lines)
        _load_batches(transaction, check_lines(lines))
        update_marts(transaction)
    return read_rejected_rows(warehouse.snapshot()).filter(
        col("batch_end") == timestamp_literal(end)
    )


@retried
def load_staged_batches(warehouse: Store, lines: DataFrame) -> None:
    """Load a backlog of staged batches in one commit, as if sequentially in `batch_end` order."""
    with warehouse.transaction() as transaction:
        replace_raw_tables(transaction, lines)
        _load_batches(transaction, check_lines(lines))


@retried
def warehouse_catch_up(
    sources: Entities,
    warehouse: Store,
    first: datetime,
    last: datetime,
    windows_per_commit: int = WINDOWS_PER_COMMIT,
) -> None:
    """Backfill every window in [first, last), with the same result as loading them sequentially.

    Multiple windows are validated and applied in one pass. Each commit checkpoints its progress,
    and a later call with the same `first` resumes from that checkpoint.
    """
    if (last - first) % LOAD_PERIOD:
        raise ValueError(
            "a catch-up covers whole windows, or its last batch would be cut in two"
        )
    progress_key = f"catch_up:{first.isoformat()}"
    watermark = datetime.fromisoformat(
        warehouse.snapshot().progress.get(progress_key, first.isoformat())
    )
    changed_at = coalesce(
        *[
            when(col("entity") == entity, col(time_col))
            for entity, time_col in CHANGE_TIME_COLUMNS.items()
        ]
    )
    window_index = periods_between(timestamp_literal(first), changed_at, LOAD_PERIOD)
    window_end = timestamp_literal(first) + interval_literal(LOAD_PERIOD) * (
        window_index + 1
    )
    while watermark < last:
        start = watermark
        watermark = min(watermark + LOAD_PERIOD * windows_per_commit, last)
        extract_df = filter_recent_changes(
            sources, watermark, watermark - start
        ).side_by_side()
        with warehouse.transaction() as transaction:
            _load_batches(
                transaction,
                check_extract(extract_df.withColumn("batch_end", window_end)),
            )
            transaction.progress[progress_key] = watermark.isoformat()


def warehouse_initial_load(sources: Entities, warehouse: Store) -> None:
    """Create the warehouse tables and run a full load from the sources.

    Invalid rows and all rows with a duplicate key are quarantined without blocking other rows.
    """
    row_key = ["entity", *ENTITY_KEY]
    with warehouse.transaction() as transaction:
        for table in BASE_TABLES:
            transaction.create(table)
        changes_df = _materialize_changes(
            transaction, check_extract(sources.side_by_side())
        )
        duplicate_keys_df = transaction.materialize(
            check_primary_key(changes_df, row_key)
        )
        changes_df = flag_repeated_keys(changes_df, duplicate_keys_df, row_key)
        quarantine(transaction, changes_df)
        for entity, table in ENTITY_TABLES.items():
            overwrite_rows(
                transaction, table, filter_entities(valid_changes(changes_df), entity)
            )


def load_daily_csv(input_dir: str, warehouse: Store) -> DataFrame:
    """Load an external extractor's daily CSV files in one commit and return the invalid rows.

    A batch is one source's files for one day. An invalid row or duplicate key rejects the batch.
    Accepted rows are deduplicated by key, keeping the latest day and then the highest source id.
    """
    batch_cols = ["batch_end", "source_id"]
    row_key = ["entity", *batch_cols, *ENTITY_KEY]
    day_end = col("day").cast("timestamp_ntz") + interval_literal(
        timedelta(days=1) - MICROSECOND
    )
    lines = read_daily_csv(warehouse.spark, input_dir).side_by_side()
    lines = lines.withColumns(
        {"batch_end": day_end, "change_id": lit(None).cast("bigint")}
    )
    with warehouse.transaction() as transaction:
        changes_df = _materialize_changes(transaction, check_lines(lines))
        duplicate_keys_df = transaction.materialize(
            check_primary_key(changes_df, row_key)
        )
        changes_df = flag_repeated_keys(changes_df, duplicate_keys_df, row_key)
        batch_status_df = changes_df.groupBy(batch_cols).agg(
            (count("reason") == 0).alias("accepted")
        )
        changes_df = flag_rejected_batches(
            changes_df, transaction.materialize(batch_status_df), batch_cols
        )
        quarantine(transaction, changes_df)
        for entity, table in ENTITY_TABLES.items():
            latest_df = get_latest_changes(
                filter_entities(valid_changes(changes_df), entity), table, batch_cols
            )
            overwrite_rows(transaction, table, latest_df)
    return transaction.last_upsert(QUARANTINE).filter(col("reason") != BATCH_REJECTED)


def replace_raw_tables(transaction: Transaction, lines: DataFrame) -> None:
    """Write untyped staged lines to both raw tables, replacing all rows for the same projects."""
    projects_df = filter_entities(lines, *ENTITIES).select("project").distinct()
    for entity, table in RAW_TABLES.items():
        existing_df = transaction.read(table)
        retained_df = lookup_join(
            existing_df, projects_df, ["project"], "left_anti", spread_by=line_ids()
        )
        incoming_df = filter_entities(lines, entity).select(*table.columns)
        transaction.replace(table, retained_df.unionByName(incoming_df))


def read_raw_lines(snapshot: Snapshot) -> DataFrame:
    """Return the union of both raw tables."""
    return reduce(DataFrame.unionByName, map(snapshot.read, RAW_TABLES.values()))


def read_rejected_rows(snapshot: Snapshot) -> DataFrame:
    """Return the invalid rows, with rejection reasons, of batches that are still rejected."""
    rejected_batches_df = (
        snapshot.read(BATCH_LOG).filter(~col("accepted")).select(BATCH_COLUMNS)
    )
    invalid_df = snapshot.read(QUARANTINE).filter(col("reason") != BATCH_REJECTED)
    return lookup_join(
        invalid_df, rejected_batches_df, BATCH_COLUMNS, "left_semi", spread_by="id"
    )


def _materialize_changes(transaction: Transaction, checked_df: DataFrame) -> DataFrame:
    """Materialize changes so validation and writes see the same rows even if a source changes."""
    return transaction.materialize(
        flag_unknown_pages(checked_df, transaction.read(PAGES))
    )


def _load_batches(transaction: Transaction, checked_df: DataFrame) -> None:
    """Validate and log each batch, upsert accepted batches and quarantine rejected ones in full."""
    changes_df = _materialize_changes(transaction, checked_df)
    transaction.upsert(BATCH_LOG, validate_batches(changes_df))
    duplicate_keys_df = transaction.materialize(
        check_primary_key(changes_df, BATCH_KEY)
    )
    batch_status_df = transaction.last_upsert(BATCH_LOG)
    accepted_df = valid_changes(flag_rejected_batches(changes_df, batch_status_df))
    for entity, table in ENTITY_TABLES.items():
        overwrite_rows(
            transaction,
            table,
            get_latest_changes(filter_entities(accepted_df, entity), table),
        )
    flagged_df = flag_repeated_keys(changes_df, duplicate_keys_df, BATCH_KEY)
    quarantine(transaction, flag_rejected_batches(flagged_df, batch_status_df))

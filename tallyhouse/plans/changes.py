"""Cast and validate incoming sessions and events before loading them into the warehouse.

Staged text lines and typed extracts are both converted to *checked changes*: sessions and events
in one DataFrame with their typed fields, source metadata, a `line` struct with their raw text,
and a rejection `reason`, which is null for valid rows.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.casts import cast_trimmed
from tallyhouse.functions.evaluation import with_columns_once
from tallyhouse.operators import constraints
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import latest_per_key
from tallyhouse.plans.pages import with_page_known
from tallyhouse.schemas import (
    CHANGE_FIELDS,
    ENTITIES,
    ID_COLUMNS,
    ENTITY_KEY,
    MAX_LENGTHS,
    SESSION_VALUES,
    Columns,
)

# A batch is all the sessions and events that one project sent for one load window.
BATCH_COLUMNS = ["project", "batch_end"]
BATCH_KEY = ["entity", *BATCH_COLUMNS, *ID_COLUMNS]
ARRIVAL_ORDER = ["batch_end", "change_id"]
UNKNOWN_PAGE = "unknown_page"
REPEATED_KEY = "repeated_key"
BATCH_REJECTED = "batch_rejected"


def filter_entities(df: DataFrame, *entities: str) -> DataFrame:
    """Return the rows for the given entities."""
    return df.filter(col("entity").isin(*entities))


def line_ids() -> Column:
    """Return a line identifier: the change id for staged lines, and the id columns for extracts."""
    return struct("change_id", *ID_COLUMNS)


def check_lines(lines: DataFrame) -> DataFrame:
    """Convert staged text lines to checked changes. Lines of other entities are ignored."""
    with_raw_text = filter_entities(lines, *ENTITIES).withColumn(
        "line", struct(*CHANGE_FIELDS)
    )
    return _with_reason(_cast_columns(with_raw_text, CHANGE_FIELDS))


def check_extract(extract: DataFrame) -> DataFrame:
    """Convert a combined extract of typed sessions and events to checked changes."""
    line = struct(*[col(name).cast("string").alias(name) for name in CHANGE_FIELDS])
    null_change_id = lit(None).cast("bigint")
    return _with_reason(
        extract.withColumns({"line": line, "change_id": null_change_id})
    )


def flag_unknown_pages(changes: DataFrame, pages: DataFrame) -> DataFrame:
    """Set `reason` to `unknown_page` for otherwise valid events whose page does not exist."""
    is_unknown_page = (col("entity") == "events") & ~col("page_known")
    return (
        with_page_known(changes, pages, spread_by=line_ids())
        .withColumn("reason", coalesce("reason", when(is_unknown_page, UNKNOWN_PAGE)))
        .select(changes.columns)
    )


def flag_repeated_keys(
    changes: DataFrame, duplicate_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Set `reason` to `repeated_key` for otherwise valid rows whose key is in `duplicate_keys`."""
    return _flag_matching_keys(changes, duplicate_keys, key, REPEATED_KEY)


def flag_rejected_batches(
    changes: DataFrame,
    batch_results: DataFrame,
    batch_columns: Sequence[str] = tuple(BATCH_COLUMNS),
) -> DataFrame:
    """Set `reason` to `batch_rejected` for otherwise valid rows in batches that failed validation."""
    return _flag_matching_keys(
        changes, batch_results.filter(~col("accepted")), batch_columns, BATCH_REJECTED
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the checked changes that passed validation."""
    return changes.filter(col("reason").isNull())


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the checked changes that were rejected, with raw text in place of the typed values."""
    return (
        changes.filter(col("reason").isNotNull())
        .drop(*CHANGE_FIELDS)
        .select("*", "line.*")
    )


def cast_sessions(lines: DataFrame) -> DataFrame:
    """Return the valid staged session lines as typed rows, keeping duplicate keys."""
    return _valid_lines(lines, "sessions")


def cast_events(lines: DataFrame) -> DataFrame:
    """Return the valid staged event lines as typed rows, keeping duplicate keys and unknown pages."""
    return _valid_lines(lines, "events")


def validate_batches(changes: DataFrame) -> DataFrame:
    """Return row and violation counts per batch of checked changes, and whether it can be loaded."""
    is_unknown_page = col("reason") == UNKNOWN_PAGE
    is_valid = col("reason").isNull() | is_unknown_page
    key_counts = changes.groupBy(BATCH_KEY).agg(
        count("*").alias("n_rows"),
        count_if(is_valid).alias("n_valid"),
        count_if(is_unknown_page).alias("n_unknown_page"),
    )
    entity_counts = [
        F.sum(when(col("entity") == entity, col("n_rows")).otherwise(0)).alias(
            f"n_{entity}"
        )
        for entity in ENTITIES
    ]
    return (
        key_counts.groupBy(BATCH_COLUMNS)
        .agg(
            *entity_counts,
            F.sum(col("n_rows") - col("n_valid")).alias("n_invalid"),
            F.sum("n_unknown_page").alias("n_unknown_page"),
            count_if(col("n_valid") > 1).alias("n_repeated_keys"),
        )
        .withColumn(
            "accepted", expr("n_invalid + n_unknown_page + n_repeated_keys = 0")
        )
    )


def staged_duplicate_keys(lines: DataFrame) -> DataFrame:
    """Return the duplicate keys within each staged batch. Ids are compared numerically."""
    return constraints.check_primary_key(
        _cast_columns(filter_entities(lines, *ENTITIES), ID_COLUMNS).dropna(
            subset=list(ID_COLUMNS)
        ),
        BATCH_KEY,
        F.min("change_id").alias("first_change_id"),
        F.max("change_id").alias("last_change_id"),
    )


def staged_unknown_pages(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the staged events whose page id can be parsed but is not in `pages`."""
    events = _cast_columns(filter_entities(lines, "events"), ["page_id"]).select(
        "change_id", *BATCH_COLUMNS, "page_id"
    )
    return constraints.check_foreign_key(
        events, "page_id", pages, "id", row_id="change_id"
    )


def staged_nulls(lines: DataFrame) -> DataFrame:
    """Return every not-null violation in the staged lines."""
    keep_columns = ["change_id", "entity", *BATCH_COLUMNS]
    return _check_each_entity(
        lines,
        lambda df, columns: constraints.check_not_null(
            df, list(columns), keep=keep_columns
        ),
    )


def staged_domain_violations(lines: DataFrame) -> DataFrame:
    """Return every staged value that is too long, cannot be cast or is an id that exceeds 32 bits."""
    keep_columns = ["change_id"]
    return _check_each_entity(
        lines,
        lambda df, columns: constraints.check_domain(
            df, columns, MAX_LENGTHS, keep=keep_columns
        ),
    )


def session_version_history(sessions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from typed session lines, with a validity period per version.

    Only the latest line per key and batch is kept, so each window partition has at most one row
    per load window.
    """
    session_window = Window.partitionBy(ENTITY_KEY).orderBy("batch_end")
    values = struct(*SESSION_VALUES)
    return (
        latest_per_key(sessions, [*ENTITY_KEY, "batch_end"], ["change_id"])
        .withColumn("repeats", values.eqNullSafe(lag(values).over(session_window)))
        .filter(~col("repeats"))
        .select(
            *ENTITY_KEY,
            row_number().over(session_window).cast("bigint").alias("version"),
            *SESSION_VALUES,
            col("batch_end").alias("valid_from"),
            lead("batch_end").over(session_window).alias("valid_to"),
        )
    )


def _flag_matching_keys(
    changes: DataFrame, keys_to_flag: DataFrame, key: Sequence[str], reason: str
) -> DataFrame:
    reason_lookup = keys_to_flag.select(*key, lit(reason).alias("_listed"))
    return (
        lookup_join(changes, reason_lookup, key, "left", spread_by=line_ids())
        .withColumn("reason", coalesce("reason", "_listed"))
        .drop("_listed")
    )


def _cast_columns(lines: DataFrame, names: Iterable[str]) -> DataFrame:
    casts = {name: cast_trimmed(col(name), CHANGE_FIELDS[name]) for name in names}
    return with_columns_once(lines, casts)


def _valid_lines(lines: DataFrame, entity: str) -> DataFrame:
    valid_rows = valid_changes(check_lines(filter_entities(lines, entity)))
    return valid_rows.select("change_id", "batch_end", *ENTITIES[entity])


def _check_each_entity(
    lines: DataFrame, check: Callable[[DataFrame, Columns], DataFrame]
) -> DataFrame:
    violations = [
        check(filter_entities(lines, entity), columns)
        for entity, columns in ENTITIES.items()
    ]
    return reduce(DataFrame.unionByName, violations)


def _with_reason(df: DataFrame) -> DataFrame:
    """List all faults of a row, as in `null:user_id,too_long:page_name`."""
    violations = ", ".join(_violation_sql(name) for name in ["project", *CHANGE_FIELDS])
    return with_columns_once(
        df, {"reason": expr(f"nullif(concat_ws(',', {violations}), '')")}
    )


def _violation_sql(name: str) -> str:
    entity_list = ", ".join(
        f"'{entity}'" for entity, columns in ENTITIES.items() if name in columns
    )
    raw_value = f"line.{name}" if name in CHANGE_FIELDS else name
    too_long = (
        f"length({name}) > {MAX_LENGTHS[name]}" if name in MAX_LENGTHS else "false"
    )
    return f"""
        CASE WHEN entity NOT IN ({entity_list}) THEN NULL
             WHEN {raw_value} IS NULL THEN 'null:{name}'
             WHEN {name} IS NULL THEN 'uncastable:{name}'
             WHEN {too_long} THEN 'too_long:{name}' END
    """

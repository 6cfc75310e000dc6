"""Union rows from multiple project databases and filter them to recent changes."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, substring

from tallyhouse.functions.times import in_window

LOAD_PERIOD = timedelta(minutes=10)
PROJECT_LABEL_LENGTH = 10
# Last-modified timestamp column for each entity. Events are insert-only.
CHANGE_TIME_COLUMNS = {"sessions": "updated_at", "events": "created_at"}


class Entities(NamedTuple):
    """A pair of related session and event DataFrames."""

    sessions: DataFrame
    events: DataFrame

    def side_by_side(self) -> DataFrame:
        """Union sessions and events, adding an `entity` column. Missing columns are null."""
        return side_by_side(self._asdict())


def side_by_side(
    tables: Mapping[str, DataFrame], label_col: str = "entity"
) -> DataFrame:
    """Union tables by column name, tagging rows with their table name. Missing columns are null."""
    tagged_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def add_project_column(df: DataFrame, label: str | None = None) -> DataFrame:
    """Add a `project` column set to `label`, or by default the first ten characters of `source_id`."""
    default_label = substring("source_id", 1, PROJECT_LABEL_LENGTH)
    return df.withColumn("project", default_label if label is None else lit(label))


def union_sources(
    sources: Mapping[str, DataFrame], labels: Mapping[str, str | None] | None = None
) -> DataFrame:
    """Union the same table from multiple sources, adding `source_id` and `project` to each row."""
    tagged_dfs = [
        add_project_column(
            df.select(lit(source_id).alias("source_id"), "*"),
            (labels or {}).get(source_id),
        )
        for source_id, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def recent_sessions(
    sessions: DataFrame, end: datetime, lookback: timedelta = LOAD_PERIOD
) -> DataFrame:
    """Return sessions last updated in [end - lookback, end)."""
    return sessions.filter(
        in_window(CHANGE_TIME_COLUMNS["sessions"], end - lookback, end)
    )


def filter_recent_events(
    events: DataFrame, end: datetime, lookback: timedelta = LOAD_PERIOD
) -> DataFrame:
    """Return events created in [end - lookback, end)."""
    return events.filter(in_window(CHANGE_TIME_COLUMNS["events"], end - lookback, end))


def filter_recent_changes(
    sources: Entities, end: datetime, lookback: timedelta = LOAD_PERIOD
) -> Entities:
    """Return sessions and events that changed in [end - lookback, end)."""
    return Entities(
        recent_sessions(sources.sessions, end, lookback),
        filter_recent_events(sources.events, end, lookback),
    )

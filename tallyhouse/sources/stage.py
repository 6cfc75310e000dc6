"""CSV staging area between the project databases and the warehouse.

Each extract has its own directory, with separate files per entity and source:

    <root>/<batch id>/<entity>/write=<number>/source=<source id>/part-*.csv

All strings round-trip unchanged, including empty strings, padding, quotes and line breaks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_encode

from tallyhouse.schemas import SOURCE_EVENTS, SOURCE_SESSIONS
from tallyhouse.sources.store import Store, Table

STAGED_COLUMNS = {
    "sessions": {**SOURCE_SESSIONS, "project": "string"},
    "events": {**SOURCE_EVENTS, "project": "string"},
}
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "multiLine": "true",
    # Multiline CSV files are not splittable across tasks, so keep them small.
    "maxRecordsPerFile": "1000000",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark reads the null marker as null even when quoted, and can drop NUL characters. Backslashes
# and NULs are therefore escaped as a backslash followed by their hex code.
ESCAPES = {"\\": r"\5c", "\0": r"\00"}


def write_staged_csv(
    spark: SparkSession, extracts: Mapping[str, DataFrame], root: str, batch_id: str
) -> None:
    """Stage each entity's extract, overwriting its existing data for this batch ID."""
    with Store(spark, f"{root}/{batch_id}").transaction() as transaction:
        for entity, df in extracts.items():
            string_cols = {
                name: _to_text(name, dtype)
                for name, dtype in STAGED_COLUMNS[entity].items()
            }
            partition_cols = {"source": url_encode("source_id")}
            transaction.replace(
                _get_staging_table(entity), df.withColumns(string_cols | partition_cols)
            )


def read_staged_csv(
    spark: SparkSession, root: str, entity: str, batch_id: str
) -> DataFrame:
    """Read an entity's staged rows as strings. The result is empty if the batch was never staged."""
    staged_df = Store(spark, f"{root}/{batch_id}").read(_get_staging_table(entity))
    columns = STAGED_COLUMNS[entity]
    unescaped_cols = {
        name: _unescape(name) for name, dtype in columns.items() if dtype == "string"
    }
    return staged_df.withColumns(unescaped_cols).select(*columns)


def read_staged_csv_typed(
    spark: SparkSession, root: str, entity: str, batch_id: str
) -> DataFrame:
    """Read an entity's staged rows and cast the columns back to their source types."""
    typed_cols = {
        name: col(name).cast(dtype) for name, dtype in STAGED_COLUMNS[entity].items()
    }
    return read_staged_csv(spark, root, entity, batch_id).withColumns(typed_cols)


def _to_text(name: str, dtype: str) -> Column:
    column = col(name).cast("string")
    if dtype == "string":
        for character, escape in ESCAPES.items():
            column = replace(column, lit(character), lit(escape))
    return column


def _unescape(name: str) -> Column:
    column = col(name)
    for character, escape in reversed(ESCAPES.items()):
        column = replace(column, lit(escape), lit(character))
    return column


def _get_staging_table(entity: str) -> Table:
    columns = dict.fromkeys([*STAGED_COLUMNS[entity], "source"], "string")
    return Table(
        entity, columns, partition_by=["source"], file_format="csv", options=CSV_OPTIONS
    )

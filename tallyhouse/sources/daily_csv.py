"""Read and write sessions and events as plain CSV for exchange with other tools.

    <root>/<entity>/source_id=<source id>/day=<yyyy-MM-dd>/*.csv

Files are UTF-8 with a header, and `project` is the last column. Fields containing a comma, quote
or line break are quoted, with embedded quotes doubled. Nothing else is escaped, so nulls cannot be
represented: an empty field is an empty string. Line endings are either all LF or all CRLF. Readers
need no metadata beyond the files themselves.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import day_of
from tallyhouse.schemas import EVENT_VALUES, ID_COLUMNS, SESSION_VALUES, to_ddl
from tallyhouse.sources.extraction import CHANGE_TIME_COLUMNS, Entities
from tallyhouse.sources.files import Files

FILE_COLUMNS = {
    "sessions": [*ID_COLUMNS, *SESSION_VALUES, "project"],
    "events": [*ID_COLUMNS, *EVENT_VALUES, "project"],
}
PARTITION_COLUMNS = {"source_id": "string", "day": "date"}
# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 1_000_000
PLAIN_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_daily_csv(extract: Entities, root: str) -> None:
    """Write typed rows with `source_id` and `project` to a new path, by source and change date."""
    for entity, df in extract._asdict().items():
        string_cols = [
            col(name).cast("string").alias(name) for name in FILE_COLUMNS[entity]
        ]
        output_df = df.select(
            *string_cols, "source_id", day_of(CHANGE_TIME_COLUMNS[entity])
        )
        writer = output_df.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(
            *PARTITION_COLUMNS
        )
        writer = writer.options(
            **PLAIN_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
        )
        writer.csv(f"{root}/{entity}")


def read_daily_csv(spark: SparkSession, root: str) -> Entities:
    """Read all files as string columns plus `source_id` and `day`, failing on a header mismatch."""

    def read_entity(entity: str) -> DataFrame:
        path = f"{root}/{entity}"
        schema = to_ddl(
            dict.fromkeys(FILE_COLUMNS[entity], "string") | PARTITION_COLUMNS
        )
        if not Files(spark, path).exists(path):
            return spark.createDataFrame([], schema)
        reader = spark.read.schema(schema).options(
            **PLAIN_CSV_OPTIONS, pathGlobFilter="*.csv"
        )
        line_sep = _detect_line_separator(spark, path, FILE_COLUMNS[entity])
        return reader.csv(
            path, enforceSchema=False, mode="FAILFAST", lineSep=line_sep
        ).fillna("")

    return Entities(*map(read_entity, FILE_COLUMNS))


def _detect_line_separator(spark: SparkSession, path: str, columns: list[str]) -> str:
    """Detect the line separator from a header. Spark's auto-detection alters quoted line breaks."""
    lines = spark.read.text(
        path, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    header = lines.filter(col("value").contains(",".join(columns))).first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"

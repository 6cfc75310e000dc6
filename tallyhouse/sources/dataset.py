"""Input tables in a data directory, each a Parquet file or directory named `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.sources.extraction import Entities, add_project_column
from tallyhouse.sources.files import Files

TABLES = {
    "user_sessions": schemas.SESSIONS,
    "user_events": schemas.EVENTS,
    "user_transactions": schemas.TRANSACTIONS,
    "exchange_rates": schemas.EXCHANGE_RATES,
    "site_pages": schemas.PAGES,
    "source_sessions": schemas.SOURCE_SESSIONS,
    "source_events": schemas.SOURCE_EVENTS,
    "staged_changes": schemas.STAGED_CHANGES,
    "event_messages": schemas.EVENT_MESSAGES,
    "weather_locations": schemas.WEATHER_LOCATIONS,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "weather_history": schemas.WEATHER_HISTORY,
    "arriving_transactions": schemas.ARRIVAL_COLUMNS | schemas.TRANSACTIONS,
    "arriving_rates": schemas.ARRIVAL_COLUMNS | schemas.EXCHANGE_RATES,
    "arriving_pages": schemas.ARRIVAL_COLUMNS | schemas.PAGES,
    "audit_records": schemas.AUDIT_RECORDS,
}
STEP_BYTES_SETTING = "spark.tallyhouse.stepBytes"
DEFAULT_STEP_BYTES = 16 << 30


def _table_property(name: str) -> property:
    return property(lambda dataset: dataset.read(name), doc=f"The table `{name}`.")


@dataclass(frozen=True)
class Dataset:
    """Reads input tables with explicit schemas to avoid running schema inference jobs."""

    spark: SparkSession
    folder: str

    sessions = _table_property("user_sessions")
    events = _table_property("user_events")
    transactions = _table_property("user_transactions")
    rates = _table_property("exchange_rates")
    pages = _table_property("site_pages")
    staged_changes = _table_property("staged_changes")
    messages = _table_property("event_messages")
    locations = _table_property("weather_locations")
    responses = _table_property("weather_responses")
    history = _table_property("weather_history")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
            self.path(name)
        )

    def arriving(self, entity: str) -> DataFrame:
        """Read the pending inserts and updates for `transactions`, `rates` or `pages`."""
        return self.read(f"arriving_{entity}")

    @property
    def project_sources(self) -> Entities:
        """Copies of the project databases, with the `project` column that load jobs expect."""
        return Entities(
            add_project_column(self.read("source_sessions")),
            add_project_column(self.read("source_events")),
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files.

        `spark.tallyhouse.stepBytes` limits the micro-batch size, so stopping during a backlog
        loses at most one micro-batch of work.
        """
        path = self.path(name)
        if Files(self.spark, path).is_file(path):
            # The file stream source needs a directory or glob, so pass a single file as a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        max_bytes_per_trigger = self.spark.conf.get(
            STEP_BYTES_SETTING, str(DEFAULT_STEP_BYTES)
        )
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", max_bytes_per_trigger
        )
        return reader.schema(schemas.to_ddl(TABLES[name])).parquet(path)

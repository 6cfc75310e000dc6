"""Schemas, keys and length limits for the input data."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# User IDs are unique only within a project, and row IDs only within a user.
USER_KEY = ["project", "user_id"]
ENTITY_KEY = ["project", "user_id", "id"]
RATE_KEY = ["currency_from", "currency_to", "currency_date"]

# Maximum string lengths accepted by the warehouse, in Unicode code points.
MAX_LENGTHS = {
    "project": 20,
    "page_name": 50,
    "event_name": 50,
    "name": 50,
    "currency": 10,
    "currency_from": 10,
    "currency_to": 10,
}
# All other warehouse columns are non-nullable.
NULLABLE_COLUMNS = ["success"]

ID_COLUMNS = {"user_id": "bigint", "id": "bigint"}
SESSION_VALUES = {
    "active": "boolean",
    "page_name": "string",
    "last_activity_at": "timestamp_ntz",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}
EVENT_VALUES = {
    "event_name": "string",
    "page_id": "bigint",
    "created_at": "timestamp_ntz",
}

SESSIONS = {"project": "string", **ID_COLUMNS, **SESSION_VALUES}
EVENTS = {**ID_COLUMNS, "project": "string", **EVENT_VALUES}
ENTITIES = {"sessions": SESSIONS, "events": EVENTS}

TRANSACTIONS = {
    "project": "string",
    "id": "bigint",
    "user_id": "bigint",
    "created_at": "timestamp_ntz",
    "amount": "decimal(18,4)",
    "currency": "string",
    "success": "boolean",
}
EXCHANGE_RATES = {
    "currency_from": "string",
    "currency_to": "string",
    "exchange_rate": "decimal(18,8)",
    "currency_date": "date",
}
PAGES = {"id": "bigint", "name": "string", "created_at": "timestamp_ntz"}

SOURCE_SESSIONS = {"source_id": "string", **ID_COLUMNS, **SESSION_VALUES}
SOURCE_EVENTS = {"source_id": "string", **ID_COLUMNS, **EVENT_VALUES}

# Combined session and event columns; those that do not apply to a row's entity are null.
CHANGE_FIELDS = {**ID_COLUMNS, **SESSION_VALUES, **EVENT_VALUES}
STAGED_CHANGES = {
    "change_id": "bigint",
    "batch_end": "timestamp_ntz",
    "entity": "string",
    "project": "string",
    **dict.fromkeys(CHANGE_FIELDS, "string"),
}
# Metadata columns that precede a table's columns in its change feed of inserts and updates.
ARRIVAL_COLUMNS = {"change_id": "bigint", "received_at": "timestamp_ntz"}
EVENT_MESSAGES = {
    "message_offset": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "string",
}
# Combined schema for the sessions, events, transactions and reviews of audited accounts.
AUDIT_RECORDS = {
    "entity": "string",
    **SESSIONS,
    **EVENTS,
    **TRANSACTIONS,
    "verdict": "string",
}

TEMPERATURE_MEASURES = {
    "temp": "double",
    "feels_like": "double",
    "temp_min": "double",
    "temp_max": "double",
    "pressure": "bigint",
}
WIND_MEASURES = {"speed": "double", "deg": "bigint"}
WEATHER_MEASURES = {**TEMPERATURE_MEASURES, **WIND_MEASURES}
WEATHER_HISTORY = {"location": "string", "datetime": "string", **WEATHER_MEASURES}
WEATHER_LOCATIONS = {
    "location": "string",
    "lat": "double",
    "lon": "double",
    "time_zone": "string",
}
WEATHER_RESPONSES = {
    "response_id": "bigint",
    "location": "string",
    "polled_at": "timestamp_ntz",
    "status": "int",
    "body": "string",
}


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())

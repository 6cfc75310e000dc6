"""Parse weather API JSON responses into observations and derive temperature and wind series."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    convert_timezone,
    count,
    count_distinct,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    when,
)

from tallyhouse.functions.evaluation import with_columns_once
from tallyhouse.functions.strict_json import (
    is_coerced_string,
    is_json_string,
    with_json_object,
)
from tallyhouse.functions.times import day_of, from_epoch_seconds
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import latest_per_key

# The response fields to parse. Weather entries stay as strings because only the first is used.
BODY_SCHEMA = """
    coord struct<lat double, lon double>,
    weather array<string>,
    sys struct<country string>,
    name string,
    main struct<temp double, feels_like double, temp_min double, temp_max double,
                pressure bigint, humidity bigint>,
    wind struct<speed double, deg bigint, gust double>,
    clouds struct<all bigint>,
    dt bigint
"""
ENTRY_SCHEMA = "main string, description string"
# The seventeen observation fields, mapped to their JSON paths in the response.
TEXT_PATHS = {
    "weather_classification": "weather[0].main",
    "weather_description": "weather[0].description",
    "country": "sys.country",
    "location_name": "name",
}
FIELD_PATHS = {
    "latitude": "coord.lat",
    "longitude": "coord.lon",
    **TEXT_PATHS,
    "temperature": "main.temp",
    "feels_like_temperature": "main.feels_like",
    "minimal_temperature": "main.temp_min",
    "maximal_temperature": "main.temp_max",
    "pressure": "main.pressure",
    "humidity": "main.humidity",
    "wind_speed": "wind.speed",
    "wind_direction_degree": "wind.deg",
    "wind_gust": "wind.gust",
    "clouds": "clouds.all",
    "dt": "dt",
}
# The last second of 9999-12-30, which has a four-digit year in every time zone.
MAX_EPOCH_SECONDS = 253402214399

# The output columns of each series, mapped to their source observation fields.
TEMPERATURE_FIELDS = {
    "temp": "temperature",
    "feels_like": "feels_like_temperature",
    "temp_min": "minimal_temperature",
    "temp_max": "maximal_temperature",
    "pressure": "pressure",
}
WIND_FIELDS = {"speed": "wind_speed", "deg": "wind_direction_degree"}
CURRENT_CONDITIONS = [
    "location",
    "response_id",
    "dt",
    "weather_classification",
    "temperature",
    "pressure",
    "wind_speed",
    "wind_direction_degree",
]

# IANA zone names that Spark resolves although Java does not list them.
UNLISTED_ZONES = ["EST", "GMT+0", "GMT-0", "HST", "MST"]
# IANA zone names that Spark does not resolve, mapped to equivalent zones.
ZONE_ALIASES = {"Factory": "UTC", "ROC": "Asia/Taipei"}


def decode_responses(responses: DataFrame, body_column: str = "body") -> DataFrame:
    """Add an `observation` struct to each response and a rejection `reason` to invalid ones.

    `malformed`: not a single JSON object, or a field has the wrong type. `no_weather`: no weather
    entry, as in API error responses. `no_dt`: the observation time is missing or out of range.
    """
    first_entry = get("_body.weather", 0)
    parsed = with_json_object(responses, body_column, BODY_SCHEMA, "_body")
    parsed = with_columns_once(parsed, {"_entry": from_json(first_entry, ENTRY_SCHEMA)})
    # A string entry may hold a serialized object. Only check if some array starts with a string.
    is_string_entry = when(
        col(body_column).rlike(r'\[\s*"'), is_json_string(body_column, "weather[0]")
    )
    has_wrong_type = reduce(
        or_,
        [_has_type_mismatch(path, body_column) for path in TEXT_PATHS.values()],
        ~first_entry.startswith("{") | is_string_entry,
    )
    reason = (
        when(isnull("_body") | has_wrong_type, "malformed")
        .when(expr("_body.weather IS NULL OR size(_body.weather) = 0"), "no_weather")
        .when(
            expr(f"_body.dt IS NULL OR _body.dt NOT BETWEEN 0 AND {MAX_EPOCH_SECONDS}"),
            "no_dt",
        )
    )
    fields = ", ".join(
        f"{_decoded_column_name(path)} AS {name}" for name, path in FIELD_PATHS.items()
    )
    return with_columns_once(parsed, {"reason": reason}).selectExpr(
        *responses.columns, f"struct({fields}) AS observation", "reason"
    )


def valid_observations(decoded: DataFrame) -> DataFrame:
    """Flatten the observations of valid decoded responses, keeping `response_id` and `location`."""
    return decoded.filter(isnull("reason")).select(
        "response_id", "location", "observation.*"
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the invalid decoded responses with their original columns and rejection `reason`."""
    return decoded.filter(isnotnull("reason")).drop("observation")


def weather_parse(responses: DataFrame, body_column: str = "body") -> DataFrame:
    """Flatten each valid response into the seventeen observation fields. Missing ones are null."""
    return valid_observations(decode_responses(responses, body_column))


def weather_rejects(responses: DataFrame, body_column: str = "body") -> DataFrame:
    """Return the responses that `weather_parse` filters out, with the rejection `reason`."""
    return rejected(decode_responses(responses, body_column))


def weather_readings(
    observations: DataFrame, tz: str | Column = "UTC", keep: Sequence[str] = ()
) -> DataFrame:
    """Return temperature and wind readings, with `day` and `datetime` in the time zone `tz`."""
    local_time = convert_timezone(lit("UTC"), lit(tz), from_epoch_seconds(col("dt")))
    return observations.select(
        *keep,
        local_time.cast("date").alias("day"),
        local_time.cast("string").alias("datetime"),
        *[
            col(field).alias(name)
            for name, field in (TEMPERATURE_FIELDS | WIND_FIELDS).items()
        ],
    )


def weather_temperature(
    observations: DataFrame, tz: str | Column = "UTC", keep: Sequence[str] = ()
) -> DataFrame:
    """Return the temperature time series, with the `keep` columns first."""
    return weather_readings(observations, tz, keep).select(
        *keep, "datetime", *TEMPERATURE_FIELDS
    )


def weather_wind(
    observations: DataFrame, tz: str | Column = "UTC", keep: Sequence[str] = ()
) -> DataFrame:
    """Return the wind time series, with the `keep` columns first."""
    return weather_readings(observations, tz, keep).select(
        *keep, "datetime", *WIND_FIELDS
    )


def weather_history_union(
    history: DataFrame | None, new_readings: DataFrame
) -> DataFrame:
    """Union new readings with the history by column name, without deduplicating."""
    return (
        new_readings
        if history is None
        else history.unionByName(new_readings, allowMissingColumns=True)
    )


def weather_local_series(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Return readings in each location's local time, or in UTC if it has no valid IANA zone."""
    is_valid_zone = array_contains(
        _zone_names(locations.sparkSession), col("time_zone")
    )
    with_zone = lookup_join(
        observations,
        locations.filter(is_valid_zone).select("location", "time_zone"),
        ["location"],
        "left",
        spread_by="response_id",
    ).fillna({"time_zone": "UTC"})
    zone = col("time_zone")
    alias_exprs = [
        when(zone == alias, target) for alias, target in ZONE_ALIASES.items()
    ]
    keep = ["response_id", "location", "time_zone"]
    return weather_readings(with_zone, coalesce(*alias_exprs, zone), keep)


def weather_poll_coverage(responses: DataFrame) -> DataFrame:
    """Compute polling coverage metrics for each location and day it was polled.

    `n_polls` counts the scheduled times with any response, `n_usable_polls` those with a valid one,
    and `n_observations` the distinct observations, which is lower if the API returned stale data.
    """
    is_valid = col("reason").isNull()
    return (
        decode_responses(responses)
        .groupBy("location", day_of("polled_at"))
        .agg(
            count("*").alias("n_answers"),
            count("reason").alias("n_rejected"),
            count_distinct("polled_at").alias("n_polls"),
            count_distinct(when(is_valid, col("polled_at"))).alias("n_usable_polls"),
            count_distinct(when(is_valid, col("observation.dt"))).alias(
                "n_observations"
            ),
        )
    )


def current_conditions(observations: DataFrame) -> DataFrame:
    """Return the latest observation for each location. Supports streaming input."""
    conditions = observations.select(CURRENT_CONDITIONS)
    return latest_per_key(conditions, ["location"], ["dt", "response_id"])


def _decoded_column_name(path: str) -> str:
    """Return the name of the parsed column for a JSON path in the response."""
    return f"_body.{path}".replace("_body.weather[0]", "_entry")


def _has_type_mismatch(path: str, body_column: str) -> Column:
    """Check if a string field holds a non-string value, ignoring weather entries after the first."""
    relative_path = path.removeprefix("weather[0].")
    json_expr = body_column if relative_path == path else "get(_body.weather, 0)"
    return is_coerced_string(col(_decoded_column_name(path)), json_expr, relative_path)


def _zone_names(spark: SparkSession) -> Column:
    """Return an array of IANA zone names, without the offsets and abbreviations Spark also accepts."""
    java = spark._jvm.java
    java_zone_ids = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    names = [name for name in java_zone_ids if not name.startswith("SystemV/")]
    return split(lit(",".join([*names, *UNLISTED_ZONES, *ZONE_ALIASES])), ",")

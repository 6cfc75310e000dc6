"""Reports on the weather history, which contains duplicate rows, gaps and sensor errors."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    floor,
    hour,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.casts import cast_timestamp_seconds
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.functions.times import (
    HOUR,
    day_of,
    interval_literal,
    floor_time,
    periods_between,
)
from tallyhouse.operators.moving_median import neighbour_median
from tallyhouse.schemas import WEATHER_MEASURES

COMPASS_SECTORS = 16
SPIKE_RADIUS = timedelta(hours=3)


def timestamped_readings(history: DataFrame) -> DataFrame:
    """Return the distinct rows with a valid `datetime`, parsed into the timestamp `observed_at`."""
    return (
        history.distinct()
        .withColumn("observed_at", cast_timestamp_seconds(col("datetime")))
        .filter(col("observed_at").isNotNull())
    )


def most_complete_reading(condition: Column) -> Column:
    """Return an aggregate that selects the measures of one row matching `condition`, or null if none.

    Picks the row with the most non-null measures. Ties go to the greatest values, so the result is
    deterministic.
    """
    n_present = sum(col(name).isNotNull().cast("int") for name in WEATHER_MEASURES)
    return F.max(
        when(condition, struct(n_present.alias("n_present"), *WEATHER_MEASURES))
    )


def weather_daily_summary(history: DataFrame) -> DataFrame:
    """Aggregate temperature, pressure, wind and hourly coverage by location and day."""
    hour_bitmask = bit_or(call_function("shiftleft", lit(1), hour("observed_at")))
    return (
        timestamped_readings(history)
        .groupBy("location", day_of("observed_at"))
        .agg(
            count("*").alias("n_readings"),
            bit_count(hour_bitmask).cast("bigint").alias("n_hours"),
            F.min(finite_or_null("temp")).alias("min_temp"),
            F.max(finite_or_null("temp")).alias("max_temp"),
            avg(finite_or_null("temp")).alias("mean_temp"),
            avg("pressure").alias("mean_pressure"),
            avg(finite_or_null("speed")).alias("mean_speed"),
            F.max(finite_or_null("speed")).alias("max_speed"),
        )
    )


def wind_rose(history: DataFrame) -> DataFrame:
    """Aggregate wind frequency and speed by location and compass sector. Sector 0 is north."""
    sector_width = 360 / COMPASS_SECTORS
    sector = floor((col("deg") + sector_width / 2) / sector_width) % COMPASS_SECTORS
    total_readings = F.sum("n_readings").over(Window.partitionBy("location"))
    return (
        history.filter((finite_or_null("speed") > 0) & col("deg").between(0, 360))
        .distinct()
        .groupBy("location", sector.cast("int").alias("sector"))
        .agg(
            count("*").alias("n_readings"),
            avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
        )
        .withColumn("share", col("n_readings") / total_readings)
        .select("location", "sector", "n_readings", "share", "mean_speed", "max_speed")
    )


def hourly_temperatures(history: DataFrame) -> DataFrame:
    """Return the mean `temp` for each location and clock hour that has a finite reading."""
    return (
        timestamped_readings(history.filter(finite_or_null("temp").isNotNull()))
        .groupBy("location", floor_time(col("observed_at"), HOUR).alias("hour_start"))
        .agg(avg("temp").alias("temp"))
    )


def weather_hourly_fill(history: DataFrame, max_missing_hours: int = 24) -> DataFrame:
    """Resample temperatures to an hourly series, filling short gaps by linear interpolation."""
    location_window = Window.partitionBy("location").orderBy("hour_start")
    hours_to_next = col("distance")
    step = col("step")
    temp = col("temp")
    n_filled = when(
        hours_to_next - 1 <= max_missing_hours, hours_to_next - 1
    ).otherwise(0)
    interpolated_temp = temp + (col("next_temp") - temp) * step / hours_to_next
    next_hour = lead("hour_start").over(location_window)
    return (
        hourly_temperatures(history)
        .withColumns(
            {
                "distance": periods_between(col("hour_start"), next_hour, HOUR),
                "next_temp": lead("temp").over(location_window),
            }
        )
        .withColumn("step", explode(sequence(lit(0), n_filled)))
        .select(
            "location",
            (col("hour_start") + interval_literal(HOUR) * step).alias("hour_start"),
            when(step == 0, temp).otherwise(interpolated_temp).alias("temp"),
            (step > 0).alias("filled"),
        )
    )


def temperature_spikes(
    history: DataFrame,
    radius: timedelta = SPIKE_RADIUS,
    min_neighbours: int = 3,
    max_deviation: float = 10.0,
) -> DataFrame:
    """Return outliers that differ from the median of neighbouring readings by over `max_deviation`."""
    readings = timestamped_readings(
        history.select("location", "datetime", "temp").filter(
            finite_or_null("temp").isNotNull()
        )
    )
    return (
        neighbour_median(readings, ["location"], "observed_at", "temp", radius)
        .filter(col("n_neighbours") >= min_neighbours)
        .filter(F.abs(col("temp") - col("median")) > max_deviation)
        .withColumnRenamed("median", "median_temp")
        .select("location", "datetime", "temp", "median_temp", "n_neighbours")
    )

"""Forecast hourly temperatures for each location."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, hour, least, lit, signum

from tallyhouse.functions.times import HOUR, epoch_periods, timestamp_literal
from tallyhouse.plans.climate import hourly_temperatures
from tallyhouse.scratch import materialize

HOURS_PER_DAY = 24
BASELINE_DAYS = 10
# Window sizes, in hours, for the rolling mean anomalies. Each window ends at the forecast origin.
ANOMALY_HOURS = (1, 3, 12, 24)
# Larger anomalies, in degrees, are treated as sensor faults and clipped to this magnitude.
MAX_ANOMALY = 10.0


def forecast_features(history: DataFrame, horizon_hours: int) -> DataFrame:
    """Build lagged features for each hour with a reading and another `horizon_hours` earlier.

    `normal` is the baseline: the mean for the same hour of day over the preceding days. `features`
    holds rolling mean anomalies (deviations from the baseline) as of the forecast origin.
    """
    if not 0 < horizon_hours <= HOURS_PER_DAY:
        raise ValueError("a forecast reaches from 1 to 24 hours ahead")
    location_window = Window.partitionBy("location").orderBy("hour")
    baseline_window = (
        Window.partitionBy("location", hour("hour_start"))
        .orderBy("hour")
        .rangeBetween(-BASELINE_DAYS * HOURS_PER_DAY, -HOURS_PER_DAY)
    )

    def lagged_mean(col_name: str, n_hours: int) -> Column:
        return avg(col_name).over(
            location_window.rangeBetween(1 - horizon_hours - n_hours, -horizon_hours)
        )

    anomalies = [coalesce(lagged_mean("departure", n), lit(0.0)) for n in ANOMALY_HOURS]
    return (
        hourly_temperatures(history)
        .repartition("location")
        .withColumn("hour", epoch_periods(col("hour_start"), HOUR))
        .withColumn("normal", avg("temp").over(baseline_window))
        .withColumn("departure", _clip_anomaly(col("temp") - col("normal")))
        .withColumns(
            {
                "earlier_temp": lagged_mean("temp", 1),
                "features": array_to_vector(array(*anomalies)),
            }
        )
        .dropna(subset="earlier_temp")
    )


def temperature_forecast(
    history: DataFrame, cutoff: datetime, horizon_hours: int = 6
) -> DataFrame:
    """Fit an anomaly regression on the hours before `cutoff` and forecast the remaining hours.

    Hours with no baseline yet fall back to the temperature at the forecast origin.
    """
    features_df = materialize(forecast_features(history, horizon_hours))
    is_before_cutoff = col("hour_start") < timestamp_literal(cutoff)
    train_df = features_df.filter(is_before_cutoff).dropna(subset="departure")
    test_df = features_df.filter(~is_before_cutoff)
    if train_df.isEmpty():
        predictions_df = test_df.withColumn("prediction", lit(0.0))
    else:
        regression = LinearRegression(
            labelCol="departure", regParam=1e-3, solver="normal"
        )
        predictions_df = regression.fit(train_df).transform(test_df)
    return predictions_df.select(
        "location",
        "hour_start",
        col("temp").alias("actual_temp"),
        "earlier_temp",
        coalesce(col("normal") + col("prediction"), "earlier_temp").alias(
            "forecast_temp"
        ),
    )


def _clip_anomaly(anomaly: Column) -> Column:
    return signum(anomaly) * least(F.abs(anomaly), lit(MAX_ANOMALY))

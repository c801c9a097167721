"""Day-ahead forecast of hourly flow counts per service."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweir.functions.numbers import safe_divide, total
from netweir.functions.times import (
    age_seconds,
    floor_time,
    hour_of_day,
    timestamp_lit,
    is_weekend,
    utc_date,
)
from netweir.functions.traffic import service_port
from netweir.operators.frames import filter_time_window
from netweir.sources.scratch import materialize
from netweir.timerange import DAY, HOUR, SECOND, TimeRange, epoch_seconds, start_of_day

SERVICE_KEY = ("proto", "service_port")
MIN_DAYS_SEEN = 3
BASELINE_FORECAST_LOOKBACK = 14 * DAY

_HALF_LIFE = 28 * DAY
# Weight of a weekend day when forecasting a weekday, and vice versa.
_DAY_TYPE_MISMATCH_WEIGHT = 0.01
# Prior strength: the hourly flow count at which a service's own daily pattern and the network's have equal weight.
_PRIOR_FLOWS = 10


def forecast_service_load(flows_df: DataFrame, day: date) -> DataFrame:
    """Return 24 rows per established service with `actual_flows`, `predicted_flows` and the two-week mean `flat_flows`.

    Only flows received before `day` are used for training. The prediction is the weighted mean of the same hour on
    earlier days, favouring recent days and the same day type (weekday or weekend). A Gamma-Poisson prior shrinks
    low-volume services towards the network-wide daily pattern.
    """
    start = start_of_day(day)
    group_keys = (
        "proto",
        service_port().alias("service_port"),
        floor_time("received_at", HOUR).alias("bucket_start"),
    )
    counts_df = (
        filter_time_window(flows_df, TimeRange(end=start + DAY))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("flows"))
    )

    is_history = F.col("bucket_start") < timestamp_lit(start)
    is_same_day_type = is_weekend("bucket_start") == is_weekend(timestamp_lit(start))
    day_type_weight = F.when(is_same_day_type, 1.0).otherwise(_DAY_TYPE_MISMATCH_WEIGHT)
    weight = F.when(
        is_history,
        day_type_weight
        * F.pow(0.5, age_seconds("bucket_start", start) / (_HALF_LIFE // SECOND)),
    )
    hourly_df = materialize(counts_df).withColumns(
        {
            "hour": hour_of_day("bucket_start"),
            "weight": weight,
            "weighted": weight * F.col("flows"),
        }
    )

    # Hours with no traffic anywhere on the network are treated as outages and get no weight.
    network_df = (
        hourly_df.filter(is_history)
        .groupBy("bucket_start", "hour", "weight")
        .agg(F.sum("weighted").alias("weighted"))
    )
    network_by_hour_df = network_df.groupBy("hour").agg(
        F.sum("weighted").alias("network"), F.sum("weight").alias("days")
    )
    in_baseline_window = TimeRange(start - BASELINE_FORECAST_LOOKBACK, start).holds(
        F.col("bucket_start")
    )
    services_df = (
        hourly_df.filter(is_history)
        .groupBy(*SERVICE_KEY)
        .agg(
            F.count_distinct(utc_date("bucket_start")).alias("days_seen"),
            F.sum("weighted").alias("level"),
            (
                total("flows", in_baseline_window)
                / (BASELINE_FORECAST_LOOKBACK // HOUR)
            ).alias("flat_flows"),
        )
    )
    service_by_hour_df = hourly_df.groupBy(*SERVICE_KEY, "hour").agg(
        F.sum("weighted").alias("seen"),
        total("flows", ~is_history).alias("actual_flows"),
    )

    grid_df = (
        services_df.filter(F.col("days_seen") >= MIN_DAYS_SEEN)
        .withColumn("all_services", hourly_df.agg(F.sum("weighted")).scalar())
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(F.broadcast(network_by_hour_df), "hour", "left")
        .join(service_by_hour_df, [*SERVICE_KEY, "hour"], "left")
        .fillna(0, ["seen", "actual_flows"])
    )
    expected = F.col("network") * safe_divide(F.col("level"), F.col("all_services"))
    predicted = safe_divide(
        expected * (F.col("seen") + _PRIOR_FLOWS) / (expected + _PRIOR_FLOWS),
        F.col("days"),
    )
    return grid_df.select(
        *SERVICE_KEY,
        F.timestamp_seconds(
            F.col("hour").cast("long") * (HOUR // SECOND) + epoch_seconds(start)
        ).alias("bucket_start"),
        "actual_flows",
        F.coalesce(predicted, F.lit(0.0)).alias("predicted_flows"),
        "flat_flows",
    )


def evaluate_forecast(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the root mean squared error of the forecast and of the flat baseline."""
    metric_cols = {"rmse": "predicted_flows", "flat_rmse": "flat_flows"}
    return forecast_df.agg(
        F.count("*").alias("service_hours"),
        *(
            F.sqrt(F.avg((F.col(col) - F.col("actual_flows")) ** 2)).alias(name)
            for name, col in metric_cols.items()
        ),
    )

"""Traffic baselines and volume anomaly detection for internal devices.

All inputs are hourly or daily rollup rows. Idle hours and days are absent, not zero. A baseline holds at most one
total per day of history regardless of traffic volume, so its percentiles can be computed exactly.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.functions.numbers import safe_divide
from netweir.functions.times import hour_of_day, timestamp_lit
from netweir.functions.traffic import from_inside
from netweir.operators.frames import MEASURES, filter_time_window
from netweir.operators.ranking import descending_order, top
from netweir.operators.rollups import source_totals
from netweir.timerange import DAY, HOUR, TimeRange, round_down

# An hour is anomalous if its baseline has enough buckets and it exceeds the p95, average and minimum byte thresholds.
MIN_BASELINE_BUCKETS = 3
P95_FACTOR = 2
AVERAGE_FACTOR = 3
MIN_ANOMALY_BYTES = 100_000_000


def hourly_baseline(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Compute statistics per device and `hour_of_day` over the hours completed by `as_of`."""
    totals = _aggregate_device_totals(hourly, TimeRange(end=round_down(as_of, HOUR)))
    return _compute_baseline_stats(
        totals.withColumn("hour_of_day", hour_of_day("bucket_start")),
        "src_addr",
        "hour_of_day",
    )


def daily_baseline(daily: DataFrame, as_of: datetime) -> DataFrame:
    """Compute statistics per device over the days completed by `as_of`."""
    totals = _aggregate_device_totals(daily, TimeRange(end=round_down(as_of, DAY)))
    return _compute_baseline_stats(totals, "src_addr").withColumnRenamed(
        "buckets", "days"
    )


def baseline_coverage(
    baselines: DataFrame, min_buckets: int = MIN_BASELINE_BUCKETS
) -> DataFrame:
    """Return a single-row summary of how much history the hourly baselines cover."""
    return baselines.agg(
        F.count("*").alias("hourly_baseline_rows"),
        F.count_if(F.col("buckets") >= min_buckets).alias(
            "mature_hourly_baseline_rows"
        ),
        F.coalesce(F.min("buckets"), F.lit(0)).alias("min_buckets"),
        F.coalesce(F.max("buckets"), F.lit(0)).alias("max_buckets"),
        F.avg("buckets").alias("avg_buckets"),
    )


def current_vs_baseline(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each device's current partial hour, without extrapolation, to its baseline for that hour of day.

    Only that hour of each day is used. Current and historical values are computed in one aggregation to avoid a join.
    """
    current_hour = round_down(as_of, HOUR)
    totals = _aggregate_device_totals(
        hourly.filter(hour_of_day("bucket_start") == current_hour.hour),
        TimeRange.through(current_hour),
    )
    is_current = F.col("bucket_start") == timestamp_lit(current_hour)
    historical_bytes = F.when(~is_current, F.col("bytes"))
    device_stats = totals.groupBy("src_addr").agg(
        *(F.max(F.when(is_current, F.col(name))).alias(name) for name in MEASURES),
        F.count(historical_bytes).alias("baseline_buckets"),
        F.coalesce(F.avg(historical_bytes), F.lit(0.0)).alias("avg_bytes"),
        _collect_sorted(historical_bytes).alias("history"),
        F.coalesce(F.max(historical_bytes), F.lit(0)).alias("max_bytes"),
        _stable_stddev_pop(historical_bytes).alias("stddev_bytes"),
    )
    active_devices = device_stats.filter(F.col("flows").isNotNull())
    current_bytes = F.col("bytes")
    return active_devices.withColumn(
        "p95_bytes", F.coalesce(_percentile("history", 0.95), F.lit(0.0))
    ).select(
        "src_addr",
        *MEASURES,
        "baseline_buckets",
        "avg_bytes",
        "p95_bytes",
        "max_bytes",
        safe_divide(current_bytes - F.col("avg_bytes"), F.col("stddev_bytes")).alias(
            "z_bytes"
        ),
        safe_divide(current_bytes, F.col("avg_bytes")).alias("ratio_to_avg"),
        safe_divide(current_bytes, F.col("p95_bytes")).alias("ratio_to_p95"),
    )


def is_volume_anomaly(min_buckets: int = MIN_BASELINE_BUCKETS) -> Column:
    """Return the alert rule as a predicate on `bytes`, `baseline_buckets`, `avg_bytes` and `p95_bytes`."""
    threshold = F.greatest(
        P95_FACTOR * F.col("p95_bytes"),
        AVERAGE_FACTOR * F.col("avg_bytes"),
        F.lit(MIN_ANOMALY_BYTES),
    )
    return (F.col("baseline_buckets") >= min_buckets) & (F.col("bytes") > threshold)


def rank_devices_against_baseline(comparison: DataFrame, limit: int) -> DataFrame:
    """Return the top devices from `current_vs_baseline` by ratio of current bytes to their own 95th percentile."""
    return top(
        comparison,
        [
            F.coalesce("ratio_to_p95", F.lit(0.0)).desc(),
            *descending_order("bytes", "src_addr"),
        ],
        limit,
    )


def volume_anomalies(
    comparison: DataFrame,
    limit: int | None = None,
    min_buckets: int = MIN_BASELINE_BUCKETS,
) -> DataFrame:
    """Return the devices from `current_vs_baseline` that trigger the alert rule, ordered by bytes descending."""
    return top(
        comparison.filter(is_volume_anomaly(min_buckets)),
        descending_order("bytes", "src_addr"),
        limit,
    )


def backtest_volume_anomalies(
    hourly: DataFrame, min_buckets: int = MIN_BASELINE_BUCKETS
) -> DataFrame:
    """Return every device-hour the alert rule would have flagged, using only prior days for each baseline."""
    hours = F.col("hours")
    series = source_totals(hourly.filter(from_inside())).groupBy(
        "src_addr", hour_of_day("bucket_start")
    )
    series = series.agg(
        _collect_sorted(F.struct("bucket_start", "bytes")).alias("hours")
    )
    # Compute baselines only for the few hours that exceed the minimum byte threshold.
    candidates = series.select(
        "src_addr",
        hours,
        F.inline(F.filter(hours, lambda hour: hour["bytes"] > MIN_ANOMALY_BYTES)),
    )
    prior_bytes = F.filter(
        hours, lambda hour: hour["bucket_start"] < F.col("bucket_start")
    )["bytes"]
    bucket_count = F.size("history").cast("long")
    comparison = candidates.withColumn("history", F.sort_array(prior_bytes)).select(
        "src_addr",
        "bucket_start",
        "bytes",
        bucket_count.alias("baseline_buckets"),
        safe_divide(
            F.aggregate("history", F.lit(0.0), lambda acc, x: acc + x), bucket_count
        ).alias("avg_bytes"),
        _percentile("history", 0.95).alias("p95_bytes"),
    )
    return comparison.filter(is_volume_anomaly(min_buckets))


def _aggregate_device_totals(rollup: DataFrame, time_range: TimeRange) -> DataFrame:
    return filter_time_window(
        source_totals(rollup.filter(from_inside())), time_range, "bucket_start"
    )


def _compute_baseline_stats(totals: DataFrame, *group_keys: str) -> DataFrame:
    byte_count = F.col("bytes")
    flow_count = F.col("flows")
    summary = totals.groupBy(*group_keys).agg(
        F.count("*").alias("buckets"),
        F.avg(byte_count).alias("avg_bytes"),
        _stable_stddev_pop(byte_count).alias("stddev_bytes"),
        F.max(byte_count).alias("max_bytes"),
        F.avg(flow_count).alias("avg_flows"),
        _collect_sorted(byte_count).alias("sizes"),
        _collect_sorted(flow_count).alias("counts"),
    )
    return summary.select(
        *group_keys,
        "buckets",
        "avg_bytes",
        "stddev_bytes",
        _percentile("sizes", 0.5).alias("p50_bytes"),
        _percentile("sizes", 0.95).alias("p95_bytes"),
        "max_bytes",
        "avg_flows",
        _percentile("counts", 0.95).alias("p95_flows"),
    )


def _collect_sorted(value: Column) -> Column:
    return F.sort_array(F.collect_list(value))


def _stable_stddev_pop(value: Column) -> Column:
    """Return the population standard deviation, or exactly 0 if all values are equal.

    Floating-point error on constant input would otherwise produce extreme z-scores.
    """
    return F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0.0)


def _percentile(sorted_values: str, fraction: float) -> Column:
    """Return the linearly interpolated percentile of a sorted array, or null if the array is empty."""
    position = (F.size(sorted_values) - 1) * fraction
    lower, upper = (
        F.get(sorted_values, round_fn(position).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))

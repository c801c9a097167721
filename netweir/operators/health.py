"""Traffic summaries and pipeline health metrics."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.functions.numbers import readable_bps, readable_bytes, total
from netweir.functions.times import (
    age_seconds,
    floor_time,
    hour_of_day,
    timestamp_lit,
    null_to_epoch,
    column_as_timestamp,
    utc_date,
)
from netweir.functions.traffic import is_quic, is_ssh
from netweir.operators.frames import (
    CONVERSATION_KEY,
    MEASURES,
    union_with_label,
    filter_time_window,
    aggregate_traffic,
)
from netweir.operators.rollups import DAILY, HOURLY
from netweir.operators.series import BUCKET_SECONDS, bits_per_second
from netweir.operators.slices import with_slice_totals
from netweir.timerange import DAY, MINUTE, SECOND, TimeRange

# An exporter that sends no flows for this long is considered inactive.
HEALTH_WINDOW = 15 * MINUTE
LAG_WINDOW = DAY
MAX_ROLLUP_AGE_SECONDS = 900


def flow_overview(flows: DataFrame, window: TimeRange) -> DataFrame:
    """Summarise the flows received in `window` in one row: volume, distinct hosts, mean rates, QUIC and SSH."""
    received_at = F.col("received_at")
    records = filter_time_window(flows, window).withColumns(
        {"flows": F.lit(1), "first_seen": received_at, "last_seen": received_at}
    )
    return flow_overview_from_aggregates(
        records, F.lit((window.end - window.start) // SECOND)
    )


def flow_overview_from_aggregates(
    aggregates: DataFrame, seconds: Column, *group_keys: str
) -> DataFrame:
    """Compute `flow_overview` metrics from rows with `flows`, `first_seen` and `last_seen`, optionally grouped."""
    quic = is_quic("dst_port")
    ssh = is_ssh()
    seconds = F.greatest(seconds, F.lit(1)).cast("long")
    totals = aggregates.groupBy(*group_keys).agg(
        total("flows").alias("flows"),
        F.count_distinct("src_addr").alias("unique_sources"),
        F.count_distinct("dst_addr").alias("unique_destinations"),
        F.count_distinct("sampler_address").alias("exporters"),
        total("bytes").alias("total_bytes"),
        total("packets").alias("total_packets"),
        null_to_epoch(F.min("first_seen")).alias("first_seen"),
        null_to_epoch(F.max("last_seen")).alias("last_seen"),
        total("flows", quic).alias("udp443_flows"),
        total("bytes", quic).alias("udp443_bytes"),
        total("flows", ssh).alias("ssh_flows"),
        total("bytes", ssh).alias("ssh_bytes"),
    )
    bit_rate = F.bround(bits_per_second(F.col("total_bytes"), seconds), 2)
    return totals.withColumns(
        {
            "duration_seconds": seconds,
            "avg_bits_per_sec": bit_rate,
            "avg_packets_per_sec": F.bround(F.col("total_packets") / seconds, 2),
            "total_bytes_readable": readable_bytes(F.col("total_bytes")),
            "avg_bits_per_sec_readable": readable_bps(bit_rate),
        }
    )


def pipeline_health(flows: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with record and exporter counts for the last 15 minutes, and ingest lag (one-day lookback)."""
    received_at = F.col("received_at")
    is_recent = TimeRange.after(as_of - HEALTH_WINDOW).holds(received_at)
    return filter_time_window(flows, TimeRange.after(as_of - LAG_WINDOW)).agg(
        timestamp_lit(as_of).alias("checked_at"),
        F.count_if(is_recent).alias("recent_rows"),
        F.count_distinct(F.when(is_recent, F.col("sampler_address"))).alias(
            "exporter_count"
        ),
        null_to_epoch(F.max(F.when(is_recent, received_at))).alias(
            "latest_flow_received_at"
        ),
        age_seconds(null_to_epoch(F.max(received_at)), as_of).alias(
            "ingest_lag_seconds"
        ),
    )


def inventory_health(current_inventory: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the number of known devices and the age of the latest inventory update."""
    age = age_seconds(null_to_epoch(F.max("latest_updated_at")), as_of)
    return current_inventory.agg(
        F.count("*").alias("devices"), age.alias("inventory_age_seconds")
    )


def latest_bucket_kpis(
    five_minute: DataFrame, conversations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row with rates, flow count and freshness from each table's latest bucket, even if incomplete."""

    def get_latest_bucket(df: DataFrame) -> DataFrame:
        return aggregate_traffic(df, "bucket_start").agg(
            null_to_epoch(F.max("bucket_start")).alias("latest_bucket"),
            *(
                F.coalesce(F.max_by(name, "bucket_start"), F.lit(0)).alias(name)
                for name in MEASURES
            ),
        )

    age = age_seconds("latest_bucket", as_of)
    return get_latest_bucket(five_minute).select(
        "latest_bucket",
        bits_per_second(F.col("bytes")).alias("bits_per_sec"),
        (F.col("packets") / BUCKET_SECONDS).alias("packets_per_sec"),
        get_latest_bucket(conversations).select("flows").scalar().alias("flows"),
        age.alias("rollup_age_seconds"),
        (age <= MAX_ROLLUP_AGE_SECONDS).cast("int").alias("health_state"),
    )


def rollup_summary(rollups: Mapping[str, DataFrame], *group_keys: str) -> DataFrame:
    """Return the row count, first and last bucket, and bytes of each named rollup, optionally by `group_keys`.

    Accepts full rollups or pre-aggregated ones with a `row_count` column.
    """

    def summarize(df: DataFrame) -> DataFrame:
        bucket = column_as_timestamp(df, "bucket_start")
        return df.groupBy(*group_keys).agg(
            (total("row_count") if "row_count" in df.columns else F.count("*")).alias(
                "row_count"
            ),
            F.min(bucket).alias("first_bucket"),
            F.max(bucket).alias("last_bucket"),
            total("bytes").alias("bytes"),
        )

    return union_with_label(
        "grain", {name: summarize(df) for name, df in rollups.items()}
    )


def hourly_and_daily_summary(hourly: DataFrame) -> DataFrame:
    """Compute `rollup_summary` for both grains from one daily aggregation, tracking each key's hours in a bitmask."""
    hour_bit = F.call_function("shiftleft", F.lit(1), hour_of_day("bucket_start"))
    daily = hourly.groupBy(
        floor_time("bucket_start", DAY).alias("day"), *CONVERSATION_KEY
    ).agg(
        F.bit_or(hour_bit).alias("hours"),
        F.min("bucket_start").alias("first_hour"),
        F.max("bucket_start").alias("last_hour"),
        F.sum("bytes").alias("bytes"),
    )
    hourly_aggs = (
        F.coalesce(F.sum(F.bit_count("hours")), F.lit(0)),
        F.min("first_hour"),
        F.max("last_hour"),
    )
    daily_aggs = F.count("*"), F.min("day"), F.max("day")
    rows = (
        F.struct(F.lit(grain.name), *aggs, total("bytes"))
        for grain, aggs in [(HOURLY, hourly_aggs), (DAILY, daily_aggs)]
    )
    row_schema = "struct<grain: string, row_count: long, first_bucket: timestamp, last_bucket: timestamp, bytes: long>"
    return daily.agg(
        F.array(*(row.cast(row_schema) for row in rows)).alias("rows")
    ).select(F.inline("rows"))


def aggregate_bucket_totals(
    rollups: Mapping[str, DataFrame], *group_keys: str
) -> DataFrame:
    """Aggregate row count, bytes, packets and flows for each named rollup by bucket and optional `group_keys`."""

    def normalize_schema(df: DataFrame) -> DataFrame:
        return df.select(
            column_as_timestamp(df, "bucket_start").alias("bucket_start"),
            *group_keys,
            *MEASURES,
        )

    combined = union_with_label(
        "grain", {name: normalize_schema(df) for name, df in rollups.items()}
    )
    totals = (F.sum(name).alias(name) for name in MEASURES)
    return combined.groupBy("grain", "bucket_start", *group_keys).agg(
        F.count("*").alias("row_count"), *totals
    )


def rollup_freshness(summary: DataFrame, as_of: datetime) -> DataFrame:
    """Return the size and age of each rollup in a `rollup_summary` result."""
    latest = null_to_epoch(F.col("last_bucket"))
    age = age_seconds(latest, as_of)
    return summary.select(
        "grain",
        "row_count",
        "bytes",
        latest.alias("latest_bucket"),
        age.alias("age_seconds"),
    )


def table_counts(
    tables: Mapping[str, DataFrame], time_columns: Mapping[str, str]
) -> DataFrame:
    """Return each named table's row count, latest timestamp and traffic bytes (null without a `bytes` column)."""

    def summarize(df: DataFrame, time_column: str) -> DataFrame:
        total_bytes = (
            total("bytes") if "bytes" in df.columns else F.lit(None).cast("long")
        )
        latest_timestamp = F.max(column_as_timestamp(df, time_column))
        return df.agg(
            F.count("*").alias("row_count"),
            latest_timestamp.alias("newest"),
            total_bytes.alias("bytes"),
        )

    return union_with_label(
        "object_name",
        {name: summarize(df, time_columns[name]) for name, df in tables.items()},
    )


def reconcile_rollups(flows: DataFrame, time_range: TimeRange) -> DataFrame:
    """Reconcile five-minute and raw totals per received date: flows with no slices, and rounding or clipping drift."""
    has_no_slices = F.col("slices") == 0
    by_date = with_slice_totals(flows, time_range).groupBy(
        utc_date("received_at").alias("received_date")
    )
    totals = by_date.agg(
        F.count("*").alias("flows"),
        F.sum("bytes").alias("bytes"),
        F.sum("sliced_bytes").alias("sliced_bytes"),
        F.count_if(has_no_slices).alias("lost_flows"),
        total("bytes", has_no_slices).alias("lost_bytes"),
    )
    return totals.withColumn(
        "drift_bytes", F.col("sliced_bytes") + F.col("lost_bytes") - F.col("bytes")
    )

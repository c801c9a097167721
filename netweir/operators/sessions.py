"""Gap-based sessionization of time spans."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netweir.functions.times import floor_time, timestamp_lit
from netweir.operators.health import HEALTH_WINDOW
from netweir.operators.slices import add_flow_interval
from netweir.timerange import MINUTE, SECOND, MICROSECOND

# Identifies one direction of a connection, as reported by one exporter.
SESSION_KEY = (
    "sampler_address",
    "src_addr",
    "dst_addr",
    "proto",
    "src_port",
    "dst_port",
)


def merge_spans(
    spans: DataFrame, key: Sequence[str], gap: timedelta, sums: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's spans (`span_start` to `span_end`) that overlap or are at most `gap` apart.

    Spans that start in the same bucket of width `gap` always merge. They are pre-aggregated so that the session
    window processes at most one row per key and bucket, even for hot keys.
    """
    merge_aggs = [
        F.min("span_start").alias("span_start"),
        F.max("span_end").alias("span_end"),
        *(F.sum(name).alias(name) for name in sums),
    ]
    pre_aggregated = spans.groupBy(
        *key, floor_time("span_start", gap).alias("_bucket")
    ).agg(*merge_aggs)
    timeout_micros = (
        F.unix_micros("span_end") - F.unix_micros("span_start") + gap // MICROSECOND
    )
    session_window = F.session_window(
        "span_start", F.make_interval(secs=timeout_micros * F.lit(Decimal("0.000001")))
    )
    # Put the hash first: Spark sorts much faster on a leading numeric column than on strings with a common prefix.
    sessions = pre_aggregated.withColumn("_hash", F.xxhash64(*key)).groupBy(
        "_hash", *key, session_window
    )
    return sessions.agg(*merge_aggs).select(*key, "span_start", "span_end", *sums)


def long_flow_sessions(
    flows: DataFrame, min_duration: timedelta = 5 * MINUTE
) -> DataFrame:
    """Merge each connection's flow records into sessions and keep those lasting at least `min_duration`."""
    records = add_flow_interval(flows).withColumn("records", F.lit(1))
    sessions = merge_spans(
        records, SESSION_KEY, gap=SECOND, sums=("records", "bytes", "packets")
    )
    long_sessions = sessions.filter(
        F.unix_micros("span_end") - F.unix_micros("span_start")
        >= min_duration // MICROSECOND
    )
    return long_sessions.withColumnsRenamed(
        {"span_start": "session_start", "span_end": "session_end"}
    )


def exporter_activity(
    flows: DataFrame, existing_spans: DataFrame | None = None
) -> DataFrame:
    """Return each exporter's activity spans, allowing gaps of up to `HEALTH_WINDOW` and merging any `existing_spans`."""
    received_at = F.col("received_at")
    spans = flows.select(
        "sampler_address",
        received_at.alias("span_start"),
        received_at.alias("span_end"),
    )
    return merge_spans(
        spans if existing_spans is None else existing_spans.unionByName(spans),
        ["sampler_address"],
        HEALTH_WINDOW,
    )


def exporter_silences(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Return the gaps between activity spans that started by `as_of`. An ongoing gap has a null `resumed_at`."""
    next_start = F.lead("span_start").over(
        Window.partitionBy("sampler_address").orderBy("span_start")
    )
    started_spans = activity.filter(F.col("span_start") <= timestamp_lit(as_of))
    gaps = started_spans.select(
        "sampler_address",
        F.col("span_end").alias("silent_from"),
        next_start.alias("resumed_at"),
    )
    silences = gaps.filter(
        F.col("resumed_at").isNotNull()
        | (F.col("silent_from") < timestamp_lit(as_of - HEALTH_WINDOW))
    )
    gap_end = F.coalesce("resumed_at", timestamp_lit(as_of))
    return silences.withColumn(
        "silent_seconds", F.unix_seconds(gap_end) - F.unix_seconds("silent_from")
    )

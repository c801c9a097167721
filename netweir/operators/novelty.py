"""Detect ports and external services that a device has recently started using."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweir.functions.traffic import from_inside, is_outbound
from netweir.operators.frames import CONVERSATION_KEY
from netweir.operators.ranking import descending_order, top
from netweir.timerange import DAY, HOUR, TimeRange

RECENT_WINDOW = HOUR
HISTORY_WINDOW = 14 * DAY
# New activity is significant if it exceeds the byte threshold or reaches the flow count threshold.
SIGNIFICANT_BYTES = 1024 * 1024
SIGNIFICANT_FLOWS = 10


def recent_buckets(as_of: datetime) -> TimeRange:
    """Return the time range of five-minute buckets in the recent window."""
    return TimeRange.closed(as_of - RECENT_WINDOW, as_of)


def history_buckets(as_of: datetime) -> TimeRange:
    """Return the time range of hourly buckets in the historical baseline.

    The last bucket extends to the start of the current hour and overlaps the recent window, so activity first
    received before then is not reported as new.
    """
    return TimeRange(as_of - HISTORY_WINDOW, as_of - RECENT_WINDOW)


def new_ports(recent: DataFrame, history: DataFrame) -> DataFrame:
    """Return each internal device's destination ports that appear in the `recent` rollup but not in `history`."""
    return _find_new_keys(
        recent.filter(from_inside()),
        history.filter(from_inside()),
        ("src_addr", "proto", "dst_port"),
    )


def new_external_destinations(recent: DataFrame, history: DataFrame) -> DataFrame:
    """Return outbound conversations in `recent` but not in `history`. A known host on another port counts as new."""
    return _find_new_keys(
        recent.filter(is_outbound()), history.filter(is_outbound()), CONVERSATION_KEY
    )


def top_novelties(
    novelties: DataFrame, limit: int, significant_only: bool = False
) -> DataFrame:
    """Return the top rows of `new_ports` or `new_external_destinations` by `recent_bytes`."""
    order_by = descending_order(
        "recent_bytes",
        *(name for name in CONVERSATION_KEY if name in novelties.columns)
    )
    return top(
        novelties.filter("significant") if significant_only else novelties,
        order_by,
        limit,
    )


def _find_new_keys(
    recent: DataFrame, history: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Return totals for keys that appear in `recent` but not in `history`.

    Both periods go through one aggregation, so partial aggregation reduces a hot key to one row per task before
    any shuffle.
    """
    known_keys = history.select(*key_columns, F.lit(True).alias("known"))
    combined = recent.select(*key_columns, "bytes", "flows").unionByName(
        known_keys, allowMissingColumns=True
    )
    totals = combined.groupBy(*key_columns).agg(
        F.sum("bytes").alias("recent_bytes"),
        F.sum("flows").alias("recent_flows"),
        F.max("known").alias("known"),
    )
    is_significant = (F.col("recent_bytes") > SIGNIFICANT_BYTES) | (
        F.col("recent_flows") >= SIGNIFICANT_FLOWS
    )
    return (
        totals.filter(F.col("known").isNull())
        .drop("known")
        .withColumn("significant", is_significant)
    )

"""Rollup queries that aggregate traffic by time bucket."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from netweir.functions.times import floor_time
from netweir.operators import health, slices
from netweir.operators.frames import CONVERSATION_KEY, union_with_label
from netweir.operators.rollups import (
    CONVERSATIONS,
    DAILY,
    FIVE_MINUTES,
    GRAINS,
    HOURLY,
    ROLLUP_LABELS,
    Grain,
    label_rollup,
    source_totals,
)
from netweir.plans.catalog import register_views
from netweir.plans.refresh import append_conversations
from netweir.plans.snapshot import Snapshot
from netweir.queries.inputs import (
    AS_OF,
    read_landing_table,
    create_scratch_store,
    create_landing_snapshot,
)
from netweir.timerange import DAY, HOUR, round_down


def flow_slices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Prorate each flow across the five-minute buckets it overlaps."""
    sliced_flows = slices.flow_slices(
        read_landing_table(spark, data_dir, "flows"), FIVE_MINUTES.buckets_as_of(as_of)
    )
    return sliced_flows.select(
        "bucket_start",
        *CONVERSATION_KEY,
        "src_port",
        "span_start",
        "span_end",
        "bytes",
        "packets"
    )


def rollup_5m(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Aggregate the last 30 days of traffic into five-minute buckets, prorating flows over their duration."""
    return _build_labelled_rollup(
        create_landing_snapshot(spark, data_dir, as_of), FIVE_MINUTES
    )


def conversation_5m(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the bidirectional equivalent of `rollup_5m`, grouped by endpoint pair and service."""
    return _build_labelled_rollup(
        create_landing_snapshot(spark, data_dir, as_of), CONVERSATIONS
    )


def conversation_view(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each conversation's latest version after appending a day-old full load and a 36-hour incremental load."""
    store = create_scratch_store(spark)
    since = round_down(as_of - 36 * HOUR, CONVERSATIONS.width)
    append_conversations(create_landing_snapshot(spark, data_dir, as_of - DAY), store)
    append_conversations(create_landing_snapshot(spark, data_dir, as_of), store, since)
    register_views(store, as_of)
    return spark.table("conversation_view")


def rollup_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic into hourly buckets by receive time."""
    return _build_labelled_rollup(create_landing_snapshot(spark, data_dir), HOURLY)


def rollup_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic into daily buckets by receive time."""
    return _build_labelled_rollup(create_landing_snapshot(spark, data_dir), DAILY)


def device_rollups(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return traffic totals per source at the five-minute, hourly and daily grains."""
    snapshot = create_landing_snapshot(spark, data_dir, as_of)
    five_minute, hourly = (
        source_totals(snapshot.traffic(grain)) for grain in (FIVE_MINUTES, HOURLY)
    )
    daily = source_totals(
        hourly.withColumn("bucket_start", floor_time("bucket_start", DAILY.width))
    )
    totals = union_with_label(
        "grain",
        {FIVE_MINUTES.name: five_minute, HOURLY.name: hourly, DAILY.name: daily},
    )
    return snapshot.devices.label(totals, after="src_addr", src=ROLLUP_LABELS)


def rollup_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the row count, first and last bucket, and total bytes of each of the four rollups."""
    snapshot = create_landing_snapshot(spark, data_dir, as_of)
    return health.rollup_summary(
        {grain.name: snapshot.rollup(grain) for grain in GRAINS}
    )


def rollup_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the size and age of the five-minute, hourly and daily rollups."""
    return health.rollup_freshness(
        create_landing_snapshot(spark, data_dir, as_of).rollup_summary(), as_of
    )


def rollup_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reconcile five-minute totals against raw flow totals per day, breaking down the difference by cause."""
    return health.reconcile_rollups(
        read_landing_table(spark, data_dir, "flows"), FIVE_MINUTES.buckets_as_of(as_of)
    )


def _build_labelled_rollup(snapshot: Snapshot, grain: Grain) -> DataFrame:
    return label_rollup(snapshot.rollup(grain), grain, snapshot.devices)

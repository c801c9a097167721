"""Traffic rollups by time bucket, host pair and service."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.functions.times import floor_time, column_as_timestamp, utc_date
from netweir.functions.traffic import service_port
from netweir.operators.frames import (
    CONVERSATION_KEY,
    MEASURES,
    filter_time_window,
    aggregate_traffic,
)
from netweir.operators.labels import Directory
from netweir.operators.pairs import repartition_by_pair, pair_hash_bucket
from netweir.operators.slices import SLICE_WIDTH, flow_slices
from netweir.operators.versions import latest_version
from netweir.sources.files import ROWS_PER_FILE
from netweir.sources.scratch import materialize
from netweir.timerange import ALL_TIME, DAY, HOUR, TimeRange

FIVE_MINUTE_HISTORY = 30 * DAY
ROLLUP_LABELS = ("name", "device_type")
_VALUE_COLUMNS = (*MEASURES, "first_seen", "last_seen")
# Aggregated rows use twice the memory once labels are joined.
_AGGREGATE_ROWS_PER_FILE = ROWS_PER_FILE // 2


@dataclass(frozen=True)
class Grain:
    """The table, bucket width and grouping key of one of the four rollups."""

    name: str
    table: str
    width: timedelta
    # Whether a flow is prorated over its duration instead of counted in full at its receive time.
    spread: bool
    # Whether the two directions of a host pair are aggregated separately.
    directed: bool = True

    @property
    def ends(self) -> tuple[str, str]:
        return ("src", "dst") if self.directed else ("endpoint_a", "endpoint_b")

    @property
    def service(self) -> tuple[str, str]:
        return "proto", "dst_port" if self.directed else "service_port"

    @property
    def key(self) -> tuple[str, ...]:
        return (
            "bucket_start",
            *(f"{endpoint}_addr" for endpoint in self.ends),
            *self.service,
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return *self.key, *_VALUE_COLUMNS

    def buckets_as_of(self, as_of: datetime) -> TimeRange:
        """Return the valid bucket range at `as_of`. Spread grains are bounded because exporter clocks can be far off."""
        return (
            TimeRange.after(as_of - FIVE_MINUTE_HISTORY) & TimeRange.through(as_of)
            if self.spread
            else ALL_TIME
        )


FIVE_MINUTES = Grain("5m", "rollup_5m", SLICE_WIDTH, spread=True)
CONVERSATIONS = Grain(
    "conversation_5m", "conversation_5m", SLICE_WIDTH, spread=True, directed=False
)
HOURLY = Grain("1h", "rollup_1h", HOUR, spread=False)
DAILY = Grain("1d", "rollup_1d", DAY, spread=False)

GRAINS = (FIVE_MINUTES, CONVERSATIONS, HOURLY, DAILY)
SPREAD_GRAINS = (FIVE_MINUTES, CONVERSATIONS)
DIRECTED_GRAINS = (FIVE_MINUTES, HOURLY, DAILY)
# Grains grouped by how they assign flows to buckets: by flow duration or by receive time.
GRAIN_FAMILIES = (SPREAD_GRAINS, (HOURLY, DAILY))


def add_conversation_key(flows: DataFrame) -> DataFrame:
    """Add direction-independent key columns: both addresses in lexicographic order, and the service port."""
    return flows.withColumns(
        {
            "endpoint_a_addr": F.least("src_addr", "dst_addr"),
            "endpoint_b_addr": F.greatest("src_addr", "dst_addr"),
            "service_port": service_port(),
        }
    )


def bucketed(
    flows: DataFrame, grain: Grain, buckets: TimeRange = ALL_TIME
) -> DataFrame:
    """Return each flow's contributions to the buckets that start in `buckets`, using the rollup schema.

    Callers that only sum rollup rows can use these unaggregated rows to avoid a shuffle on the full key.
    """
    return _contributions(
        flows if grain.directed else add_conversation_key(flows), grain, buckets
    ).select(*grain.columns)


def merge_rollup_rows(df: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate rows with the rollup schema to one row per key. The merge is commutative and associative."""
    return _aggregate_measures(df, grain.key)


def rollup(flows: DataFrame, grain: Grain, buckets: TimeRange = ALL_TIME) -> DataFrame:
    """Aggregate flows to one unlabelled row per key of `grain`."""
    return merge_rollup_rows(bucketed(flows, grain, buckets), grain)


def sibling_rollups(
    flows: DataFrame,
    buckets: Mapping[Grain, TimeRange],
    spread_if_received: TimeRange = ALL_TIME,
) -> dict[Grain, DataFrame]:
    """Eagerly compute the `rollup` of several grains in one shuffle.

    Spread grains include only the flows received within `spread_if_received`.

    For one of the `GRAIN_FAMILIES`, the partial aggregates of a single scan are shuffled. For both, partial aggregates
    would far outnumber the flows, so the flows are shuffled instead, after checking their addresses for skew.
    """
    spread_ranges = [
        time_range.whole_buckets(grain.width)
        for grain, time_range in buckets.items()
        if grain.spread
    ]
    shared_key = ("grain", "bucket_start", "first_addr", "second_addr", "proto", "port")

    def build_key(grain: Grain) -> Column:
        start = floor_time("bucket_start", grain.width)
        is_included = buckets[grain].holds(start) & (F.col("is_slice") == grain.spread)
        if grain.spread:
            is_included &= spread_if_received.holds(F.col("received_at"))
        values = (
            F.when(is_included, GRAINS.index(grain)),
            start,
            *map(F.col, grain.key[1:]),
        )
        return F.struct(*(value.alias(name) for value, name in zip(values, shared_key)))

    def aggregate_grains(df: DataFrame, *partition_cols: str) -> DataFrame:
        keyed = add_conversation_key(df).select(
            *partition_cols,
            F.inline(F.array(*map(build_key, buckets))),
            *_VALUE_COLUMNS,
        )
        return _aggregate_measures(
            keyed.filter(F.col("grain").isNotNull()), (*partition_cols, *shared_key)
        ).drop(*partition_cols)

    def select_grain(grain: Grain) -> DataFrame:
        df = (
            aggregates.filter(F.col("grain") == GRAINS.index(grain))
            .drop("grain")
            .toDF(*grain.columns)
        )
        return (
            df.withColumn("bucket_start", utc_date("bucket_start"))
            if grain.width == DAY
            else df
        )

    if len(group_by_family(buckets)) == 1:
        aligned_range = reduce(
            operator.or_,
            (
                time_range.whole_buckets(grain.width)
                for grain, time_range in buckets.items()
            ),
        )
        contributions = _contributions(
            flows, FIVE_MINUTES if spread_ranges else HOURLY, aligned_range
        )
        aggregates = _materialize_aggregates(
            aggregate_grains(
                contributions.withColumn("is_slice", F.lit(bool(spread_ranges)))
            ),
            shared_key,
        )
    else:
        repartitioned, skewed_buckets = repartition_by_pair(
            _select_rollup_inputs(flows, spread_if_received)
        )
        group_aggregates = aggregate_grains(
            _combined_contributions(repartitioned, reduce(operator.or_, spread_ranges)),
            "_group",
        )
        aggregates = (
            _materialize_and_merge_skewed(group_aggregates, shared_key, skewed_buckets)
            if skewed_buckets
            else _materialize_aggregates(group_aggregates, shared_key)
        )
    return {grain: select_grain(grain) for grain in buckets}


def collapse_rollup_buckets(
    df: DataFrame, grain: Grain, detail_range: TimeRange
) -> DataFrame:
    """Collapse each bucket outside `detail_range` into one row. `row_count` is the number of input rows merged."""
    keep_detail = detail_range.holds(column_as_timestamp(df, "bucket_start"))
    masked = df.withColumns(
        {name: F.when(keep_detail, F.col(name)) for name in grain.key[1:]}
    )
    return _aggregate_measures(masked, grain.key, F.count("*").alias("row_count"))


def group_by_family(buckets: Mapping[Grain, TimeRange]) -> list[dict[Grain, TimeRange]]:
    """Group the requested rollups by `GRAIN_FAMILIES`, omitting empty families."""
    families = (
        {grain: buckets[grain] for grain in family if grain in buckets}
        for family in GRAIN_FAMILIES
    )
    return [family for family in families if family]


def label_rollup(df: DataFrame, grain: Grain, directory: Directory) -> DataFrame:
    """Add the current name and type of both endpoints. Joining after aggregation keeps labels out of the shuffle."""
    endpoint_cols = (
        f"{endpoint}_{column}"
        for endpoint in grain.ends
        for column in ("addr", *ROLLUP_LABELS)
    )
    labelled = directory.names_and_types.label(
        df, salt=["first_seen"], **dict.fromkeys(grain.ends, ROLLUP_LABELS)
    )
    return labelled.select(
        "bucket_start", *endpoint_cols, *grain.service, *_VALUE_COLUMNS
    )


def source_totals(df: DataFrame) -> DataFrame:
    """Aggregate a directed rollup by bucket and source. Date buckets are converted to midnight timestamps."""
    return aggregate_traffic(
        df.withColumn("bucket_start", column_as_timestamp(df, "bucket_start")),
        "bucket_start",
        "src_addr",
    )


def device_rollup(df: DataFrame, directory: Directory) -> DataFrame:
    """Return `source_totals` with each source's name and device type."""
    labelled = directory.label(source_totals(df), src=ROLLUP_LABELS)
    return labelled.select(
        "bucket_start", "src_addr", "src_name", "src_device_type", *MEASURES
    )


def conversation_view(versions: DataFrame) -> DataFrame:
    """Deduplicate a conversation table written by appends, keeping the latest version of each key."""
    return latest_version(versions, CONVERSATIONS.key).drop("updated_at")


def _contributions(flows: DataFrame, grain: Grain, buckets: TimeRange) -> DataFrame:
    if grain.spread:
        renames = {"span_start": "first_seen", "span_end": "last_seen"}
        return flow_slices(flows, buckets, grain.width).withColumnsRenamed(renames)
    received_at = F.col("received_at")
    bucket = (
        utc_date(received_at)
        if grain.width == DAY
        else floor_time(received_at, grain.width)
    )
    rollup_cols = {
        "bucket_start": bucket,
        "flows": F.lit(1).cast("long"),
        "first_seen": received_at,
        "last_seen": received_at,
    }
    return filter_time_window(flows, buckets.whole_buckets(grain.width)).withColumns(
        rollup_cols
    )


def _select_rollup_inputs(flows: DataFrame, spread_if_received: TimeRange) -> DataFrame:
    """Select the rollup input columns, nulling the slice-only ones for flows outside `spread_if_received`."""
    is_spread = spread_if_received.holds(F.col("received_at"))
    slice_cols = (
        F.when(is_spread, F.col(name)).alias(name)
        for name in ("flow_start", "flow_end", "src_port")
    )
    return flows.select(
        "received_at", *slice_cols, *CONVERSATION_KEY, "bytes", "packets"
    )


def _combined_contributions(flows: DataFrame, buckets: TimeRange) -> DataFrame:
    """Compute `_contributions` for both families in one pass: each flow's slices in `buckets`, plus the unsliced flow."""
    df = flow_slices(flows, buckets, keep_whole=True).withColumn(
        "is_slice", F.isnotnull("bucket_start")
    )
    time_cols = {
        "bucket_start": "bucket_start",
        "first_seen": "span_start",
        "last_seen": "span_end",
    }
    is_slice = F.col("is_slice")
    received_at = F.col("received_at")
    return df.withColumns(
        {
            name: F.when(is_slice, F.col(source_col)).otherwise(received_at)
            for name, source_col in time_cols.items()
        }
    )


def _materialize_aggregates(aggregates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize aggregates partitioned by `grain`.

    For better compression, rows are sorted by key with the bucket last, and timestamps are delta-encoded.
    """
    bucket_micros, first_micros, last_micros = map(
        F.unix_micros, ("bucket_start", "first_seen", "last_seen")
    )
    delta_encoded = aggregates.withColumns(
        {
            "first_seen": first_micros - bucket_micros,
            "last_seen": last_micros - first_micros,
        }
    )
    sort_cols = (*(name for name in key if name != "bucket_start"), "bucket_start")
    materialized = materialize(
        delta_encoded.sortWithinPartitions(*sort_cols),
        _AGGREGATE_ROWS_PER_FILE,
        divided_by="grain",
    )
    decoded_micros = {
        "first_seen": bucket_micros + F.col("first_seen"),
        "last_seen": bucket_micros + F.col("first_seen") + F.col("last_seen"),
    }
    return materialized.withColumns(
        {name: F.timestamp_micros(micros) for name, micros in decoded_micros.items()}
    )


def _materialize_and_merge_skewed(
    aggregates: DataFrame, key: Sequence[str], skewed_buckets: list[int]
) -> DataFrame:
    """Materialize aggregates, then merge the partial aggregates of skewed hash buckets.

    Skewed rows temporarily get a negative `grain` so that they are written to separate partitions.
    """
    grain = F.col("grain")
    is_skewed = pair_hash_bucket("first_addr", "second_addr").isin(skewed_buckets)
    materialized = _materialize_aggregates(
        aggregates.withColumn(
            "grain", F.when(is_skewed, grain - len(GRAINS)).otherwise(grain)
        ),
        key,
    )
    skewed = materialized.filter(grain < 0).withColumn("grain", grain + len(GRAINS))
    return materialized.filter(grain >= 0).union(_aggregate_measures(skewed, key))


def _aggregate_measures(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    time_aggs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    return df.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in MEASURES), *time_aggs, *extra_aggs
    )

"""Point-in-time snapshots of all tables, giving every part of a report or dashboard a consistent view of the data."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from copy import copy
from datetime import UTC, datetime
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from netweir.functions.times import hour_of_day, column_as_timestamp
from netweir.operators import health
from netweir.operators.dns import normalize_dns_log
from netweir.operators.frames import filter_time_window
from netweir.operators.labels import Directory
from netweir.operators.rollups import (
    DIRECTED_GRAINS,
    FIVE_MINUTES,
    HOURLY,
    Grain,
    bucketed,
    group_by_family,
    merge_rollup_rows,
    sibling_rollups,
    collapse_rollup_buckets,
)
from netweir.plans.maintenance import expired_before
from netweir.session import run_concurrently
from netweir.sources.landing import LandingZone
from netweir.sources.scratch import materialize
from netweir.sources.store import TABLES, Store
from netweir.sources.table import TableVersion
from netweir.timerange import ALL_TIME, HOUR, TimeRange, start_of_day, to_utc


class Snapshot(ABC):
    """A consistent view of the tables for one job. `as_of` is the job's logical current time."""

    spark: SparkSession
    as_of: datetime
    inventory: DataFrame
    ownership: DataFrame
    dns_events: DataFrame
    # Retention cutoff: flows received before this time have expired. None if no flows have expired.
    complete_from: datetime | None = None

    @abstractmethod
    def flows(self, received: TimeRange = ALL_TIME) -> DataFrame:
        """Return the flows received in the given time range."""

    @abstractmethod
    def rollup(self, grain: Grain, buckets: TimeRange = ALL_TIME) -> DataFrame:
        """Return the unlabeled rollup rows whose bucket starts in the given time range."""

    def traffic(self, grain: Grain, buckets: TimeRange = ALL_TIME) -> DataFrame:
        """Return rollup data that may have multiple rows per key, for callers that aggregate it further."""
        return self.rollup(grain, buckets)

    def rollup_summary(self) -> DataFrame:
        """Return the row count, first and last bucket and total bytes of the five-minute, hourly and daily rollups."""
        return health.rollup_summary(
            {grain.name: self.rollup(grain) for grain in DIRECTED_GRAINS}
        )

    def with_rollups(self, buckets: Mapping[Grain, TimeRange]) -> Self:
        """Return an equivalent snapshot with the given rollup ranges prepared for repeated reads."""
        return self

    def with_history(self, recent_range: TimeRange) -> Self:
        """Return an equivalent snapshot with historical rollups prepared for reuse.

        Covers the hourly rollup, the five-minute buckets in `recent_range` and the `rollup_summary`.
        """
        return self

    def traffic_at_hour(self, hour: int) -> DataFrame:
        """Return the hourly `traffic` for the given hour of day across all dates."""
        return self.traffic(HOURLY).filter(hour_of_day("bucket_start") == hour)

    @cached_property
    def devices(self) -> Directory:
        """Lookup for inventory labels only."""
        return Directory(self.inventory)

    @cached_property
    def owners(self) -> Directory:
        """Lookup for ownership labels only."""
        return Directory(ownership=self.ownership)

    @cached_property
    def directory(self) -> Directory:
        """Lookup for both inventory and ownership labels."""
        return Directory(self.inventory, self.ownership)


class StoreSnapshot(Snapshot):
    """A snapshot that pins each table in a store to its current version at construction time."""

    def __init__(self, store: Store, as_of: datetime):
        self.spark = store.spark
        self.as_of = to_utc(as_of)
        self.versions = {name: store.table(name).current() for name in TABLES}
        self.complete_from = expired_before(self.versions["flows"])
        self._summary: DataFrame | None = None

    def table(self, name: str) -> TableVersion:
        return self.versions[name]

    @cached_property
    def inventory(self) -> DataFrame:
        return self.versions["device_inventory"].read()

    @cached_property
    def ownership(self) -> DataFrame:
        return self.versions["ip_ownership"].read()

    @cached_property
    def dns_events(self) -> DataFrame:
        return self.versions["dns_events"].read()

    def flows(self, received: TimeRange = ALL_TIME) -> DataFrame:
        return self.versions["flows"].read(received)

    def rollup(self, grain: Grain, buckets: TimeRange = ALL_TIME) -> DataFrame:
        return (
            self.versions[grain.table]
            .read(buckets & grain.buckets_as_of(self.as_of))
            .select(*grain.columns)
        )

    def rollup_summary(self) -> DataFrame:
        return self._summary or super().rollup_summary()

    def with_summary(self, summary: Iterable[Row]) -> Self:
        """Return a copy that reuses collected `rollup_summary` rows. A rollup with no row is treated as empty."""
        rows_by_grain = {row.grain: row for row in summary}
        empty_row = Row(row_count=0, first_bucket=None, last_bucket=None, bytes=0)
        rows = F.array(
            *(
                _summary_row(grain, rows_by_grain.get(grain.name, empty_row))
                for grain in DIRECTED_GRAINS
            )
        )
        snapshot = copy(self)
        snapshot._summary = self.spark.range(1, numPartitions=1).select(F.inline(rows))
        return snapshot

    def traffic_at_hour(self, hour: int) -> DataFrame:
        # An explicit list of buckets enables Parquet predicate pushdown, which skips the other 23 hours.
        buckets = {
            start_of_day(day) + hour * HOUR for day in self.versions[HOURLY.table].dates
        }
        return self.traffic(HOURLY).filter(F.col("bucket_start").isin(sorted(buckets)))


class LandingSnapshot(Snapshot):
    """A snapshot that reads the landing zone in place, without a store, and rolls up only the requested buckets."""

    def __init__(self, landing: LandingZone, as_of: datetime):
        self.spark = landing.spark
        self.as_of = to_utc(as_of)
        self.landing = landing
        self._built: dict[Grain, tuple[TimeRange, DataFrame]] = {}
        self._thinned: DataFrame | None = None

    @cached_property
    def inventory(self) -> DataFrame:
        return self.landing.read("device_inventory")

    @cached_property
    def ownership(self) -> DataFrame:
        return self.landing.read("ip_ownership")

    @cached_property
    def dns_events(self) -> DataFrame:
        return normalize_dns_log(self.landing.read("dns_events"), self.as_of)

    @cached_property
    def _flows(self) -> DataFrame:
        return self.landing.read("flows")

    def flows(self, received: TimeRange = ALL_TIME) -> DataFrame:
        return filter_time_window(self._flows, received)

    def rollup(self, grain: Grain, buckets: TimeRange = ALL_TIME) -> DataFrame:
        return self._at_hand(grain, buckets) or merge_rollup_rows(
            self.traffic(grain, buckets), grain
        )

    def traffic(self, grain: Grain, buckets: TimeRange = ALL_TIME) -> DataFrame:
        return self._at_hand(grain, buckets) or bucketed(
            self._flows, grain, buckets & grain.buckets_as_of(self.as_of)
        )

    def rollup_summary(self) -> DataFrame:
        five_minute = health.rollup_summary(
            {FIVE_MINUTES.name: self._thinned or self.rollup(FIVE_MINUTES)}
        )
        return five_minute.unionByName(
            health.hourly_and_daily_summary(self.traffic(HOURLY))
        )

    def with_rollups(self, buckets: Mapping[Grain, TimeRange]) -> Self:
        visible_buckets = {
            grain: time_range & grain.buckets_as_of(self.as_of)
            for grain, time_range in buckets.items()
        }
        rollup_families = run_concurrently(
            self.spark,
            (
                partial(sibling_rollups, self._flows, family)
                for family in group_by_family(visible_buckets)
            ),
        )
        snapshot = copy(self)
        snapshot._built = {
            grain: (buckets[grain], df)
            for family in rollup_families
            for grain, df in family.items()
        }
        return snapshot

    def with_history(self, recent_range: TimeRange) -> Self:
        # Collapse older five-minute buckets: this rollup is by far the largest, and they are only needed for counts.
        build_five_minute = partial(
            materialize,
            collapse_rollup_buckets(
                self.rollup(FIVE_MINUTES), FIVE_MINUTES, recent_range
            ),
        )
        collapsed_df, snapshot = run_concurrently(
            self.spark,
            [build_five_minute, partial(self.with_rollups, {HOURLY: ALL_TIME})],
        )
        snapshot._thinned, snapshot._built[FIVE_MINUTES] = collapsed_df, (
            recent_range,
            collapsed_df.drop("row_count"),
        )
        return snapshot

    def _at_hand(self, grain: Grain, buckets: TimeRange) -> DataFrame | None:
        cached_range, df = self._built.get(grain, (None, None))
        return (
            df.filter(buckets.holds(column_as_timestamp(df, "bucket_start")))
            if cached_range and cached_range & buckets == buckets
            else None
        )


def _summary_row(grain: Grain, row: Row) -> Column:
    # Spark returns collected timestamps in the driver's local time zone.
    first, last = (
        bucket and bucket.astimezone(UTC)
        for bucket in (row.first_bucket, row.last_bucket)
    )
    return F.struct(
        F.lit(grain.name).alias("grain"),
        F.lit(row.row_count).cast("long").alias("row_count"),
        F.lit(first).cast("timestamp").alias("first_bucket"),
        F.lit(last).cast("timestamp").alias("last_bucket"),
        F.lit(row.bytes).cast("long").alias("bytes"),
    )

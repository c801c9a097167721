"""A backward as-of join in one shuffle.

Rows and events are unioned and sorted per key, and the latest event is forward-filled onto each row, which avoids the
row explosion of a range join. Three techniques mitigate skew from hot keys. Time is bucketed into cells one tolerance
wide, and each event is replicated to the next cell. A cell with too many events is split by time into subpartitions,
which inherit only the last event of each earlier subpartition. A cell with too many rows, such as a large number of
duplicates, is salted into lanes, with its events replicated to every lane.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netweir.functions.times import floor_time
from netweir.timerange import MICROSECOND

ROWS_PER_LANE = 250_000
# Number of hash slots used to detect skewed cells. Bounds the size of the skew table regardless of input size.
_SLOTS = 2**18
# Subpartitions per skewed cell. For a one-hour cell at one event per millisecond, each holds 56,250 events.
_PARTS = 64


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    row_time: str,
    event_time: str,
    tolerance: timedelta,
    rows_per_lane: int = ROWS_PER_LANE,
) -> DataFrame:
    """Add `match` to each row: the latest event with the same key at or before the row's time, within `tolerance`.

    `match` is a struct of the event's time and its other non-key columns, or null. Timestamp ties resolve to the
    greatest event, compared column by column. Filter `rows` first: filters on the result are not pushed down.
    """
    tolerance_us = tolerance // MICROSECOND
    cell_hash = F.xxhash64(*key, "_cell")
    hash_columns = {"_hash": cell_hash, "_slot": F.pmod(cell_hash, F.lit(_SLOTS))}

    def cell_start(time_column: str) -> Column:
        return F.unix_micros(floor_time(time_column, tolerance))

    def union_with_rows(events_df: DataFrame, event: Column) -> DataFrame:
        cells = F.explode(
            F.array(cell_start(event_time), cell_start(event_time) + tolerance_us)
        ).alias("_cell")
        bucketed_events = events_df.select(
            *key, F.col(event_time).alias(row_time), event.alias("_event"), cells
        )
        bucketed_rows = rows.withColumn("_cell", cell_start(row_time))
        return bucketed_rows.unionByName(
            bucketed_events, allowMissingColumns=True
        ).withColumns(hash_columns)

    event_struct = F.struct(
        event_time, *(name for name in events.columns if name not in (*key, event_time))
    )
    skewed_slots = _find_skewed_slots(
        union_with_rows(events, F.lit(True)), rows_per_lane
    )
    combined = union_with_rows(events.distinct(), event_struct).join(
        F.broadcast(skewed_slots), "_slot", "left"
    )
    salted = _with_lane(
        _assign_subpartitions(combined, key, row_time, event_time, tolerance_us)
    )

    # Put the hash first: Spark sorts much faster on a numeric leading key than on strings with a common prefix.
    partition_spec = Window.partitionBy("_hash", "_lane", "_part", "_cell", *key)
    window = partition_spec.orderBy(row_time, F.asc_nulls_last("_event")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    matched = salted.withColumn(
        "_latest", F.last("_event", ignorenulls=True).over(window)
    )
    in_tolerance = (
        F.unix_micros(row_time) - F.unix_micros(f"_latest.{event_time}") <= tolerance_us
    )
    return matched.filter(F.isnull("_event")).select(
        *rows.columns, F.when(in_tolerance, F.col("_latest")).alias("match")
    )


def _find_skewed_slots(both: DataFrame, rows_per_lane: int) -> DataFrame:
    """Return slots that need salting (`_lanes`) or subpartitioning (`_parted`). Normal-sized slots are never split."""

    def required_tasks(count_column: str) -> Column:
        mean = F.sum(count_column).over(Window.partitionBy()) / _SLOTS
        return F.greatest(
            F.ceil(F.col(count_column) / F.greatest(F.lit(rows_per_lane), 2 * mean)),
            F.lit(1),
        )

    counts = both.groupBy("_slot").agg(
        F.count_if(F.isnull("_event")).alias("rows"), F.count("_event").alias("events")
    )
    splits = counts.select(
        "_slot",
        required_tasks("rows").alias("_lanes"),
        (required_tasks("events") > 1).alias("_parted"),
    )
    return splits.filter((F.col("_lanes") > 1) | F.col("_parted"))


def _assign_subpartitions(
    both: DataFrame,
    key: Sequence[str],
    row_time: str,
    event_time: str,
    tolerance_us: int,
) -> DataFrame:
    """Assign rows and events to subpartitions of their cell, carrying each subpartition's last event forward.

    Events from the previous cell form subpartition -1, which is used only to carry its last event forward.
    """
    part_index = F.greatest(
        F.floor((F.unix_micros(row_time) - F.col("_cell")) * _PARTS / tolerance_us),
        F.lit(-1),
    )
    partitioned = both.withColumn(
        "_part", F.when(F.col("_parted"), part_index).otherwise(0)
    )
    carry_candidates = partitioned.filter(
        F.col("_parted") & F.isnotnull("_event") & (F.col("_part") < _PARTS - 1)
    )
    last_events = carry_candidates.groupBy(
        "_hash", "_lanes", "_part", "_cell", *key
    ).agg(F.max("_event").alias("_event"))
    later_parts = F.explode(F.sequence(F.col("_part") + 1, F.lit(_PARTS - 1)))
    carried_events = last_events.withColumn(
        row_time, F.col("_event")[event_time]
    ).withColumn("_part", later_parts)
    return partitioned.filter(F.col("_part") >= 0).unionByName(
        carried_events, allowMissingColumns=True
    )


def _with_lane(both: DataFrame) -> DataFrame:
    """Add the salt column `_lane`, assigning each row to one lane of its cell and replicating events to all lanes."""
    num_lanes = F.coalesce("_lanes", F.lit(1))
    # Only the partition ID distinguishes duplicate rows. Unlike a random salt, it is stable across task retries.
    row_lane = F.pmod(F.spark_partition_id(), num_lanes)
    target_lanes = F.when(F.isnull("_event"), F.array(row_lane)).otherwise(
        F.sequence(F.lit(0), num_lanes - 1)
    )
    return both.withColumn("_lane", F.explode(target_lanes))

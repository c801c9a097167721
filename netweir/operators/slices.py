"""Proration of flows across time buckets.

An exporter reports a long connection in one late record, which causes a spike if counted at receive time. Instead,
each bucket that the flow overlaps gets a slice of its bytes and packets, in proportion to the whole seconds of
overlap and rounded half-even. A flow that starts and ends within one clock second has no overlap and is dropped,
unless `keep_subsecond` is set, in which case it counts as one second.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.functions.numbers import prorate, integer_divide
from netweir.timerange import MINUTE, SECOND, TimeRange, epoch_seconds

SLICE_WIDTH = 5 * MINUTE
_WORKING_COLUMNS = ("_from", "_to", "_length")


def add_flow_interval(flows: DataFrame) -> DataFrame:
    """Add `span_start` and `span_end`: the exporter's timestamps if valid, otherwise one second from `received_at`."""
    has_valid_interval = F.col("flow_end") > F.col("flow_start")
    start = F.when(has_valid_interval, F.col("flow_start")).otherwise(
        F.col("received_at")
    )
    end = F.when(has_valid_interval, F.col("flow_end")).otherwise(
        F.col("received_at") + SECOND
    )
    return flows.withColumns({"span_start": start, "span_end": end})


def flow_slices(
    flows: DataFrame,
    buckets: TimeRange,
    width: timedelta = SLICE_WIDTH,
    keep_subsecond: bool = False,
    keep_whole: bool = False,
) -> DataFrame:
    """Return one row per flow and `bucket_start` in `buckets`, with prorated bytes and packets and `flows` = 1.

    Spans are clipped before they are exploded, so a flow with a bogus 1970 start time produces at most one row per
    bucket in the range. With `keep_whole`, each flow is also emitted once unsliced, with a null `bucket_start`.
    """
    bucket_seconds = width // SECOND
    start = F.col("_from")
    end = F.col("_to")
    bucket = F.col("_bucket")
    candidates = flows if keep_whole else flows.filter(_may_overlap(buckets, width))
    clipped = _clip_spans(candidates, buckets, width, keep_subsecond)
    bucket_starts = F.when(
        start < end,
        F.sequence(
            start - F.pmod(start, F.lit(bucket_seconds)), end - 1, F.lit(bucket_seconds)
        ),
    )
    prorated_cols = {
        name: prorate(F.col(name), F.col("_overlap"), F.col("_length"))
        for name in ("bytes", "packets")
    }
    if keep_whole:
        overlapping_starts = F.coalesce(
            F.when(_may_overlap(buckets, width), bucket_starts), F.array()
        )
        bucket_starts = F.concat(F.array(F.lit(None).cast("long")), overlapping_starts)
        prorated_cols = {
            name: F.when(bucket.isNull(), F.col(name)).otherwise(value)
            for name, value in prorated_cols.items()
        }
    sliced = clipped.withColumn("_bucket", F.explode(bucket_starts))
    sliced = sliced.withColumn(
        "_overlap", F.least(end, bucket + bucket_seconds) - F.greatest(start, bucket)
    )
    extra_cols = {
        "bucket_start": F.timestamp_seconds(bucket),
        "flows": F.lit(1).cast("long"),
    }
    return sliced.withColumns({**prorated_cols, **extra_cols}).drop(
        "_bucket", "_overlap", *_WORKING_COLUMNS
    )


def with_slice_totals(
    flows: DataFrame, buckets: TimeRange, width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Add each flow's slice count (`slices`) and totals (`sliced_bytes`, `sliced_packets`) within `buckets`.

    All slices between the first and the last are equal, so the totals can be computed without exploding the flow.
    """
    bucket_seconds = width // SECOND
    overlap_seconds = F.greatest(F.col("_to") - F.col("_from"), F.lit(0))
    head_seconds = F.least(
        overlap_seconds, bucket_seconds - F.pmod("_from", F.lit(bucket_seconds))
    )
    segment_cols = {
        "_head": head_seconds,
        "_whole": integer_divide(overlap_seconds - head_seconds, bucket_seconds),
        "_tail": (overlap_seconds - head_seconds) % bucket_seconds,
    }

    def sum_slices(measure: str) -> Column:
        amount = F.col(measure)
        duration = F.col("_length")
        middle_total = F.col("_whole") * prorate(
            amount, F.least(F.lit(bucket_seconds), duration), duration
        )
        return (
            prorate(amount, F.col("_head"), duration)
            + middle_total
            + prorate(amount, F.col("_tail"), duration)
        )

    slice_count = (
        F.least("_head", F.lit(1)) + F.col("_whole") + F.least("_tail", F.lit(1))
    )
    totals = {
        "slices": slice_count,
        "sliced_bytes": sum_slices("bytes"),
        "sliced_packets": sum_slices("packets"),
    }
    return (
        _clip_spans(flows, buckets, width)
        .withColumns(segment_cols)
        .withColumns(totals)
        .drop(*segment_cols, *_WORKING_COLUMNS)
    )


def _may_overlap(buckets: TimeRange, width: timedelta) -> Column:
    """Build a conservative overlap filter that uses only stored columns, to allow Parquet predicate pushdown."""
    aligned_range = buckets.whole_buckets(width)
    lower_bound = TimeRange(start=aligned_range.start)
    upper_bound = TimeRange(end=aligned_range.end)
    meets_lower_bound = lower_bound.holds(F.col("flow_end")) | lower_bound.holds(
        F.col("received_at")
    )
    meets_upper_bound = upper_bound.holds(F.col("flow_start")) | upper_bound.holds(
        F.col("received_at")
    )
    return meets_lower_bound & meets_upper_bound


def _clip_spans(
    flows: DataFrame, buckets: TimeRange, width: timedelta, keep_subsecond: bool = False
) -> DataFrame:
    """Add the span's full duration (`_length`) and its bounds in epoch seconds, clipped to the range (`_from`, `_to`)."""
    aligned_range = buckets.whole_buckets(width)
    start = F.unix_seconds("span_start")
    end = F.unix_seconds("span_end")
    if keep_subsecond:
        end = F.greatest(end, start + 1)
    return add_flow_interval(flows).withColumns(
        {
            "_from": (
                F.greatest(start, F.lit(epoch_seconds(aligned_range.start)))
                if aligned_range.start
                else start
            ),
            "_to": (
                F.least(end, F.lit(epoch_seconds(aligned_range.end)))
                if aligned_range.end
                else end
            ),
            "_length": F.greatest(end - start, F.lit(1)),
        }
    )

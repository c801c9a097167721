"""Exporter interface load metrics for capacity planning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.functions.numbers import integer_divide
from netweir.functions.times import utc_date
from netweir.operators.series import BUCKET_SECONDS, bits_per_second
from netweir.operators.slices import SLICE_WIDTH, flow_slices
from netweir.timerange import DAY, SECOND, TimeRange, epoch_seconds

_INTERFACE_KEY = ("sampler_address", "if_index", "direction")


def interface_load_daily(flows: DataFrame, time_range: TimeRange) -> DataFrame:
    """Compute bytes and the mean, 95th percentile and peak bit rate per exporter, interface, direction and UTC date.

    Rates cover all of the date's five-minute buckets that start in `time_range`, which must be bounded. Idle buckets
    count as 0. The percentile is exact and interpolated, and collects at most 288 bucket totals per group.
    """
    interfaces = (
        F.struct(
            F.col(f"{direction}_if").alias("if_index"),
            F.lit(direction).alias("direction"),
        )
        for direction in ("in", "out")
    )
    slices = flow_slices(flows, time_range).select(
        "sampler_address", F.inline(F.array(*interfaces)), "bucket_start", "bytes"
    )
    bucket_totals = slices.groupBy(*_INTERFACE_KEY, "bucket_start").agg(
        F.sum("bytes").alias("bytes")
    )
    daily = bucket_totals.groupBy(
        *_INTERFACE_KEY, utc_date("bucket_start").alias("bucket_date")
    ).agg(
        F.sum("bytes").alias("bytes"),
        F.sort_array(F.collect_list("bytes")).alias("busy"),
    )
    aligned_range = time_range.whole_buckets(SLICE_WIDTH)
    day_start = F.unix_date("bucket_date").cast("long") * (DAY // SECOND)
    start = F.greatest(day_start, F.lit(epoch_seconds(aligned_range.start)))
    seconds = (
        F.least(day_start + DAY // SECOND, F.lit(epoch_seconds(aligned_range.end)))
        - start
    )
    bucket_count = integer_divide(seconds, BUCKET_SECONDS)

    def bytes_at_rank(rank: Column) -> Column:
        return F.coalesce(
            F.get("busy", (rank - bucket_count + F.size("busy")).cast("int")), F.lit(0)
        )

    position = 0.95 * (bucket_count - 1)
    lower = bytes_at_rank(F.floor(position))
    upper = bytes_at_rank(F.ceil(position))
    return daily.select(
        *_INTERFACE_KEY,
        "bucket_date",
        "bytes",
        bits_per_second(F.col("bytes"), seconds).alias("avg_bits_per_sec"),
        bits_per_second(lower + (upper - lower) * (position - F.floor(position))).alias(
            "p95_bits_per_sec"
        ),
        bits_per_second(F.array_max("busy")).alias("max_bits_per_sec"),
    )

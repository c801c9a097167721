"""Approximate aggregations using mergeable sketches, for queries whose exact result would shuffle nearly every flow."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweir.functions.times import utc_date
from netweir.functions.traffic import from_inside, service_port

# 2^13 HyperLogLog registers give a standard error of about 1%, and small sets are counted almost exactly.
_HLL_BITS = 13
# A KLL sketch of this size has a worst-case normalized rank error of about 0.15%.
_KLL_SIZE = 2048
_MERGE_SALT_BUCKETS = 512
_PERCENTILES = {"p50_bytes": 0.5, "p95_bytes": 0.95, "p99_bytes": 0.99}
_HASH_BUCKETS = 2**16


def approx_device_fanout(flows: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct destinations and services per internal device and active date, over a rolling `days` window."""
    # Hash the inputs because HLL sketches ignore empty strings.
    hashes = {
        "destinations": F.xxhash64("dst_addr"),
        "services": F.xxhash64("proto", "dst_port"),
    }
    daily = flows.filter(from_inside()).groupBy(
        "src_addr", utc_date("received_at").alias("own_date")
    )
    sketches = daily.agg(
        *(
            F.hll_sketch_agg(value, _HLL_BITS).alias(name)
            for name, value in hashes.items()
        )
    )
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    windows = exploded.groupBy(
        "src_addr", F.date_add("own_date", "age").alias("received_date")
    ).agg(
        F.min("age").alias("age"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in hashes),
    )
    return windows.filter(F.col("age") == 0).drop("age")


def approx_service_percentiles(flows: DataFrame) -> DataFrame:
    """Compute flow size statistics per service: exact count and maximum, and approximate median, p95 and p99.

    Every task emits a sketch for each common service. A salted two-stage merge avoids sending them all to one task.
    """
    salt = F.pmod(F.spark_partition_id(), F.lit(_MERGE_SALT_BUCKETS))
    salted = flows.select(
        "proto", service_port().alias("service_port"), salt.alias("lane"), "bytes"
    )
    partial_aggregates = salted.groupBy("proto", "service_port", "lane").agg(
        F.count("*").alias("flows"),
        F.max("bytes").alias("max_bytes"),
        F.kll_sketch_agg_bigint("bytes", _KLL_SIZE).alias("sketch"),
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_SIZE)
    return partial_aggregates.groupBy("proto", "service_port").agg(
        F.sum("flows").alias("flows"),
        F.max("max_bytes").alias("max_bytes"),
        *(
            F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(rank)).alias(name)
            for name, rank in _PERCENTILES.items()
        ),
    )


def approx_heavy_conversations(
    flows: DataFrame, min_share: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Find heavy hitters: the address pairs that account for at least `min_share` of all bytes.

    Uses a hashed-counter filter (Estan and Varghese, 2002). The first pass sums bytes into a fixed number of hash
    buckets. A heavy hitter's bucket always meets the threshold, and at most 1 / min_share buckets can, which bounds
    the broadcast size. The second pass aggregates only the pairs in those buckets, so the result is exact.
    """
    hashed = flows.withColumn(
        "bucket", F.pmod(F.xxhash64("src_addr", "dst_addr"), F.lit(_HASH_BUCKETS))
    )
    counters = hashed.groupBy("bucket").agg(F.sum("bytes").alias("estimated_bytes"))

    def filter_heavy_hitters(aggregates: DataFrame) -> DataFrame:
        estimated_bytes, total_bytes = (
            F.col(name).cast("decimal(20,0)")
            for name in ("estimated_bytes", "total_bytes")
        )
        with_total = aggregates.withColumn(
            "total_bytes", counters.agg(F.sum("estimated_bytes")).scalar()
        )
        return with_total.filter(
            (estimated_bytes > 0)
            & (
                estimated_bytes * min_share.denominator
                >= total_bytes * min_share.numerator
            )
        )

    candidates = hashed.join(
        F.broadcast(filter_heavy_hitters(counters).select("bucket")),
        "bucket",
        "left_semi",
    )
    return filter_heavy_hitters(
        candidates.groupBy("src_addr", "dst_addr").agg(
            F.sum("bytes").alias("estimated_bytes")
        )
    )

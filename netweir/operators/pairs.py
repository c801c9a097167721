"""Partition flows by host pair so that any number of per-pair aggregations share one shuffle.

Skewed pairs that are too large for one task are salted across partitions; their partial sums must be merged afterwards.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.functions.times import floor_time
from netweir.sources.scratch import materialize
from netweir.timerange import HOUR

# Aggregating a flow into all four rollups takes about 2 kB of memory.
FLOWS_PER_TASK = 200_000
# Below this size, task overhead outweighs the benefit of using an idle core.
_FEWEST_FLOWS_PER_TASK = 50_000
# Number of hash buckets for counting flows by pair. Bounds the list of skewed buckets regardless of input size.
_SLOTS = 2**14
# Using several groups per task balances partition sizes.
_GROUPS_PER_TASK = 32


def pair_hash_bucket(addr_a: str, addr_b: str) -> Column:
    """Return the hash bucket for two address columns, independent of their order."""
    return F.pmod(_pair_hash(addr_a, addr_b), F.lit(_SLOTS))


def repartition_by_pair(flows: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the flows repartitioned by a new `_group` column, and the skewed buckets, whose pairs span several groups.

    Aggregations that include `_group` in their key need no further shuffle. The partition count scales with flow count.
    """
    bucket = pair_hash_bucket("src_addr", "dst_addr")
    bucket_counts = materialize(flows.groupBy(bucket.alias("slot")).count())
    total_flows = bucket_counts.agg(F.sum("count")).first()[0] or 0
    skewed_buckets = [
        row.slot
        for row in bucket_counts.filter(
            F.col("count") > max(FLOWS_PER_TASK / 4, 2 * total_flows / _SLOTS)
        ).collect()
    ]
    parallelism = flows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(total_flows / FLOWS_PER_TASK),
        min(parallelism, total_flows // _FEWEST_FLOWS_PER_TASK),
        1,
    )
    # Only the partition ID distinguishes identical rows. Unlike a random salt, it is stable across task retries.
    salted_hash = F.xxhash64(
        bucket, F.spark_partition_id(), floor_time("received_at", HOUR)
    )
    group_hash = F.when(bucket.isin(skewed_buckets), salted_hash).otherwise(
        _pair_hash("src_addr", "dst_addr")
    )
    keyed_flows = flows.withColumn(
        "_group", F.pmod(group_hash, F.lit(num_partitions * _GROUPS_PER_TASK))
    )
    return keyed_flows.repartition(num_partitions, "_group"), skewed_buckets


def _pair_hash(addr_a: str, addr_b: str) -> Column:
    return F.xxhash64(F.least(addr_a, addr_b), F.greatest(addr_a, addr_b))

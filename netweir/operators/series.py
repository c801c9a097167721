"""Time series for charts. Buckets without traffic are omitted rather than zero-filled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.functions.times import floor_time
from netweir.functions.traffic import is_quic
from netweir.operators.devices import explode_by_device
from netweir.operators.rollups import CONVERSATIONS
from netweir.operators.slices import SLICE_WIDTH
from netweir.timerange import SECOND

BUCKET_SECONDS = SLICE_WIDTH // SECOND
COLLECTOR_BUCKET_SECONDS = 30


def bits_per_second(
    byte_count: Column, seconds: Column | int = BUCKET_SECONDS
) -> Column:
    return byte_count * 8.0 / seconds


def throughput_series(conversations: DataFrame) -> DataFrame:
    """Compute bit, packet and QUIC rates per conversation rollup bucket. The QUIC rate is null without QUIC traffic."""
    quic_bytes = F.when(is_quic("service_port"), F.col("bytes"))
    return conversations.groupBy("bucket_start").agg(
        F.sum("bytes").alias("bytes"),
        bits_per_second(F.sum("bytes")).alias("bits_per_sec"),
        (F.sum("packets") / BUCKET_SECONDS).alias("packets_per_sec"),
        bits_per_second(F.sum(quic_bytes)).alias("quic_bits_per_sec"),
    )


def device_throughput_series(
    rollup_5m: DataFrame, conversations: DataFrame
) -> DataFrame:
    """Compute total, sent and QUIC bit rates per internal device and bucket.

    Both rollups are required: only `rollup_5m` has the direction and only `conversations` has the service port.
    """
    key = ("device_addr", "bucket_start")
    byte_count = F.col("bytes")
    sent_bytes = F.when(F.col("device_addr") == F.col("src_addr"), byte_count)
    directed = explode_by_device(rollup_5m).select(
        *key, byte_count, sent_bytes.alias("sent")
    )
    quic = explode_by_device(
        conversations.filter(is_quic("service_port")), CONVERSATIONS.ends
    ).select(*key, byte_count.alias("quic"))
    return (
        directed.unionByName(quic, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.sum(byte_count).alias("bytes"),
            bits_per_second(F.sum(byte_count)).alias("bits_per_sec"),
            bits_per_second(F.sum("sent")).alias("sent_bits_per_sec"),
            bits_per_second(F.sum("quic")).alias("quic_bits_per_sec"),
        )
    )


def collector_series(flows: DataFrame) -> DataFrame:
    """Compute the record rate and distinct exporter count per 30-second bucket of receive time."""
    bucket = floor_time("received_at", COLLECTOR_BUCKET_SECONDS * SECOND).alias(
        "bucket_start"
    )
    return flows.groupBy(bucket).agg(
        (F.count("*") / COLLECTOR_BUCKET_SECONDS).alias("flows_per_sec"),
        F.count_distinct("sampler_address").alias("exporters"),
    )

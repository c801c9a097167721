"""Network-wide traffic totals, time series and breakdowns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from netweir.operators import health, interfaces, mixes, series
from netweir.operators.rollups import CONVERSATIONS, FIVE_MINUTES
from netweir.queries.inputs import AS_OF, read_landing_table, create_landing_snapshot
from netweir.timerange import DAY, TimeRange


def flow_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize volume, distinct hosts, mean rates, and QUIC and SSH traffic over the last seven days."""
    return health.flow_overview(
        read_landing_table(spark, data_dir, "flows"),
        TimeRange.between(as_of - 7 * DAY, as_of),
    )


def ingest_health(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return flow ingestion health metrics: recent record count, active exporter count and ingest lag."""
    return health.pipeline_health(read_landing_table(spark, data_dir, "flows"), as_of)


def throughput_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return bit, packet and QUIC rates per five-minute bucket over the last 30 days."""
    return series.throughput_series(
        create_landing_snapshot(spark, data_dir, as_of).traffic(CONVERSATIONS)
    )


def device_throughput_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return total, sent and QUIC bit rates per five-minute bucket for each internal device."""
    snapshot = create_landing_snapshot(spark, data_dir, as_of)
    return series.device_throughput_series(
        snapshot.traffic(FIVE_MINUTES), snapshot.traffic(CONVERSATIONS)
    )


def collector_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record rate and active exporter count per 30-second bucket."""
    return series.collector_series(read_landing_table(spark, data_dir, "flows"))


def top_rates(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the top eight sources and services by traffic over the last 30 days."""
    snapshot = create_landing_snapshot(spark, data_dir, as_of)
    return mixes.top_rates(snapshot.traffic(FIVE_MINUTES), snapshot.devices)


def direction_mix(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the shares of outbound, inbound, internal and other traffic over the last 30 days."""
    return mixes.direction_mix(
        create_landing_snapshot(spark, data_dir, as_of).traffic(FIVE_MINUTES)
    )


def protocol_service_mix(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the traffic shares of the top six protocols and services over the last 30 days."""
    return mixes.protocol_service_mix(
        create_landing_snapshot(spark, data_dir, as_of).traffic(CONVERSATIONS)
    )


def traffic_classes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by day and direction, with SSH, QUIC and non-standard subtotals."""
    return mixes.traffic_classes_daily(read_landing_table(spark, data_dir, "flows"))


def interface_load_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the mean, 95th percentile and peak bit rate per exporter interface, direction and day."""
    return interfaces.interface_load_daily(
        read_landing_table(spark, data_dir, "flows"), FIVE_MINUTES.buckets_as_of(as_of)
    )

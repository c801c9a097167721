"""Traffic breakdowns by direction, protocol, service and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweir.functions.numbers import safe_divide, total
from netweir.functions.times import utc_date
from netweir.functions.traffic import (
    flow_direction,
    is_nonstandard,
    is_quic,
    is_ssh,
    service_label,
)
from netweir.operators.frames import union_with_label
from netweir.operators.labels import Directory
from netweir.operators.ranking import descending_order, top
from netweir.operators.series import BUCKET_SECONDS, bits_per_second


def direction_mix(five_minute_rollup: DataFrame) -> DataFrame:
    """Return the bytes and percentage share of outbound, inbound, internal and other traffic."""
    return _with_share(
        _sum_bytes_by(five_minute_rollup, flow_direction().alias("direction"))
    )


def protocol_mix(df: DataFrame, limit: int = 6) -> DataFrame:
    """Return the top protocols by bytes, with their share of total traffic."""
    return _leaders(
        _with_share(_sum_bytes_by(df, F.col("proto").alias("label"))), limit
    )


def service_mix(conversations: DataFrame, limit: int = 6) -> DataFrame:
    """Return the top services by bytes, with their share of traffic that has a non-zero service port."""
    bytes_with_port = F.sum(F.when(F.col("service_port") != 0, F.col("bytes"))).alias(
        "bytes"
    )
    services = conversations.groupBy(service_label("service_port").alias("label")).agg(
        bytes_with_port
    )
    return _leaders(_with_share(services.filter(F.col("bytes").isNotNull())), limit)


def protocol_service_mix(conversations: DataFrame, limit: int = 6) -> DataFrame:
    """Compute the protocol and service mixes in one pass, from a shared aggregation whose shuffle Spark reuses."""
    services = _sum_bytes_by(conversations, "proto", "service_port")
    return union_with_label(
        "mix",
        {
            "protocol": protocol_mix(services, limit),
            "service": service_mix(services, limit),
        },
    )


def top_source_rates(
    five_minute_rollup: DataFrame,
    directory: Directory,
    limit: int = 8,
    seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Return bit rates for the top sources by bytes sent, grouping sources that share a name.

    The rate is computed over `seconds`. With the default of one bucket, it is a score that grows with the time range;
    pass the duration of the range to get a true average.
    """
    labelled = directory.label(
        _sum_bytes_by(five_minute_rollup, "src_addr"), src=["name"]
    )
    return _top_rates(
        _sum_bytes_by(labelled, F.col("src_name").alias("label")), limit, seconds
    )


def top_service_rates(
    five_minute_rollup: DataFrame, limit: int = 8, seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Return rates as in `top_source_rates`, grouped by protocol and destination port."""
    services = _sum_bytes_by(five_minute_rollup, "proto", "dst_port").select(
        service_label("dst_port").alias("label"), "bytes"
    )
    return _top_rates(services, limit, seconds)


def top_rates(
    five_minute_rollup: DataFrame, directory: Directory, limit: int = 8
) -> DataFrame:
    """Union the top source and service rates, with a `board` column identifying each ranking."""
    rankings = {
        "source": top_source_rates(five_minute_rollup, directory, limit),
        "service": top_service_rates(five_minute_rollup, limit),
    }
    return union_with_label("board", rankings)


def traffic_classes_daily(flows: DataFrame) -> DataFrame:
    """Aggregate flows and bytes by received date and direction. SSH, QUIC and nonstandard subtotals may overlap."""
    return flows.groupBy(
        utc_date("received_at").alias("received_date"),
        flow_direction().alias("direction"),
    ).agg(
        F.count("*").alias("flows"),
        F.sum("bytes").alias("bytes"),
        total("bytes", is_ssh()).alias("ssh_bytes"),
        total("bytes", is_quic()).alias("quic_bytes"),
        total("bytes", is_nonstandard()).alias("nonstandard_bytes"),
    )


def _sum_bytes_by(df: DataFrame, *group_columns: Column | str) -> DataFrame:
    return df.groupBy(*group_columns).agg(F.sum("bytes").alias("bytes"))


def _with_share(totals: DataFrame) -> DataFrame:
    with_total = totals.withColumn("all_bytes", totals.agg(F.sum("bytes")).scalar())
    share = F.bround(safe_divide(100.0 * F.col("bytes"), F.col("all_bytes")), 1)
    return with_total.select(*totals.columns, share.alias("share_percent"))


def _leaders(totals: DataFrame, limit: int) -> DataFrame:
    metric_columns = [name for name in totals.columns if name != "label"]
    return top(totals, descending_order("bytes", "label"), limit).select(
        "label", "rank_no", *metric_columns
    )


def _top_rates(totals: DataFrame, limit: int, seconds: int) -> DataFrame:
    rate = bits_per_second(F.col("bytes"), seconds)
    return _leaders(totals, limit).select(
        "label", "rank_no", rate.alias("bits_per_sec")
    )

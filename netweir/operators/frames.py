"""DataFrame helpers shared across operators."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweir.functions.numbers import readable_bytes
from netweir.timerange import TimeRange

MEASURES = ("bytes", "packets", "flows")
# Identifies one direction of traffic between two hosts on one service.
CONVERSATION_KEY = ("src_addr", "dst_addr", "proto", "dst_port")
_SIZE_COLUMNS = ("bytes", "recent_bytes", "avg_bytes", "p95_bytes")


def filter_time_window(
    rows: DataFrame, window: TimeRange, column: str = "received_at"
) -> DataFrame:
    return rows.filter(window.holds(F.col(column)))


def device_scope(
    rows: DataFrame, device: str, ends: tuple[str, ...] = ("src", "dst")
) -> DataFrame:
    """Filter to rows where `device` is the address of any endpoint in `ends`."""
    return rows.filter(
        reduce(lambda a, b: a | b, (F.col(f"{end}_addr") == device for end in ends))
    )


def aggregate_traffic(rows: DataFrame, *group_keys: str) -> DataFrame:
    """Sum bytes, packets and flows by `group_keys`. Without a `flows` column, each row counts as one flow."""
    flow_count = F.sum("flows") if "flows" in rows.columns else F.count("*")
    return rows.groupBy(*group_keys).agg(
        F.sum("bytes").alias("bytes"),
        F.sum("packets").alias("packets"),
        flow_count.alias("flows"),
    )


def sum_bytes_by_address(flows: DataFrame) -> DataFrame:
    """Sum bytes sent and received per `addr` in a single pass."""
    endpoints = flows.select(
        F.explode(F.array("src_addr", "dst_addr")).alias("addr"), "bytes"
    )
    return endpoints.groupBy("addr").agg(F.sum("bytes").alias("bytes"))


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, recording each one's name in `label_column`. Missing columns are filled with null."""
    labelled = (
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)


def with_readable_sizes(rows: DataFrame) -> DataFrame:
    """Add `<column>_readable` for each byte count column in `rows`."""
    size_columns = [name for name in _SIZE_COLUMNS if name in rows.columns]
    return (
        rows.withColumns(
            {f"{name}_readable": readable_bytes(F.col(name)) for name in size_columns}
        )
        if size_columns
        else rows
    )

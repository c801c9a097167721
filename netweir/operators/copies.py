"""Deduplication of flow records that were redelivered or reported by multiple exporters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweir.functions.times import timestamp_lit
from netweir.schemas import FLOWS, DEDUPLICATED_FLOWS
from netweir.timerange import EPOCH

FLOW_DEDUP_KEY = (
    "flow_start",
    "flow_end",
    "src_addr",
    "dst_addr",
    "proto",
    "src_port",
    "dst_port",
    "bytes",
    "packets",
)


def flows_counted_once(flows: DataFrame) -> DataFrame:
    """Deduplicate on `FLOW_DEDUP_KEY`, keeping the first row received and adding `copies` and `exporters` counts.

    Rows without flow timestamps are duplicates only if `received_at` also matches. Ties resolve to the smallest row,
    compared column by column.
    """
    missing_timestamps = (F.col("flow_start") == timestamp_lit(EPOCH)) & (
        F.col("flow_end") == timestamp_lit(EPOCH)
    )
    non_key_fields = F.struct(
        *(name for name in FLOWS.names if name not in FLOW_DEDUP_KEY)
    )
    deduplicated = flows.groupBy(
        *FLOW_DEDUP_KEY, F.when(missing_timestamps, F.col("received_at"))
    ).agg(
        F.min(non_key_fields).alias("first"),
        F.count("*").alias("copies"),
        F.size(F.collect_set("sampler_address")).cast("long").alias("exporters"),
    )
    return deduplicated.select(
        *FLOW_DEDUP_KEY, "first.*", "copies", "exporters"
    ).select(*DEDUPLICATED_FLOWS.names)

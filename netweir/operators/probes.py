"""Detect external hosts with unanswered inbound connection attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweir.functions.numbers import total
from netweir.functions.times import periods_since_epoch
from netweir.functions.traffic import from_inside, is_outbound, to_inside
from netweir.operators.labels import Directory
from netweir.operators.lookups import Lookup
from netweir.sources.scratch import materialize
from netweir.timerange import MINUTE, MICROSECOND

REPLY_WINDOW = MINUTE
# TCP flag bitmasks.
_SYN, _ACK = 2, 16
_CONNECTION_KEY = ("src_addr", "dst_addr", "src_port", "dst_port")
_REVERSE_CONNECTION_KEY = ("dst_addr", "src_addr", "dst_port", "src_port")


def inbound_probes(flows: DataFrame, directory: Directory) -> DataFrame:
    """Return the owner and attempt counts for each external source with an unanswered connection attempt.

    Distinct target and port counts and the first and last seen times cover unanswered attempts only.

    An attempt is a TCP flow to an internal address with SYN but no ACK. It is answered if any reverse TCP flow starts
    within `REPLY_WINDOW` before or after it. Replies are pre-aggregated to the earliest and latest per connection and
    minute, so each attempt joins to at most one row regardless of the connection's volume.
    """
    tcp_flows = flows.filter(F.col("proto") == "TCP")
    start_us = F.unix_micros("flow_start")
    minute = periods_since_epoch("flow_start", REPLY_WINDOW)
    window_us = REPLY_WINDOW // MICROSECOND
    syn_flows = tcp_flows.filter(
        to_inside()
        & ~from_inside()
        & (F.col("tcp_flags").bitwiseAND(_SYN | _ACK) == _SYN)
    )
    seen_aggs = F.min("received_at").alias("first_seen"), F.max("received_at").alias(
        "last_seen"
    )
    attempts = materialize(
        syn_flows.groupBy(*_CONNECTION_KEY, "flow_start").agg(
            F.count("*").alias("attempts"), *seen_aggs
        )
    )

    connection_lookup = Lookup(
        attempts.select(F.xxhash64(*_CONNECTION_KEY).alias("connection")).distinct()
    )
    reverse_flows = (
        tcp_flows.filter(is_outbound())
        .select(*_REVERSE_CONNECTION_KEY, "flow_start")
        .toDF(*_CONNECTION_KEY, "flow_start")
    )
    replies = connection_lookup.join(
        reverse_flows,
        F.xxhash64(*_CONNECTION_KEY) == F.col("connection"),
        "left_semi",
        salt=["flow_start"],
    )
    offset = F.col("shift")
    exploded_replies = replies.withColumn(
        "shift", F.explode(F.lit([-1, 0, 1]))
    ).withColumn("minute", minute + offset)
    reply_bounds = exploded_replies.groupBy(*_CONNECTION_KEY, "minute").agg(
        F.max(F.when(offset >= 0, start_us + window_us)).alias("answered_until"),
        F.min(F.when(offset <= 0, start_us - window_us)).alias("answered_from"),
    )
    joined = attempts.withColumn("minute", minute).join(
        reply_bounds, [*_CONNECTION_KEY, "minute"], "left"
    )

    is_unanswered = ~F.coalesce(
        (start_us <= F.col("answered_until")) | (start_us >= F.col("answered_from")),
        F.lit(False),
    )
    source_stats = joined.groupBy("src_addr").agg(
        F.sum("attempts").alias("attempts"),
        total("attempts", is_unanswered).alias("unanswered"),
        F.count_distinct(F.when(is_unanswered, F.col("dst_addr"))).alias("targets"),
        F.count_distinct(F.when(is_unanswered, F.col("dst_port"))).alias("ports"),
        F.min(F.when(is_unanswered, F.col("first_seen"))).alias("first_seen"),
        F.max(F.when(is_unanswered, F.col("last_seen"))).alias("last_seen"),
    )
    owner_labels = ("asn", "as_name", "country_code")
    labelled = directory.label(
        source_stats.filter(F.col("unanswered") > 0), after="src_addr", src=owner_labels
    )
    return labelled.withColumnsRenamed({f"src_{name}": name for name in owner_labels})

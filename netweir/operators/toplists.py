"""Top-N lists over flow records. Each aggregates and applies its limit before joining labels.

Inputs can be raw records or pre-aggregated rows. With `per`, there is one list for each value of that column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweir.functions.traffic import (
    from_inside,
    is_nonstandard,
    is_outbound,
    is_quic,
    is_ssh,
)
from netweir.operators.devices import explode_by_device
from netweir.operators.frames import CONVERSATION_KEY, MEASURES, aggregate_traffic
from netweir.operators.labels import Directory
from netweir.operators.ranking import descending_order, top, top_per_group

_OWNER_COLUMNS = ("asn", "as_name", "country_code", "reverse_dns")
_BYTES_AND_FLOWS = ("bytes", "flows")


def top_talkers(
    flows: DataFrame,
    directory: Directory,
    limit: int = 10,
    prefer_owner: bool = False,
    per: str | None = None,
) -> DataFrame:
    """Return the top sources by bytes sent. Names come from the inventory, or the owner if `prefer_owner` is set."""
    name_label = "org_or_name" if prefer_owner else "name"
    return _top_list(
        flows,
        directory,
        ["src_addr"],
        MEASURES,
        limit,
        per,
        src=[name_label, "device_type"],
    )


def top_destinations(
    flows: DataFrame, directory: Directory, limit: int = 10, per: str | None = None
) -> DataFrame:
    """Return the top destinations by bytes received, with their owners."""
    return _top_list(
        flows,
        directory,
        ["dst_addr"],
        MEASURES,
        limit,
        per,
        dst=["org_or_name", "device_type", *_OWNER_COLUMNS],
    )


def top_conversations(
    flows: DataFrame, directory: Directory, limit: int = 10, per: str | None = None
) -> DataFrame:
    """Return the top unidirectional conversations by bytes."""
    return _top_pairs(flows, directory, CONVERSATION_KEY, MEASURES, limit, per)


def large_outbound(
    flows: DataFrame, directory: Directory, limit: int = 10, per: str | None = None
) -> DataFrame:
    """Return the largest transfers from internal devices to external hosts."""
    return top_conversations(flows.filter(is_outbound()), directory, limit, per)


def nonstandard_ports(
    flows: DataFrame, directory: Directory, limit: int = 10, per: str | None = None
) -> DataFrame:
    """Return the largest outbound conversations, excluding web, DNS, NTP and SSH ports."""
    return _top_pairs(
        flows.filter(is_nonstandard()),
        directory,
        CONVERSATION_KEY,
        _BYTES_AND_FLOWS,
        limit,
        per,
    )


def ssh_activity(
    flows: DataFrame,
    directory: Directory,
    limit: int = 10,
    merge_protocols: bool = False,
    per: str | None = None,
) -> DataFrame:
    """Return the largest connections with source or destination port 22."""
    key = [
        "src_addr",
        "dst_addr",
        *([] if merge_protocols else ["proto"]),
        "src_port",
        "dst_port",
    ]
    return _top_pairs(
        flows.filter(is_ssh()), directory, key, _BYTES_AND_FLOWS, limit, per
    )


def top_internal_sources(
    flows: DataFrame, directory: Directory, limit: int = 20
) -> DataFrame:
    """Return the top internal devices by bytes sent, with device type and vendor."""
    labels = ["name", "device_type", "vendor"]
    return _top_list(
        flows.filter(from_inside()),
        directory,
        ["src_addr"],
        MEASURES,
        limit,
        src=labels,
    )


def recent_top_devices(
    rollup_5m: DataFrame, directory: Directory, limit: int = 10
) -> DataFrame:
    """Return the top internal devices by bytes sent in the given five-minute rollup rows."""
    return _top_list(
        rollup_5m.filter(from_inside()),
        directory,
        ["src_addr"],
        MEASURES,
        limit,
        src=["name"],
    )


def high_flow_sources(
    flows: DataFrame, directory: Directory, limit: int = 25
) -> DataFrame:
    """Return the top internal devices by flow count, which helps identify scanners and chatty hosts."""
    return _top_list(
        flows.filter(from_inside()),
        directory,
        ["src_addr"],
        MEASURES,
        limit,
        by="flows",
        src=["name"],
    )


def quic_by_device(
    flows: DataFrame, directory: Directory, limit: int = 25
) -> DataFrame:
    """Return the top internal devices by UDP bytes sent from or to port 443."""
    quic = flows.filter(from_inside() & is_quic())
    return _top_list(
        quic, directory, ["src_addr"], _BYTES_AND_FLOWS, limit, src=["name"]
    )


def top_ports(flows: DataFrame, limit: int = 10, per: str | None = None) -> DataFrame:
    """Return the top destination ports by bytes, with exact distinct source and destination counts.

    Replies span the whole ephemeral port range, so hosts are counted in a second pass, for the top ports only.
    """
    key = [*filter(None, [per]), "proto", "dst_port"]
    ranked_ports = _aggregate_top_n(flows, ["proto", "dst_port"], MEASURES, limit, per)
    matched_flows = flows.select(*key, "src_addr", "dst_addr").join(
        ranked_ports if per else F.broadcast(ranked_ports), key
    )
    host_counts = F.count_distinct("src_addr").alias("sources"), F.count_distinct(
        "dst_addr"
    ).alias("destinations")
    return _sort_by_rank(
        matched_flows.groupBy(*key, "rank_no", *MEASURES).agg(*host_counts), limit, per
    )


def recent_flows(flows: DataFrame, directory: Directory, limit: int = 50) -> DataFrame:
    """Return the latest flow records, with source and destination names."""
    detail_cols = ("proto", "src_port", "dst_port", "bytes", "packets")
    order = descending_order("received_at", "src_addr", "dst_addr", *detail_cols)
    latest = top(
        flows.select("received_at", "src_addr", "dst_addr", *detail_cols), order, limit
    )
    labelled = _add_endpoint_labels(
        latest, directory.label_few, src=["org_or_name"], dst=["org_or_name"]
    )
    result = labelled.select(
        "rank_no",
        "received_at",
        "src_name",
        "src_addr",
        "dst_name",
        "dst_addr",
        *detail_cols,
    )
    return _sort_by_rank(result, limit)


def active_devices(flows: DataFrame) -> DataFrame:
    """Return every internal device that sent traffic, ranked by bytes."""
    totals = aggregate_traffic(flows.filter(from_inside()), "src_addr").select(
        "src_addr", "bytes"
    )
    return top(totals, descending_order("bytes", "src_addr"), limit=None).select(
        "src_addr", "rank_no", "bytes"
    )


def endpoint_totals(flows: DataFrame, directory: Directory, endpoint: str) -> DataFrame:
    """Return the name and traffic totals of every `endpoint` ('src' or 'dst') address, without a limit."""
    labelled = directory.label(
        aggregate_traffic(flows, f"{endpoint}_addr"), **{endpoint: ["name"]}
    )
    return labelled.select(f"{endpoint}_addr", f"{endpoint}_name", *MEASURES)


def device_external_destinations(
    flows: DataFrame, directory: Directory, limit: int = 25
) -> DataFrame:
    """Return each internal device's top external destinations by bytes."""
    totals = aggregate_traffic(flows.filter(is_outbound()), *CONVERSATION_KEY)
    ranked = top_per_group(
        totals,
        "src_addr",
        descending_order("bytes", "dst_addr", "proto", "dst_port"),
        limit,
    )
    return _add_endpoint_labels(ranked, directory.label, dst=["org_or_name"]).select(
        *CONVERSATION_KEY, "rank_no", "dst_name", *MEASURES
    )


def device_top_conversations(
    flows: DataFrame, directory: Directory, limit: int = 25
) -> DataFrame:
    """Return each internal device's top unidirectional conversations by bytes, sent or received."""
    totals = explode_by_device(aggregate_traffic(flows, *CONVERSATION_KEY))
    ranked = top_per_group(
        totals, "device_addr", descending_order("bytes", *CONVERSATION_KEY), limit
    )
    return _add_endpoint_labels(
        ranked, directory.label, src=["org_or_name"], dst=["org_or_name"]
    ).select(
        "device_addr",
        "rank_no",
        "src_addr",
        "src_name",
        "dst_addr",
        "dst_name",
        "proto",
        "dst_port",
        *MEASURES,
    )


def _top_pairs(
    flows: DataFrame,
    directory: Directory,
    key: Sequence[str],
    measures: Sequence[str],
    limit: int,
    per: str | None,
) -> DataFrame:
    return _top_list(
        flows,
        directory,
        key,
        measures,
        limit,
        per,
        src=["org_or_name"],
        dst=["org_or_name", *_OWNER_COLUMNS],
    )


def _top_list(
    rows: DataFrame,
    directory: Directory,
    key: Sequence[str],
    measures: Sequence[str],
    limit: int,
    per: str | None = None,
    by: str = "bytes",
    **labels_by_endpoint: Sequence[str],
) -> DataFrame:
    """Return the top `limit` keys, with columns in the order: key, rank, labels, measures."""
    ranked = _aggregate_top_n(rows, key, measures, limit, per, by)
    return _sort_by_rank(
        _add_endpoint_labels(ranked, directory.label_few, **labels_by_endpoint),
        limit,
        per,
    )


def _aggregate_top_n(
    rows: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
    limit: int,
    per: str | None,
    by: str = "bytes",
) -> DataFrame:
    group_cols = [*filter(None, [per]), *key]
    order = descending_order(by, *key)
    totals = aggregate_traffic(rows, *group_cols)
    ranked = (
        top_per_group(totals, per, order, limit) if per else top(totals, order, limit)
    )
    return ranked.select(*group_cols, "rank_no", *measures)


def _add_endpoint_labels(
    rows: DataFrame,
    label: Callable[..., DataFrame],
    **labels_by_endpoint: Sequence[str],
) -> DataFrame:
    """Add endpoint labels, renaming `org_or_name` to `name` because lists show only one name per endpoint."""
    renames = {
        f"{endpoint}_org_or_name": f"{endpoint}_name" for endpoint in labels_by_endpoint
    }
    return label(rows, after="rank_no", **labels_by_endpoint).withColumnsRenamed(
        renames
    )


def _sort_by_rank(rows: DataFrame, limit: int, per: str | None = None) -> DataFrame:
    """Restore rank order after a join, unless `per` is set. Reapplying the limit avoids a range-partitioning shuffle."""
    return rows if per else rows.orderBy("rank_no").limit(limit)

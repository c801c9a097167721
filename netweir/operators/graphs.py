"""Host graph algorithms. Both iterate until convergence and materialise each iteration to avoid recomputation."""

from collections.abc import Iterator, Sequence
from itertools import count, islice
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweir.functions.traffic import SSH_PORT, from_inside, service_port, to_inside
from netweir.operators.lookups import Lookup
from netweir.operators.slices import add_flow_interval
from netweir.sources.scratch import materialize

EDGES_PER_CHUNK = 500_000
PASSES_PER_PRUNING = 6


def connected_components(
    edges: DataFrame, layer: Sequence[str], edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Assign a `component` ID to each `node` of the undirected edges `a`-`b`. Each `layer` value is a separate graph.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node is hashed and takes the ID of the nearby
    node with the lowest hash, and nodes with the same ID are merged. Each iteration removes a constant fraction of the
    nodes in expectation, so even a long chain needs only O(log n) iterations. Here "nearby" means connected within a
    chunk of edges, so a small layer converges in one iteration. A large layer or high-degree node spans many chunks.
    The task count is capped at the number of chunks the edges fill, since small chunks contract poorly.
    """
    edges = _canonicalize_edges(edges, layer)
    contractions = []
    for seed in count():
        edges = materialize(edges)
        num_chunks = ceil(edges.count() / edges_per_chunk)
        if contractions and not num_chunks:
            break
        rebalanced = edges.hint("rebalance", *layer).coalesce(max(num_chunks, 1))
        leaders = materialize(_leaders(rebalanced, layer, seed, edges_per_chunk))
        edges = _canonicalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", leaders, layer), "b", leaders, layer
            ),
            layer,
        )
        contractions.append(leaders)
    components = contractions.pop()
    for contraction in reversed(contractions):
        components = materialize(
            _relabel_nodes(contraction, "leader", components, layer)
        )
    return components.select(*layer, "node", F.col("leader").alias("component"))


def _canonicalize_edges(edges: DataFrame, layer: Sequence[str]) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        *layer, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _leaders(
    edges: DataFrame, layer: Sequence[str], seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each `node` to its `leader`: the lowest-hash node connected to it within any single chunk."""
    node_key = ["draw", "node", *layer]

    def find_chunk_leaders(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.concat(
            chunk[[f"draw_{end}", end, *layer]].set_axis(node_key, axis=1)
            for end in ("a", "b")
        )
        by_node = endpoints.groupby(node_key, dropna=False)
        nodes = by_node.size().index.to_frame(index=False)
        a, b = by_node.ngroup().to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return nodes.assign(
            draw=nodes["draw"].to_numpy()[root], leader=nodes["node"].to_numpy()[root]
        )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for first_batch in batches:
            combined = pd.concat(
                [
                    first_batch,
                    *islice(batches, edges_per_chunk // max(len(first_batch), 1)),
                ]
            )
            for start in range(0, len(combined), edges_per_chunk):
                yield find_chunk_leaders(combined.iloc[start : start + edges_per_chunk])

    hash_columns = {f"draw_{end}": F.xxhash64(F.lit(seed), end) for end in ("a", "b")}
    output_template = edges.select(
        hash_columns["draw_a"].alias("draw"),
        F.col("a").alias("node"),
        *layer,
        F.col("a").alias("leader"),
    )
    candidates = edges.withColumns(hash_columns).mapInPandas(
        process_partition, output_template.schema
    )
    return candidates.groupBy(*layer, "node").agg(
        F.min(F.struct("draw", "leader"))["leader"].alias("leader")
    )


def _relabel_nodes(
    rows: DataFrame, column: str, leaders: DataFrame, layer: Sequence[str]
) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmapped nodes unchanged."""
    mapping = leaders.select(
        *layer, F.col("node").alias(column), F.col("leader").alias("_new")
    )
    joined = rows.join(mapping, [*layer, column], "left")
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")


def find_service_host_groups(
    flows: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Find the connected components of internal hosts per service, each identified by its minimum address."""
    service_key = ["proto", "service_port"]
    edges = flows.where(from_inside() & to_inside()).select(
        "proto",
        service_port().alias("service_port"),
        F.col("src_addr").alias("a"),
        F.col("dst_addr").alias("b"),
    )
    members = connected_components(edges, service_key, edges_per_chunk)
    join_key = F.struct(*service_key, "component")
    groups = members.groupBy(*service_key, "component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    group_lookup = Lookup(
        groups.select(join_key.alias("identity"), "group_id", "group_size")
    )
    joined = group_lookup.join(members, join_key == F.col("identity"), salt=["node"])
    return joined.select(
        *service_key, F.col("node").alias("addr"), "group_id", "group_size"
    )


def find_ssh_exposure_chains(
    flows: DataFrame, prune_interval: int = PASSES_PER_PRUNING
) -> DataFrame:
    """Find internal hosts reachable from external hosts through a time-ordered path of SSH connections.

    Iteration n finds each host's earliest arrival within n hops; an earlier arrival never rules out an onward hop. So
    `min_hops` is the iteration that first reaches a host, and only newly improved arrivals are materialised and
    expanded. Every `prune_interval` iterations, arrivals are compacted and hops that cannot improve any are pruned.
    """
    ssh_flows = flows.where(
        (F.col("proto") == "TCP") & (F.col("dst_port") == SSH_PORT) & to_inside()
    )
    hop_columns = (
        "src_addr",
        F.col("dst_addr").alias("addr"),
        F.col("span_start").alias("hop_at"),
    )
    hops = materialize(add_flow_interval(ssh_flows).select(*hop_columns).distinct())
    arrivals = frontier = materialize(
        _get_earliest_arrivals(
            hops.where(~from_inside()).withColumn("min_hops", F.lit(1))
        )
    )
    for depth in count(2):
        if frontier.isEmpty():
            return _get_earliest_arrivals(arrivals).withColumnRenamed(
                "hop_at", "earliest_at"
            )
        if depth % prune_interval == 0:
            arrivals = materialize(_get_earliest_arrivals(arrivals))
            hops = materialize(_filter_improving_hops(hops, arrivals))
        candidates = _get_earliest_arrivals(
            _filter_reachable_hops(hops, frontier).withColumn("min_hops", F.lit(depth))
        )
        frontier = materialize(_filter_improving_hops(candidates, arrivals))
        arrivals = arrivals.union(frontier)


def _get_earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("addr").agg(
        F.min("min_hops").alias("min_hops"), F.min("hop_at").alias("hop_at")
    )


def _filter_reachable_hops(hops: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Keep hops that start at or after an arrival at their source host."""
    return _join_hops_after_arrival(hops, "src_addr", arrivals, "left_semi")


def _filter_improving_hops(hops: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Keep hops that would reach their destination host earlier than any known arrival."""
    return _join_hops_after_arrival(hops, "addr", arrivals, "left_anti")


def _join_hops_after_arrival(
    hops: DataFrame, end: str, arrivals: DataFrame, how: str
) -> DataFrame:
    visited = arrivals.select(
        F.col("addr").alias("host"), F.col("hop_at").alias("reached_at")
    )
    return hops.join(
        visited,
        (F.col(end) == F.col("host")) & (F.col("hop_at") >= F.col("reached_at")),
        how,
    )

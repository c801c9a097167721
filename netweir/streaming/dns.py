"""Enrich a stream of flows with labels from a stream of DNS events, regardless of arrival order."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.text import null_to_empty
from netweir.functions.times import periods_since_epoch, utc_date
from netweir.operators.dns import DNS_TOLERANCE, dns_answers, join_dns_answers
from netweir.schemas import FLOWS
from netweir.session import run_concurrently
from netweir.sources.store import Store
from netweir.sources.table import CommitMarkers, TableVersion, dates_of
from netweir.streaming.batches import for_each_batch
from netweir.timerange import DAY

# Address pairs are hashed into this many slots, which bounds the broadcast size regardless of batch size.
_HASH_SLOTS = 2**18
# Each slot is a long used as a bitmask of hours, so hours this far apart collide.
_HOUR_BITS = 64


def stream_dns_labels(
    flows: DataFrame, events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Write each flow to `labelled_flows` on arrival, and update its label if a better DNS match arrives later.

    A stream-stream join would need a watermark and so drop late rows. Instead, both sides are stored in tables
    partitioned by date. A batch reads only nearby partitions, prefilters them by its own hours and address pairs
    before any shuffle, and rewrites only the folders containing a flow that its DNS events could match.
    """
    combined_stream = flows.select(F.struct("*").alias("flow")).unionByName(
        dns_answers(events).select(F.struct("*").alias("answer")),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        new_flows, answers = (
            batch_df.filter(F.col(side).isNotNull()).select(f"{side}.*")
            for side in ("flow", "answer")
        )
        label_batch(new_flows, answers, store, marks)

    return for_each_batch(
        combined_stream, store.checkpoint("labelled_flows"), process_batch, every
    )


def label_batch(
    flows: DataFrame, answers: DataFrame, store: Store, marks: CommitMarkers
) -> None:
    """Store new DNS answers, then label the new flows and relabel any stored flows those answers could affect."""
    answers_table = store.table("dns_answers")
    labelled_table = store.table("labelled_flows")
    current = labelled_table.current()
    if current.includes(marks):
        return
    steps = [
        partial(dates_of, flows, "flow_start"),
        partial(_prune_to_affected_folders, current, answers),
        partial(answers_table.append, answers, marks),
    ]
    flow_dates, affected, _ = run_concurrently(store.spark, steps)

    def add_labels(df: DataFrame, dates: set[date]) -> DataFrame:
        candidates = _get_candidate_answers(
            df, answers_table.current().on(dates | {day - DAY for day in dates}).read()
        )
        labels = {
            "dst_dns_query_name": null_to_empty("match.query_name"),
            "dst_dns_event_time": F.col("match.event_time"),
        }
        return join_dns_answers(df.select(*FLOWS.names), candidates).withColumns(labels)

    inputs = [(flows, flow_dates), (affected.read(), set(affected.dates))]
    labelled_table.replace(
        affected,
        *(add_labels(df, dates) for df, dates in inputs if dates),
        marks=marks,
        regroup=False,
    )


def _epoch_hour(time_column: str) -> Column:
    return periods_since_epoch(time_column, DNS_TOLERANCE)


def _prefilter_by_pair_and_hour(
    df: DataFrame, keys_df: DataFrame, time_column: str
) -> DataFrame:
    """Filter `df` to the address pairs and hours in `keys_df` without shuffling it. May keep false positives."""
    slot = F.pmod(F.xxhash64("src_addr", "dst_addr"), F.lit(_HASH_SLOTS))
    hour_bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(_epoch_hour(time_column), F.lit(_HOUR_BITS)).cast("int"),
    )
    bitmasks_df = keys_df.groupBy(slot.alias("_slot")).agg(
        F.bit_or(hour_bit).alias("_hours")
    )
    might_match = (slot == F.col("_slot")) & (hour_bit.bitwiseAND(F.col("_hours")) != 0)
    return df.join(F.broadcast(bitmasks_df), might_match, "left_semi")


def _get_candidate_answers(flows: DataFrame, answers: DataFrame) -> DataFrame:
    """Return a superset of the answers for each flow's address pair in its start hour or the previous hour."""
    lookup_times = F.explode(F.array("flow_start", F.col("flow_start") - DNS_TOLERANCE))
    return _prefilter_by_pair_and_hour(
        answers, flows.withColumn("event_time", lookup_times), "event_time"
    )


def _prune_to_affected_folders(
    stored: TableVersion, answers: DataFrame
) -> TableVersion:
    """Prune to folders with a flow starting at or after an answer for its address pair, in the same or next hour."""
    if not stored.folders:
        return stored
    lookup_times = F.explode(F.array("event_time", F.col("event_time") + DNS_TOLERANCE))
    keys_df = answers.withColumn("flow_start", lookup_times).filter(
        utc_date("flow_start").isin(sorted(set(stored.dates)))
    )
    join_key = F.xxhash64("src_addr", "dst_addr", _epoch_hour("flow_start")).alias(
        "cell"
    )
    earliest_answers = keys_df.groupBy(join_key).agg(
        F.min("event_time").alias("earliest")
    )

    def find_matches(flows: DataFrame) -> DataFrame:
        # Pre-aggregate answers by key and flows by key and folder, so a busy address pair cannot skew the join.
        by_folder = _prefilter_by_pair_and_hour(flows, keys_df, "flow_start").groupBy(
            join_key, "write", stored.table.spec.date_column
        )
        latest_flows = by_folder.agg(F.max("flow_start").alias("latest"))
        return latest_flows.join(earliest_answers, "cell").filter(
            F.col("latest") >= F.col("earliest")
        )

    return stored.touched_by(keys_df).holding(find_matches)

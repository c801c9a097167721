"""Streaming ingestion of collector messages."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from netweir.plans.ingest import IngestReport, ingest_messages
from netweir.sources.store import Store
from netweir.sources.table import CommitMarkers
from netweir.streaming.batches import for_each_batch

log = logging.getLogger(__name__)


def stream_ingest(
    messages: DataFrame,
    store: Store,
    every: str | None = None,
    name: str = "ingest",
    on_batch: Callable[[IngestReport], None] = log.info,
) -> StreamingQuery:
    """Append valid messages to `flows` and invalid ones to `flow_rejects`, each exactly once.

    `name` identifies the checkpoint, so it must be unique for each source that writes to the same store.
    """

    def process_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        on_batch(ingest_messages(batch_df, store, marks))

    return for_each_batch(messages, store.checkpoint(name), process_batch, every)

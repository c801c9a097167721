"""Helpers for processing a stream in micro-batches with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from netweir.sources.scratch import scratch_scope
from netweir.sources.table import CommitMarkers


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch at every trigger without adding rows, for jobs that depend on processing time."""
    heartbeat = (
        stream.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return stream.unionByName(
        heartbeat.filter("value < 0").select(), allowMissingColumns=True
    )


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, CommitMarkers], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start calling `process_batch(batch_df, marks)` per batch, at an interval like '30 seconds' or until caught up.

    After a failure, Spark retries the last batch with the same commit markers, so tables written with them can skip
    the duplicate. The markers are keyed by query ID, which is stable for the lifetime of the checkpoint.

    Batches are not cached, because rereading Parquet files is cheaper than populating a cache. To feed several
    jobs from a source that is expensive to read, stage it as Parquet first.
    """

    def process_with_markers(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, {f"stream:{query_id or checkpoint}": batch_id})

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(process_with_markers).trigger(**trigger).start()

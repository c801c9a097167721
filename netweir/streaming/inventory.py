"""Maintain the latest inventory record for each address from a stream of inventory versions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from netweir.operators.inventory import inventory_current
from netweir.sources.store import Store
from netweir.sources.table import CommitMarkers
from netweir.streaming.batches import for_each_batch


def stream_inventory_upsert(
    versions: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert versions into `current_devices`. The merge takes maxima, so it is order-independent and idempotent."""
    table = store.table("current_devices")

    def process_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        current = table.current()
        existing_df = current.read().withColumnRenamed(
            "latest_updated_at", "updated_at"
        )
        table.replace(
            current,
            inventory_current(
                existing_df.unionByName(batch_df.select(*existing_df.columns))
            ),
            marks=marks,
        )

    return for_each_batch(
        versions, store.checkpoint("current_devices"), process_batch, every
    )

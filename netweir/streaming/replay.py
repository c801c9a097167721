"""Replay historical data through a streaming job for backfills or testing."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netweir.session import run_concurrently
from netweir.sources.files import Folder, build_parquet_writer
from netweir.sources.scratch import create_scratch_folder

_QUANTILE_ACCURACY = 100


def replay(
    start_query: Callable[..., StreamingQuery],
    inputs: Sequence[tuple[DataFrame, Column]],
    deliveries: int = 3,
) -> None:
    """Replay every input row, unchanged, in `deliveries` batches, running the job after each batch.

    Each input is a DataFrame and a numeric column that defines arrival order. `start_query` takes one stream per
    input and returns a query that terminates once caught up, so the job stops and resumes between batches.
    """
    spark = inputs[0][0].sparkSession
    folder = Folder(spark, create_scratch_folder(spark, "replay"))
    run_concurrently(
        spark,
        (
            partial(
                _write_replay_batches, *source, deliveries, f"{folder.path}/packed-{n}"
            )
            for n, source in enumerate(inputs)
        ),
    )
    streams = [
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", "true")
        .parquet(folder.make(f"inbox-{n}"))
        for n, (df, _) in enumerate(inputs)
    ]
    for batch_index in range(deliveries):
        for n in range(len(inputs)):
            if folder.has(f"packed-{n}/delivery={batch_index}"):
                folder.move(
                    f"packed-{n}/delivery={batch_index}", f"inbox-{n}/{batch_index}"
                )
        start_query(*streams).awaitTermination()


def _write_replay_batches(
    rows: DataFrame, arrival: Column, deliveries: int, path: str
) -> None:
    """Split the rows into roughly equal batches by `arrival` quantile, and write one partition per batch."""
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = (
        rows.agg(F.percentile_approx(arrival, quantiles, _QUANTILE_ACCURACY)).first()[0]
        or []
    )
    batch_index = sum(
        ((arrival > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    build_parquet_writer(
        rows.withColumn("delivery", F.coalesce(batch_index, F.lit(0)))
    ).partitionBy("delivery").parquet(path)

"""Scratch storage for intermediate results, in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from netweir.sources.files import Folder, build_parquet_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A thread-local Spark property, so that threads started by `run_concurrently` inherit it.
_SCOPE_PROPERTY = "netweir.scratch.scope"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory shared by all executors, deleted when the `scratch_scope` or application exits."""
    if scope_path := spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY):
        return Folder(spark, scope_path).make(f"{prefix}-{uuid4().hex}")
    return _get_scratch_root(spark).make_temporary(f"netweir-{prefix}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this context on exit, so long-running jobs do not accumulate them."""
    sc = spark.sparkContext
    outer_scope_path = sc.getLocalProperty(_SCOPE_PROPERTY)
    with _get_scratch_root(spark).temporary("netweir-scope") as scope_path:
        sc.setLocalProperty(_SCOPE_PROPERTY, scope_path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_path)


def materialize(
    rows: DataFrame, rows_per_file: int | None = None, divided_by: str | None = None
) -> DataFrame:
    """Eagerly write `rows` to scratch Parquet files and read them back.

    This truncates the lineage like a checkpoint. It also replaces the optimizer's size estimate, which a
    checkpoint inherits and every join multiplies, with the actual file size. If `rows_per_file` is set, the write
    uses `build_parquet_writer`. `divided_by` names a column to partition by, which enables partition pruning.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'rows')}/rows"
    (
        build_parquet_writer(rows, rows_per_file) if rows_per_file else rows.write
    ).parquet(path, partitionBy=divided_by)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df.select(*rows.columns) if divided_by else materialized_df


def _get_scratch_root(spark: SparkSession) -> Folder:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Folder(spark, checkpoint_dir or f"file://{tempfile.gettempdir()}")

"""Capture the query plans of a job's writes, which are not visible from the DataFrame it returns."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession


@contextmanager
def written_plans(
    is_watched: Callable[[SparkSession], bool] = lambda _: True,
) -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet or JSON write inside the `with` block."""
    plans = []

    def with_plan_capture(write: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
            if is_watched(writer._df.sparkSession):
                plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            write(writer, *args, **kwargs)

        return wrapper

    patched_methods = {
        method: with_plan_capture(getattr(DataFrameWriter, method))
        for method in ("parquet", "json")
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        yield plans

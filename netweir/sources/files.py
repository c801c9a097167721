"""File operations that the DataFrame API lacks, for any file system Spark is configured to access."""

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from datetime import datetime, timedelta
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from netweir.timerange import EPOCH

# Spark packs files into input partitions by size plus a fixed open cost per file. Capping rows per file therefore
# bounds the rows a task must sort or aggregate in memory, regardless of the compression ratio.
ROWS_PER_FILE = 100_000


def build_parquet_writer(
    df: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> DataFrameWriter:
    """Return a writer tuned for Parquet files with many narrow rows, such as flows and their aggregates."""
    return df.write.options(compression="zstd", maxRecordsPerFile=rows_per_file)


class Folder:
    """A directory on a Hadoop-compatible file system. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def subfolder(self, name: str) -> Self:
        subfolder = copy(self)
        subfolder.path = f"{self.path}/{name}"
        return subfolder

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in `subfolder`, or an empty list if it does not exist."""
        entries = (
            self._fs.listStatus(self._at(subfolder)) if self.has(subfolder) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, without loading the full listing into Python."""
        matches = self._fs.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def modified_at(self, name: str) -> datetime:
        return EPOCH + timedelta(
            milliseconds=self._fs.getFileStatus(self._at(name)).getModificationTime()
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(name), target):
            error_class = FileExistsError if self._fs.exists(target) else OSError
            raise error_class(f"could not move {name} to {new_name} in {self.path}")

    def make(self, name: str) -> str:
        self._fs.mkdirs(self._at(name))
        return f"{self.path}/{name}"

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        name = f"{prefix}-{uuid4().hex}"
        path = self.make(name)
        self._fs.deleteOnExit(self._at(name))
        return path

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name = f"{prefix}-{uuid4().hex}"
        path = self.make(name)
        try:
            yield path
        finally:
            self._fs.delete(self._at(name), True)

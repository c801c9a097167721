"""Export results as JSON Lines for tools that do not read Parquet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# By default, Spark omits null fields and truncates timestamps to milliseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def result_export(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new directory as JSON Lines, including null fields, and read it back."""
    df.write.options(**_JSON_OPTIONS).json(path)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to JSON in a single `value` column, using the export format."""
    return df.select(row_to_json().alias("value"))


def row_to_json() -> Column:
    """Return an expression that serializes the whole row to JSON, using the export format."""
    return F.to_json(F.struct("*"), _JSON_OPTIONS)

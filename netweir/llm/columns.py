"""Column expressions shared by the operators."""

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def nested_lit(value: list | dict, data_type: str) -> Column:
    """Build a nested literal via JSON, which the optimizer parses only once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row no matter how often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def document_key() -> Column:
    """Build a key that distinguishes documents even with a duplicate or null `doc_id`. Sorts by `doc_id`, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid4().int}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name.

    The struct goes through `explode` so that a downstream filter reuses the result instead of recomputing it.
    """
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)

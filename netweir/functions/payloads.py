"""Strict JSON parsing and coercion of loosely typed JSON values."""

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from netweir.functions.numbers import integer_divide
from netweir.functions.times import floor_time, null_to_epoch
from netweir.schemas import INT, TEXT, columns
from netweir.timerange import SECOND

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_EMPTY_JSON_VALUES = ("null", '""', "[]", "{}")
# Random marker that cannot collide with input data and never appears in the output.
_SENTINEL = f"_{uuid4().hex}_"
# Captures the text before the next unquoted number (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)"""

# Epoch values above this are treated as milliseconds; as seconds they would be in the year 2286 or later.
MAX_EPOCH_SECONDS = 10**10
_MAX_TIMESTAMP_SECONDS = 253_402_300_799
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:[.,]\d+)?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse `text` into a struct column, which is null unless `text` is exactly one JSON object matching `schema`.

    `from_json` ignores anything after the first value. To detect trailing content, the text is wrapped in an array
    between two sentinel objects that the input cannot forge. For duplicate keys the last value is used; variant
    fields need `spark.sql.variant.allowDuplicateKeys` for that, so this function enables it on the session of `df`.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel_json = json.dumps({_SENTINEL: 1})
    envelope_json = F.concat(
        F.lit(f'{{"items":[{sentinel_json},'), text, F.lit(f",{sentinel_json}]}}")
    )
    envelope_schema = columns(
        items=ArrayType(columns(schema, **{_SENTINEL: INT})), corrupt=TEXT
    )
    items = F.col("_envelope.items")
    sentinels_intact = (
        (F.size(items) == 3)
        & F.get(items, 0)[_SENTINEL].isNotNull()
        & F.get(items, 2)[_SENTINEL].isNotNull()
    )
    value = F.when(
        F.col("_envelope.corrupt").isNull() & sentinels_intact, F.get(items, 1)
    )
    # Use explode to parse once per row; Catalyst would inline a plain projection into every downstream filter.
    parsed_df = df.withColumn(
        "_envelope",
        F.explode(
            F.array(F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS))
        ),
    )
    return parsed_df.withColumn(output_col, F.explode(F.array(value))).drop("_envelope")


def may_be_reformatted_number(value: Column) -> Column:
    """Check whether `from_json` may have reformatted a number in a string field, such as 1.50 to 1.5."""
    return value.rlike(r"""\A(?:[\[{"]|0\z|-?\d++\.\d++(?:E|\z))""")


def with_raw_json_fields(
    df: DataFrame, output_col: str, text: Column, keys: Sequence[str]
) -> DataFrame:
    """Extract `keys` from a valid JSON object into a struct of strings, preserving the original number formatting."""
    quoted_json = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')
    parsed = F.from_json(quoted_json, columns(**dict.fromkeys(keys, TEXT)))
    raw_fields = (
        F.regexp_replace(F.col(output_col)[key], f'"?{_SENTINEL}([^"]*)"?', "$1").alias(
            key
        )
        for key in keys
    )
    return df.withColumn(output_col, F.explode(F.array(parsed))).withColumn(
        output_col, F.struct(*raw_fields)
    )


def non_empty_fields(value: Column) -> Column:
    """Return the non-empty fields of a variant as a string map, or null if the variant is not an object.

    JSON null, "", [] and {} count as empty; 0 and false do not.
    """
    non_empty = F.map_filter(
        value.try_cast("map<string, variant>"),
        lambda _, v: ~F.to_json(v).isin(*_EMPTY_JSON_VALUES),
    )
    return non_empty.cast("map<string, string>")


def loose_timestamp(text: Column) -> Column:
    """Parse ISO 8601, epoch seconds or epoch milliseconds to second precision, falling back to the Unix epoch."""
    epoch_value = F.when(text.rlike(r"\A\d+\z"), text.try_cast("long"))
    seconds = F.when(
        epoch_value > MAX_EPOCH_SECONDS, integer_divide(epoch_value, 1000)
    ).otherwise(epoch_value)
    epoch_timestamp = F.timestamp_seconds(
        F.when(seconds <= _MAX_TIMESTAMP_SECONDS, seconds)
    )

    def extract_group(group: int, default: str | None) -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), F.lit("")),
            F.lit(default),
        )

    # Build a full ISO string so the cast neither uses the session time zone nor accepts partial dates such as '2024'.
    iso_string = F.concat(
        extract_group(1, None),
        F.lit("T"),
        extract_group(2, "00:00"),
        F.lit(":"),
        extract_group(3, "00"),
        extract_group(4, "Z"),
    )
    return null_to_epoch(
        F.coalesce(
            epoch_timestamp, floor_time(iso_string.try_cast("timestamp"), SECOND)
        )
    )

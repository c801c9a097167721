"""Decoding of the collector's JSON messages into flow records."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from netweir.functions.numbers import integer_divide
from netweir.functions.payloads import (
    may_be_reformatted_number,
    with_json_object,
    with_raw_json_fields,
)
from netweir.functions.text import is_blank
from netweir.schemas import FLOW_ATTRIBUTES, LONG, TEXT, columns

UINT16 = 2**16 - 1
UINT32 = 2**32 - 1
INT64 = 2**63 - 1

# Maximum value of each numeric message field, in validation order.
NUMERIC_LIMITS = {
    "time_received_ns": INT64,
    "time_flow_start_ns": INT64,
    "time_flow_end_ns": INT64,
    "src_port": UINT16,
    "dst_port": UINT16,
    "bytes": INT64,
    "packets": INT64,
    "in_if": UINT32,
    "out_if": UINT32,
    "tcp_flags": UINT32,
}
TEXT_FIELDS = tuple(field.name for field in FLOW_ATTRIBUTES if field.dataType == TEXT)
TIME_FIELDS = {
    "received_at": "time_received_ns",
    "flow_start": "time_flow_start_ns",
    "flow_end": "time_flow_end_ns",
}

_MESSAGE_SCHEMA = columns(
    **dict.fromkeys(NUMERIC_LIMITS, LONG), **dict.fromkeys(TEXT_FIELDS, TEXT)
)
_NUMERIC_VARIANT_SCHEMA = columns(**dict.fromkeys(NUMERIC_LIMITS, VariantType()))


def decode_flow_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate each message. Split the result with `get_accepted_flows` and `get_rejected_messages`.

    A message is accepted if it is a single JSON object whose numeric fields are absent, null or integers within
    their limits. Duplicate keys take the last value. Messages are parsed once, and reparsed only if they do not
    match the schema or have a number in a text field. Only rejected messages keep their payload, so the result is
    cheap to cache.
    """
    payload = F.col("payload")
    typed = F.col("typed")
    untyped = F.col("untyped")
    parsed = with_json_object(messages, "typed", payload, _MESSAGE_SCHEMA)
    parsed = with_json_object(
        parsed, "untyped", F.when(typed.isNull(), payload), _NUMERIC_VARIANT_SCHEMA
    )
    needs_reparse = reduce(
        operator.or_,
        (may_be_reformatted_number(typed[name]) for name in TEXT_FIELDS),
        untyped.isNotNull(),
    )
    parsed = with_raw_json_fields(
        parsed, "verbatim", F.when(needs_reparse, payload), TEXT_FIELDS
    )
    flattened = parsed.select(
        "message_id",
        "payload",
        (typed.isNotNull() | untyped.isNotNull()).alias("is_object"),
        *(
            F.coalesce(typed[name], _variant_to_long(untyped[name])).alias(name)
            for name in NUMERIC_LIMITS
        ),
        *(
            F.coalesce(F.col("verbatim")[name], typed[name], F.lit("")).alias(name)
            for name in TEXT_FIELDS
        ),
    )
    invalid_fields = (
        F.when(~F.col(name).between(0, limit), name)
        for name, limit in NUMERIC_LIMITS.items()
    )
    is_accepted = F.col("is_object") & F.col("bad_field").isNull()
    validated = flattened.withColumn("bad_field", F.coalesce(*invalid_fields))
    return validated.withColumns(
        {"accepted": is_accepted, "payload": F.when(~is_accepted, payload)}
    )


def get_accepted_flows(decoded: DataFrame) -> DataFrame:
    """Return one flow per accepted message, with nanosecond timestamps truncated to microseconds."""
    return decoded.filter("accepted").select(
        *(
            F.timestamp_micros(integer_divide(F.col(field), 1000)).alias(name)
            for name, field in TIME_FIELDS.items()
        ),
        *(F.col(field.name).cast(field.dataType) for field in FLOW_ATTRIBUTES),
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return rejected messages with a `reason` ('empty', 'not_object' or 'bad_number') and the first `bad_field`."""
    reason = (
        F.when(F.col("is_object"), "bad_number")
        .when(is_blank("payload"), "empty")
        .otherwise("not_object")
    )
    return decoded.filter(~F.col("accepted")).select(
        "message_id", reason.alias("reason"), "bad_field", "payload"
    )


def _variant_to_long(value: Column) -> Column:
    """Cast a variant to long: 0 if absent or null, and -1 (which fails validation) if not a 64-bit integer."""
    json_type = F.schema_of_variant(value)
    return (
        F.when(json_type == "BIGINT", value.try_cast("long"))
        .when(json_type != "VOID", -1)
        .otherwise(0)
    )

"""Explicit schemas for all input and stored tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME, DATE = TimestampType(), DateType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


FLOW_ATTRIBUTES = columns(
    sampler_address=TEXT,
    src_addr=TEXT,
    dst_addr=TEXT,
    proto=TEXT,
    src_port=INT,
    dst_port=INT,
    bytes=LONG,
    packets=LONG,
    in_if=LONG,
    out_if=LONG,
    tcp_flags=LONG,
    next_hop=TEXT,
)
_FLOW_TIMES = columns(received_at=TIME, flow_start=TIME, flow_end=TIME)
FLOWS = columns(_FLOW_TIMES, FLOW_ATTRIBUTES)
DEDUPLICATED_FLOWS = columns(FLOWS, copies=LONG, exporters=LONG)
FLOW_MESSAGES = columns(message_id=LONG, payload=TEXT)
FLOW_REJECTS = columns(message_id=LONG, reason=TEXT, bad_field=TEXT, payload=TEXT)

_DNS_QUESTION = columns(event_time=TIME, client_ip=TEXT, query_name=TEXT)
_DNS_DETAILS = columns(
    query_type=TEXT,
    response_code=TEXT,
    answer_ip=TEXT,
    answer_type=TEXT,
    ttl=LONG,
    resolver=TEXT,
    source=TEXT,
    ingest_batch_id=TEXT,
    raw_event=TEXT,
    ingested_at=TIME,
)
DNS_LOG = columns(_DNS_QUESTION, _DNS_DETAILS)
DNS_EVENTS = columns(_DNS_QUESTION, columns(normalized_query_name=TEXT), _DNS_DETAILS)

DEVICE_ATTRIBUTES = columns(
    mac=TEXT,
    name=TEXT,
    hostname=TEXT,
    vendor=TEXT,
    device_type=TEXT,
    network=TEXT,
    site_id=TEXT,
    site_name=TEXT,
    source=TEXT,
)
DEVICE_INVENTORY = columns(
    columns(ip=TEXT), DEVICE_ATTRIBUTES, last_seen=TIME, updated_at=TIME, raw_json=TEXT
)
INVENTORY_PAGES = columns(
    page_id=LONG,
    polled_at=TIME,
    api_mode=TEXT,
    site_id=TEXT,
    kind=TEXT,
    page_offset=INT,
    http_status=INT,
    body=TEXT,
)
FAILED_LISTINGS = columns(
    polled_at=TIME, site_id=TEXT, kind=TEXT, failed_pages=LONG, reason=TEXT
)

IP_OWNERSHIP = columns(
    ip=TEXT,
    asn=LONG,
    as_name=TEXT,
    bgp_prefix=TEXT,
    country_code=TEXT,
    registry=TEXT,
    allocated=TEXT,
    reverse_dns=TEXT,
    source=TEXT,
    updated_at=TIME,
)
WHOIS_LINES = columns(line_no=LONG, line=TEXT)
ORIGIN_TXT = columns(ip=TEXT, answer_no=INT, txt=TEXT)
ASN_NAME_TXT = columns(asn=LONG, answer_no=INT, txt=TEXT)
PTR_ANSWERS = columns(ip=TEXT, name=TEXT)


def _rollup_schema(
    bucket_type: DataType, ends: tuple[str, str], port_column: str
) -> StructType:
    endpoint_columns = {
        f"{prefix}_{suffix}": TEXT
        for prefix in ends
        for suffix in ("addr", "name", "device_type")
    }
    dimensions = columns(
        bucket_start=bucket_type, **endpoint_columns, proto=TEXT, **{port_column: INT}
    )
    return columns(
        dimensions,
        bytes=LONG,
        packets=LONG,
        flows=LONG,
        first_seen=TIME,
        last_seen=TIME,
        updated_at=TIME,
    )


ROLLUP = _rollup_schema(TIME, ("src", "dst"), "dst_port")
DAILY_ROLLUP = _rollup_schema(DATE, ("src", "dst"), "dst_port")
CONVERSATION_ROLLUP = _rollup_schema(TIME, ("endpoint_a", "endpoint_b"), "service_port")
DAILY_REPORTS = columns(zone=TEXT, report_date=DATE, document=TEXT)

CURRENT_DEVICES = columns(
    columns(ip=TEXT), DEVICE_ATTRIBUTES, last_seen=TIME, latest_updated_at=TIME
)
DNS_ANSWERS = columns(src_addr=TEXT, dst_addr=TEXT, event_time=TIME, query_name=TEXT)
LABELLED_FLOWS = columns(FLOWS, dst_dns_query_name=TEXT, dst_dns_event_time=TIME)
EXPORTER_ACTIVITY = columns(sampler_address=TEXT, span_start=TIME, span_end=TIME)
EXPORTER_SILENCES = columns(
    sampler_address=TEXT, silent_from=TIME, resumed_at=TIME, silent_seconds=LONG
)

_CONTACT = columns(src_addr=TEXT, dst_addr=TEXT, proto=TEXT, dst_port=INT)
DESTINATION_ALERTS = columns(
    _CONTACT, bucket_start=TIME, first_seen=TIME, bytes=LONG, flows=LONG
)
CONTACT_DAYS = columns(_CONTACT, bucket_start=DATE, first_seen=TIME, last_seen=TIME)
FUTURE_FLOWS = columns(_CONTACT, _FLOW_TIMES, src_port=INT, bytes=LONG, packets=LONG)

_BASELINE = columns(baseline_buckets=LONG, avg_bytes=DOUBLE, p95_bytes=DOUBLE)
NIGHTLY_BASELINES = columns(
    columns(valid_from=TIME, src_addr=TEXT, hour_of_day=INT), _BASELINE
)
DEVICE_HOURS = columns(src_addr=TEXT, bucket_start=TIME, bytes=LONG)
VOLUME_ALERTS = columns(DEVICE_HOURS, _BASELINE)

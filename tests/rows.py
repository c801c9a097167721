"""Builders for small test inputs. All addresses, names and organisations here and in the tests are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from netweir.plans.snapshot import LandingSnapshot
from netweir.sources.landing import LANDING_SCHEMAS, LandingZone
from netweir.timerange import EPOCH, MICROSECOND, to_utc

NOW = datetime(2025, 3, 20, 14, 42, 30)
LONG_AGO = datetime(1970, 1, 1)
INSIDE, OUTSIDE = "10.0.0.1", "100.64.0.1"


def at(clock: str, day: int = 20) -> datetime:
    """Return a naive UTC datetime for the given time and day in March 2025."""
    return datetime.fromisoformat(f"2025-03-{day:02} {clock}")


def flow(received_at: datetime = NOW, **fields) -> dict:
    """Build a flow record. Without an explicit start and end, it is treated as lasting one second from `received_at`."""
    timestamps = {
        "received_at": received_at,
        "flow_start": received_at,
        "flow_end": received_at,
    }
    addresses = {
        "sampler_address": "10.255.0.1",
        "src_addr": INSIDE,
        "dst_addr": OUTSIDE,
        "next_hop": "",
    }
    service = {"proto": "TCP", "src_port": 50000, "dst_port": 443}
    return {
        **timestamps,
        **addresses,
        **service,
        "bytes": 1000,
        "packets": 10,
        "in_if": 1,
        "out_if": 2,
        "tcp_flags": 24,
        **fields,
    }


def payload(record: dict) -> str:
    """Serialise a flow record in the collector's JSON format."""
    timestamp_fields = {
        "received_at": "time_received_ns",
        "flow_start": "time_flow_start_ns",
        "flow_end": "time_flow_end_ns",
    }
    nanos = {
        field: (to_utc(record[name]) - EPOCH) // MICROSECOND * 1000 + 999
        for name, field in timestamp_fields.items()
    }
    return json.dumps(
        {
            **nanos,
            **{
                name: value
                for name, value in record.items()
                if name not in timestamp_fields
            },
        }
    )


def messages(*payloads: str | None) -> list[dict]:
    return [
        {"message_id": message_id, "payload": text}
        for message_id, text in enumerate(payloads)
    ]


def device(ip: str = INSIDE, **fields) -> dict:
    defaults = dict.fromkeys(LANDING_SCHEMAS["device_inventory"].names, "")
    return {
        **defaults,
        "ip": ip,
        "source": "unifi-client",
        "last_seen": LONG_AGO,
        "updated_at": at("00:00", 1),
        **fields,
    }


def owner(ip: str = OUTSIDE, **fields) -> dict:
    defaults = dict.fromkeys(LANDING_SCHEMAS["ip_ownership"].names, "")
    return {**defaults, "ip": ip, "asn": 0, "updated_at": at("00:00", 1), **fields}


def lookup(event_time: datetime, query_name: str, **fields) -> dict:
    return {
        "event_time": event_time,
        "client_ip": INSIDE,
        "query_name": query_name,
        "answer_ip": OUTSIDE,
        **fields,
    }


def inventory_page(page_id: int, kind: str, *entries, **fields) -> dict:
    request = {
        "page_id": page_id,
        "polled_at": at("14:00"),
        "api_mode": "local",
        "kind": kind,
        "page_offset": 0,
    }
    response = {
        "site_id": None if kind == "sites" else "hq",
        "http_status": 200,
        "body": json.dumps({"data": entries}),
    }
    return {**request, **response, **fields}


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    utc_rows = [
        {
            name: v.replace(tzinfo=UTC) if isinstance(v, datetime) else v
            for name, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(utc_rows, to_arrow_schema(LANDING_SCHEMAS[table]))


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), LANDING_SCHEMAS[table])


def write_landing_tables(folder: Path, **tables: list[dict]) -> Path:
    """Append a Parquet file to each given landing table, and create any other missing tables as empty."""
    for name in LANDING_SCHEMAS:
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            # Spark ignores files with a leading underscore, so a running stream never reads a partial file.
            pq.write_table(
                _to_arrow_table(name, tables.get(name, [])), table_dir / "_arriving"
            )
            (table_dir / "_arriving").rename(
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
    return folder


def make_snapshot(
    spark: SparkSession, folder: Path, as_of: datetime = NOW, **tables: list[dict]
) -> LandingSnapshot:
    return LandingSnapshot(
        LandingZone(spark, write_landing_tables(folder, **tables)), as_of
    )

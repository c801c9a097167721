import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from netweir.operators.decode import (
    NUMERIC_LIMITS,
    get_accepted_flows,
    decode_flow_messages,
    get_rejected_messages,
)
from netweir.plans.ingest import (
    IngestReport,
    export_flows,
    ingest_messages,
    load_dns_log,
)
from netweir.sources.messages import from_kafka_records, read_text_messages
from tests.comparing import (
    assert_results_equal,
    collect_single_row,
    collect_sorted_rows,
)
from tests.rows import LONG_AGO, NOW, at, flow, make_df, lookup, messages, payload

# Synthetic, intentionally malformed payloads, mapped to the expected rejection (reason, bad_field).
BAD_PAYLOADS = {
    None: ("empty", None),
    " \t\n": ("empty", None),
    "collector restarted": ("not_object", None),
    "null": ("not_object", None),
    "17": ("not_object", None),
    '"{}"': ("not_object", None),
    '""': ("not_object", None),
    '[{"bytes": 1}]': ("not_object", None),
    '{"bytes": 1': ("not_object", None),
    '{"bytes": -1, "packets"': ("not_object", None),
    '{"bytes": 1} trailing': ("not_object", None),
    '{"bytes": 1}{"bytes": 2}': ("not_object", None),
    '{"bytes": 1},{"bytes": 2}': ("not_object", None),
    '{"bytes": 1}]}': ("not_object", None),
    '{"bytes":7},null]} junk': ("not_object", None),
    '{"bytes":7},null],"x":[1': ("not_object", None),
    '{"bytes":7},{}]} junk': ("not_object", None),
    '{}],"items":[{},{"bytes":7}': ("not_object", None),
    '{"proto": 1.5, 2.5: 1}': ("not_object", None),
    "{'bytes': 1}": ("not_object", None),
    '{"bytes": NaN}': ("not_object", None),
    '{"bytes": -1}': ("bad_number", "bytes"),
    '{"bytes": "1"}': ("bad_number", "bytes"),
    '{"bytes": ""}': ("bad_number", "bytes"),
    '{"bytes": 1.0}': ("bad_number", "bytes"),
    '{"bytes": 1e3}': ("bad_number", "bytes"),
    '{"bytes": 1, "bytes": "x"}': ("bad_number", "bytes"),
    '{"bytes": {"a": 1, "a": 2}}': ("bad_number", "bytes"),
    '{"bytes": true}': ("bad_number", "bytes"),
    '{"bytes": [3], "packets": {"n": 1}}': ("bad_number", "bytes"),
    '{"bytes": 9223372036854775808}': ("bad_number", "bytes"),
    '{"tcp_flags": 4294967296, "dst_port": 65536}': ("bad_number", "dst_port"),
}


def decoded(spark, *payloads):
    return decode_flow_messages(make_df(spark, "flow_messages", messages(*payloads)))


def test_invalid_messages_are_rejected_with_first_validation_error(spark):
    decoded_df = decoded(spark, *BAD_PAYLOADS)
    rejected = collect_sorted_rows(
        get_rejected_messages(decoded_df), "payload", "reason", "bad_field"
    )
    assert {text: (reason, field) for text, reason, field in rejected} == BAD_PAYLOADS
    assert get_accepted_flows(decoded_df).isEmpty()


def test_flows_round_trip_through_json(spark):
    edge_case_flow = flow(
        at("01:02:03.000004"),
        src_port=65535,
        bytes=2**63 - 1,
        in_if=2**32 - 1,
        proto=' é"\t',
    )
    flows = [flow(), flow(), edge_case_flow, flow(flow_start=LONG_AGO, src_addr="")]
    assert_results_equal(
        get_accepted_flows(decoded(spark, *map(payload, flows))),
        make_df(spark, "flows", flows),
    )


def test_accepts_missing_null_and_unknown_fields(spark):
    text = ' {"BYTES": -1, "bytes": null, "extra": {"packets": -1}, "proto": 6, "next_hop": [1, "a"]}\n'
    row = collect_single_row(get_accepted_flows(decoded(spark, text)))
    assert (row["received_at"], row["bytes"], row["packets"], row["src_addr"]) == (
        LONG_AGO,
        0,
        0,
        "",
    )
    assert (row["proto"], row["next_hop"]) == ("6", '[1,"a"]')


def test_duplicate_json_keys_use_last_value_in_new_session(spark):
    text = '{"bytes": "x", "bytes": 1, "proto": "a", "proto": "b"}'
    assert collect_sorted_rows(
        get_accepted_flows(decoded(spark.newSession(), text)), "bytes", "proto"
    ) == [(1, "b")]


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    literals = [
        "1.50",
        "1e3",
        "12345678901234567890.123",
        "-0",
        "1E+999",
        '[1.50,{"2.0":"3.0 \\"4.0","a":-5e-1}]',
    ]
    escaped_str = json.dumps('"1.0\\' * 20_000)
    payloads = (
        f'{{"bytes": {n}, "x": {escaped_str}, "proto": {literal}, "next_hop": "1.0"}}'
        for n, literal in enumerate(literals)
    )
    actual = collect_sorted_rows(
        get_accepted_flows(decoded(spark, *payloads)), "bytes", "proto", "next_hop"
    )
    assert actual == [(n, literal, "1.0") for n, literal in enumerate(literals)]


def test_fuzzed_payload_validation_matches_python_json_parser(spark):
    rng = random.Random(7)
    fragments = [
        *'{}[]",:\\ -.0e\n',
        "null",
        "true",
        '"bytes":',
        "},null]}",
        '],"items":[',
        "},{",
    ]

    def generate_fuzzed_payload() -> str:
        """Return a synthetic payload with one to three random mutations."""
        text = '{"bytes":7,"proto":"TCP","x":[1,{"y":null}],"dst_port":6553}'
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice([*fragments, ""])
                + text[pos + rng.choice([0, 0, 1, 4]) :]
            )
        return text

    def get_expected_error(text: str) -> tuple[str, str | None] | None:
        try:
            record = json.loads(text)
        except ValueError:
            record = None
        if not isinstance(record, dict):
            return "not_object", None
        present_fields = (
            (name, record[name], limit)
            for name, limit in NUMERIC_LIMITS.items()
            if record.get(name) is not None
        )
        invalid_fields = (
            name
            for name, value, limit in present_fields
            if type(value) is not int or not 0 <= value <= limit
        )
        return next((("bad_number", name) for name in invalid_fields), None)

    payloads = [generate_fuzzed_payload() for _ in range(4000)]
    rejected = collect_sorted_rows(
        get_rejected_messages(decoded(spark, *payloads)),
        "payload",
        "reason",
        "bad_field",
    )
    expected = {text: error for text in payloads if (error := get_expected_error(text))}
    assert {text: (reason, field) for text, reason, field in rejected} == expected
    assert len(set(payloads) - set(expected)) > 100


def test_ingest_partitions_by_date_sorts_rows_and_quarantines_rejects(
    spark, store, tmp_path
):
    flows = [
        flow(at("23:59:59.999999", 19)),
        flow(at("09:00")),
        flow(at("00:00"), src_addr="b"),
        flow(at("00:00"), src_addr="a"),
    ]
    batch_df = make_df(
        spark, "flow_messages", messages(*map(payload, flows), "{")
    ).coalesce(1)
    assert ingest_messages(batch_df, store) == IngestReport(
        messages=5, stored=4, rejected=1
    )

    partitions = {
        file.parent.name: pq.read_table(file)
        for file in (tmp_path / "store/flows").rglob("*.parquet")
    }
    assert sorted(partitions) == [
        "received_date=2025-03-19",
        "received_date=2025-03-20",
    ]
    assert partitions["received_date=2025-03-20"]["src_addr"].to_pylist() == [
        "a",
        "b",
        "10.0.0.1",
    ]
    assert collect_sorted_rows(store.table("flow_rejects").read()) == [
        (4, "not_object", None, "{")
    ]


def test_ingest_is_idempotent_only_with_commit_markers(spark, store):
    batch_df = make_df(spark, "flow_messages", messages(payload(flow()), "{"))
    for commit_markers in ({"monday": 1}, {"monday": 1}, None, None):
        ingest_messages(batch_df, store, commit_markers)
    assert (
        store.table("flows").read().count()
        == store.table("flow_rejects").read().count()
        == 3
    )


def test_dns_load_fills_nulls_but_preserves_empty_strings(spark, store):
    events = [
        lookup(at("10:00:00.123999"), "WWW.Example.", query_type="A", answer_ip=None),
        lookup(
            at("11:00"),
            "...",
            query_type="A",
            answer_type="",
            ttl=60,
            ingested_at=at("11:00:05.9"),
        ),
    ]
    load_dns_log(make_df(spark, "dns_events", events), store, NOW)
    columns = (
        "event_time",
        "normalized_query_name",
        "answer_ip",
        "answer_type",
        "ttl",
        "resolver",
        "ingested_at",
    )
    assert collect_sorted_rows(store.table("dns_events").read(), *columns) == [
        (at("10:00:00.123"), "www.example", "", "A", 0, "", NOW),
        (at("11:00"), "", "100.64.0.1", "", 60, "", at("11:00:05")),
    ]


def test_adjacent_export_ranges_have_no_overlap_or_gaps(spark, store, tmp_path):
    flows = [
        flow(at("00:00", 19), flow_start=LONG_AGO, bytes=2**63 - 1),
        flow(at("11:59:59.999999"), src_addr=" \n", dst_addr=""),
        *[flow(at("12:00"))] * 2,
    ]
    store.table("flows").append(make_df(spark, "flows", [*flows, flow(NOW)]))
    earlier_df = export_flows(
        store, at("00:00", 19), at("12:00"), str(tmp_path / "earlier")
    )
    later_df = export_flows(store, at("12:00"), NOW, str(tmp_path / "later"))
    assert_results_equal(earlier_df, make_df(spark, "flows", flows[:2]))
    assert_results_equal(later_df, make_df(spark, "flows", flows[2:]))

    lines = [
        line
        for file in (tmp_path / "earlier").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert [len(json.loads(line)) for line in lines] == [15, 15]
    with pytest.raises(ValueError):
        export_flows(store, NOW, NOW, str(tmp_path / "nothing"))


def test_export_does_not_overwrite_existing_directory(store, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        export_flows(store, LONG_AGO, NOW, str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


def test_reads_messages_from_text_files_and_kafka_records(spark, tmp_path):
    (tmp_path / "collector.log").write_text(f"{payload(flow())}\nnot json\n")
    decoded_df = decode_flow_messages(read_text_messages(spark.read, str(tmp_path)))
    assert (
        get_accepted_flows(decoded_df).count(),
        get_rejected_messages(decoded_df).count(),
    ) == (1, 1)

    kafka_df = spark.createDataFrame(
        pa.table({"partition": [0, 1], "offset": [7, 7], "value": [b"{}", None]})
    )
    assert collect_sorted_rows(from_kafka_records(kafka_df)) == [
        (7, "{}"),
        (2**48 + 7, None),
    ]

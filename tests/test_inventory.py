import json

from netweir.operators.devices import find_unknown_devices
from netweir.operators.inventory import (
    extract_clients,
    inventory_current,
    extract_equipment,
    extract_sites,
    parse_pages,
)
from netweir.plans.sync import sync_inventory
from tests.comparing import collect_single_row, collect_sorted_rows
from tests.rows import LONG_AGO, at, device, flow, make_df, inventory_page


def pages(spark, *rows):
    return make_df(spark, "inventory_pages", list(rows))


def test_client_columns_use_first_non_empty_field(spark):
    entries = (
        {
            "ipAddress": "",
            "ip": [],
            "lastIp": {},
            "fixedIp": "10.0.0.2",
            "id": 7,
            "vlan": 0,
            "ssid": "guest",
        },
        "not an object",
        {
            "hostName": "second",
            "hostname": "first",
            "Name": "wrong case",
            "inner": {"name": "nested"},
            "osName": "os",
        },
        {
            "hostName": "only",
            "name": "[]",
            "lastSeen": None,
            "lastActivity": 1742465472,
        },
        {},
    )
    clients_df = extract_clients(
        parse_pages(pages(spark, inventory_page(1, "clients", *entries)))
    )
    assert collect_sorted_rows(
        clients_df,
        "entry_no",
        "ip",
        "mac",
        "name",
        "hostname",
        "device_type",
        "network",
        "last_seen",
    ) == [
        (0, "10.0.0.2", "7", "7", "", "client", "0", LONG_AGO),
        (2, "", "", "first", "first", "os", "", LONG_AGO),
        (3, "", "", "[]", "only", "client", "", at("10:11:12")),
        (4, "", "", "", "", "client", "", LONG_AGO),
    ]


def test_equipment_name_and_type_fall_back_to_model(spark):
    equipment_df = extract_equipment(
        parse_pages(
            pages(
                spark,
                inventory_page(1, "devices", {"model": "AX-1"}, {"ip": "10.0.0.3"}),
            )
        )
    )
    assert collect_sorted_rows(
        equipment_df, "entry_no", "name", "device_type", "source"
    ) == [
        (0, "AX-1", "AX-1", "unifi-device"),
        (1, "10.0.0.3", "unifi-device", "unifi-device"),
    ]


def test_extract_sites_maps_fields_by_api_mode_and_keeps_latest_entry(spark):
    pages_df = pages(
        spark,
        inventory_page(9, "sites", {"id": "hq", "name": "Old"}, polled_at=at("13:00")),
        inventory_page(
            1,
            "sites",
            {"siteId": "hq", "name": "First"},
            {"siteId": "hq", "meta": {"desc": "Last"}},
            {},
        ),
        inventory_page(
            2,
            "sites",
            {"internalReference": "lab", "meta": {"name": "ignored"}},
            {"id": 5},
            api_mode="cloud",
        ),
        inventory_page(3, "sites", {"id": "failed"}, http_status=503),
    )
    assert collect_sorted_rows(extract_sites(parse_pages(pages_df))) == [
        ("", ""),
        ("5", "5"),
        ("hq", "Last"),
        ("lab", "lab"),
    ]


def test_current_inventory_keeps_latest_record_with_max_last_seen(spark):
    versions = [
        device(mac="zz", name="old", last_seen=at("12:00")),
        device(mac="aa", name="loses the tie", vendor="v", updated_at=at("10:00")),
        device(mac="bb", updated_at=at("10:00")),
        device(ip="", name="no address"),
    ]
    row = collect_single_row(
        inventory_current(make_df(spark, "device_inventory", versions))
    )
    assert (row["mac"], row["name"], row["vendor"]) == ("bb", "", "")
    assert (row["last_seen"], row["latest_updated_at"]) == (at("12:00"), at("10:00"))


def test_sync_skips_and_reports_failed_listings_and_is_idempotent(spark, store):
    laptop = {
        "ip": "10.0.0.2",
        "mac": "aa",
        "name": "laptop",
        "extra": [1, {"é": None}],
    }
    pages_df = pages(
        spark,
        inventory_page(1, "sites", {"id": "hq", "name": "Head office"}),
        inventory_page(2, "clients", laptop, {"name": "no address"}),
        inventory_page(3, "devices", {"ip": "10.0.0.3"}, site_id="unlisted"),
        inventory_page(4, "clients", {"ip": "10.0.0.4"}, site_id="unlisted"),
        # Intentionally truncated response body.
        inventory_page(
            5, "clients", site_id="unlisted", body='{"data": [{"ip": "10.0.0.5"}'
        ),
    )
    for _ in range(2):
        report = sync_inventory(pages_df, store)
        inventory_df = store.table("device_inventory").read()
        assert collect_sorted_rows(inventory_df, "ip", "site_name", "updated_at") == [
            ("10.0.0.2", "Head office", at("14:00")),
            ("10.0.0.3", "unlisted", at("14:00")),
        ]
    assert (
        json.loads(collect_sorted_rows(inventory_df, "ip", "raw_json")[0][1]) == laptop
    )
    assert (
        report.status,
        report.sites,
        report.rows_inserted,
        report.failed_listings,
    ) == ("ok", 1, 2, 1)
    assert report.failures == ["clients of site unlisted: unreadable body"]
    assert store.table("failed_listings").read().count() == 1


def test_sync_with_no_rows_reports_empty_and_preserves_existing_inventory(spark, store):
    store.table("device_inventory").append(
        make_df(spark, "device_inventory", [device()])
    )
    report = sync_inventory(
        pages(spark, inventory_page(1, "clients", http_status=None, body=None)), store
    )
    assert (report.status, report.failures) == (
        "empty",
        ["clients of site hq: no reply"],
    )
    assert store.table("device_inventory").read().count() == 1


def test_sync_stores_min_and_max_sentinel_timestamps(spark, store):
    entries = (
        {"mac": "aa", "lastSeen": "0001-01-01T00:00:00Z"},
        {"mac": "bb", "lastSeen": "9999-12-31 23:59:59"},
    )
    sync_inventory(pages(spark, inventory_page(1, "clients", *entries)), store)
    assert [
        last_seen.year
        for (last_seen,) in collect_sorted_rows(
            store.table("device_inventory").read(), "last_seen"
        )
    ] == [1, 9999]


def test_unknown_devices_exclude_addresses_with_any_inventory_record(spark):
    flows = [
        flow(),
        flow(src_addr="10.0.0.2"),
        flow(src_addr="10.0.0.2", dst_addr=""),
        flow(src_addr="100.64.0.9"),
    ]
    unknown_df = find_unknown_devices(
        make_df(spark, "flows", flows),
        make_df(spark, "device_inventory", [device(name="")]),
    )
    assert collect_sorted_rows(unknown_df, "src_addr", "flows", "destinations") == [
        ("10.0.0.2", 2, 2)
    ]


def test_parse_pages_accepts_duplicate_keys_but_rejects_trailing_content(spark):
    # Synthetic response bodies that intentionally exercise JSON parsing edge cases.
    duplicate_keys_body = (
        '{"data":[{"ip":"10.0.0.1"},{"ip":"10.0.0.9","ip":"10.0.0.2","x":1,"x":2}]}'
    )
    trailing_content_body = '{"data":[{"ip":"10.0.0.3"}]},null]} junk'
    pages_df = pages(
        spark.newSession(),
        inventory_page(1, "clients", body=duplicate_keys_body),
        inventory_page(2, "clients", body=trailing_content_body),
    )
    assert collect_sorted_rows(extract_clients(parse_pages(pages_df)), "ip") == [
        ("10.0.0.1",),
        ("10.0.0.2",),
    ]
    assert collect_sorted_rows(parse_pages(pages_df).select("page_id", "failure")) == [
        (1, None),
        (2, "unreadable body"),
    ]

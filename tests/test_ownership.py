from netweir.operators.ownership import (
    parse_bulk_whois,
    parse_asn_txt,
    enrichment_candidates,
    owner_by_prefix,
)
from netweir.plans.sync import sync_ownership
from netweir.sources.landing import LandingZone
from tests.comparing import collect_sorted_rows
from tests.rows import NOW, at, flow, make_df, write_landing_tables, owner


def make_whois_lines(*lines: str) -> list[dict]:
    return [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines)]


def test_bulk_whois_trims_fields_and_keeps_last_line_per_address(spark):
    # Synthetic WHOIS output, including deliberately malformed lines.
    lines = make_whois_lines(
        "AS | IP | Prefix | CC | Registry | Allocated | Name",
        "as64500 | 100.64.0.9 | p | c | r | d | skipped like a header",
        " AS64500 | 100.64.0.8 | p | c | r | d | kept for its leading space",
        "64500\t| 100.64.0.1 | 100.64.0.0/24 | XA | nic | 2001-01-01 | ONE-AS, XA\t| resold",
        "64501 | 100.64.0.2 | p | c | r | d | earlier",
        "NA | 100.64.0.2 | NA | | other | | NA",
        "4294967296 | 100.64.0.3 | | | | |",
        "64502 | 100.64.0.4 | cut",
    )
    assert collect_sorted_rows(
        parse_bulk_whois(make_df(spark, "whois_lines", lines)),
        "ip",
        "asn",
        "as_name",
        "bgp_prefix",
    ) == [
        ("100.64.0.1", 64500, "ONE-AS, XA", "100.64.0.0/24"),
        ("100.64.0.2", 0, "NA", "NA"),
        ("100.64.0.3", 0, "", ""),
        ("100.64.0.8", 0, "kept for its leading space", "p"),
    ]


def test_txt_answers_are_concatenated_and_joined_to_as_names(spark):
    origins = [
        {"ip": "100.64.0.1", "answer_no": 0, "txt": " "},
        {
            "ip": "100.64.0.1",
            "answer_no": 1,
            "txt": ' "645" "00 64999 | 100.64.0.0/24 | XA" ',
        },
        {"ip": "100.64.0.1", "answer_no": 2, "txt": '"1 | later"'},
        {"ip": "100.64.0.2", "answer_no": 0, "txt": "64501"},
        {"ip": "100.64.0.3", "answer_no": 0, "txt": "NA | 100.64.0.0/10"},
        {"ip": "3d00::1", "answer_no": 0, "txt": "64500"},
    ]
    names = [
        {
            "asn": 64500,
            "answer_no": 0,
            "txt": '"64500 | XA | nic | 2001-01-01 | ONE-AS | extra"',
        },
        {"asn": 64501, "answer_no": 0, "txt": '"64501 | TWO-AS"'},
        {"asn": 0, "answer_no": 0, "txt": "never used"},
    ]
    parsed = parse_asn_txt(
        make_df(spark, "origin_txt", origins), make_df(spark, "asn_name_txt", names)
    )
    assert collect_sorted_rows(parsed) == [
        ("100.64.0.1", 64500, "ONE-AS", "100.64.0.0/24", "XA", "", ""),
        ("100.64.0.2", 64501, "TWO-AS", "", "", "", ""),
        ("100.64.0.3", 0, "", "100.64.0.0/10", "", "", ""),
    ]


def test_high_volume_internal_addresses_can_displace_public_enrichment_candidates(
    spark,
):
    def make_self_flow(address: str, num_bytes: int) -> dict:
        return flow(src_addr=address, dst_addr=address, bytes=num_bytes)

    flows = [
        *(make_self_flow(f"10.0.0.{n}", 100) for n in range(5)),
        make_self_flow("100.64.0.1", 9),
        make_self_flow("100.64.0.2", 8),
    ]
    assert collect_sorted_rows(
        enrichment_candidates(make_df(spark, "flows", flows), limit=2)
    ) == [("100.64.0.1", 1, 18)]


def test_unknown_addresses_resolve_by_longest_prefix_match(spark):
    owners = [
        owner("100.64.0.1", asn=1, bgp_prefix="100.64.0.0/16"),
        owner("100.64.1.1", asn=2, bgp_prefix="100.64.1.0/24"),
        owner("100.64.1.2", asn=3, bgp_prefix="100.64.1.77/24", updated_at=at("00:00")),
        owner("100.64.2.1", asn=0, bgp_prefix="100.64.2.0/24"),
        owner("100.64.3.1", asn=4, bgp_prefix="100.64.2.9/32"),
    ]
    flows = [
        flow(dst_addr=ip)
        for ip in (
            "100.64.1.9",
            "100.64.2.8",
            "100.64.2.9",
            "100.64.2.1",
            "100.65.0.1",
            "junk",
        )
    ]
    result = owner_by_prefix(
        make_df(spark, "flows", flows), make_df(spark, "ip_ownership", owners)
    )
    assert collect_sorted_rows(result, "addr", "asn") == [
        ("100.64.1.9", 3),
        ("100.64.2.8", 1),
        ("100.64.2.9", 4),
    ]


def test_sync_prefers_bulk_then_txt_then_defaults_and_is_idempotent(
    spark, store, tmp_path
):
    landing_path = write_landing_tables(
        tmp_path / "landing",
        whois_lines=make_whois_lines(
            "64500 | 100.64.0.1 | p | c | r | d | ONE\tAS",
            "NA | 100.64.0.2 | NA | | | | NA",
        ),
        origin_txt=[
            {"ip": f"100.64.0.{n}", "answer_no": 0, "txt": "64501 | q"} for n in (1, 2)
        ],
        ptr_answers=[
            {"ip": "100.64.0.3", "name": "Host\n3.example.."},
            {"ip": "100.64.0.2", "name": None},
        ],
    )
    flows = [
        *(flow(dst_addr=f"100.64.0.{n}") for n in (1, 2, 3)),
        flow(at("00:00", 1), dst_addr="100.64.0.4"),
    ]
    store.table("flows").append(make_df(spark, "flows", flows))
    store.table("ip_ownership").append(
        make_df(spark, "ip_ownership", [owner(f"100.64.0.{n}", asn=9) for n in (3, 4)])
    )
    for _ in range(2):
        report = sync_ownership(LandingZone(spark, landing_path), store, NOW)
        assert (report.status, report.addresses_found, report.rows_inserted) == (
            "ok",
            3,
            3,
        )
        assert collect_sorted_rows(
            store.table("ip_ownership").read(),
            "ip",
            "asn",
            "as_name",
            "bgp_prefix",
            "reverse_dns",
            "source",
        ) == [
            ("100.64.0.1", 64500, "ONE AS", "p", "", "team-cymru-dns+ptr"),
            ("100.64.0.2", 64501, "", "q", "", "team-cymru-dns+ptr"),
            ("100.64.0.3", 0, "", "", "Host 3.example", "ptr-only"),
            ("100.64.0.4", 9, "", "", "", ""),
        ]


def test_sync_degrades_gracefully_when_lookup_tables_are_missing(
    spark, store, tmp_path
):
    report = sync_ownership(
        LandingZone(spark, tmp_path / "nowhere"),
        store,
        NOW,
        flows=make_df(spark, "flows", [flow()]),
    )
    assert (report.status, report.rows_inserted, len(report.failures)) == (
        "degraded",
        1,
        4,
    )

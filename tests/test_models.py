"""Tests for the ML models, using held-out data and cases with known results."""

import random
from datetime import date

import numpy as np
import pytest

from netweir.models.device_types import evaluate_classifier, classify_devices
from netweir.models.forecast import evaluate_forecast, forecast_service_load
from netweir.models.outliers import detect_device_hour_outliers
from netweir.models.peer_groups import cluster_devices
from netweir.operators.labels import Directory
from netweir.queries.inputs import create_landing_snapshot
from netweir.queries.shared_sql import statement
from tests.comparing import (
    assert_results_equal,
    collect_dicts,
    run_duckdb,
    collect_single_row,
    collect_sorted_rows,
)
from tests.rows import at, device, flow, make_df, owner

WEDNESDAY = date(2025, 3, 19)


@pytest.fixture(scope="module")
def realistic(spark, data_root):
    return create_landing_snapshot(spark, str(data_root / "sf0.1"))


def test_classifier_beats_majority_class_baseline_on_held_out_devices(realistic):
    metrics = collect_single_row(
        evaluate_classifier(classify_devices(realistic.flows(), realistic.devices))
    )
    assert metrics["test_devices"] >= 100
    assert metrics["accuracy"] >= metrics["commonest_type_accuracy"] + 0.3


@pytest.mark.parametrize(
    "trained_type, expected", [("camera", "camera"), ("client", None)]
)
def test_classifier_predicts_only_training_labels(spark, trained_type, expected):
    inventory = [
        device("10.0.0.1", device_type=trained_type),
        device("10.0.0.15", device_type="printer"),
    ]
    flows = make_df(spark, "flows", [flow(src_addr=f"10.0.0.{n}") for n in (1, 15, 20)])
    predictions = classify_devices(
        flows, Directory(make_df(spark, "device_inventory", inventory))
    )
    assert collect_sorted_rows(
        predictions, "src_addr", "role", "predicted_type", "confidence"
    ) == [
        ("10.0.0.1", "train" if expected else "unlabelled", expected, expected and 1.0),
        ("10.0.0.15", "test", expected, expected and 1.0),
        ("10.0.0.20", "unlabelled", expected, expected and 1.0),
    ]


def test_classifier_learns_rarest_of_many_classes(spark):
    devices = {
        f"10.0.{label}.{n}1": label
        for label in range(121)
        for n in range(3 if label == 120 else 5)
    }
    flows = [
        flow(src_addr=ip, bytes=4 ** (label // 11), packets=4 ** (label % 11))
        for ip, label in devices.items()
    ]
    inventory = make_df(
        spark,
        "device_inventory",
        [device(ip, device_type=f"t{label}") for ip, label in devices.items()],
    )
    predictions = classify_devices(make_df(spark, "flows", flows), Directory(inventory))
    rows = collect_sorted_rows(predictions, "known_type", "predicted_type")
    assert len({predicted for _, predicted in rows}) == 121
    assert rows.count(("t120", "t120")) == 3


def test_peer_groups_are_compact_and_assign_devices_to_nearest_centroid(realistic):
    counts_sql = statement(
        """
        WITH sent AS (FROM flow WHERE from_inside),
        leading_services AS (
            SELECT proto, service_port, row_number() OVER (ORDER BY count(*) DESC, proto, service_port) AS place
            FROM sent GROUP BY proto, service_port)
        SELECT dense_rank() OVER (ORDER BY src_addr) - 1, least(place, 11) - 1, count(*)
        FROM sent JOIN leading_services USING (proto, service_port) GROUP BY src_addr, least(place, 11)"""
    )
    _, flow_counts, groups, distances = map(
        np.array, zip(*collect_sorted_rows(cluster_devices(realistic.flows())))
    )
    profiles = np.zeros((len(flow_counts), 11))
    for row, column, count in collect_sorted_rows(
        run_duckdb(realistic.landing.path, counts_sql)
    ):
        profiles[row, column] = count / flow_counts[row]

    group_ids = sorted(set(groups))
    centroid_distances = np.linalg.norm(
        profiles[:, None]
        - [profiles[groups == group].mean(axis=0) for group in group_ids],
        axis=2,
    )
    assert set(group_ids) <= set(range(8))
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(groups)), np.searchsorted(group_ids, groups)]
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.95
    assert np.sum(distances**2) <= 0.5 * np.sum((profiles - profiles.mean(axis=0)) ** 2)


def test_centroid_distance_is_zero_with_fewer_devices_than_groups(spark):
    flows = [
        flow(),
        flow(src_addr="10.0.0.2"),
        flow(src_addr="10.0.0.3", proto="", dst_port=0),
    ]
    assert (
        collect_sorted_rows(cluster_devices(make_df(spark, "flows", flows)), "distance")
        == [(0.0,)] * 3
    )


def test_forecast_beats_flat_baseline(realistic):
    metrics = collect_single_row(
        evaluate_forecast(forecast_service_load(realistic.flows(), WEDNESDAY))
    )
    assert metrics["rmse"] <= 0.7 * metrics["flat_rmse"]


def test_forecast_does_not_leak_future_data(spark):
    history = [flow(at("09:30", day)) for day in (12, 17, 18) for _ in range(5)]
    history += [flow(at("09:30", day), dst_port=22) for day in (17, 18)]
    future = [
        flow(at(time_of_day, day), dst_port=port)
        for time_of_day, day in (("00:00", 19), ("09:00", 20))
        for port in (22, 443)
    ]
    without_future, with_future = (
        forecast_service_load(make_df(spark, "flows", rows), WEDNESDAY)
        for rows in (history, history + future)
    )
    assert_results_equal(
        without_future.drop("actual_flows"), with_future.drop("actual_flows")
    )

    hourly_rows = collect_sorted_rows(
        with_future, "bucket_start", "service_port", "actual_flows", "predicted_flows"
    )
    assert (len(hourly_rows), hourly_rows[0]) == (24, (at("00:00", 19), 443, 1, 0.0))
    assert hourly_rows[9] == (at("09:00", 19), 443, 0, pytest.approx(5))


def test_flags_low_volume_port_scan_and_bulk_upload_as_outliers(spark):
    rng = random.Random(7)
    normal_flows = [
        flow(
            at(f"{hour:02}:10", day),
            src_addr=f"10.0.0.{n}",
            dst_addr=f"100.64.0.{rng.randrange(3)}",
            bytes=rng.randint(500, 5000),
        )
        for n in range(5)
        for day in range(1, 11)
        for hour in range(8, 16)
        for _ in range(rng.randint(2, 6))
    ]
    port_scan = [
        flow(at("03:00"), src_addr="10.0.0.1", dst_port=port, bytes=60)
        for port in range(1, 150)
    ]
    upload = [flow(at("04:00"), src_addr="10.0.0.2", bytes=10**8)]
    new_device_flows = [flow(src_addr="10.0.0.9", dst_addr="", bytes=0)]
    directory = Directory(
        make_df(spark, "device_inventory", [device("10.0.0.9", device_type="sensor")]),
        make_df(spark, "ip_ownership", [owner(asn=1)]),
    )

    scored = detect_device_hour_outliers(
        make_df(spark, "flows", normal_flows + port_scan + upload + new_device_flows),
        directory,
    )
    assert all(np.isfinite(row["score"]) for row in collect_dicts(scored))
    assert collect_sorted_rows(
        scored.filter("is_outlier"), "src_addr", "bucket_start", "main_cause"
    ) == [
        ("10.0.0.1", at("03:00"), "ports"),
        ("10.0.0.2", at("04:00"), "bytes"),
    ]

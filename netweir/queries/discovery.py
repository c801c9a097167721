"""Traffic discovery queries: sessionization, graph analysis, approximate aggregates and ML models."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from netweir.models import device_types, forecast, outliers, peer_groups
from netweir.operators import graphs, probes, sessions, sketches
from netweir.queries.inputs import AS_OF, read_landing_table, create_landing_snapshot
from netweir.sources.scratch import materialize
from netweir.timerange import DAY, to_utc

log = logging.getLogger(__name__)


def long_flow_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize flow records split by exporters and return sessions lasting at least five minutes."""
    return sessions.long_flow_sessions(read_landing_table(spark, data_dir, "flows"))


def inbound_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return external hosts with unanswered inbound connection attempts, including target counts and ownership."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return probes.inbound_probes(snapshot.flows(), snapshot.owners)


def service_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of internal hosts for each service."""
    return graphs.find_service_host_groups(read_landing_table(spark, data_dir, "flows"))


def ssh_exposure_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return internal hosts reachable from external hosts through a chain of SSH connections."""
    return graphs.find_ssh_exposure_chains(read_landing_table(spark, data_dir, "flows"))


def approx_device_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct hosts and services each device contacts over a sliding seven-day window."""
    return sketches.approx_device_fanout(read_landing_table(spark, data_dir, "flows"))


def approx_service_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate flow size percentiles per service."""
    return sketches.approx_service_percentiles(
        read_landing_table(spark, data_dir, "flows")
    )


def approx_heavy_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return address pairs that account for at least 0.01% of total bytes."""
    return sketches.approx_heavy_conversations(
        read_landing_table(spark, data_dir, "flows")
    )


def device_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster internal devices into eight peer groups by service usage."""
    return peer_groups.cluster_devices(read_landing_table(spark, data_dir, "flows"))


def device_hour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate outlier score per device-hour from volume, ports, peers and destination networks."""
    snapshot = create_landing_snapshot(spark, data_dir)
    return outliers.detect_device_hour_outliers(snapshot.flows(), snapshot.directory)


def device_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of each internal device and log the accuracy on held-out devices."""
    predictions = _predict_device_types(spark, data_dir)
    log.info(
        "device types: %s",
        device_types.evaluate_classifier(predictions).first().asDict(),
    )
    return predictions


def device_type_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier's accuracy on held-out devices with a majority-class baseline."""
    return device_types.evaluate_classifier(_predict_device_types(spark, data_dir))


def service_load_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the previous day's day-ahead forecast and actual hourly flow counts per service, and log the error."""
    hourly_forecast = materialize(_forecast_previous_day(spark, data_dir, as_of))
    log.info(
        "service load: %s", forecast.evaluate_forecast(hourly_forecast).first().asDict()
    )
    return hourly_forecast.drop("flat_flows")


def service_forecast_error(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare the previous day's forecast error with that of a constant two-week mean baseline."""
    return forecast.evaluate_forecast(_forecast_previous_day(spark, data_dir, as_of))


def _predict_device_types(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = create_landing_snapshot(spark, data_dir)
    return device_types.classify_devices(snapshot.flows(), snapshot.devices)


def _forecast_previous_day(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return forecast.forecast_service_load(
        read_landing_table(spark, data_dir, "flows"), to_utc(as_of).date() - DAY
    )

"""Network-flow analytics on Apache Spark: ingest, labels, rollups, baselines, reports and dashboards."""

__version__ = "0.1.0"

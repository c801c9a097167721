"""Store setup and maintenance queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netweir.functions.numbers import total
from netweir.functions.times import utc_date
from netweir.functions.traffic import from_inside
from netweir.operators import health
from netweir.operators.frames import union_with_label, aggregate_traffic
from netweir.operators.rollups import DAILY, GRAINS, bucketed
from netweir.plans import maintenance, refresh
from netweir.plans.catalog import deployment_checks, register_views
from netweir.plans.cycle import run_cycle
from netweir.plans.ingest import IMPORTABLE, import_tables
from netweir.plans.snapshot import StoreSnapshot
from netweir.queries.inputs import (
    AS_OF,
    read_landing_table,
    create_scratch_store,
    create_landing_snapshot,
)
from netweir.session import run_concurrently
from netweir.sources.landing import LandingZone
from netweir.sources.store import TABLES
from netweir.timerange import DAY


def rollup_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the rollups as of a day earlier, refresh them at `as_of`, and summarize each rollup's rows by run."""
    store = create_scratch_store(spark)
    for run_at in (as_of - DAY, as_of):
        refresh.refresh_rollups(create_landing_snapshot(spark, data_dir, run_at), store)
    return refresh.stored_rollup_summary(store, "updated_at")


def refresh_after_expiry(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh day-old rollups after expiry and return their bucket totals, plus daily totals of retained flows."""
    store = create_scratch_store(spark)
    import_tables(
        LandingZone(spark, data_dir), store, as_of, ("flows", "device_inventory")
    )
    refresh.refresh_rollups(StoreSnapshot(store, as_of - DAY), store)
    refresh.refresh_after_expiry(store, as_of)
    raw_flows = bucketed(store.table("flows").read(), DAILY).withColumn(
        "updated_at", F.lit(None).cast("timestamp")
    )
    rollups = {grain.name: store.table(grain.table).read() for grain in GRAINS}
    return health.aggregate_bucket_totals({**rollups, "raw": raw_flows}, "updated_at")


def retention_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Import flows, DNS events and ownership, then count rows per table and date before and after retention."""
    table_names = ("flows", "dns_events", "ip_ownership")
    store = create_scratch_store(spark)
    import_tables(LandingZone(spark, data_dir), store, as_of, table_names)

    def read_row_dates() -> DataFrame:
        date_cols = {
            name: utc_date(TABLES[name].time_column).alias("row_date")
            for name in table_names
        }
        return union_with_label(
            "table_name",
            {
                name: store.table(name).read().select(col)
                for name, col in date_cols.items()
            },
        )

    before_df = read_row_dates()
    maintenance.apply_retention(store, as_of)
    states = {"rows_before": before_df, "rows_kept": read_row_dates()}
    counts = (F.count_if(F.col("state") == state).alias(state) for state in states)
    return (
        union_with_label("state", states).groupBy("table_name", "row_date").agg(*counts)
    )


def catalog_setup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Populate a store, register its tables and views for SQL, and run the deployment checks against them."""
    snapshot = create_landing_snapshot(spark, data_dir, as_of)
    store = create_scratch_store(spark)
    load_actions = lambda: import_tables(
        snapshot.landing, store, as_of
    ), lambda: refresh.rebuild_rollups(snapshot, store)
    run_concurrently(spark, load_actions)
    register_views(store, as_of)
    return deployment_checks(spark)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, latest timestamp and traffic bytes of the four importable landing tables."""
    tables = {name: read_landing_table(spark, data_dir, name) for name in IMPORTABLE}
    return health.table_counts(
        tables, {name: TABLES[name].time_column for name in tables}
    )


def scheduled_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a full pipeline cycle and return daily traffic sent per device, with a subtotal for known destination ASNs."""
    landing = LandingZone(spark, data_dir)
    store = create_scratch_store(spark)
    import_tables(landing, store, as_of, ("flows", "device_inventory", "ip_ownership"))
    run_cycle(landing, store, as_of)

    snapshot = StoreSnapshot(store, as_of)
    sent_flows = (
        snapshot.flows()
        .filter(from_inside())
        .withColumn("received_date", utc_date("received_at"))
    )
    pair_totals = aggregate_traffic(sent_flows, "src_addr", "received_date", "dst_addr")
    daily_totals = (
        snapshot.owners.label(pair_totals, salt=["src_addr"], dst=["asn"])
        .groupBy("src_addr", "received_date")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.sum("flows").alias("flows"),
            total("bytes", F.col("dst_asn") != 0).alias("owned_bytes"),
        )
    )
    return snapshot.devices.label(daily_totals, after="received_date", src=["name"])

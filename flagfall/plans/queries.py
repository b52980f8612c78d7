"""Entry points that run the warehouse jobs against a dataset folder.

Each job that writes tables uses a new scratch warehouse and reads its result back from there.
"""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unhex,
    when,
    zeroifnull,
)

from flagfall.functions.numbers import finite_sum, sum_if
from flagfall.functions.paths import YEAR_GLOB
from flagfall.functions.times import pickup_date
from flagfall.operators import standardize
from flagfall.plans import (
    acquire,
    bronze_upkeep,
    dimensions,
    facts,
    ingest,
    silver,
    zones,
)
from flagfall.plans.restate import restate
from flagfall.plans.warehouse import Warehouse, build, extend, fetch_and_update, refresh
from flagfall.quality.layers import describe_columns, reconcile_layers, trace_trips
from flagfall.schemas import SLICE_COLUMNS
from flagfall.session import run_concurrently
from flagfall.sources import datasets
from flagfall.sources.landing import (
    PARQUET_FILES_GLOB,
    LandingFolder,
    create_scratch_landing,
)
from flagfall.sources.publishers import TablePublisher
from flagfall.sources.scratch import create_scratch_folder, materialize
from flagfall.sources.tables import Table, create_scratch_table

# The request date used by the acquisition queries.
REQUEST_DAY = date(2024, 5, 15)
MONTHLY_RUNS = (date(2024, 3, 15), date(2024, 4, 15), REQUEST_DAY)


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(create_scratch_folder(spark, "warehouse"))


def _create_warehouse_with_bronze(spark: SparkSession, sf_dir: str) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark)
    warehouse.bronze.append(datasets.bronze(spark, sf_dir))
    return warehouse


def _create_full_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    warehouse = _create_warehouse_with_bronze(spark, sf_dir)
    build(warehouse, warehouse.bronze, datasets.zone_lookup(spark, sf_dir))
    return warehouse


def _restore_landing(
    spark: SparkSession, sf_dir: str, below: str = ""
) -> LandingFolder:
    """Restore the landing snapshot as files, optionally limited to the path prefix ``below``."""
    landing = create_scratch_landing(spark)
    objects_df = datasets.read_landing_objects(spark, sf_dir)
    landing.store_objects(objects_df.where(col("file_path").startswith(below)))
    return landing


def _create_publisher(spark: SparkSession, sf_dir: str) -> TablePublisher:
    return TablePublisher(datasets.read_raw_tables(spark, sf_dir))


def _write_table(name: str, df: DataFrame) -> Table:
    table = _create_scratch_warehouse(df.sparkSession).table(name)
    table.overwrite(df)
    return table


def _create_fact_table(spark: SparkSession, sf_dir: str) -> Table:
    fact_table = _create_scratch_warehouse(spark).table("fct_trip")
    facts.overwrite_fact(fact_table, datasets.bronze(spark, sf_dir))
    return fact_table


def _union_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union two snapshots of a table, adding an ``is_after`` flag to distinguish them."""
    return before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )


def _compare_slice_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    rows_before = count_if(~col("is_after"))
    rows_after = count_if("is_after")
    return (
        _union_snapshots(before, after)
        .groupBy(*SLICE_COLUMNS)
        .agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("rows_added"),
            rows_after.alias("rows_after"),
            count_distinct(when(col("is_after"), pickup_date())).alias("pickup_days"),
        )
    )


def _reconcile_warehouse(warehouse: Warehouse) -> DataFrame:
    return reconcile_layers(*[table.read() for table in warehouse.trip_tables()])


def acquire_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly files to fetch for each logged request."""
    requests_df = datasets.acquire_requests(spark, sf_dir)
    return acquire.plan_fetches(
        requests_df, datasets.read_landing_objects(spark, sf_dir)
    )


def changed_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the years and taxi types with new files for each logged request."""
    return acquire.get_groups_to_load(
        acquire_plan(spark, sf_dir), _create_publisher(spark, sf_dir).files()
    )


def acquire_and_land(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetch the default request's missing files to landing, and return each month's status."""
    publisher = _create_publisher(spark, sf_dir)
    landing = _restore_landing(spark, sf_dir)
    return acquire.fetch_to_landing(
        acquire.FetchRequest(REQUEST_DAY), publisher, landing
    )


def acquire_and_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the default request's files into bronze, and count rows per slice before and after."""
    setup_steps = (_create_publisher, _restore_landing, _create_warehouse_with_bronze)
    publisher, landing, warehouse = run_concurrently(
        spark, *[partial(step, spark, sf_dir) for step in setup_steps]
    )
    acquire.acquire(
        acquire.FetchRequest(REQUEST_DAY), publisher, landing, warehouse.bronze
    )
    slice_counts_df = _compare_slice_counts(
        datasets.bronze(spark, sf_dir), warehouse.bronze.read()
    )
    return slice_counts_df.drop("pickup_days")


def standardize_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows of all raw tables, standardized to the bronze schema."""
    return standardize.standardize(datasets.read_raw_tables(spark, sf_dir))


def ingest_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every landed Parquet file into an empty bronze table, and return the table."""
    bronze = _create_scratch_warehouse(spark).bronze
    ingest.ingest_files(_restore_landing(spark, sf_dir), PARQUET_FILES_GLOB, bronze)
    return bronze.read()


def ingest_year_slice(
    spark: SparkSession, sf_dir: str, taxi_type: str = "yellow", year: int = 2023
) -> DataFrame:
    """Load the landing files for one taxi type and year, and summarize each month."""
    bronze = _create_scratch_warehouse(spark).bronze
    pattern = YEAR_GLOB % (taxi_type, year)
    landing = _restore_landing(spark, sf_dir, below=pattern.partition("month=")[0])
    report_df = ingest.ingest_files(landing, pattern, bronze)
    file_counts_df = report_df.groupBy(*SLICE_COLUMNS).agg(
        count_if(col("rows_loaded") > 0).alias("files")
    )
    bronze_stats_df = (
        bronze.read()
        .groupBy(*SLICE_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    return file_counts_df.join(bronze_stats_df, list(SLICE_COLUMNS))


def bronze_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the raw tables to bronze, and count rows per slice before and after."""
    bronze = _create_warehouse_with_bronze(spark, sf_dir).bronze
    ingest.ingest_tables(datasets.read_raw_tables(spark, sf_dir), bronze)
    return _compare_slice_counts(datasets.bronze(spark, sf_dir), bronze.read())


def bronze_replace_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the bronze months present in the raw tables, and return bronze."""
    bronze = _create_warehouse_with_bronze(spark, sf_dir).bronze
    bronze_upkeep.replace_slices(bronze, standardize_trips(spark, sf_dir))
    return bronze.read()


def bronze_remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact duplicates from bronze, and return each row with its original copy count."""
    return bronze_upkeep.deduplicate_bronze(
        _create_warehouse_with_bronze(spark, sf_dir).bronze
    )


def bronze_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the raw tables to bronze, compact small files, and report daily file and row counts."""
    bronze = _create_warehouse_with_bronze(spark, sf_dir).bronze
    ingest.ingest_tables(datasets.read_raw_tables(spark, sf_dir), bronze)
    files_before_df = materialize(bronze.files(), "files-before")
    bronze.compact()
    is_after = col("is_after")
    return (
        _union_snapshots(files_before_df, bronze.files())
        .groupBy("pickup_date")
        .agg(
            count_if(~is_after).alias("files_before"),
            count_if(is_after).alias("files_after"),
            sum_if(~is_after, "row_count").alias("rows_before"),
            sum_if(is_after, "row_count").alias("rows_after"),
        )
    )


def mend_quarantined_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair quarantined raw rows where possible, and load them into an empty bronze table."""
    bronze = _create_scratch_warehouse(spark).bronze
    converted_df = standardize.convert(
        standardize.align_and_union(datasets.read_raw_tables(spark, sf_dir))
    )
    ingest.get_quarantine_table(bronze).append(
        standardize.select_dropped_rows(converted_df)
    )
    bronze_upkeep.load_repaired_rows(bronze)
    return bronze.read()


def sl_trip_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the silver trip table."""
    table = _create_scratch_warehouse(spark).table("sl_trip_data")
    silver.overwrite_silver(table, datasets.bronze(spark, sf_dir))
    return table.read()


def silver_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver by upserting monthly batches, and return it with one row per trip id."""
    table = create_scratch_table(spark, "merged-silver", silver.MERGED_SILVER_LAYOUT)
    silver.merge_months(table, datasets.bronze(spark, sf_dir))
    return table.read_or_empty()


def fct_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the trip fact table."""
    return _create_fact_table(spark, sf_dir).read()


def fact_refresh_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the raw tables' trips to the fact table, and count trips per day before and after."""
    fact_table = _create_fact_table(spark, sf_dir)
    # A DataFrame's file listing is fixed at creation, so this remains the pre-append snapshot.
    before_df = fact_table.read()
    facts.append_to_fact(fact_table, standardize_trips(spark, sf_dir))
    return (
        _union_snapshots(before_df, fact_table.read())
        .groupBy("pickup_date")
        .agg(
            count_if(~col("is_after")).alias("trips_before"),
            count_if("is_after").alias("trips_after"),
        )
        .withColumn("refreshed", col("trips_after") > col("trips_before"))
    )


def trip_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the metrics table, with the bins and tip ratio for each trip."""
    fact_df = facts.fact_from_bronze(datasets.bronze(spark, sf_dir))
    return _write_table("trip_metrics", facts.metrics_of(fact_df)).read()


def dim_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the location dimension."""
    lookup_df = datasets.zone_lookup(spark, sf_dir)
    return _write_table(
        "dim_locations", dimensions.location_dimension(lookup_df)
    ).read()


def dim_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the payment dimension."""
    trips_df = silver.silver_trips(datasets.bronze(spark, sf_dir))
    return _write_table("dim_payments", dimensions.payment_dimension(trips_df)).read()


def dim_rate_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the rate dimension."""
    trips_df = silver.silver_trips(datasets.bronze(spark, sf_dir))
    return _write_table("dim_rate_types", dimensions.rate_dimension(trips_df)).read()


def load_zone_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the zone CSV as a lookup table, and return the status of each line."""
    lookup_table = create_scratch_table(spark, "zone-lookup", zones.LOOKUP_LAYOUT)
    lines_df = datasets.zone_csv_lines(spark, sf_dir)
    parsed_df = zones.load_lookup(lines_df, lookup_table, keep_repeats=True).drop(
        "line_text"
    )
    return parsed_df.toDF(
        "line_no", "status", "location_id", "borough", "zone", "service_zone"
    )


def dim_locations_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the zone CSV into the location dimension, and return the merge result for each zone."""
    lookup_df = datasets.zone_lookup(spark, sf_dir)
    dimension_table = _write_table(
        "dim_locations", dimensions.location_dimension(lookup_df)
    )
    return zones.merge_zones(datasets.zone_csv_lines(spark, sf_dir), dimension_table)


def build_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all silver and gold tables, and return their row counts."""
    warehouse = _create_scratch_warehouse(spark)
    build(
        warehouse, datasets.bronze(spark, sf_dir), datasets.zone_lookup(spark, sf_dir)
    )
    return warehouse.inventory()


def rebuild_selected_layer(
    spark: SparkSession, sf_dir: str, layer: str = "silver"
) -> DataFrame:
    """Build the warehouse, append the raw tables to bronze, then rebuild only ``layer``."""
    warehouse = _create_warehouse_with_bronze(spark, sf_dir)
    lookup_df = datasets.zone_lookup(spark, sf_dir)
    build(warehouse, warehouse.bronze, lookup_df)
    ingest.ingest_tables(datasets.read_raw_tables(spark, sf_dir), warehouse.bronze)
    rebuilt_tables = build(warehouse, warehouse.bronze, lookup_df, layer)
    return warehouse.inventory().select(
        "table_name",
        col("table_name").isin(*rebuilt_tables).alias("rebuilt"),
        "row_count",
    )


def refresh_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw tables, rebuild silver and gold, and reconcile the layers by day."""
    warehouse = _create_warehouse_with_bronze(spark, sf_dir)
    refresh(
        warehouse,
        datasets.read_raw_tables(spark, sf_dir),
        datasets.zone_lookup(spark, sf_dir),
    )
    return _reconcile_warehouse(warehouse)


def refresh_incrementally(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally load the raw tables into a built warehouse, and reconcile the layers."""
    warehouse = _create_full_warehouse(spark, sf_dir)
    raw_tables = datasets.read_raw_tables(spark, sf_dir)
    run_concurrently(
        spark,
        lambda: ingest.ingest_tables(raw_tables, warehouse.bronze),
        lambda: extend(warehouse, standardize.standardize(raw_tables), "raw-tables"),
    )
    return _reconcile_warehouse(warehouse)


def restate_reissued_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restate the raw tables' months in all layers, and compare daily totals before and after."""
    warehouse = _create_full_warehouse(spark, sf_dir)
    _, silver_table, fact_table = warehouse.trip_tables()
    # A binary trip id is half the size of its hex string.
    binary_trip_id = unhex("trip_id").alias("trip_id")
    columns = [binary_trip_id, "pickup_date", "total_amount"]
    before_df = materialize(fact_table.read()[columns], "fact-before")
    restate(warehouse, standardize_trips(spark, sf_dir))

    snapshots_df = _union_snapshots(before_df, fact_table.read()[columns])
    is_after = col("is_after")
    is_silver = col("is_silver")
    total_amount = col("total_amount")
    metric_ids_df = warehouse.table("trip_metrics").read().select(binary_trip_id)
    # The trip id determines the pickup date, so one groupBy finds the date of every metrics row.
    metric_counts_df = (
        snapshots_df.unionByName(metric_ids_df, allowMissingColumns=True)
        .groupBy("trip_id")
        .agg(
            F.max("pickup_date").alias("pickup_date"),
            count_if(is_after.isNull()).alias("rows"),
        )
        .dropna(subset="pickup_date")
    )
    other_tables_df = silver_table.read().select(
        pickup_date(), lit(True).alias("is_silver")
    )
    other_tables_df = other_tables_df.unionByName(
        metric_counts_df, allowMissingColumns=True
    )
    return (
        snapshots_df.unionByName(other_tables_df, allowMissingColumns=True)
        .groupBy("pickup_date")
        .agg(
            count_if(~is_after).alias("trips_before"),
            count_if(is_after).alias("trips_after"),
            finite_sum(when(~is_after, total_amount)).alias("revenue_before"),
            finite_sum(when(is_after, total_amount)).alias("revenue_after"),
            count_if(is_silver).alias("silver_rows"),
            zeroifnull(F.sum("rows")).alias("metrics_rows"),
        )
    )


def acquire_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the monthly job three times on a new warehouse, counting rows per layer after each run."""
    warehouse = _create_scratch_warehouse(spark)
    landing = create_scratch_landing(spark)
    publisher = _create_publisher(spark, sf_dir)
    lookup_df = datasets.zone_lookup(spark, sf_dir)
    count_columns = ("rows_landed", "bronze_rows", "silver_rows", "fact_rows")

    def run_monthly_job(run_date: date) -> DataFrame:
        fetch_report_df = fetch_and_update(
            warehouse, landing, publisher, acquire.FetchRequest(run_date), lookup_df
        )
        summary_df = (
            fetch_report_df.unionByName(
                _reconcile_warehouse(warehouse), allowMissingColumns=True
            )
            .withColumn("run_date", lit(run_date.isoformat()).cast("date"))
            .groupBy("run_date", "taxi_type")
            .agg(
                count_if(col("status") == "landed").alias("months_landed"),
                *[zeroifnull(F.sum(name)).alias(name) for name in count_columns],
                F.sum("revenue").alias("revenue"),
            )
        )
        return materialize(summary_df, "run-summary")

    return reduce(DataFrame.union, map(run_monthly_job, MONTHLY_RUNS))


def pickup_range_trace(
    spark: SparkSession,
    sf_dir: str,
    start: datetime = datetime(2023, 12, 29, 18),
    end: datetime = datetime(2024, 1, 2, 6),
) -> DataFrame:
    """Build bronze and silver, and trace each trip in a pickup time range across both layers."""
    warehouse = _create_warehouse_with_bronze(spark, sf_dir)
    build(warehouse, warehouse.bronze, warehouse.zone_lookup, only="silver")
    bronze_table, silver_table, _ = warehouse.trip_tables()
    return trace_trips(
        bronze_table.read_pickups(start, end), silver_table.read_pickups(start, end)
    )


def warehouse_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register all tables as SQL views, refresh the tables, and describe each view's columns."""
    warehouse = _create_full_warehouse(spark, sf_dir)
    warehouse.publish()
    refresh(
        warehouse,
        datasets.read_raw_tables(spark, sf_dir),
        datasets.zone_lookup(spark, sf_dir),
    )
    tables = warehouse.tables().items()
    description_dfs = [
        describe_columns(spark, name, table.layout.schema.names)
        for name, table in tables
    ]
    return reduce(DataFrame.union, description_dfs)

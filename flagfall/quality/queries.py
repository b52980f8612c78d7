"""Entry points that run each data quality check on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.operators import standardize
from flagfall.plans import dimensions
from flagfall.plans.facts import fact_from_bronze
from flagfall.plans.ingest import audit_objects
from flagfall.plans.views import read_trips, read_zones
from flagfall.quality import bronze, fares, layers, raw
from flagfall.sources import datasets
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import TableLayout, create_scratch_table


def ingest_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every landed file with its slice, load status, any rejection reason and row counts."""
    return audit_objects(datasets.read_landing_objects(spark, sf_dir)).drop(
        "size", "error"
    )


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the column names and types found across landed files."""
    return raw.detect_schema_drift(datasets.read_landing_objects(spark, sf_dir))


def quarantine_raw_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped during ingestion, and count them by file and reason."""
    converted = standardize.convert(
        standardize.align_and_union(datasets.read_raw_tables(spark, sf_dir))
    )
    quarantine = create_scratch_table(
        spark, "quarantine", TableLayout(standardize.DROPPED_ROWS)
    )
    quarantine.append(standardize.select_dropped_rows(converted))
    return raw.summarize_quarantine(quarantine.read())


def conversion_loss_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw values that type conversion silently turns into null or truncates."""
    return raw.count_conversion_losses(
        standardize.align_and_union(datasets.read_raw_tables(spark, sf_dir))
    )


def total_amount_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile raw yellow trip totals against the sum of their charges."""
    return raw.reconcile_totals(
        datasets.read_raw_table(spark, sf_dir, "yellow_tripdata")
    )


def duplicate_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which slices were appended to bronze more than once."""
    return bronze.detect_duplicate_loads(datasets.bronze(spark, sf_dir))


def reissued_month_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff the raw tables against the months already loaded into bronze."""
    new_rows = standardize.standardize(datasets.read_raw_tables(spark, sf_dir))
    return bronze.diff_slice_versions(datasets.bronze(spark, sf_dir), new_rows)


def bronze_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every numeric bronze column per slice."""
    return bronze.profile_columns(datasets.bronze(spark, sf_dir))


def out_of_period_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows by the lag between their pickup month and their source file's month."""
    return bronze.compute_arrival_lag(datasets.bronze(spark, sf_dir))


def coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date ranges in which a taxi type has no data."""
    return bronze.find_coverage_gaps(datasets.bronze(spark, sf_dir))


def vendor_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report data quality metrics per meter vendor and month."""
    return bronze.score_vendors(
        datasets.bronze(spark, sf_dir), read_zones(spark, sf_dir)
    )


def silver_reject_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the bronze rows that fail silver validation, and count them by failed rules."""
    rejects = create_scratch_table(spark, "silver-rejects", layers.REJECTS_LAYOUT)
    return layers.store_and_count_rejects(datasets.bronze(spark, sf_dir), rejects)


def trip_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate trip ids in silver."""
    return layers.find_duplicate_keys(read_trips(spark, sf_dir))


def star_integrity_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nulls and orphans in each foreign key of the trip fact table."""
    fact = fact_from_bronze(datasets.bronze(spark, sf_dir))
    key_counts = materialize(layers.count_key_values(fact), "key-values")

    def get_distinct_codes(fact_column: str, output_column: str) -> DataFrame:
        """Return the distinct codes in silver without rescanning the trips."""
        column_counts = key_counts.where(col("fact_column") == fact_column)
        return column_counts.select(col("value").try_cast("long").alias(output_column))

    return layers.check_foreign_keys(
        key_counts,
        {
            "dim_date": dimensions.date_dimension(spark),
            "dim_time": dimensions.time_dimension(spark),
            "dim_locations": read_zones(spark, sf_dir),
            "dim_payments": dimensions.payment_dimension(
                get_distinct_codes("payment_id", "payment_type")
            ),
            "dim_rate_types": dimensions.rate_dimension(
                get_distinct_codes("rate_code_id", "rate_code_id")
            ),
            "dim_taxi_types": dimensions.taxi_type_dimension(spark),
        },
    )


def net_fares_after_reversals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly fares before and after refunds."""
    return fares.compute_net_fares(datasets.bronze(spark, sf_dir))


def route_fare_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route."""
    return fares.find_fare_outliers(read_trips(spark, sf_dir))


def monthly_bin_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift in the trip bin distributions between consecutive monthly files."""
    return fares.compute_bin_drift(read_trips(spark, sf_dir))

"""Readers for a dataset directory, which stores each input table as ``<name>.parquet``.

Jobs that read only bronze and the zone lookup can also use a warehouse as the dataset directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flagfall import schemas
from flagfall.sources.storage import Location

BRONZE_TABLE = "standardized_trips"
ZONE_TABLE = "taxi_zone_lookup"

# Table paths relative to the warehouse root.
WAREHOUSE_PATHS = {
    BRONZE_TABLE: f"bronze/{BRONZE_TABLE}",
    ZONE_TABLE: f"seeds/{ZONE_TABLE}",
}

# Tables of source rows that have not been ingested yet. ``file_path`` is each row's source file.
RAW_TABLES = ("yellow_tripdata", "green_tripdata", "text_tripdata")


def get_table_location(spark: SparkSession, dataset_dir: str, name: str) -> Location:
    """Return the location of a dataset table: a single Parquet file or a directory of them."""
    root = Location(spark, dataset_dir)
    if (
        name in WAREHOUSE_PATHS
        and (warehouse_location := root / WAREHOUSE_PATHS[name]).exists()
    ):
        return warehouse_location
    return root / f"{name}.parquet"


def _read_table(
    spark: SparkSession, dataset_dir: str, name: str, schema: StructType
) -> DataFrame:
    path = get_table_location(spark, dataset_dir, name).path
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def bronze(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the bronze table written by previous loads."""
    return _read_table(spark, dataset_dir, BRONZE_TABLE, schemas.BRONZE)


def read_raw_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read a raw table with its original source schema."""
    return spark.read.parquet(get_table_location(spark, dataset_dir, name).path)


def read_raw_tables(spark: SparkSession, dataset_dir: str) -> dict[str, DataFrame]:
    """Read all raw tables, keyed by name."""
    return {name: read_raw_table(spark, dataset_dir, name) for name in RAW_TABLES}


def read_landing_objects(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read a snapshot of the landing directory: each object's path, arrival time and content."""
    return _read_table(spark, dataset_dir, "landing_files", schemas.LANDING_OBJECTS)


def acquire_requests(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the log of download requests for monthly files."""
    return _read_table(spark, dataset_dir, "acquire_requests", schemas.ACQUIRE_REQUESTS)


def zone_lookup(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the taxi zone lookup table."""
    return _read_table(spark, dataset_dir, ZONE_TABLE, schemas.ZONE_LOOKUP)


def zone_csv_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the numbered lines of a hand-edited CSV file of new and updated zones."""
    return _read_table(spark, dataset_dir, "zone_csv_lines", schemas.CSV_LINES)

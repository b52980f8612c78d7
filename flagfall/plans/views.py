"""Non-materialized views of a dataset folder, for analyses that run without a built warehouse.

Spark prunes unused columns, so the trip id hash is computed only when an analysis needs it.
"""

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans.dimensions import location_dimension
from flagfall.plans.silver import BATCH_COLUMNS, silver_trips
from flagfall.sources import datasets


def read_trips(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return the silver trips with the ``year`` and ``month`` of their source file."""
    return silver_trips(datasets.bronze(spark, dataset_dir), keep=BATCH_COLUMNS)


def read_zones(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return the location dimension."""
    return location_dimension(datasets.zone_lookup(spark, dataset_dir))

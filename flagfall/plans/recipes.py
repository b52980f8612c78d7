"""Silver and gold table definitions: dependencies, storage layouts and build order."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from flagfall import schemas
from flagfall.plans import dimensions
from flagfall.plans.facts import metrics_of, trip_fact
from flagfall.plans.silver import silver_trips
from flagfall.sources.tables import FACT_LAYOUT, SILVER_LAYOUT, TableLayout

LAYERS = ("silver", "gold")


@dataclass(frozen=True)
class TableSpec:
    """The definition of a derived table.

    ``select`` takes one DataFrame per parent, or the SparkSession if there are no parents.
    In a partitioned table, each row must derive from one trip in the first parent.
    """

    name: str
    layer: str
    layout: TableLayout
    select: Callable[..., DataFrame]
    parents: tuple[str, ...]


def _gold_table_spec(
    name: str, schema: StructType, select: Callable[..., DataFrame], *parents: str
) -> TableSpec:
    return TableSpec(name, "gold", TableLayout(schema), select, parents)


# Tables in each stage depend only on the build inputs and on earlier stages.
STAGES = (
    (
        TableSpec("sl_trip_data", "silver", SILVER_LAYOUT, silver_trips, ("bronze",)),
        _gold_table_spec("dim_date", schemas.DIM_DATE, dimensions.date_dimension),
        _gold_table_spec("dim_time", schemas.DIM_TIME, dimensions.time_dimension),
        _gold_table_spec(
            "dim_taxi_types", schemas.DIM_TAXI_TYPES, dimensions.taxi_type_dimension
        ),
        _gold_table_spec(
            "dim_locations",
            schemas.DIM_LOCATIONS,
            dimensions.location_dimension,
            "zone_lookup",
        ),
    ),
    (
        TableSpec(
            "fct_trip",
            "gold",
            FACT_LAYOUT,
            trip_fact,
            ("sl_trip_data", "dim_date", "dim_time"),
        ),
        _gold_table_spec(
            "dim_payments",
            schemas.DIM_PAYMENTS,
            dimensions.payment_dimension,
            "sl_trip_data",
        ),
        _gold_table_spec(
            "dim_rate_types",
            schemas.DIM_RATE_TYPES,
            dimensions.rate_dimension,
            "sl_trip_data",
        ),
    ),
    (_gold_table_spec("trip_metrics", schemas.METRICS, metrics_of, "fct_trip"),),
)

TABLE_SPECS = {spec.name: spec for stage in STAGES for spec in stage}

"""Query entry points that run each model on a dataset directory.

Predictive models train on pickups before a cutoff date and score the remaining trips, so the
results reflect out-of-sample performance.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flagfall.functions.numbers import is_finite
from flagfall.models import anomalies, predictors, tariff, zone_demand
from flagfall.plans.views import read_trips, read_zones
from flagfall.schemas import ROUTE_COLUMNS

CUTOFF = date(2024, 2, 1)

_TRIP_KEY_COLUMNS = ("vendor_id", "pickup_datetime", *ROUTE_COLUMNS)


def _train_test_split(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("pickup_datetime") < lit(cutoff).cast("timestamp_ntz")
    return trips.where(is_before_cutoff), trips.where(~is_before_cutoff)


def fare_quote_model(
    spark: SparkSession, sf_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the predicted and actual fare for each trip in the test set."""
    train_df, test_df = _train_test_split(
        read_trips(spark, sf_dir).where(is_finite("fare_amount")), cutoff
    )
    predictions = predictors.quote_fares(train_df, test_df, read_zones(spark, sf_dir))
    return predictions.select(*_TRIP_KEY_COLUMNS, "fare_amount", "predicted_fare")


def trip_duration_model(
    spark: SparkSession, sf_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the predicted and actual duration in minutes for each trip in the test set."""
    train_df, test_df = _train_test_split(
        read_trips(spark, sf_dir).where(is_finite("trip_distance")), cutoff
    )
    predictions = predictors.predict_durations(
        train_df, test_df, read_zones(spark, sf_dir)
    )
    return predictions.select(
        *_TRIP_KEY_COLUMNS,
        "trip_distance",
        "trip_duration_minutes",
        "predicted_minutes",
    )


def good_tip_classifier(
    spark: SparkSession, sf_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the good-tip probability and actual label for each card trip in the test set."""
    train_df, test_df = _train_test_split(
        predictors.label_card_tips(read_trips(spark, sf_dir)), cutoff
    )
    predictions = predictors.predict_good_tips(
        train_df, test_df, read_zones(spark, sf_dir)
    )
    return predictions.select(
        *_TRIP_KEY_COLUMNS, "fare_amount", "good_tip", "probability"
    )


def tariff_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each month's effective base fare, per-mile rate and per-minute rate."""
    return tariff.fit_tariffs(read_trips(spark, sf_dir))


def zone_demand_forecast(
    spark: SparkSession, sf_dir: str, cutoff: date = CUTOFF, days: int = 28
) -> DataFrame:
    """Forecast daily pickups per zone, alongside actual counts and a naive baseline."""
    trips = read_trips(spark, sf_dir)
    zones = read_zones(spark, sf_dir)
    return zone_demand.forecast_pickups(trips, zones, cutoff, days)


def zone_demand_clusters(
    spark: SparkSession, sf_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster zones with enough trips by their hourly pickup profile."""
    return zone_demand.cluster_hourly_profiles(read_trips(spark, sf_dir), clusters)


def trip_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each trip's anomaly score against its peer groups and the check that produced it."""
    trips = read_trips(spark, sf_dir)
    zones = read_zones(spark, sf_dir)
    return anomalies.score_trips(
        trips, zones, anomalies.fit_baselines(trips, zones)
    ).select(
        "trip_id",
        *_TRIP_KEY_COLUMNS,
        "trip_distance",
        "trip_duration_minutes",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "anomaly_score",
        "reason",
        "is_anomaly",
    )

"""Zone demand models: daily pickup forecasts and clustering by hourly pickup profile."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    explode,
    lit,
    posexplode,
    sequence,
    sqrt,
    try_divide,
)

from flagfall.functions.numbers import sum_if
from flagfall.functions.times import hour_of, pickup_date
from flagfall.operators.graphs import relabel_by_min_id
from flagfall.session import run_concurrently
from flagfall.sources.scratch import materialize

# Citywide volume changes faster than a zone's share of it, so it uses a shorter half-life.
VOLUME_HALF_LIFE_DAYS = 28
SHARE_HALF_LIFE_DAYS = 120

# Trip count at which a zone's weekly seasonality gets the same weight as the citywide prior.
PATTERN_PRIOR_TRIPS = 200

# With fewer trips than this, a 24-hour profile is too noisy.
MIN_PROFILE_TRIPS = 50

_KMEANS_STARTS = 4
_KMEANS_ITERATIONS = 1000


def _count_daily_pickups(trips: DataFrame) -> DataFrame:
    location_id = col("pickup_location_id").alias("location_id")
    return trips.groupBy(location_id, pickup_date()).agg(count("*").alias("trips"))


def _fit_weekday_forecast(daily_pickups: DataFrame, start: date) -> DataFrame:
    """Estimate ``forecast_trips`` per zone and ``weekday`` from the days before ``start``.

    The forecast is the product of the recent citywide volume for that weekday, the zone's share of
    all pickups, and a seasonal factor: the zone's share on that weekday over its overall share.
    """
    age_days = datediff(lit(start), "pickup_date")
    history = daily_pickups.where(age_days > 0).withColumn(
        "weekday", F.weekday("pickup_date")
    )
    decay_weight = F.pow(0.5, age_days / VOLUME_HALF_LIFE_DAYS)
    weighted_trips = F.sum(col("trips") * F.pow(0.5, age_days / SHARE_HALF_LIFE_DAYS))
    city_by_weekday = (
        history.groupBy("weekday", "pickup_date")
        .agg(F.sum("trips").alias("trips"))
        .groupBy("weekday")
        .agg(
            try_divide(F.sum(col("trips") * decay_weight), F.sum(decay_weight)).alias(
                "volume"
            ),
            weighted_trips.alias("city_trips"),
        )
    )
    zone_by_weekday = history.groupBy("location_id", "weekday").agg(
        weighted_trips.alias("trips")
    )
    weekday_totals = array(
        *[sum_if(col("weekday") == weekday, "trips") for weekday in range(7)]
    )
    zone_window = Window.partitionBy("location_id")
    zone_share = try_divide(
        F.sum("trips").over(zone_window), F.sum("city_trips").over(zone_window)
    )
    seasonal_factor = (col("trips") + PATTERN_PRIOR_TRIPS) / (
        zone_share * col("city_trips") + PATTERN_PRIOR_TRIPS
    )
    forecast = col("volume") * zone_share * seasonal_factor
    return (
        zone_by_weekday.groupBy("location_id")
        .agg(weekday_totals.alias("week"))
        .select("location_id", posexplode("week").alias("weekday", "trips"))
        .join(city_by_weekday, "weekday")
        .select("location_id", "weekday", forecast.alias("forecast_trips"))
    )


def forecast_pickups(
    trips: DataFrame, zones: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Forecast daily pickups per zone from ``start`` onward, training only on earlier days.

    For evaluation, each row also includes ``actual_trips`` and ``naive_trips``, a seasonal naive
    baseline that repeats the last week before ``start``.
    """
    daily_pickups = materialize(_count_daily_pickups(trips), "daily-pickups")
    dates = sequence(lit(start), lit(start + timedelta(horizon_days - 1)))
    last_week = daily_pickups.where(
        datediff(lit(start), "pickup_date").between(1, 7)
    ).select(
        "location_id",
        F.weekday("pickup_date").alias("weekday"),
        col("trips").alias("naive_trips"),
    )
    actuals = daily_pickups.withColumnRenamed("trips", "actual_trips")
    count_columns = ["actual_trips", "naive_trips", "forecast_trips"]
    return (
        zones.select("location_id", explode(dates).alias("pickup_date"))
        .withColumn("weekday", F.weekday("pickup_date"))
        .join(actuals, ["location_id", "pickup_date"], "left")
        .join(last_week, ["location_id", "weekday"], "left")
        .join(
            _fit_weekday_forecast(daily_pickups, start),
            ["location_id", "weekday"],
            "left",
        )
        .select("location_id", "pickup_date", *count_columns)
        .fillna(0, count_columns)
    )


def _build_hourly_profiles(trips: DataFrame) -> DataFrame:
    hourly_shares = [
        sum_if(col("hour") == hour, "count") / F.sum("count") for hour in range(24)
    ]
    return (
        trips.dropna(subset="pickup_location_id")
        .groupBy(col("pickup_location_id").alias("id"), hour_of("pickup_datetime"))
        .count()
        .groupBy("id")
        .agg(F.sum("count").alias("trips"), array(*hourly_shares).alias("profile"))
        .where(col("trips") >= MIN_PROFILE_TRIPS)
    )


def _fit_best_kmeans(features_df: DataFrame, clusters: int) -> KMeansModel:
    """Run k-means with several seeds and return the lowest-cost model with no empty clusters."""
    valid_models: dict[int, KMeansModel] = {}

    def fit_with_seed(seed: int) -> None:
        model = KMeans(k=clusters, seed=seed, maxIter=_KMEANS_ITERATIONS, tol=1e-9).fit(
            features_df
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            valid_models[seed] = model

    for first_seed in range(0, 10 * _KMEANS_STARTS, _KMEANS_STARTS):
        seeds = range(first_seed, first_seed + _KMEANS_STARTS)
        run_concurrently(
            features_df.sparkSession, *[partial(fit_with_seed, seed) for seed in seeds]
        )
        if valid_models:
            models = [valid_models[seed] for seed in sorted(valid_models)]
            return min(models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(f"k-means found no division into {clusters} non-empty clusters")


def cluster_hourly_profiles(trips: DataFrame, clusters: int) -> DataFrame:
    """Cluster zones with enough trips by their share of pickups in each hour of the day.

    Each cluster is labeled with its minimum zone id. ``distance`` is measured to the centroid.
    """
    profiles = materialize(_build_hourly_profiles(trips), "hourly-profiles")
    clusters = min(clusters, profiles.select("profile").distinct().count())
    if clusters > 1:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        assignments = _fit_best_kmeans(features_df, clusters).transform(features_df)
    else:
        assignments = profiles.withColumn("prediction", lit(0))
    hourly_shares = relabel_by_min_id(assignments, "prediction").select(
        col("id").alias("pickup_location_id"),
        "trips",
        col("prediction").alias("cluster_id"),
        posexplode("profile").alias("hour", "share"),
    )
    centroids = hourly_shares.groupBy("cluster_id", "hour").agg(
        avg("share").alias("centre")
    )
    return (
        hourly_shares.join(centroids, ["cluster_id", "hour"])
        .groupBy("pickup_location_id", "trips", "cluster_id")
        .agg(sqrt(F.sum((col("share") - col("centre")) ** 2)).alias("distance"))
    )

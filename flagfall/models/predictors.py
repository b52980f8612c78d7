"""Per-trip predictions of fare, duration and the probability of a good tip.

Each predictor trains on ``history`` only and adds its prediction to ``trips``. Both use the silver
schema. Null and unseen feature values fall back to the prediction for the next coarser group.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, exp, lit, sort_array

from flagfall.functions.labels import CARD_PAYMENT
from flagfall.functions.numbers import clamp, is_finite
from flagfall.functions.times import MINUTE, trip_micros
from flagfall.models.effects import EffectsModel
from flagfall.models.features import (
    clipped_log,
    category_key,
    quantize,
    add_context_features,
)
from flagfall.schemas import ROUTE_COLUMNS
from flagfall.sources.scratch import materialize

# Clipping ranges. Values outside them are more likely meter faults than real trips.
FARE_RANGE = (1.0, 300.0)
MILES_RANGE = (0.05, 100.0)
MINUTES_RANGE = (0.5, 180.0)

_FARE_LAYERS = (
    (
        "pickup_borough",
        "pickup_service",
        "dropoff_borough",
        "dropoff_service",
        "same_zone",
    ),
    ("pickup_location_id", "dropoff_borough"),
    ("pickup_borough", "dropoff_location_id"),
    ("route_ends",),
)
_FARE_PRIOR_TRIPS = 0.5

# Much larger than the few hundred categories in use, to keep hash collisions rare.
_HASHED_FEATURES = 2**14


def quote_fares(history: DataFrame, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``predicted_fare``, using only features available before the trip starts.

    Both directions of a route share one effect, since the distance is the same either way.
    """

    def add_fare_features(df: DataFrame) -> DataFrame:
        same_zone = col("pickup_location_id").eqNullSafe(col("dropoff_location_id"))
        route_features = {
            "same_zone": same_zone,
            "route_ends": sort_array(array(*ROUTE_COLUMNS)),
        }
        return add_context_features(df, zones).withColumns(route_features)

    log_fare = clipped_log("fare_amount", *FARE_RANGE)
    train_df = (
        add_fare_features(history)
        .groupBy(*sorted({name for layer in _FARE_LAYERS for name in layer}))
        .agg(count("*").alias("rows"), avg(log_fare).alias("target"))
    )
    model = EffectsModel.fit(train_df, _FARE_LAYERS, _FARE_PRIOR_TRIPS)
    fare = clamp(exp("prediction"), *FARE_RANGE)
    return model.predict(add_fare_features(trips)).select(
        *trips.columns, fare.alias("predicted_fare")
    )


def _fit_and_predict(
    estimator: Estimator,
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Mapping[str, Column],
) -> DataFrame | None:
    """Fit a linear model on weighted rows and score ``scoring_df``; None if ``train_df`` is empty."""
    train_df = materialize(train_df, "cells")
    if train_df.isEmpty():
        return None
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    model = estimator.fit(hasher.transform(train_df))
    return model.transform(hasher.transform(scoring_df.withColumns(features)))


def predict_durations(
    history: DataFrame, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add ``predicted_minutes`` from a log-linear model of distance, location and hour of week."""
    log_miles = clipped_log("trip_distance", *MILES_RANGE)
    features = {
        "log_miles": quantize(log_miles, 0.1),
        "length": category_key(quantize(quantize(log_miles, 0.1), 0.5)),
        "time": category_key("weekend", "hour"),
        "place": category_key("pickup_service", "dropoff_service"),
    }
    log_minutes = clipped_log(trip_micros() / MINUTE, *MINUTES_RANGE)
    train_df = (
        add_context_features(history, zones)
        .withColumns(features)
        .groupBy(*features)
        .agg(count("*").alias("rows"), avg(log_minutes).alias("label"))
    )
    regressor = LinearRegression(
        weightCol="rows", regParam=1e-3, solver="l-bfgs", maxIter=20
    )
    scored = _fit_and_predict(
        regressor, train_df, add_context_features(trips, zones), features
    )
    if scored is None:
        return trips.withColumn("predicted_minutes", lit(0.0))
    # Recorded durations are truncated to whole minutes, which lowers them by 0.5 on average.
    minutes = clamp(exp("prediction"), *MINUTES_RANGE) - 0.5
    return scored.select(*trips.columns, minutes.alias("predicted_minutes"))


def label_card_tips(trips: DataFrame) -> DataFrame:
    """Filter to card payments and add ``good_tip``: whether the tip is at least 20% of the fare."""
    is_card_payment = col("payment_type") == CARD_PAYMENT
    card_trips = trips.where(
        is_card_payment & is_finite("fare_amount") & is_finite("tip_amount")
    )
    return card_trips.withColumn(
        "good_tip", 5 * col("tip_amount") >= col("fare_amount")
    )


def predict_good_tips(
    history: DataFrame, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add the ``probability`` of a good tip, from a logistic regression on ``history.good_tip``."""
    features = {
        "log_fare": quantize(clipped_log("fare_amount", *FARE_RANGE), 0.25),
        "time": category_key("hour"),
        "place": category_key("pickup_borough", "pickup_service"),
        "meter": category_key("vendor_id"),
        "company": category_key(col("passenger_count") > 1),
    }
    train_df = (
        add_context_features(history, zones)
        .withColumns(features)
        .groupBy(*features, col("good_tip").cast("double").alias("label"))
        .agg(count("*").alias("rows"))
    )
    classifier = LogisticRegression(
        weightCol="rows", regParam=1e-3, maxIter=20, family="binomial"
    )
    scored = _fit_and_predict(
        classifier, train_df, add_context_features(trips, zones), features
    )
    if scored is None:
        return trips.withColumn("probability", lit(0.5))
    return scored.select(
        *trips.columns, vector_to_array("probability")[1].alias("probability")
    )

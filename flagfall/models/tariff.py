"""Estimate tariff rates from metered fares."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, when

from flagfall.functions.labels import STANDARD_RATE
from flagfall.functions.rules import MAX_PLAUSIBLE_DURATION, MAX_PLAUSIBLE_MILES
from flagfall.functions.times import pickup_month, trip_micros

MAX_METERED_FARE = 200
MIN_MONTH_TRIPS = 30

# Distance and duration are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12

_VARIABLES = {
    "miles": "trip_distance",
    "minutes": "trip_duration_minutes",
    "fare": "fare_amount",
}


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit monthly base, per-mile and per-minute rates to standard-rate trips by least squares.

    The closed-form solution needs only means and covariances, so one aggregation fits all months.
    The rates are null when distance and duration are collinear or either is constant.
    """
    metered_trips = trips.where(
        (col("rate_code_id") == STANDARD_RATE)
        & (col("trip_distance") <= MAX_PLAUSIBLE_MILES)
        & (col("fare_amount") <= MAX_METERED_FARE)
        & (trip_micros() <= MAX_PLAUSIBLE_DURATION)
    )
    mean = {name: avg(column) for name, column in _VARIABLES.items()}
    cov = {
        (x, y): covar_pop(_VARIABLES[x], _VARIABLES[y])
        for x, y in combinations_with_replacement(_VARIABLES, 2)
    }
    var_product = cov["miles", "miles"] * cov["minutes", "minutes"]
    cov_xy = cov["miles", "minutes"]
    determinant = when(
        var_product - cov_xy * cov_xy > _COLLINEARITY_TOLERANCE * var_product,
        var_product - cov_xy * cov_xy,
    )
    rates = {
        x: (cov[x, "fare"] * cov[y, y] - cov[y, "fare"] * cov_xy) / determinant
        for x, y in (("miles", "minutes"), ("minutes", "miles"))
    }
    base_fare = mean["fare"] - sum(rates[name] * mean[name] for name in rates)
    residual_var = cov["fare", "fare"] - sum(
        rates[name] * cov[name, "fare"] for name in rates
    )
    return (
        metered_trips.groupBy(pickup_month())
        .agg(
            count("*").alias("trips"),
            base_fare.alias("base_fare"),
            rates["miles"].alias("per_mile"),
            rates["minutes"].alias("per_minute"),
            # Floating-point error can make the residual variance of a perfect fit slightly negative.
            when(residual_var < 0, 0.0).otherwise(sqrt(residual_var)).alias("rmse"),
        )
        .where(col("trips") >= MIN_MONTH_TRIPS)
    )

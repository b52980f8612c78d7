"""Check that models outperform naive baselines on held-out trips and handle edge case inputs."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, when

from flagfall.models import anomalies, predictors, queries, tariff, zone_demand
from flagfall.plans.silver import silver_trips
from flagfall.plans.views import read_trips, read_zones
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_df,
    query_valid_trips,
    make_trip,
    to_tuples,
)

BEFORE_CUTOFF_FILTER = "pickup_datetime < '2024-02-01'"
TRIP_KEY_COLUMNS = "vendor_id, pickup_datetime, pickup_location_id, dropoff_location_id"

# Maps each query to (measures returned alongside its prediction, trip filter predicate).
MODEL_TARGETS = {
    queries.fare_quote_model: ("fare_amount", "isfinite(fare_amount)"),
    queries.trip_duration_model: (
        "trip_distance, trip_duration_minutes",
        "isfinite(trip_distance)",
    ),
    queries.good_tip_classifier: (
        "fare_amount, 5 * tip_amount >= fare_amount",
        "payment_type = 1 AND isfinite(fare_amount) AND isfinite(tip_amount)",
    ),
}


@pytest.fixture
def zones(spark, awkward_dir):
    return read_zones(spark, awkward_dir)


def make_silver_df(spark, rows: list[dict]):
    return silver_trips(make_df(spark, rows))


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("query", MODEL_TARGETS)
def test_every_held_out_trip_gets_one_positive_finite_prediction(
    spark, awkward_dir, query
):
    measures, predicate = MODEL_TARGETS[query]
    holdout_sql = f"SELECT {TRIP_KEY_COLUMNS}, {measures} FROM trips WHERE {predicate} AND NOT {BEFORE_CUTOFF_FILTER}"
    rows = to_tuples(query(spark, awkward_dir))
    assert_same_rows(
        [row[:-1] for row in rows], query_valid_trips(awkward_dir, holdout_sql)
    )
    assert all(0 < row[-1] < INF for row in rows)


@pytest.mark.parametrize(
    ("query", "actual", "predicted", "allowed"),
    [
        (queries.fare_quote_model, "fare_amount", "predicted_fare", 0.7),
        (
            queries.trip_duration_model,
            "trip_duration_minutes",
            "predicted_minutes",
            0.6,
        ),
    ],
)
def test_regressors_outperform_median_baseline(
    spark, sample_dir, query, actual, predicted, allowed
):
    median_sql = f"SELECT median({actual}) FROM trips WHERE {MODEL_TARGETS[query][1]} AND {BEFORE_CUTOFF_FILTER}"
    ((median,),) = to_tuples(query_valid_trips(sample_dir, median_sql))
    predictions = to_pandas(query(spark, sample_dir))
    errors, baseline_errors = (
        predictions[actual] - estimate for estimate in (predictions[predicted], median)
    )
    assert errors.abs().median() <= allowed * baseline_errors.abs().median()


def test_tip_classifier_auc_and_calibration(spark, sample_dir):
    predictions = to_pandas(queries.good_tip_classifier(spark, sample_dir))
    is_good_tip = predictions["good_tip"]
    ranks = predictions["probability"].rank()
    roc_auc = (ranks[is_good_tip].mean() - (is_good_tip.sum() + 1) / 2) / (
        ~is_good_tip
    ).sum()
    assert roc_auc >= 0.65
    assert predictions["probability"].mean() == pytest.approx(
        is_good_tip.mean(), abs=0.03
    )


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [
        (
            predictors.quote_fares,
            {"fare_amount": 80.0, "trip_distance": 30.0, "minutes": 70},
        ),
        (predictors.predict_durations, {"minutes": 70, "fare_amount": 80.0}),
        (predictors.predict_good_tips, {"tip_amount": 0.0, "total_amount": 10.0}),
    ],
)
@pytest.mark.parametrize("known_trips", [0, 1])
def test_predictors_handle_cold_start_without_target_leakage(
    spark, zones, predict, outcome, known_trips
):
    unseen = {"vendor_id": None, "pickup_location_id": None, "dropoff_location_id": 99}
    train_df, test_df = (
        predictors.label_card_tips(make_silver_df(spark, rows))
        for rows in (
            [make_trip()] * known_trips,
            [make_trip(**unseen), make_trip(**unseen, **outcome)],
        )
    )
    first_prediction, second_prediction = (
        row[-1] for row in to_tuples(predict(train_df, test_df, zones))
    )
    assert 0 <= first_prediction == second_prediction < INF


def test_tariffs_match_least_squares_fit(spark, dataset):
    metered_trips_sql = """
        SELECT
            date_trunc('month', pickup_datetime)::DATE,
            list([1, trip_distance, trip_duration_minutes, fare_amount])
        FROM trips
        WHERE rate_code_id = 1 AND trip_distance <= 100 AND fare_amount <= 200
            AND dropoff_datetime <= pickup_datetime + INTERVAL 3 HOUR
        GROUP BY ALL
        HAVING count(*) >= 30
    """
    expected = []
    for month, rows in to_tuples(query_valid_trips(dataset, metered_trips_sql)):
        features = np.array(rows)[:, :3]
        fares = np.array(rows)[:, 3]
        coefficients = np.linalg.lstsq(features, fares)[0]
        rmse = float(np.sqrt(np.mean((features @ coefficients - fares) ** 2)))
        expected.append((month, len(rows), *coefficients.tolist(), rmse))
    assert_same_rows(queries.tariff_fit(spark, dataset), expected)


def test_tariff_is_null_for_rank_deficient_features(spark):
    def make_month_trips(month: int, distance_fn) -> list[dict]:
        start = f"2024-0{month}-05"
        return [
            make_trip(
                start,
                mins,
                trip_distance=distance_fn(mins),
                fare_amount=3 + 2 * distance_fn(mins) + mins / 2,
            )
            for mins in range(1, 31)
        ]

    full_rank = make_month_trips(1, lambda minutes: 1.0 + minutes % 7)
    constant = make_month_trips(2, lambda minutes: 0.1)
    collinear = make_month_trips(3, lambda minutes: 0.1 * minutes + 0.3)
    too_few_trips = make_month_trips(4, lambda minutes: 1.0 + minutes % 7)[1:]
    trips = make_silver_df(spark, full_rank + constant + collinear + too_few_trips)
    exact_fit, *singular_fits = sorted(to_tuples(tariff.fit_tariffs(trips)))
    assert exact_fit[1:] == pytest.approx((30, 3.0, 2.0, 0.5, 0.0), abs=1e-6)
    assert [row[1:] for row in singular_fits] == [(30, None, None, None, None)] * 2


def test_forecast_covers_every_zone_and_day(spark, awkward_dir):
    pickup_count_template = """(
        SELECT count(*) FROM trips
        WHERE pickup_location_id = LocationID AND pickup_datetime::DATE = {}
    )"""
    expected_sql = f"""
        SELECT
            LocationID,
            DATE '2024-02-01' + days,
            {pickup_count_template.format("DATE '2024-02-01' + days")},
            {pickup_count_template.format("DATE '2024-01-25' + days % 7")}
        FROM taxi_zone_lookup, (SELECT range::INTEGER AS days FROM range(28))
    """
    rows = to_tuples(queries.zone_demand_forecast(spark, awkward_dir))
    assert_same_rows(
        [row[:-1] for row in rows], query_valid_trips(awkward_dir, expected_sql)
    )
    assert all(0 <= row[-1] < INF for row in rows)


def test_forecast_outperforms_seasonal_naive_baseline_without_lookahead(
    spark, sample_dir
):
    forecast = queries.zone_demand_forecast(spark, sample_dir)
    forecast_pdf = to_pandas(forecast)
    sse, baseline_sse = (
        ((forecast_pdf[prediction_col] - forecast_pdf["actual_trips"]) ** 2).sum()
        for prediction_col in ("forecast_trips", "naive_trips")
    )
    assert sse <= 0.9 * baseline_sse

    train_df = read_trips(spark, sample_dir).where(BEFORE_CUTOFF_FILTER)
    zones = read_zones(spark, sample_dir)
    train_only_forecast = zone_demand.forecast_pickups(
        train_df, zones, date(2024, 2, 1), 28
    )
    assert_same_rows(
        train_only_forecast.drop("actual_trips"), forecast.drop("actual_trips")
    )


def test_every_zone_is_assigned_to_nearest_centroid(spark, dataset):
    pickup_hours_sql = (
        "SELECT pickup_location_id AS zone, hour(pickup_datetime) AS hour FROM trips"
    )
    pickups = query_valid_trips(dataset, pickup_hours_sql).to_pandas()
    counts = pd.crosstab(pickups["zone"], pickups["hour"])
    counts = counts[counts.sum(axis=1) >= 50]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    assignments = to_pandas(queries.zone_demand_clusters(spark, dataset)).sort_values(
        "pickup_location_id"
    )
    assert (
        dict(zip(assignments["pickup_location_id"], assignments["trips"]))
        == counts.sum(axis=1).to_dict()
    )
    min_zone_ids = assignments.groupby("cluster_id")["pickup_location_id"].min()
    assert len(min_zone_ids) == 4 and list(min_zone_ids) == list(min_zone_ids.index)

    cluster_indices = min_zone_ids.index.get_indexer(assignments["cluster_id"])
    centroids = np.array(
        [profiles[cluster_indices == i].mean(axis=0) for i in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(cluster_indices)), cluster_indices]
    assert assignments["distance"].to_numpy() == pytest.approx(assigned_distances)
    assert assigned_distances == pytest.approx(distances.min(axis=1))
    assert (assigned_distances**2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("rhythms", [1, 2])
def test_cluster_count_does_not_exceed_distinct_hourly_profiles(spark, rhythms):
    rows = [
        make_trip(f"2024-01-05 0{zone % rhythms}:00", pickup_location_id=zone)
        for zone in range(5)
    ]
    actual = zone_demand.cluster_hourly_profiles(
        make_silver_df(spark, rows * 50), clusters=4
    )
    assert_same_rows(actual, [(zone, 50, zone % rhythms, 0.0) for zone in range(5)])


def test_injected_anomalies_are_flagged_with_expected_reason(spark, zones):
    rng = random.Random(5)
    start = datetime(2024, 1, 10, 8)

    def make_random_trip(vendor_id: int = 0, **overrides) -> dict:
        miles = rng.uniform(1.8, 2.6)
        fare = overrides.get("fare_amount", 4 + 3 * miles)
        tip = overrides.get("tip_amount", fare * rng.uniform(0.1, 0.3))
        defaults = {"minutes": miles * rng.uniform(4, 6), "trip_distance": miles}
        amounts = {
            "fare_amount": fare,
            "tip_amount": tip,
            "total_amount": fare + tip + 1,
        }
        pickup = start + timedelta(minutes=rng.randrange(60))
        return make_trip(pickup, vendor_id=vendor_id, **defaults | amounts | overrides)

    cases = [
        ("distance_for_route", {"trip_distance": 90.0}),
        ("duration_for_distance", {"minutes": 600}),
        ("overcharge", {"fare_amount": 110.0}),
        ("fare_for_trip", {"fare_amount": 3.0}),
        ("surcharges", {"total_amount": 95.0}),
        ("surcharges", {"total_amount": NAN}),
        ("tip_for_fare", {"tip_amount": 200.0}),
    ]
    outliers = [
        make_random_trip(vendor_id, **overrides)
        for vendor_id, (_, overrides) in enumerate(cases, start=1)
    ]
    trips = make_silver_df(spark, [make_random_trip() for _ in range(300)] + outliers)
    scored = anomalies.score_trips(trips, zones, anomalies.fit_baselines(trips, zones))
    expected = [
        (vendor_id, reason) for vendor_id, (reason, _) in enumerate(cases, start=1)
    ]
    assert_same_rows(scored.where("is_anomaly").select("vendor_id", "reason"), expected)


def test_flags_most_standard_fares_inflated_by_50_percent(spark, sample_dir):
    is_inflated = (col("rate_code_id") == 1) & (pmod(F.hash("trip_id"), lit(25)) == 0)
    overcharge = when(is_inflated, col("fare_amount") / 2).otherwise(0)
    amounts = {name: col(name) + overcharge for name in ("fare_amount", "total_amount")}
    trips = read_trips(spark, sample_dir).withColumns(amounts)
    zones = read_zones(spark, sample_dir)
    scored = anomalies.score_trips(trips, zones, anomalies.fit_baselines(trips, zones))
    anomaly_rates = dict(
        to_tuples(scored.groupBy(is_inflated).agg(avg(col("is_anomaly").cast("int"))))
    )
    assert anomaly_rates[True] > 0.8 and anomaly_rates[False] < 0.02


def test_every_trip_gets_one_finite_anomaly_score(spark, dataset):
    scored = to_pandas(queries.trip_anomaly_scores(spark, dataset))
    assert [(len(scored),)] == to_tuples(
        query_valid_trips(dataset, "SELECT count(*) FROM trips")
    )
    assert scored["anomaly_score"].between(0, INF, inclusive="left").all()


def test_flags_implausible_trips_with_few_false_positives(spark, sample_dir):
    is_implausible = (col("trip_distance") > 500) | (
        col("trip_duration_minutes") > 12 * 60
    )
    scored = queries.trip_anomaly_scores(spark, sample_dir)
    anomaly_rates = dict(
        to_tuples(
            scored.groupBy(is_implausible).agg(avg(col("is_anomaly").cast("int")))
        )
    )
    assert anomaly_rates[True] > 0.95 and anomaly_rates[False] < 0.02

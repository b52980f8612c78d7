"""Report entry points, each run against a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.labels import CARD_PAYMENT
from flagfall.plans import dimensions
from flagfall.plans.facts import fact_from_bronze, overwrite_fact
from flagfall.plans.views import read_trips, read_zones
from flagfall.reports import demand, fleet, revenue, sketches, star
from flagfall.sources import datasets
from flagfall.sources.tables import FACT_LAYOUT, create_scratch_table


def daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trips, passengers, miles and revenue by day and taxi type."""
    return revenue.revenue_by_day(read_trips(spark, sf_dir))


def calendar_revenue_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up trip counts and revenue by month, quarter and year, with a grand total."""
    return revenue.revenue_by_calendar_period(read_trips(spark, sf_dir))


def borough_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trip counts and revenue by borough pair for weekdays and weekends."""
    return revenue.revenue_by_borough_pair(
        read_trips(spark, sf_dir), read_zones(spark, sf_dir)
    )


def payment_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly trip share and revenue for each payment method."""
    return revenue.revenue_by_payment_method(read_trips(spark, sf_dir))


def rate_type_yield(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the average fare per trip, mile and minute for each rate type."""
    return revenue.revenue_by_rate_type(read_trips(spark, sf_dir))


def trip_bin_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a cube of trip counts and revenue over the four bin columns."""
    return revenue.revenue_by_bins(read_trips(spark, sf_dir))


def card_tipping_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize card tips by distance bin and time of day."""
    return revenue.summarize_card_tips(read_trips(spark, sf_dir))


def fact_date_range_scan(
    spark: SparkSession,
    sf_dir: str,
    first: date = date(2023, 12, 25),
    last: date = date(2023, 12, 31),
    payment_id: int = CARD_PAYMENT,
) -> DataFrame:
    """Write the full fact table, then run a drill-down on only the requested date partitions."""
    fact_table = create_scratch_table(spark, "fact", FACT_LAYOUT)
    overwrite_fact(fact_table, datasets.bronze(spark, sf_dir))
    return revenue.drill_down(fact_table, first, last, payment_id)


def dim_date_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every row of the date dimension with its pickup and dropoff counts."""
    fact = fact_from_bronze(datasets.bronze(spark, sf_dir))
    return star.add_pickup_dropoff_counts(
        fact, dimensions.date_dimension(spark), "date_id"
    )


def dim_time_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every row of the time dimension with its pickup and dropoff counts."""
    fact = fact_from_bronze(datasets.bronze(spark, sf_dir))
    return star.add_pickup_dropoff_counts(
        fact, dimensions.time_dimension(spark), "time_id"
    )


def dim_taxi_types_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every row of the taxi type dimension with its trip count and revenue."""
    fact = fact_from_bronze(datasets.bronze(spark, sf_dir))
    return star.revenue_by_fleet(fact, dimensions.taxi_type_dimension(spark))


def weekday_hour_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute average demand for each hour of the week."""
    return demand.demand_by_hour_of_week(read_trips(spark, sf_dir))


def top_pickup_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten busiest pickup zones per month and taxi type."""
    return demand.rank_busiest_zones(
        read_trips(spark, sf_dir), read_zones(spark, sf_dir)
    )


def zone_fleet_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare yellow and green taxi service in each zone."""
    return demand.compute_fleet_shares(
        read_trips(spark, sf_dir), read_zones(spark, sf_dir)
    )


def airport_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count trips to and from each airport by hour of day."""
    return demand.count_airport_trips(
        read_trips(spark, sf_dir), read_zones(spark, sf_dir)
    )


def zone_monthly_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute month-over-month growth and year-to-date trips for each pickup zone."""
    return demand.compute_monthly_growth(read_trips(spark, sf_dir))


def rolling_zone_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily demand per zone with 7-day and 28-day moving averages."""
    return demand.compute_moving_averages(read_trips(spark, sf_dir))


def demand_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect hours in which a zone's demand far exceeds its baseline from recent weeks."""
    return demand.detect_spikes(read_trips(spark, sf_dir))


def route_travel_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute trip count, mean fare and exact travel-time percentiles for each zone pair."""
    return fleet.build_travel_matrix(
        read_trips(spark, sf_dir), read_zones(spark, sf_dir)
    )


def borough_hourly_speed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean taxi speed by borough and hour of day as a measure of congestion."""
    return fleet.compute_hourly_speeds(
        read_trips(spark, sf_dir), read_zones(spark, sf_dir)
    )


def zone_net_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each zone's net taxi flow over the day to show surpluses and shortages."""
    return fleet.compute_net_flows(read_trips(spark, sf_dir))


def peak_concurrent_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day as a measure of required fleet size."""
    return fleet.compute_peak_concurrency(read_trips(spark, sf_dir))


def occupied_time_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute occupied taxi minutes for each clock hour."""
    return fleet.compute_occupied_time(read_trips(spark, sf_dir))


def next_pickup_wait(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the wait time between a dropoff and the next pickup in the same zone."""
    return fleet.compute_waits_after_dropoff(read_trips(spark, sf_dir))


def poolable_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the trips per zone that could have been pooled."""
    return fleet.compute_pooling_potential(read_trips(spark, sf_dir))


def approx_trip_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly quantiles of fare, distance and duration."""
    return sketches.estimate_quantiles(read_trips(spark, sf_dir))


def approx_distinct_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct trip counts per month, per taxi type and in total."""
    return sketches.estimate_distinct_trips(read_trips(spark, sf_dir))


def approx_active_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily route sketches, then use them to estimate distinct routes per day and week."""
    summary_table = create_scratch_table(
        spark, "route-summaries", sketches.ROUTE_SUMMARY_LAYOUT
    )
    summary_table.overwrite(
        sketches.build_daily_route_sketches(read_trips(spark, sf_dir))
    )
    return sketches.estimate_active_routes(summary_table.read())


def approx_heavy_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the heavy-hitter routes for each taxi type by estimated trip share."""
    return sketches.find_heavy_hitter_routes(read_trips(spark, sf_dir))

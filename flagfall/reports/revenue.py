"""Revenue reports. Sums and means ignore null, NaN and infinite amounts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    grouping,
    try_divide,
    try_sum,
    when,
)

from flagfall.functions import labels
from flagfall.functions.bins import BIN_COLUMNS, trip_bins
from flagfall.functions.numbers import finite_sum, is_finite, share_of_group_total
from flagfall.functions.times import hour_of, pickup_date, pickup_month
from flagfall.plans.dimensions import (
    time_dimension,
    with_date_attributes,
    with_zone_attributes,
)
from flagfall.schemas import ROUTE_COLUMNS
from flagfall.sources.tables import Table


def _revenue_aggs() -> list[Column]:
    return [count("*").alias("trips"), finite_sum("total_amount").alias("revenue")]


def _subtotal_aggs() -> list[Column]:
    return [F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")]


def revenue_by_day(trips: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, miles and revenue by pickup date and taxi type."""
    return trips.groupBy(pickup_date(), "taxi_type").agg(
        count("*").alias("trips"),
        try_sum("passenger_count").alias("passengers"),
        finite_sum("trip_distance").alias("miles"),
        finite_sum("fare_amount").alias("fares"),
        finite_sum("tip_amount").alias("tips"),
        finite_sum("total_amount").alias("revenue"),
        avg("trip_duration_minutes").alias("avg_minutes"),
    )


def revenue_by_calendar_period(trips: DataFrame) -> DataFrame:
    """Roll up trips and revenue by month, quarter, year and grand total, labelled by ``grain``.

    Dates outside the date dimension form a group with null keys at each grain.
    """
    grain = (
        when(grouping("year") == 1, "total")
        .when(grouping("quarter") == 1, "year")
        .when(grouping("month") == 1, "quarter")
        .otherwise("month")
    )
    levels = ("year", "quarter", "month")
    return (
        with_date_attributes(
            trips.groupBy(pickup_date()).agg(*_revenue_aggs()), *levels
        )
        .rollup(*levels)
        .agg(grain.alias("grain"), *_subtotal_aggs())
        .select("grain", *levels, "trips", "revenue")
    )


def revenue_by_borough_pair(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip counts and revenue by borough pair for weekdays and weekends."""
    routes = (
        with_date_attributes(
            trips.withColumn("pickup_date", pickup_date()), "day_category"
        )
        .groupBy(*ROUTE_COLUMNS, "day_category")
        .agg(*_revenue_aggs())
    )
    routes = with_zone_attributes(
        routes, zones, "pickup_location_id", pickup_borough="borough"
    )
    routes = with_zone_attributes(
        routes, zones, "dropoff_location_id", dropoff_borough="borough"
    )
    return (
        routes.groupBy("pickup_borough", "dropoff_borough", "day_category")
        .agg(*_subtotal_aggs())
        .withColumn(
            "share_of_origin",
            share_of_group_total("trips", "pickup_borough", "day_category"),
        )
    )


def revenue_by_payment_method(trips: DataFrame) -> DataFrame:
    """Compute monthly trip count, trip share and revenue for each payment method."""
    return (
        trips.groupBy(pickup_month(), "payment_type")
        .agg(*_revenue_aggs())
        .groupBy(
            "pickup_month",
            labels.payment_method("payment_type").alias("payment_method"),
        )
        .agg(*_subtotal_aggs())
        .withColumn("trip_share", share_of_group_total("trips", "pickup_month"))
        .select("pickup_month", "payment_method", "trips", "trip_share", "revenue")
    )


def revenue_by_rate_type(trips: DataFrame) -> DataFrame:
    """Compute the average fare per trip, mile and minute by taxi type and rate type."""
    total_fare = F.sum("fare_amount")
    return (
        trips.where(is_finite("fare_amount") & is_finite("trip_distance"))
        .groupBy("taxi_type", labels.rate_type("rate_code_id").alias("rate_type"))
        .agg(
            count("*").alias("trips"),
            (total_fare / count("*")).alias("avg_fare"),
            try_divide(total_fare, F.sum("trip_distance")).alias("fare_per_mile"),
            try_divide(total_fare, F.sum("trip_duration_minutes")).alias(
                "fare_per_minute"
            ),
        )
    )


def revenue_by_bins(trips: DataFrame) -> DataFrame:
    """Build a cube of trip counts and revenue over the bins, with subtotals labelled ``all``.

    The cube expands its input 16x, so trips are pre-aggregated to the 108 bin combinations.
    """
    bin_totals = trips.groupBy(*trip_bins()).agg(*_revenue_aggs())
    return (
        bin_totals.cube(*BIN_COLUMNS)
        .agg(*_subtotal_aggs())
        .fillna("all", list(BIN_COLUMNS))
    )


def summarize_card_tips(trips: DataFrame) -> DataFrame:
    """Summarize card tips by distance bin and time of day.

    Only card payments are included because cash tips are not recorded. Bins are computed from the
    trip columns, since joining the metrics table on a non-unique trip ID would duplicate rows.
    """
    tip = col("tip_amount")
    fare = col("fare_amount")
    is_card_payment = col("payment_type") == labels.CARD_PAYMENT
    return (
        trips.where(is_card_payment & is_finite(fare) & is_finite(tip) & (tip >= 0))
        .select(*trip_bins(), hour_of("pickup_datetime"), tip, fare)
        .join(broadcast(time_dimension(trips.sparkSession)), "hour")
        .groupBy("distance_bin", "time_of_day_category")
        .agg(
            count("*").alias("trips"),
            (count_if(tip > 0) / count("*")).alias("tipped_share"),
            avg(tip).alias("avg_tip"),
            (F.sum(tip) / F.sum(fare)).alias("tip_ratio"),
        )
    )


def drill_down(fact_table: Table, start: date, end: date, payment_id: int) -> DataFrame:
    """Aggregate trip counts and revenue by day and pickup zone for one payment type.

    Reads only the date partitions from ``start`` to ``end``, inclusive.
    """
    dates = [
        (start + timedelta(offset)).isoformat()
        for offset in range((end - start).days + 1)
    ]
    return (
        fact_table.read_partitions(dates)
        .where(
            col("pickup_date").between(start, end) & (col("payment_id") == payment_id)
        )
        .groupBy("pickup_date", "pickup_location_id")
        .agg(*_revenue_aggs())
    )

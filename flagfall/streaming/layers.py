"""Streaming jobs for the bronze, silver and gold tables, which the batch jobs also write."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from flagfall.operators import standardize
from flagfall.operators.regroup import RepartitionMode
from flagfall.plans.facts import fact_from_bronze, metrics_of
from flagfall.plans.ingest import get_quarantine_table
from flagfall.plans.silver import (
    find_existing_trips,
    repartition_and_add_trip_ids,
    deduplicate_trips,
    exclude_existing_trips,
    repartition_valid_trips,
)
from flagfall.session import run_concurrently
from flagfall.sources.scratch import persisted
from flagfall.sources.storage import Location
from flagfall.sources.tables import Table
from flagfall.streaming.runner import batch_sink


def stream_to_bronze(
    raw_streams: Mapping[str, DataFrame], bronze: Table, checkpoint: Location
) -> DataStreamWriter:
    """Standardize raw streams with differing schemas into bronze and quarantine dropped rows."""

    def write_batch(batch_df: DataFrame, token: str) -> None:
        with persisted(batch_df):
            trips_df = standardize.select_bronze_rows(batch_df)
            dropped_df = standardize.select_dropped_rows(batch_df)
            run_concurrently(
                bronze.spark,
                lambda: bronze.append_once(trips_df, token),
                lambda: get_quarantine_table(bronze).append_once(dropped_df, token),
            )

    return batch_sink(
        standardize.convert(standardize.align_and_union(raw_streams)),
        write_batch,
        checkpoint,
    )


def feed_silver(
    bronze_stream: DataFrame, silver: Table, checkpoint: Location
) -> DataStreamWriter:
    """Append trips to silver, deduplicating across batches no matter how late duplicates arrive."""

    def write_batch(batch_df: DataFrame, token: str) -> None:
        with (
            persisted(deduplicate_trips(batch_df).drop("trip_id")) as trips_df,
            persisted(find_existing_trips(silver, trips_df)) as existing_df,
        ):
            silver.append_once(
                repartition_and_add_trip_ids(
                    exclude_existing_trips(trips_df, existing_df)
                ),
                token,
                RepartitionMode.NEVER,
            )

    return batch_sink(bronze_stream, write_batch, checkpoint)


def feed_gold(
    bronze_stream: DataFrame, fact: Table, checkpoint: Location, metrics: Table
) -> DataStreamWriter:
    """Append every trip to the fact and metrics tables. A restart completes any missing write."""

    def write_batch(batch_df: DataFrame, token: str) -> None:
        # Rereading the batch's files is cheaper than caching and shuffling rows with IDs.
        fact_df = fact_from_bronze(repartition_valid_trips(batch_df))
        run_concurrently(
            fact.spark,
            lambda: fact.append_once(fact_df, token, RepartitionMode.NEVER),
            lambda: metrics.append_once(metrics_of(fact_from_bronze(batch_df)), token),
        )

    return batch_sink(bronze_stream, write_batch, checkpoint)

"""Raise an alert when both a charge and its refund have arrived, in either order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flagfall.functions.keys import null_safe_join_condition
from flagfall.functions.rules import REVERSAL_JOIN_KEYS, is_charge, is_reversal
from flagfall.functions.times import pickup_date, pickup_month
from flagfall.operators.regroup import RepartitionMode
from flagfall.schemas import BRONZE
from flagfall.sources.scratch import persisted
from flagfall.sources.storage import Location
from flagfall.sources.tables import TableLayout, Table
from flagfall.streaming.runner import batch_sink

_ENTRY_SCHEMA = StructType(
    [BRONZE[name] for name in (*REVERSAL_JOIN_KEYS, "fare_amount")]
)

ALERTS_LAYOUT = TableLayout(_ENTRY_SCHEMA, "pickup_month", pickup_month)

# Sort by fare so that scans for the few refunds can skip Parquet pages containing only charges.
_ENTRIES_LAYOUT = TableLayout(
    _ENTRY_SCHEMA, "pickup_date", pickup_date, ["fare_amount"]
)


def alert_on_reversals(
    bronze_stream: DataFrame, alerts: Table, checkpoint: Location
) -> DataStreamWriter:
    """Write one alert per refunded charge, with the charge's positive fare.

    A charge and its refund can arrive arbitrarily far apart, so a stream-stream join would need
    unbounded state. Instead, both are logged to a table next to ``alerts``. Each batch checks its
    date partitions for unmatched refunds, and only partitions that have any are scanned for charges.
    """
    entries = alerts.beside("entries", _ENTRIES_LAYOUT)

    def write_batch(batch_df: DataFrame, token: str) -> None:
        with persisted(batch_df):
            entries.append_once(batch_df, token)
            entries_df = entries.read_partitions(entries.partitions_of(batch_df))
            existing_alerts_df = alerts.read_partitions(alerts.partitions_of(batch_df))
        fare = col("fare_amount")
        refunds_df = (
            entries_df.where(fare < 0).withColumn("fare_amount", -fare).distinct()
        )
        join_condition = null_safe_join_condition(
            "charge", "refund", _ENTRY_SCHEMA.names
        )
        # Cache the unmatched refunds so Spark knows their size before it would shuffle the charges.
        with persisted(refunds_df.subtract(existing_alerts_df)) as unmatched_df:
            candidates_df = entries.read_partitions(entries.partitions_of(unmatched_df))
            charges_df = candidates_df.where(fare > 0).alias("charge")
            refunded_df = charges_df.join(
                unmatched_df.alias("refund"), join_condition, "left_semi"
            )
            alerts.append_once(refunded_df.distinct(), token, RepartitionMode.BY_BYTES)

    entry_stream = bronze_stream.where(is_charge() | is_reversal()).select(
        *_ENTRY_SCHEMA.names
    )
    return batch_sink(entry_stream, write_batch, checkpoint)

"""Load the zone lookup from CSV lines, and merge revised zones into the location dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from flagfall.plans.dimensions import location_dimension
from flagfall.schemas import CSV_LINES, ZONE_LOOKUP
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import TableLayout, Table
from flagfall.sources.zone_csv import parse_zone_lines

LOOKUP_LAYOUT = TableLayout(ZONE_LOOKUP)

_ATTRIBUTES = ("borough", "zone", "service_zone")


def get_rejected_lines_table(table: Table) -> Table:
    """Return the quarantine table for malformed lines from the latest CSV load into ``table``."""
    return table.beside("rejected_lines", TableLayout(CSV_LINES))


def _quarantine_malformed_lines(parsed: DataFrame, target: Table) -> DataFrame:
    """Write malformed lines to the quarantine table of ``target`` and return the valid lines."""
    rejected = parsed.where(col("status") == "rejected")
    get_rejected_lines_table(target).overwrite(rejected.select(*CSV_LINES.names))
    return parsed.where(col("status") == "loaded")


def _deduplicate_zones(valid_lines: DataFrame) -> DataFrame:
    latest_record = max_by(struct(*ZONE_LOOKUP.names), "line_no").alias("record")
    return valid_lines.groupBy("LocationID").agg(latest_record).select("record.*")


def load_lookup(
    lines: DataFrame, lookup: Table, keep_repeats: bool = False
) -> DataFrame:
    """Overwrite ``lookup`` with the valid lines, and return every line with its status.

    Lines are deduplicated by id, keeping the last, because duplicate keys would fan out trips
    joined to the lookup. Set ``keep_repeats`` to skip deduplication.
    """
    parsed = parse_zone_lines(lines)
    valid_lines = _quarantine_malformed_lines(parsed, lookup)
    lookup.overwrite(
        valid_lines.select(*ZONE_LOOKUP.names)
        if keep_repeats
        else _deduplicate_zones(valid_lines)
    )
    return parsed


def merge_zones(lines: DataFrame, dimension: Table) -> DataFrame:
    """Upsert the valid lines into the stored dimension, keeping the last line for each id.

    Returns the merged dimension, with an ``outcome`` for each zone: ``inserted``,
    ``updated`` or ``unchanged``.
    """
    latest = _deduplicate_zones(
        _quarantine_malformed_lines(parse_zone_lines(lines), dimension)
    )
    attributes = struct(*_ATTRIBUTES)
    stored = dimension.read_or_empty().select("location_id", attributes.alias("old"))
    updates = location_dimension(latest).select("location_id", attributes.alias("new"))
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    # Materialize the result so it stays readable after the dimension is overwritten.
    merged = materialize(
        stored.join(updates, "location_id", "full")
        .withColumn("final", coalesce(new, old))
        .select("location_id", "final.*", outcome.alias("outcome")),
        "merged-zones",
    )
    dimension.overwrite(merged.drop("outcome"))
    return merged

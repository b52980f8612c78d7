"""Bronze table maintenance. Each job writes only the affected pickup date partitions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    map_entries,
    try_element_at,
)

from flagfall.functions.keys import row_hash
from flagfall.functions.numbers import finite
from flagfall.functions.times import pickup_date
from flagfall.operators import standardize
from flagfall.operators.regroup import RepartitionMode, regrouped
from flagfall.operators.sizing import apply_in_sized_partitions
from flagfall.plans.ingest import new_load_token, get_quarantine_table, read_files
from flagfall.schemas import (
    BRONZE,
    DOUBLE,
    SOURCE_TO_BRONZE_COLUMNS,
    SLICE_COLUMNS,
    STRING,
    TRIP_FIELDS,
    build_schema,
)
from flagfall.session import run_concurrently
from flagfall.sources.landing import LandingFolder
from flagfall.sources.scratch import scratch_scope, materialize
from flagfall.sources.tables import TableLayout, Table, no_rows


def get_distinct_slices(rows: DataFrame) -> DataFrame:
    """Return the distinct slices in ``rows``, materialized so that Spark knows their size."""
    return materialize(rows.select(*SLICE_COLUMNS).distinct(), "slices")


def filter_by_slices(stored: DataFrame, slices: DataFrame) -> DataFrame:
    """Filter stored rows to the given slices. Footer statistics prune files from other months."""
    years, months = slices.agg(collect_set("year"), collect_set("month")).first()
    candidates = stored.where(col("year").isin(years) & col("month").isin(months))
    return candidates.join(slices, list(SLICE_COLUMNS), "left_semi")


@scratch_scope()
def replace_slices(
    bronze: Table,
    new_rows: DataFrame,
    before_change: Callable[[set[str]], None] | None = None,
) -> None:
    """Idempotently replace every stored slice that appears in ``new_rows``.

    Bronze is partitioned by pickup date, but a slice also contains late and misdated trips. The
    partitions with rows to delete are therefore looked up in the data and rewritten, without
    shuffling their retained rows. Other partitions only have a file appended. ``before_change``
    is called with both the rewritten and the appended partitions.
    """
    bronze.recover()
    new_rows = materialize(new_rows, "delivery")
    slices = get_distinct_slices(new_rows)
    partitions_to_rewrite = bronze.partitions_of(
        filter_by_slices(bronze.read_or_empty(), slices)
    )
    if before_change:
        before_change(partitions_to_rewrite | bronze.partitions_of(new_rows))
    in_rewritten_partition = bronze.falls_into(partitions_to_rewrite)
    retained_rows = bronze.read_by_day(partitions_to_rewrite).join(
        slices, list(SLICE_COLUMNS), "left_anti"
    )
    rewritten = retained_rows.unionByName(
        regrouped(new_rows.where(in_rewritten_partition), pickup_date())
    )
    run_concurrently(
        bronze.spark,
        lambda: bronze.replace_partitions(
            rewritten, RepartitionMode.NEVER, partitions_to_rewrite
        ),
        lambda: bronze.append(new_rows.where(~in_rewritten_partition)),
    )


def reload_files(landing: LandingFolder, pattern: str, bronze: Table) -> DataFrame:
    """Reload the matching landed files, replacing their slices, and return a report row for each.

    The pattern must cover all files of those slices, as their other rows are removed.
    """
    load = read_files(landing, materialize(landing.find(pattern), "listing"))
    replace_slices(bronze, load.trips)
    load.account(bronze, new_load_token())
    return load.report


def _group_identical_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def count_copies(bronze_rows: DataFrame) -> DataFrame:
    """Return each distinct bronze row with its occurrence count in ``copies``."""
    keys = [field.name for field in BRONZE if field.dataType != DOUBLE]
    return apply_in_sized_partitions(
        _group_identical_rows, keys, bronze_rows.select(*BRONZE.names)
    )


def deduplicate_bronze(bronze: Table) -> DataFrame:
    """Rewrite the partitions that contain exact duplicates, keeping one copy of each row.

    Those partitions are identified by row hash, and only their rows are compared in full.
    Returns every row of the deduplicated table with its original number of ``copies``.
    """
    bronze.recover()
    stored = bronze.read_with_partition()
    hashed = stored.select("pickup_date", row_hash(BRONZE.names).alias("hash"))
    duplicate_hashes = apply_in_sized_partitions(
        _group_identical_rows, ["hash"], hashed
    ).where("copies > 1")
    affected_partitions = bronze.partitions_of(
        duplicate_hashes.select(col("pickup_date").alias("pickup_datetime"))
    )
    deduplicated = materialize(
        count_copies(bronze.read_partitions(affected_partitions)), "distinct-rows"
    )
    bronze.replace_partitions(deduplicated.drop("copies"), RepartitionMode.BY_BYTES)
    unaffected_rows = bronze.read().where(~bronze.falls_into(affected_partitions))
    return deduplicated.union(unaffected_rows.withColumn("copies", lit(1)))


def repair_dropped_rows(dropped: DataFrame) -> DataFrame:
    """Convert recoverable quarantined rows to bronze rows by setting infinite integers to null.

    Rows whose file path has no partition values cannot be assigned a slice and are excluded.
    """

    def extract_raw_value(field: str) -> Column:
        """Return the last source column that maps to ``field``, as a regular load does."""
        source_columns = [
            name
            for name in SOURCE_TO_BRONZE_COLUMNS
            if SOURCE_TO_BRONZE_COLUMNS[name] == field
        ]
        entries = F.filter(
            map_entries("raw_values"), lambda entry: entry.key.isin(source_columns)
        )
        return try_element_at(entries, lit(-1)).value.alias(field)

    raw = dropped.select("file_path", *map(extract_raw_value, TRIP_FIELDS.names))
    finite_values = {field: finite(field) for field in standardize.INTEGER_FIELDS}
    repaired = standardize.align_schema(raw, "mended").withColumns(finite_values)
    return standardize.select_bronze_rows(standardize.convert(repaired))


def get_repair_log_table(bronze: Table) -> Table:
    """Return the table that logs which quarantine files were repaired, and in which run."""
    return bronze.beside(
        "mended", TableLayout(build_schema(file_name=STRING, run=STRING))
    )


def load_repaired_rows(bronze: Table) -> DataFrame:
    """Append recoverable quarantined rows to ``bronze`` and return the appended rows.

    The quarantine is left unchanged, and each of its files is repaired once. A run logs its files
    first, so that if it is interrupted, the next run resumes with the same files.
    """
    repair_log = get_repair_log_table(bronze)
    finished_dir = repair_log.location / "_finished"
    run_id = f"mend-{len(finished_dir.children()) + 1}"
    if not get_quarantine_table(bronze).exists():
        return no_rows(bronze.spark, BRONZE)
    dropped = (
        get_quarantine_table(bronze)
        .read_with_partition()
        .select("*", "_metadata.file_name")
    )
    pending_files = dropped.select("file_name").subtract(
        repair_log.read_or_empty().select("file_name")
    )
    repair_log.append_once(pending_files.withColumn("run", lit(run_id)), run_id)
    repaired = repair_dropped_rows(
        dropped.join(
            repair_log.read().where(col("run") == run_id), "file_name", "left_semi"
        )
    )
    bronze.append_once(repaired, run_id)
    (finished_dir / run_id).touch()
    return repaired

"""Load every landed file exactly once, even across reruns and interruptions.

Loads are numbered sequentially, and each has three idempotent steps:

1. ``begin`` persists the load's file list, so that a restart processes the same files.
2. ``write`` appends their rows to bronze with an idempotency token derived from the load number.
3. ``finish`` records each file's status. Only then does the load number advance.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flagfall.plans.ingest import FILE_REPORT, get_file_report_table, read_files
from flagfall.schemas import LONG, SLICE_COLUMNS, STRING, extend_schema, build_schema
from flagfall.sources.landing import PARQUET_FILES_GLOB, LandingFolder
from flagfall.sources.storage import Location
from flagfall.sources.tables import TableLayout, Table

_FILE_LIST_LAYOUT = TableLayout(build_schema(file_path=STRING, size=LONG))


def get_ledger_table(bronze: Table) -> Table:
    """Return the ledger of incremental loads: one report row per file and load that opened it."""
    return bronze.beside(
        "ledger", TableLayout(extend_schema(FILE_REPORT, load_no=LONG))
    )


def read_reconciled_ledger(bronze: Table) -> DataFrame:
    """Read the ledger and reconcile it with a bronze table populated only by incremental loads.

    Raises ``ValueError`` if any slice's stored row count differs from the count in the ledger.
    """
    ledger = get_ledger_table(bronze).read()
    stored = bronze.read().select(*SLICE_COLUMNS, lit(1).alias("surplus"))
    deltas_by_slice = stored.union(
        ledger.select(*SLICE_COLUMNS, -col("rows_loaded"))
    ).groupBy(*SLICE_COLUMNS)
    if (
        mismatches := deltas_by_slice.agg(F.sum("surplus").alias("surplus"))
        .where("surplus != 0")
        .take(3)
    ):
        raise ValueError(
            f"{bronze.location.path} does not hold what its ledger says: {mismatches}"
        )
    return ledger


def _get_checkpoint_dir(bronze: Table, step: str) -> Location:
    """Return the directory with one entry per load that reached ``step``, named by load number."""
    return get_ledger_table(bronze).location / "_loads" / step


def has_incomplete_load(bronze: Table) -> bool:
    """Check whether a load started but did not finish, so bronze may contain a partial write."""
    return (
        _get_checkpoint_dir(bronze, "begun").children()
        != _get_checkpoint_dir(bronze, "finished").children()
    )


@dataclass(frozen=True)
class IncrementalIngest:
    """Incremental loads from one landing folder into one bronze table. Do not run concurrently.

    ``downstream`` is called with each load's bronze rows and token before it is marked finished.
    """

    landing: LandingFolder
    bronze: Table
    pattern: str = PARQUET_FILES_GLOB
    downstream: Callable[[DataFrame, str], None] | None = None

    def run(self) -> DataFrame:
        """Resume an interrupted load, or else run a new one, and return its file report."""
        load_no = self.begin()
        report = self.write(load_no)
        self.finish(load_no, report)
        return report

    def begin(self) -> int:
        """Persist the next load's file list, which may be empty, and return the load number."""
        load_no = len(_get_checkpoint_dir(self.bronze, "finished").children()) + 1
        start_marker = self._entry("begun", load_no)
        if not start_marker.exists():
            self._file_list(load_no).overwrite(self._new_files())
            start_marker.touch()
        return load_no

    def write(self, load_no: int) -> DataFrame:
        """Append the rows of a started load and return its file report."""
        load = read_files(self.landing, self._file_list(load_no).read())
        load.write(self.bronze, f"load-{load_no}")
        if self.downstream:
            self.downstream(load.trips, f"load-{load_no}")
        return load.report

    def finish(self, load_no: int, report: DataFrame) -> None:
        """Record a written load as complete."""
        entries = report.withColumn("load_no", lit(load_no).cast("long"))
        get_ledger_table(self.bronze).append_once(entries, f"load-{load_no}")
        self._entry("finished", load_no).touch()

    def _new_files(self) -> DataFrame:
        """Return files not processed by any kind of load, and unreadable ones whose size changed."""
        already_processed = [
            col("found.file_path") == col("seen.file_path"),
            (col("seen.status") != "unreadable")
            | (col("found.size") == col("seen.size")),
        ]
        landed_files = self.landing.find(self.pattern).alias("found")
        processed_files = (
            get_file_report_table(self.bronze).read_or_empty().alias("seen")
        )
        return landed_files.join(processed_files, already_processed, "left_anti")

    def _file_list(self, load_no: int) -> Table:
        return Table(self._entry("files", load_no), _FILE_LIST_LAYOUT)

    def _entry(self, step: str, load_no: int) -> Location:
        return _get_checkpoint_dir(self.bronze, step) / str(load_no)

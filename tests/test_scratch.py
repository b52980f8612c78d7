"""Scratch cleanup must delete only the scratch tables that are no longer needed."""

import pytest

from flagfall.plans import silver
from flagfall.session import run_concurrently
from flagfall.sources.scratch import scratch_scope, materialize, staged_result
from flagfall.sources.tables import Table
from tests.support import column, make_df, list_scratch_purposes, make_trip


def test_scratch_scope_deletes_only_its_own_tables(spark, shared):
    (shared / "foreign-folder").mkdir()
    earlier_df = materialize(spark.range(2), "earlier")
    with scratch_scope():
        materialize(earlier_df, "outer")
        with pytest.raises(OSError, match="stopped"), scratch_scope():
            run_concurrently(spark, lambda: materialize(earlier_df, "inner"))
            raise OSError("stopped")
        assert list_scratch_purposes(shared) == ["earlier", "foreign", "outer"]
    assert column(materialize(earlier_df, "later"), "id") == [0, 1]
    assert list_scratch_purposes(shared) == ["earlier", "foreign", "later"]


def test_staged_result_outlives_intermediate_tables(spark, shared):
    result_df = staged_result(
        spark, lambda: materialize(spark.range(3), "step").where("id > 0"), "result"
    )
    assert list_scratch_purposes(shared) == ["result"]
    assert column(result_df, "id") == [1, 2]


def test_merge_months_cleans_up_scratch_tables(spark, here, shared):
    table = Table(here / "silver", silver.MERGED_SILVER_LAYOUT)
    silver.merge_months(table, make_df(spark, [make_trip(month=1), make_trip(month=2)]))
    assert column(table, "month") == [2]
    assert list_scratch_purposes(shared) == []

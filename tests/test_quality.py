"""Data quality checks must return results even on tables too malformed for other jobs."""

from flagfall.plans.recipes import TABLE_SPECS
from flagfall.plans.silver import BATCH_COLUMNS, silver_trips
from flagfall.quality.bronze import compute_arrival_lag
from flagfall.quality.fares import compute_bin_drift
from flagfall.quality.layers import FOREIGN_KEYS, check_foreign_keys, count_key_values
from tests.support import assert_same_rows, make_df, make_trip

MIN_LONG = -(2**63)


def test_checks_handle_out_of_range_years_and_months(spark):
    trips_df = make_df(
        spark, [make_trip(year=MIN_LONG), make_trip(month=MIN_LONG), make_trip(month=3)]
    )
    assert_same_rows(
        compute_arrival_lag(trips_df).select("months_late"), [(None,), (None,), (2,)]
    )
    assert_same_rows(compute_bin_drift(silver_trips(trips_df, keep=BATCH_COLUMNS)), [])


def test_empty_fact_table_has_a_result_for_every_foreign_key(spark):
    tables = {
        name: make_df(spark, [], spec.layout.schema)
        for name, spec in TABLE_SPECS.items()
    }
    expected = [(key, 0, 0, 0, 0) for key in FOREIGN_KEYS]
    assert_same_rows(
        check_foreign_keys(count_key_values(tables["fct_trip"]), tables), expected
    )

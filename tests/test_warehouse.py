"""Tests for building, resuming and extending the warehouse, mostly through the CLI."""

import re
from pathlib import Path

import pytest

from flagfall.cli import main
from flagfall.plans.incremental_ingest import IncrementalIngest
from flagfall.plans.recipes import TABLE_SPECS
from flagfall.plans.restate import restate
from flagfall.plans.warehouse import (
    BuildError,
    Warehouse,
    build,
    extend,
    load_new_files,
)
from flagfall.plans.zones import get_rejected_lines_table
from flagfall.sources import datasets
from flagfall.sources.tables import Table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    assert_same_table,
    column,
    list_data_files,
    make_df,
    to_parquet_bytes,
    get_physical_plan,
    put_objects,
    run_named_statement,
    stopping_before,
    make_trip,
    to_tuples,
)


@pytest.fixture
def lookup(spark, awkward_dir):
    return datasets.zone_lookup(spark, awkward_dir)


def test_tables_built_from_stored_upstream_tables_match_reference_sql(
    spark, warehouse, lookup, awkward_dir
):
    warehouse.bronze.append(datasets.bronze(spark, awkward_dir))
    build(warehouse, make_df(spark, [make_trip("2001-01-01", payment_type=77)]), lookup)
    build(warehouse, warehouse.bronze, lookup)
    for name in TABLE_SPECS.keys() - {"dim_date", "dim_time", "dim_taxi_types"}:
        assert_same_table(
            warehouse.table(name).read(), run_named_statement(awkward_dir, name)
        )
    for name in ("dim_date", "dim_time"):
        expected = run_named_statement(awkward_dir, f"{name}_activity").drop_columns(
            ["pickups", "dropoffs"]
        )
        assert to_tuples(warehouse.table(name).read()) == sorted(to_tuples(expected))
    taxi_types_df = warehouse.table("dim_taxi_types").read()
    assert to_tuples(taxi_types_df) == [(1, "Green Taxi"), (2, "Yellow Taxi")]


def test_rebuilding_one_layer_leaves_the_other_untouched(spark, warehouse, lookup):
    root = Path(warehouse.root.path)
    two_trips_df = make_df(spark, [make_trip(), make_trip()])
    build(warehouse, make_df(spark, [make_trip()]), lookup)
    gold_files = list_data_files(root / "gold")
    assert set(build(warehouse, two_trips_df, lookup, "silver")) == {"sl_trip_data"}
    assert list_data_files(root / "gold") == gold_files

    silver_files = list_data_files(root / "silver")
    build(warehouse, make_df(spark, []), lookup, "gold")
    assert list_data_files(root / "silver") == silver_files
    assert warehouse.table("trip_metrics").read().count() == 2


def test_builds_single_table(spark, warehouse, lookup):
    assert build(warehouse, make_df(spark, []), lookup, "dim_time") == {"dim_time": 1}
    with pytest.raises(ValueError, match="neither a layer nor a table"):
        build(warehouse, make_df(spark, []), lookup, "platinum")


def test_resumed_build_skips_completed_tables(spark, warehouse, lookup, monkeypatch):
    bronze_df = make_df(spark, [make_trip(), make_trip("2024-01-11")])
    original_overwrite = Table.overwrite

    def fail_after_partial_fact_write(table: Table, df, **options) -> None:
        is_fact = table == warehouse.table("fct_trip")
        original_overwrite(table, df.limit(1) if is_fact else df, **options)
        if is_fact:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(BuildError) as exc_info:
        patch.setattr(Table, "overwrite", fail_after_partial_fact_write)
        build(warehouse, bronze_df, lookup)
    assert set(exc_info.value.failures) == {"fct_trip"}
    assert not warehouse.table("trip_metrics").exists()

    silver_files = list_data_files(warehouse.table("sl_trip_data"))
    attempts = build(warehouse, bronze_df, lookup, build_id=exc_info.value.build_id)
    assert attempts == dict.fromkeys(TABLE_SPECS, 1) | {
        "fct_trip": 2,
        "trip_metrics": 2,
    }
    assert list_data_files(warehouse.table("sl_trip_data")) == silver_files
    assert warehouse.table("trip_metrics").read().count() == 2


def test_failed_rebuild_keeps_existing_tables_usable(spark, warehouse, lookup):
    warehouse.bronze.append(make_df(spark, [make_trip(), make_trip("2024-01-11")]))
    build(warehouse, warehouse.bronze, lookup)
    # Simulate a corrupt Parquet file.
    Path(
        warehouse.bronze.location.path, "pickup_date=2024-01-11/damaged.parquet"
    ).write_text("x")
    with pytest.raises(BuildError, match="sl_trip_data"):
        build(warehouse, warehouse.bronze, lookup)
    build(warehouse, warehouse.bronze, lookup, "gold")
    for name in ("sl_trip_data", "fct_trip", "trip_metrics"):
        assert warehouse.table(name).read().count() == 2


def test_gold_build_rejects_incomplete_upstream_table(spark, warehouse, lookup):
    warehouse.table("sl_trip_data").location.make_folder()
    with pytest.raises(RuntimeError, match="build sl_trip_data first"):
        build(warehouse, make_df(spark, []), lookup, "gold")


def test_restatement_retried_after_interruption_matches_full_rebuild(
    spark, here, warehouse, lookup, monkeypatch
):
    retained_trips = [
        make_trip("2024-01-02", month=2),
        make_trip("2024-02-01", month=2),
    ]
    superseded_trips = [
        make_trip("2024-01-01", payment_type=4),
        make_trip("2024-01-02"),
        make_trip(None),
    ]
    reissued_trips = [
        make_trip("2024-01-02", tip_amount=9.0),
        make_trip("2024-01-03", rate_code_id=2),
    ] * 2
    warehouse.bronze.append(make_df(spark, retained_trips + superseded_trips))
    build(warehouse, warehouse.bronze, lookup)
    files_before = list_data_files(warehouse.table("fct_trip")).items()
    with stopping_before(monkeypatch, "/fct_trip/pickup_date=2024-01-02"):
        restate(warehouse, make_df(spark, reissued_trips))
    restate(warehouse, make_df(spark, reissued_trips))

    rebuilt = Warehouse(here / "rebuilt")
    build(rebuilt, make_df(spark, retained_trips + reissued_trips), lookup)
    for name in TABLE_SPECS:
        assert_same_rows(warehouse.table(name).read(), rebuilt.table(name).read())
    unchanged_files = (
        files_before & list_data_files(warehouse.table("fct_trip")).items()
    )
    assert [name.split("/")[0] for name, _ in unchanged_files] == [
        "pickup_date=2024-02-01"
    ]


def test_published_tables_stay_current_and_prune_date_partitions(
    spark, warehouse, lookup
):
    warehouse.bronze.append(make_df(spark, []))
    build(warehouse, warehouse.bronze, lookup, "silver")
    warehouse.publish()
    assert spark.table("silver.sl_trip_data").count() == 0

    warehouse.bronze.append(
        make_df(spark, [make_trip("2024-01-01"), make_trip("2024-01-02")])
    )
    build(warehouse, warehouse.bronze, lookup, "silver")
    for name in ("bronze.standardized_trips", "silver.sl_trip_data", "sl_trip_data"):
        one_day_df = spark.sql(f"SELECT * FROM {name} WHERE pickup_date = '2024-01-02'")
        assert (spark.table(name).count(), one_day_df.count()) == (2, 1)
        assert re.search(
            r"PartitionFilters: \[[^]]*2024-01-02", get_physical_plan(one_day_df)
        )


def test_extend_matches_full_rebuild(spark, here, warehouse, lookup):
    existing_trips = [make_trip(), make_trip("2024-01-11")]
    new_trips = [
        make_trip(),
        make_trip("2040-01-01", payment_type=None, rate_code_id=3),
        make_trip(fare_amount=0.0),
    ]
    build(warehouse, make_df(spark, existing_trips), lookup)
    for _ in range(2):
        extend(warehouse, make_df(spark, new_trips), "delivery")
    rebuilt = Warehouse(here / "rebuilt")
    build(rebuilt, make_df(spark, existing_trips + new_trips), lookup)
    for name in TABLE_SPECS:
        assert_same_rows(warehouse.table(name).read(), rebuilt.table(name).read())


def test_rejects_out_of_order_loads_and_builds(warehouse, landing, lookup):
    put_objects(
        landing,
        {"yellow_tripdata_2024-01.parquet": to_parquet_bytes({"VendorID": [1]})},
    )
    with pytest.raises(RuntimeError, match="build the warehouse first"):
        load_new_files(warehouse, landing)
    IncrementalIngest(landing, warehouse.bronze).begin()
    with pytest.raises(RuntimeError, match="was stopped"):
        build(warehouse, warehouse.bronze, lookup)


def test_cli_loads_published_files_through_to_gold(
    warehouse, landing, tmp_path, capsys
):
    def publish_month(month: int, vendor_id: int | None = None) -> None:
        arrow_table = make_arrow_table(
            [make_trip(f"2024-0{month}-05", vendor_id=vendor_id or month)]
        )
        (tmp_path / f"green_tripdata_2024-0{month}.parquet").write_bytes(
            to_parquet_bytes(arrow_table)
        )

    csv_path = tmp_path / "zones.csv"
    csv_path.write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Old,\nbroken\n1,North,New,\n"
    )
    warehouse_args = ["--warehouse", warehouse.root.path]
    landing_args = ["--landing", landing.location.path]
    acquire_cmd = [
        "acquire",
        "--publisher",
        tmp_path.as_uri(),
        "--today",
        "2024-06-01",
        *landing_args,
    ]
    ingest_cmd = [
        "ingest",
        *landing_args,
        "--table",
        warehouse.bronze.location.path,
        "--mode",
    ]

    publish_month(1)
    main([*acquire_cmd, *warehouse_args])
    main(["seed", *warehouse_args, "--csv", str(csv_path)])
    main(["build", *warehouse_args])
    assert "|dim_date      |gold  |7670" in capsys.readouterr().out
    assert column(warehouse.table("dim_locations"), "zone") == ["New"]
    assert column(get_rejected_lines_table(warehouse.zone_lookup), "line_text") == [
        "broken"
    ]

    publish_month(2)
    main(acquire_cmd)
    main(["update", *landing_args, *warehouse_args])
    assert column(warehouse.table("fct_trip"), "vendor_id") == [1, 2]
    weekday_query = (
        "SELECT day_of_week FROM fct_trip JOIN dim_date ON date_id = pickup_date_id"
    )
    main(["sql", *warehouse_args, weekday_query])
    assert {"Friday", "Monday"} <= set(re.findall(r"\w+", capsys.readouterr().out))
    main(["query", "coverage_gaps", "--dataset", warehouse.root.path])
    assert "|2024-01-06|2024-02-04|30" in capsys.readouterr().out

    main([*ingest_cmd, "append"])
    main(["compact", *warehouse_args])
    assert column(warehouse.bronze, "vendor_id") == [1, 1, 2, 2]
    assert len(list_data_files(warehouse.bronze)) == 2
    main([*ingest_cmd, "replace", "--pattern", "**/month=01/*"])
    assert column(warehouse.bronze, "vendor_id") == [1, 2, 2]
    main(["repair", *warehouse_args])
    assert column(warehouse.bronze, "vendor_id") == [1, 2]

    publish_month(3)
    main(["monthly", *acquire_cmd[1:], *warehouse_args])
    publish_month(2, vendor_id=7)
    main([*acquire_cmd, "--force"])
    main(["restate", *landing_args, *warehouse_args, "--pattern", "**/month=02/*"])
    assert column(warehouse.table("fct_trip"), "vendor_id") == [1, 3, 7]


def test_cli_exits_with_error_message_on_unmet_precondition(warehouse, landing):
    with pytest.raises(SystemExit, match="flagfall: build the warehouse first"):
        main(
            [
                "update",
                "--landing",
                landing.location.path,
                "--warehouse",
                warehouse.root.path,
            ]
        )


def test_cli_writes_query_result_to_output_directory(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    main(["query", "daily_revenue", "--dataset", awkward_dir, "--output", output_dir])
    assert_same_table(
        spark.read.parquet(output_dir),
        run_named_statement(awkward_dir, "daily_revenue"),
    )

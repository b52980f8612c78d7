import os
from collections.abc import Iterator
from pathlib import Path

import pytest

from flagfall.plans.warehouse import Warehouse
from flagfall.session import build_session
from flagfall.sources.landing import LandingFolder
from flagfall.sources.scratch import CHECKPOINT_DIR_KEY
from flagfall.sources.storage import Location
from flagfall.sources.tables import BRONZE_LAYOUT, Table
from tests.awkward import write_edge_case_dataset
from tests.support import setting


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "flagfall-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def dataset(request) -> str:
    """Return a dataset directory, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def here(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def shared(spark, tmp_path_factory) -> Iterator[Path]:
    """Yield an empty directory configured as the session's scratch space for one test."""
    scratch_dir = tmp_path_factory.mktemp("shared")
    with (
        setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"),
        setting(spark, CHECKPOINT_DIR_KEY, str(scratch_dir)),
    ):
        yield scratch_dir


@pytest.fixture
def landing(here) -> LandingFolder:
    return LandingFolder(here / "landing")


@pytest.fixture
def bronze(here) -> Table:
    return Table(here / "bronze", BRONZE_LAYOUT)


@pytest.fixture
def warehouse(here) -> Warehouse:
    return Warehouse(here / "warehouse")

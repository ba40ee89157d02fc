"""Fixtures for the shared Spark session and the test data directories."""

import os

import pytest

from claimstar.runtime.scratch import scratch_scope
from claimstar.runtime.session import build_session
from claimstar.warehouse.store import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import treated_as_huge, write_tables


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a time zone with daylight saving so that tests catch time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture
def spark(session):
    with scratch_scope():
        yield session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_huge(spark):
    with treated_as_huge(spark):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request):
    """Resolve the data directory fixture named by the test's indirect parameter."""
    return request.getfixturevalue(request.param)

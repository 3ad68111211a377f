"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests import odd_tables
from wellsift.distributed.scratch import CHECKPOINT_DIR_CONF
from wellsift.distributed.sizes import BROADCAST_BYTES_CONF, GROUP_ROWS_CONF
from wellsift.session import get_or_create_session
from wellsift.sources.stages import Stage


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_table_methods(spark):
    """Force the large-table code paths by disabling broadcasts and splitting groups larger than 40 rows."""
    limits = {BROADCAST_BYTES_CONF: 0, GROUP_ROWS_CONF: 40}
    for name, limit in limits.items():
        spark.conf.set(name, limit)
    yield
    for name in limits:
        spark.conf.unset(name)


@pytest.fixture(params=["small table", "large table"])
def either_method(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large table":
        request.getfixturevalue("large_table_methods")


@pytest.fixture
def stage(spark, tmp_path):
    """Return a stage that has not been written yet."""
    return Stage(spark, str(tmp_path), "stage")


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the small dataset (about 1,000 water points)."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to the medium dataset (about 10,000 water points, enough to measure model accuracy)."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Write the small tables with edge-case values and hot keys, each split across several files."""
    return odd_tables.write_edge_case_tables(
        small_dir, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def sparse_dir(small_dir, tmp_path_factory):
    """Write a tiny dataset with a missing class, a constant measure and all-null columns."""
    return odd_tables.write_sparse_tables(small_dir, tmp_path_factory.mktemp("sparse"))

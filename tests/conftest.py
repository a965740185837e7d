from __future__ import annotations

import os

import pytest

from tests.awkward import write_edge_case_tables
from txwatch.session import build_session
from txwatch.settings import ROWS_PER_RUN, overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=[ROWS_PER_RUN.default, 20], ids=["whole-keys", "cut-keys"])
def any_run_size(request, spark):
    """Run a test with the default `ROWS_PER_RUN`, then with a value small enough to split hot keys."""
    with overridden(spark, {ROWS_PER_RUN.key: request.param}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def short_runs(spark):
    """Lower `ROWS_PER_RUN` so hot keys in the edge-case tables are split, even within a micro-batch."""
    with overridden(spark, {ROWS_PER_RUN.key: 50}):
        yield


@pytest.fixture(params=["medium_dir", "awkward_dir"], ids=["sample", "awkward"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)

import os
from pathlib import Path

import pytest

from barcast.session import build_session
from barcast.sources.schemas import SCHEMAS
from tests.market import make_edge_case_market, make_uneven_bars
from tests.support import EDGE_CASE_GROUP_ROWS, limit_group_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with daylight saving time to verify that no job depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, at a scale factor large enough for every job to produce output."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def market():
    return make_edge_case_market()


@pytest.fixture(scope="session")
def awkward_dir(spark, market, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **market)


@pytest.fixture(scope="session")
def uneven_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("uneven"), price_bars=make_uneven_bars(), model_store=[]
    )


@pytest.fixture(scope="session")
def empty_dir(spark, market, tmp_path_factory):
    tables = {name: [] for name in SCHEMAS} | {
        "network_layers": market["network_layers"]
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark):
    """Yield the sample data directory, or the edge-case one with some groups exceeding the per-task row limit."""
    if request.param == "sample":
        yield request.getfixturevalue("sample_dir")
    else:
        with limit_group_rows(spark, EDGE_CASE_GROUP_ROWS):
            yield request.getfixturevalue("awkward_dir")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")

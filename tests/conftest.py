"""Shared fixtures for the local Spark session and the test data directories."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from changefold.operators import skew
from changefold.session import build_session
from tests import odd_data
from tests.support import physical_plan


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    """Return the directory of the smallest generated dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    return odd_data.build()


@pytest.fixture(scope="session")
def odd_folder(odd_tables, tmp_path_factory):
    """Return an edge-case data directory with many ties, duplicates, nulls and malformed values."""
    return odd_data.write_folder(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture
def narrow_lanes(monkeypatch):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "SAMPLE_STRIDE", 1)
    monkeypatch.setattr(skew, "SAMPLES_PER_LANE", 2)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return plans


@pytest.fixture(params=["generated", "odd"])
def data_dir(request):
    """Return the generated or edge-case data directory, forcing hot-key splits for the latter."""
    if request.param == "generated":
        return request.getfixturevalue("small_data")
    request.getfixturevalue("narrow_lanes")
    return request.getfixturevalue("odd_folder")

import os
from pathlib import Path

import pytest

from roadflow.session import build_session
from tests.datasets import arrow_table, make_edge_case_tables, write_dataset


@pytest.fixture(scope="session")
def spark():
    """A SparkSession in a time zone far from UTC and Helsinki, since results must not depend on the session zone."""
    spark_conf = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def shared(spark, tmp_path, tmp_path_factory, monkeypatch):
    """An empty shared directory per test, so that the test can count its scratch directories."""
    shared_dir = tmp_path / "shared"
    shared_dir.mkdir()
    monkeypatch.setattr("roadflow.session.shared_folder", lambda _: str(shared_dir))
    spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return shared_dir


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from rows and a flat schema."""
    return lambda rows, schema: spark.createDataFrame(arrow_table(rows, schema))


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the sample dataset at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)

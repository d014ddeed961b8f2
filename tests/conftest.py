import os

import pytest

from tallylake import Lake, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        # Four threads, with one retry per failed task.
        "spark.master": "local[4,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session(4, options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample exports", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def bronze(tmp_path):
    """The root of the dated landing directories. Object keys are relative to its parent."""
    return str(tmp_path / "store" / "bronze")


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def settings(spark):
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

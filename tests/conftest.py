import os
from pathlib import Path

import pytest

from reelscope.session import build_session
from tests import odd_catalog
from tests.helpers import Catalog, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("reelscope tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    return odd_catalog.generate_tables(seed=7)


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(odd_tables, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(odd_tables, ())
    )


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def catalog(request):
    """Return a folder of tables and its rows as Python objects, for brute-force comparisons."""
    return Catalog.read(request.getfixturevalue(request.param))


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

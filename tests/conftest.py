import os
from pathlib import Path

import pytest

from starloom.session import build_session
from tests.messy import generate_messy_tables
from tests.tables import FORCE_SHUFFLE_CONFIG, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Avoid launching a Spark job just to list local directories.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session("local[*,2]", local_config)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    original_config = {}

    def override_config(overrides):
        for name, value in overrides.items():
            original_config.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_config
    for name, value in original_config.items():
        spark.conf.set(name, value)


@pytest.fixture
def spread_out(settings):
    settings(FORCE_SHUFFLE_CONFIG)


@pytest.fixture(scope="session")
def sample():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def root(request):
    """Return the path of each test warehouse. The messy case forces shuffles to exercise large-scale query plans."""
    if request.param == "messy":
        request.getfixturevalue("spread_out")
    return request.getfixturevalue(request.param)

import os

import pytest

from forecourt.scale.hot_keys import ROWS_PER_SLICE_SETTING
from forecourt.session import LOCAL_RUN_SETTINGS, start_session
from tests import awkward_tables
from tests.builders import write_data_folder

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*]", LOCAL_RUN_SETTINGS | settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a non-UTC session that forces small tables through the large-scale code paths."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE_SETTING, "64")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"),
        **awkward_tables.generate_source_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))

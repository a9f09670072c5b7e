import os
from pathlib import Path

import pytest

from fleetmart.plans.warehouse import Warehouse
from fleetmart.session import apply_defaults, start_session
from fleetmart.sources.locations import CHECKPOINT_SETTING, Location


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, which need small memory pages and a large cache for generated code.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_spark(spark):
    """Return a session with a non-UTC time zone and automatic broadcast joins disabled."""
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def scratch_dir(spark, tmp_path_factory, monkeypatch):
    """Redirect the session's checkpoint location to an empty directory for one test."""
    checkpoint_dir = tmp_path_factory.mktemp("scratch")
    original_get = spark.conf.get

    def patched_get(key, *default):
        return (
            str(checkpoint_dir)
            if key == CHECKPOINT_SETTING
            else original_get(key, *default)
        )

    monkeypatch.setattr(spark.conf, "get", patched_get)
    return checkpoint_dir


@pytest.fixture
def warehouse(folder):
    return Warehouse(folder / "warehouse")

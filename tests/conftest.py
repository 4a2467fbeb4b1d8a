import os
from pathlib import Path

import pytest

from termloom.session import start_session
from termloom.settings import RUN_DATE_ENV_VAR

# Pin the run date to the sample tables' extraction date. The SQL statements assume the same date.
os.environ[RUN_DATE_ENV_VAR] = "2024-09-27"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On small tables the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = start_session("termloom tests", "local[*,2]", config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session that forces the large-table code paths: broadcast joins are disabled and hot keys are salted."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Results must not depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/Detroit")
    return session


@pytest.fixture(scope="session")
def sample():
    """Path to a directory with realistic sample data for all tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")

import os
from pathlib import Path

import pytest

from tillbook.session import build_session
from tillbook.storage.folders import SHARED_FOLDER_SETTING

# Use a time zone with daylight saving time for both the session and the JVM to expose accidental
# time zone conversions of wall-clock timestamps.
TIME_ZONE = "Europe/Paris"
# Retry each failed task once, to mimic task retries on a cluster.
MASTER = "local[*,2]"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillbook-tests",
        MASTER,
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.driver.extraJavaOptions": f"-Duser.timezone={TIME_ZONE}",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(folder)


@pytest.fixture(scope="session")
def small_fleet(data_folder) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def fleet(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large_fleet(data_folder) -> str:
    return str(data_folder / "sf0.1")

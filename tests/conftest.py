from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hazecast.operators.skew import BROADCAST_BYTES_CONF, GROUP_ROWS_CONF
from hazecast.session import build_session, remove_scratch
from tests import made_up
from tests.compare import configured


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Retry failed tasks once to mimic a cluster. The time zone has daylight saving time and a
    # half-hour offset, which exposes code that assumes UTC.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Tests run many tiny jobs, for which the C2 JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    remove_scratch(session)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to the smallest provided dataset."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case versions of all nine tables and return their directory."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture
def every_key_is_large(spark: SparkSession) -> Iterator[None]:
    """Lower the broadcast and skew thresholds so that small inputs use the plans meant for very large ones."""
    thresholds = {
        BROADCAST_BYTES_CONF: "0",
        GROUP_ROWS_CONF: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(
        spark, {**thresholds, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(params=["small keys", "large keys"])
def either_plan(request: pytest.FixtureRequest) -> None:
    if request.param == "large keys":
        request.getfixturevalue("every_key_is_large")

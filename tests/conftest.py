import os
from pathlib import Path

import pytest

from feverline.session import build_session
from tests import made_up


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            f"set TEST_DATA_DIR to the folder that holds the sample data {name}",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with a large UTC offset and daylight saving to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"))

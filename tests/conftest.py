import os
from pathlib import Path

import pytest

from lexikin.session import get_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("lexikin tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})

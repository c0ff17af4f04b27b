import os
from pathlib import Path

import pytest

from creaseline import build_session
from tests.awkward_tables import write_edge_case_tables


def get_data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        os.cpu_count(),
        {"spark.driver.memory": "6g", "spark.sql.shuffle.partitions": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny():
    """Return the path to a dataset of about 60 matches."""
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def league():
    """Return the path to a dataset of about 600 matches, enough to meet every default threshold."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write small tables with frequent data quality issues of every kind and return their directory."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return str(folder)

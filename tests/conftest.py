import os

import pytest

from solarfleet.session import create_session


def data_dir(name: str) -> str:
    """A test data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = create_session("local[4]", app_name="solarfleet-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session

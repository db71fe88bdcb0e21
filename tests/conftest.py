import os
import tempfile

import pytest

from reviewlens.session import build_session


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "reviewlens-tests", 4,
                      {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="reviewlens-test-"),
                       "spark.driver.memory": "4g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")

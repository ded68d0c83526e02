import os
import sys
import tempfile
import time

import pytest

from table_folders import data_dir

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from quillspark.session import build_session

    ckpt = tempfile.mkdtemp(prefix="quillspark-test-")
    session = build_session("local[4]", app="quillspark-tests", checkpoint_dir=ckpt, shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")

import os
import tempfile

import pytest

from cinefactor.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {}
    session = build_session("local[4]", app_name="cinefactor-tests", shuffle_partitions=8, extra_conf=conf)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cinefactor-test-")

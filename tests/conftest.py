import os
import tempfile

import pytest

from attainment.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="attainment-tests-")
    session = local_session(4, shuffle_partitions=4, checkpoint_dir=scratch, memory="8g")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="attainment-case-")

import os
import tempfile

import pytest

from fleetpay.session import local_session


def data_root() -> str:
    """Folder holding the sample table sets (sf0.001, sf0.01, sf0.1)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, partitions=4, app="fleetpay-tests")
    yield s


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="fleetpay-test-")

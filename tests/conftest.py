import os
import tempfile

import pytest

from mailspark.session import checkpoint_dir, local_session


def data_dir(sf: str = "sf0.01") -> str:
    """The test-table folder of one scale (TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = local_session("mailspark-tests", cores=4, partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(s)
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="mailspark-test-")

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from aqar.session import build_session
    scratch = tempfile.mkdtemp(prefix="aqar-test-")
    s = build_session("local[4]", "aqar-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"})
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def smoke_dir(data_root):
    return os.path.join(data_root, "sf0.001")

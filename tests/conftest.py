import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from clickflow.session import build_session
    ckpt = tempfile.mkdtemp(prefix="clickflow-tests-")
    s = build_session("local[4]", shuffle_partitions=4, extra_conf={"spark.checkpoint.dir": ckpt})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """The sf0.01 tables (TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture()
def scratch(spark):
    from clickflow.session import scratch_path
    return lambda name: scratch_path(spark, name)

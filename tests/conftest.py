import os
import tempfile

import pytest

from paceline.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[4]", app_name="paceline-tests", shuffle_partitions=4)
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paceline-ckpt-"))
    yield spark
    spark.stop()


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001 tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")

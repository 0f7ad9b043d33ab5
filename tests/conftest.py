import os
import tempfile

import pytest

from calorix.session import build_session


def data_dir(scale: str = "sf0.001") -> str:
    """Folder of one scale of the stored tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="calorix-test-")
    session = build_session(
        "local[4]",
        "calorix-tests",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="calorix-case-")

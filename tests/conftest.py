import os
import tempfile

import pytest

from hedonic.session import WORK_DIR_CONF, build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "hedonic-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false", "spark.driver.memory": "4g"},
    )
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="hedonic-ckpt-"))
    session.conf.set(WORK_DIR_CONF, tempfile.mkdtemp(prefix="hedonic-work-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")

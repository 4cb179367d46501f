import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from ledgerline.session import build_session

    session = build_session(
        "local[*]",
        app_name="ledgerline-tests",
        shuffle_partitions=8,
        conf={
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="ledgerline-warehouse-"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # use the checkpoint folder the session names; only where none is set,
    # as on a bare test machine, take a fresh local one
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from support import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from support import data_dir

    return data_dir("odd")


@pytest.fixture(scope="session")
def tiny():
    from support import data_dir

    return data_dir("sf0.001")

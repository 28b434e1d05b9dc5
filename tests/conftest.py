import os
import tempfile

import pytest

from keyfold.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="keyfold-tests-")
    session = build_session(
        master="local[4]",
        app_name="keyfold-tests",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": checkpoints, "spark.sql.adaptive.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """The small tables with nulls, repeated rows and repeated keys."""
    return f"{data_root}/odd"

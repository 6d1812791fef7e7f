import os
import tempfile

import pytest

from tablewright.session import build_session


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tablewright-test-")
    session = build_session(
        "local[4]",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoint"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")

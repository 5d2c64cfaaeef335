import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from ordermart.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="ordermart-test-ckpt-")
    session = build_session("ordermart-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

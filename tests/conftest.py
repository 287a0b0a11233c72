import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))

from geotally.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8,
                            extra_conf={"spark.sql.sources.parallelPartitionDiscovery.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    path = data_root / "odd"
    if not path.exists():
        pytest.skip("no odd tables")
    return str(path)

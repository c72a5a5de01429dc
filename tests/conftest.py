import os
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from riskloom.operators import lookup, neighbours
from riskloom.session import build_session
from riskloom.sources.inputs import INPUT_TYPES
from tests import awkward
from tests.support import copy_with_changes


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Tests run many short queries on small tables, so favour a small heap and fast JIT warm-up.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xmn400m -XX:TieredStopAtLevel=1 "
        "-XX:ReservedCodeCacheSize=400m",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    transforms = dict.fromkeys(INPUT_TYPES, lambda rows: [])
    return copy_with_changes(
        small_dir, tmp_path_factory.mktemp("empty") / "data", **transforms
    )


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override
    for name, value in original_conf.items():
        spark.conf.set(name, value)


class Run(NamedTuple):
    data_dir: str
    out_dir: str
    result: pa.Table


@pytest.fixture(scope="session")
def finished_runs() -> dict:
    return {}

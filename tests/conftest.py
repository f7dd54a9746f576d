import os
from pathlib import Path

import pytest

from apexwatch.environment import Platform
from apexwatch.operators.suffixes import SuffixList
from apexwatch.scratch import CHECKPOINT_DIR_KEY
from apexwatch.session import build_session
from apexwatch.sources.tables import read_table
from tests import odd_feeds
from tests.support import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """A Spark session with a large UTC offset, since results must not depend on the session time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1 -XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A directory containing all feed tables with representative data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """A directory containing all feed tables with a few hundred edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_feeds.TABLES)


@pytest.fixture(scope="session")
def suffixes(spark, odd_dir) -> SuffixList:
    return SuffixList(read_table(spark, odd_dir, "public_suffixes"))


@pytest.fixture
def platform(spark, odd_dir, tmp_path) -> Platform:
    """An empty lake and landing directory under ``tmp_path``, with the edge-case suffixes, brands and verdicts."""
    return Platform(spark, str(tmp_path / "lake"), str(tmp_path / "landing"), odd_dir)

import os
from collections import namedtuple

import pytest

from namesieve import settings
from namesieve.session import build_session
from tests import odd_rows
from tests.brute_force.world import TABLES, ReferenceModel
from tests.helpers import session_with, write_table

Dataset = namedtuple("Dataset", "folder world")

LOCAL_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.log.level": "ERROR",
    # Fail the test on any implicit cross join.
    "spark.sql.crossJoin.enabled": "false",
    # The tests run thousands of stages that are too short to benefit from the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    return build_session("namesieve-tests", LOCAL_SPARK_CONF)


@pytest.fixture(scope="session")
def as_if_huge(spark):
    """Return a session whose low limits force the large-table and skew-handling code paths on small inputs."""
    limits = {
        settings.MAX_BROADCAST_BYTES: 0,
        settings.MAX_ROWS_PER_KEY: 3,
        settings.MAX_KEYS_PER_BUCKET: 2,
    }
    return session_with(
        spark, {setting.name: limit for setting, limit in limits.items()}
    )


@pytest.fixture(scope="session")
def sample_folder():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 with the input tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_folder):
    """Return a realistic sample dataset."""
    return Dataset(sample_folder, ReferenceModel.read(sample_folder))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return a small edge-case dataset with nulls, duplicates, ties and boundary values."""
    data_dir = odd_rows.write_tables(tmp_path_factory.mktemp("odd"), TABLES)
    return Dataset(data_dir, ReferenceModel.read(data_dir))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a dataset of empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_table(data_dir / f"{name}.parquet", name, [])
    return Dataset(str(data_dir), ReferenceModel.read(data_dir))


@pytest.fixture(scope="session")
def scenarios(spark, as_if_huge, sample, odd, empty):
    """Map each name in ``SCENARIOS`` to its Spark session and dataset."""
    return {
        "odd_rows": (spark, odd),
        "realistic_rows": (spark, sample),
        "no_rows": (spark, empty),
        "without_broadcasts": (as_if_huge, odd),
    }

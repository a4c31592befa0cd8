import pyarrow.parquet as pq
import pytest

from tests.helpers import session_with


@pytest.fixture(scope="session")
def realistic(sample_folder):
    """Return a function that reads a table from the realistic sample corpus as a list of dicts."""
    return lambda table_name: pq.read_table(
        f"{sample_folder}/{table_name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="session")
def in_small_pieces(spark):
    """Return a session with auto-broadcast disabled, a low hot-key threshold and Arrow batches that split groups."""
    return session_with(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.namesieve.maxRowsPerKey": 20,
        },
    )

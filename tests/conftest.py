import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = ["product_reviews", "product_catalog", "review_removals", "word_vectors", "embeddings"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_for(data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd_dir():
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)

import os
from pathlib import Path

import pytest

from grandstand.session import build_session, configure
from grandstand.sources import upserts
from tests import sites
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large datasets."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return configure(session)


@pytest.fixture(scope="module")
def frequent_folds():
    """Compact after every second upsert, so jobs with few batches also exercise compaction."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(upserts, "UPSERTS_PER_FOLD", 2)
        yield


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_site(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_site(sample_data) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="session")
def tiny_site(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("tiny"), sites.TINY_TABLES)


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), sites.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})

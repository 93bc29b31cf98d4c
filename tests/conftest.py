import os

import pytest

from tests.support import table
from txnscore.plans import codebook, ranking, skew
from txnscore.session import get_session
from txnscore.sources.files import HadoopPath


@pytest.fixture(scope="session")
def shared_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def spark(shared_folder):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": shared_folder,
            # Daylight saving and a half-hour offset expose results that depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def four_customers(spark):
    return table(
        spark,
        "transaction_id string, customer_id string, amount bigint, txn_value bigint,"
        " transaction_start_time string, product_category string, channel_id string",
        ("T1", "C1", 100, 100, "2024-01-01T10:00:00Z", "airtime", "web"),
        ("T2", "C1", 200, 200, "2024-01-02T11:00:00Z", "data", "android"),
        ("T3", "C2", 50, 50, "2024-01-03T12:00:00Z", "airtime", "web"),
        ("T4", "C2", 75, 75, "2024-01-04T13:00:00Z", "utility", "ios"),
        ("T5", "C3", 10, 10, "2023-12-01T08:00:00Z", "data", "web"),
        ("T6", "C4", 500, 500, "2024-01-04T09:00:00Z", "airtime", "android"),
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def large_table_routes(settings, monkeypatch):
    """Lower every size threshold so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(ranking, "ONE_TASK_ROWS", 0)
    monkeypatch.setattr(codebook, "INLINE_CODES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that interrupts a job just ``"before"`` or ``"after"`` its next commit."""
    commit = HadoopPath.touch

    def inject_failure(when):
        def interrupt(marker):
            monkeypatch.setattr(HadoopPath, "touch", commit)
            if when == "after":
                commit(marker)
            raise InterruptedError

        monkeypatch.setattr(HadoopPath, "touch", interrupt)

    return inject_failure

import os
import threading
from pathlib import Path

import pytest
from hypothesis import settings

from feedloom.session import local_session
from feedloom.storage.warehouse import Warehouse
from tests import awkward
from tests.deliveries import write_landing_tables

pytest.register_assert_rewrite("tests.compare")

# Use few examples, since each one runs a Spark job over a whole list of generated values.
settings.register_profile(
    "spark", deadline=None, database=None, derandomize=True, max_examples=8
)
settings.load_profile("spark")


def samples_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Some tests simulate executor loss far more often than it would occur on a real cluster.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = local_session(4, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a landing area with one year of sample data."""
    return str(samples_folder() / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to a sample ten times the size of `sample_dir`, large enough for model evaluation."""
    return str(samples_folder() / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a landing area with edge-case data."""
    return write_landing_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def losses(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks until the test ends."""
    java_context = spark.sparkContext._jsc
    stop_event = threading.Event()
    spark_env = java_context.sc().env()

    def simulate_executor_loss() -> None:
        """Inject failures with exponential backoff, so jobs eventually finish even on a slow machine."""
        delay = 0.3
        while not stop_event.wait(delay := delay * 1.1):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in java_context.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    yield
    stop_event.set()
    thread.join()

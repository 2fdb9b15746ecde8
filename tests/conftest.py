import os
import threading
from collections import Counter
from contextlib import contextmanager
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from ironferry.session import get_session
from ironferry.sinks.bucketed import PATCH_FROM_SETTING, PATCH_KEYS_SETTING
from ironferry.sinks.stored import VersionedTable
from ironferry.sources import lines
from ironferry.storage import Storage

SECONDS_BETWEEN_FAILURES = 0.6
MAX_INJECTED_FAILURES = 25


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Run the test against both the sample tables and the edge-case data in the module's ``odd_dir`` fixture."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def own_catalog(spark):
    """Isolate the test by dropping the synthetic feed's database before and after it runs."""
    drop_database = partial(
        spark.sql, "DROP DATABASE IF EXISTS dl_aa_host_book CASCADE"
    )
    drop_database()
    yield
    drop_database()


@pytest.fixture
def early_patches(spark):
    """Lower the patch threshold so that even the smallest buckets of merged tables are patched."""
    spark.conf.set(PATCH_FROM_SETTING, 1)
    yield
    spark.conf.unset(PATCH_FROM_SETTING)
    spark.conf.unset(PATCH_KEYS_SETTING)


@pytest.fixture
def stop_after(monkeypatch):
    """Return a context manager that injects a failure after a method's n-th call and expects the job to fail."""

    @contextmanager
    def inject_failure(target, method_name: str, num_calls: int):
        original = getattr(target, method_name)
        call_counter = count(1)

        def call_then_fail(*args, **kwargs):
            result = original(*args, **kwargs)
            if next(call_counter) == num_calls:
                raise RuntimeError("stopped on purpose")
            return result

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(target, method_name, call_then_fail)
            yield

    return inject_failure


@pytest.fixture
def stop_after_commit(stop_after):
    return partial(stop_after, VersionedTable, "commit")


@pytest.fixture
def stop_after_move(stop_after):
    return partial(stop_after, Storage, "move")


@pytest.fixture
def losing_shuffle_output(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(MAX_INJECTED_FAILURES):
            if not stop_event.wait(SECONDS_BETWEEN_FAILURES):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    injector_thread = threading.Thread(target=drop_shuffle_outputs)
    injector_thread.start()
    yield
    stop_event.set()
    injector_thread.join()


class FileAccessTracker:
    """Report the files read and folders listed by tasks since the last check, identified by basename."""

    def __init__(self, folder: Path):
        self.reads = folder / "reads"
        self.listings = folder / "listings"

    @staticmethod
    def _taken(log_path: Path) -> list[str]:
        entries = log_path.read_text().splitlines() if log_path.exists() else []
        log_path.write_text("")
        return [entry.rpartition("/")[2] for entry in entries]

    def bytes_by_file(self) -> dict[str, int]:
        sizes = Counter()
        for name, size in (entry.rsplit(" ", 1) for entry in self._taken(self.reads)):
            sizes[name] += int(size)
        return dict(sizes)

    def listed_folders(self) -> set[str]:
        return set(self._taken(self.listings))

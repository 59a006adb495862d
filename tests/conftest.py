import os
import re
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from plangap.operators import lookup
from plangap.session import build_session
from plangap.sources import folders
from tests.awkward import generate_edge_case_tables
from tests.compare import physical_plan
from tests.tables import write_model


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to catch results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings for the duration of a test."""
    original_values = {}

    def override_settings(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(settings, monkeypatch):
    """Disable size-based broadcast joins to exercise the query plans used for large data."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plans of writes and checkpoints, which a job's result does not expose."""
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(method):
        def wrapper(df):
            plans.append(physical_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    return plans


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            f"set TEST_DATA_DIR to the folder that holds the sample data {name}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_model(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_model(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(tmp_path) -> Path:
    return tmp_path / "input"


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that fails a run just before (or after) publishing a matching folder."""

    @contextmanager
    def inject_failure(pattern: str = "", or_just_after: bool = False):
        original_touch = folders.touch

        def touch_or_fail(spark, location):
            should_fail = re.search(pattern, location)
            if or_just_after or not should_fail:
                original_touch(spark, location)
            if should_fail:
                raise OSError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(folders, "touch", touch_or_fail)
            with pytest.raises(
                (OSError, StreamingQueryException), match="stopped by the test"
            ):
                yield

    return inject_failure

"""Shared pytest fixtures for the Spark session, task metrics and sample data."""

import re
from contextlib import contextmanager
from functools import partial

import pytest

from tests import seasons
from tests.support import get_sample_folder, write_inputs
from touchline.session import build_session
from touchline.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to catch code that assumes a UTC session.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf | {"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the session config: `with settings({...}):`."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def task_total(spark, settings, tmp_path_factory):
    """Return a function that runs an action and aggregates a task metric from Spark's event log.

    The metric is summed by default. Automatic broadcast joins are disabled while the action runs.
    """

    def aggregate_metric(metric: str, action, combine=sum) -> int:
        log_dir = tmp_path_factory.mktemp("events")
        context = spark._jsc.sc()
        jvm = spark._jvm
        log_conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener_args = jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", *listener_args, log_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
                action()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        return combine(
            map(int, re.findall(rf'"{metric}":(\d+)', (log_dir / "log").read_text()))
        )

    return aggregate_metric


@pytest.fixture
def shuffled_rows(task_total):
    """Return a function that counts the rows an action shuffles."""
    return partial(task_total, "Shuffle Records Written")


@pytest.fixture
def scanned_rows(task_total):
    """Return a function that counts the rows an action reads from files."""
    return partial(task_total, "Records Read")


@pytest.fixture
def largest_fetch(task_total, settings, monkeypatch):
    """Yield a function that measures an action's largest shuffle read by a single task, in rows.

    Uses two shuffle partitions with a target size of 100 rows each.
    """
    monkeypatch.setattr("touchline.session.ROWS_PER_PARTITION", 100, raising=False)
    monkeypatch.setattr("touchline.operators.relational.ROWS_PER_SALT", 10)
    with settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        yield partial(task_total, "Total Records Read", combine=max)


@pytest.fixture(scope="session")
def tiny():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def made_up(tmp_path_factory):
    """Write the synthetic league tables from `tests.seasons` and return their directory."""
    return write_inputs(tmp_path_factory.mktemp("made-up"), **seasons.build_tables())


@pytest.fixture
def warehouse(spark, tiny, tmp_path):
    """Return a warehouse over the tiny sample with an empty output directory."""
    return Warehouse(spark, tiny, tmp_path / "out")

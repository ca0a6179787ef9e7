"""Spark session setup, shared scratch storage and concurrent actions."""

import math
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from touchline.sources import filesystem

# Target maximum number of rows per shuffle partition within `shuffles_sized_for`.
ROWS_PER_PARTITION = 100_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Per session with an active override: its original setting, if any, and [base partition count, *override counts].
_partition_overrides: dict[SparkSession, tuple[str | None, list[int]]] = {}
_partition_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. None of them affect query results."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("touchline").config(
        map=defaults | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        "spark.sql.shuffle.partitions", None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` folder, which is shared by all executors and also stores checkpoints.

    Only local sessions fall back to a temporary folder when none is configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="touchline-"))
    return (folder or sc.getCheckpointDir()).rstrip("/")


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table that is kept until the enclosing `scratch_scope` or the application ends.

    Unlike a cache, the table survives executor loss, supports column pruning, and gives the planner
    accurate size statistics. It is read back with the `reader` session, which defaults to the session of `rows`.
    """
    spark = rows.sparkSession
    path = f"{filesystem.create_scratch_folder(spark, get_shared_folder(spark))}/rows"
    rows.write.parquet(path)
    return (reader or spark).read.schema(rows.schema).parquet(path)


def get_task_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for compute-heavy stages.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce such a stage into a few tasks.
    Use one task per core instead, or the configured number of shuffle partitions if that is higher.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )


@contextmanager
def shuffles_sized_for(spark: SparkSession, *stored: DataFrame) -> Iterator[None]:
    """Count the rows in `stored` and ensure that the block's shuffles and new bucketed tables have enough partitions.

    AQE coalesces small partitions but does not split uniformly large ones. If the session has too few, the count is
    raised to a multiple of its base value until the last such block exits. This also affects the session's other jobs.
    """
    required_partitions = sum(df.count() for df in stored) / ROWS_PER_PARTITION
    with _partition_overrides_lock:
        original_setting, partition_counts = _partition_overrides.get(spark) or (
            spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None),
            [int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))],
        )
        count = partition_counts[0] * math.ceil(
            required_partitions / partition_counts[0]
        )
        if needs_override := count > partition_counts[0]:
            partition_counts.append(count)
            _partition_overrides[spark] = original_setting, partition_counts
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, max(partition_counts))
    try:
        yield
    finally:
        if needs_override:
            _release_partition_override(spark, count)


def _release_partition_override(spark: SparkSession, count: int) -> None:
    with _partition_overrides_lock:
        original_setting, partition_counts = _partition_overrides.pop(spark)
        partition_counts.remove(count)
        if len(partition_counts) > 1:
            _partition_overrides[spark] = original_setting, partition_counts
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, max(partition_counts))
        elif original_setting:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_setting)
        else:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]

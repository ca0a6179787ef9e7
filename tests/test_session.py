"""Shuffle partitions scale with row count inside `shuffles_sized_for`, and the original setting is restored on exit."""

from contextlib import ExitStack

import pytest

from touchline import session
from touchline.session import shuffles_sized_for

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_overlapping_contexts_use_largest_active_partition_count(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 1)
    with settings({SHUFFLE_PARTITIONS_KEY: "4"}), ExitStack() as outer_stack:
        outer_stack.enter_context(
            shuffles_sized_for(spark, spark.range(10), spark.range(5))
        )
        with shuffles_sized_for(spark, spark.range(5)):
            assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "16"
            outer_stack.close()
            assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "8"
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "4"


@pytest.mark.parametrize("rows, within", [(0, None), (200, None), (201, "400")])
def test_unset_shuffle_partitions_config_is_restored_after_exception(
    spark, settings, monkeypatch, rows, within
):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 1)
    with settings({SHUFFLE_PARTITIONS_KEY: "4"}):
        spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
        with pytest.raises(OSError, match="lost the cluster"), shuffles_sized_for(
            spark, spark.range(rows)
        ):
            assert spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) == within
            raise OSError("lost the cluster")
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None

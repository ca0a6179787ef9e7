"""Shared helpers and constants for the query entry points."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from touchline.plans.views import HistoryViews, LiveViews
from touchline.session import get_shared_folder
from touchline.sources import filesystem, tables
from touchline.sources.warehouse import Source, Warehouse

# Fixed timestamps keep query results reproducible. The underlying jobs take the timestamp as an argument.
RUN_CLOCK = datetime(2027, 1, 7, 9, tzinfo=UTC)
FRESHNESS_CLOCK = datetime(2027, 1, 4, 9, tzinfo=UTC)


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Open `source` as a warehouse with a temporary output directory that is deleted when the application exits."""
    return Warehouse(
        spark, source, filesystem.create_scratch_folder(spark, get_shared_folder(spark))
    )


def open_live_views(
    spark: SparkSession, source: Source, league: str | None = None
) -> LiveViews:
    """Return the live-season views over `source`, optionally filtered to one league."""
    return LiveViews(open_warehouse(spark, source), league=league)


def open_history_views(
    spark: SparkSession, source: Source, *views_to_materialize: str
) -> HistoryViews:
    """Return the historical views over `source`, materializing the named views in the given order."""
    views = HistoryViews(Warehouse(spark, source).read(tables.HISTORICAL_MATCHES))
    for name in views_to_materialize:
        views.keep(name)
    return views

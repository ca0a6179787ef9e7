"""Queries for scoring article sentiment and evaluating the scores."""

from pyspark.sql import DataFrame, SparkSession

from touchline.evaluation import correlation
from touchline.operators import scoring
from touchline.queries.context import RUN_CLOCK, open_live_views, open_warehouse
from touchline.reports import press
from touchline.session import materialize
from touchline.sources import tables
from touchline.sources.tables import Table
from touchline.sources.warehouse import Source


def scoring_run_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the article count per label and the mean confidence for every stored scoring run."""
    return scoring.summarize_scoring_runs(open_live_views(spark, source).scores)


def sentiment_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Store and return per-league rank correlations of sentiment with results, and of results with later sentiment."""
    views = open_live_views(spark, source)
    timeline = materialize(press.build_team_timeline(views.press_results))
    correlations = correlation.sentiment_correlation(timeline)
    return views.warehouse.replace(
        Table("reports", "sentiment_correlation"), correlations
    )

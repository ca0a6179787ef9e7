"""Data quality queries. A failed check only logs a warning unless `strict` is set."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.relational import distinct_leagues
from touchline.plans import checks
from touchline.quality import audit, gates
from touchline.queries.context import FRESHNESS_CLOCK, open_live_views, open_warehouse
from touchline.reports.title_race import get_latest_runs
from touchline.sources.warehouse import Source


def match_gate(spark: SparkSession, source: Source, strict: bool = False) -> DataFrame:
    """Run the twelve checks on each league's raw matches and return the stored results."""
    return checks.validate_raw_matches(open_live_views(spark, source), strict)


def news_gate(spark: SparkSession, source: Source, strict: bool = False) -> DataFrame:
    """Run the seven checks on each league's raw articles and return the stored results."""
    return checks.validate_raw_news(open_live_views(spark, source), strict)


def column_constraints(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Check the 32 column rules on each league's cleaned, dimension and fact tables and return the stored results."""
    views = open_live_views(spark, source)
    views.keep(
        "article_polarity",
        "silver_fixtures",
        "silver_matches",
        "dim_team",
        "dim_matchweek",
    )
    return checks.check_columns(views, strict)


def model_invariants(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Check the eight cross-row invariants on each league's attribution and fact tables and return the stored results."""
    views = open_live_views(spark, source)
    views.keep("article_polarity", "silver_matches")
    return checks.check_invariants(views, strict)


def source_freshness(
    spark: SparkSession, source: Source, clock: datetime = FRESHNESS_CLOCK
) -> DataFrame:
    """Report whether each league's match or news data is stale as of `clock`."""
    views = open_live_views(spark, source)
    return gates.source_freshness(views.raw_matches, views.raw_articles, clock)


def forecast_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check per league that title probabilities sum to 1 and every remaining fixture has a forecast."""
    views = open_live_views(spark, source)
    leagues = distinct_leagues(views.raw_matches, views.forecast_runs)
    return audit.forecast_checks(
        leagues,
        get_latest_runs(views.forecast_runs),
        views.remaining,
        views.predictions,
    )


def warehouse_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report per-league row counts, seasons, first-week coverage, and leakage between live and training data."""
    return checks.audit_warehouse(open_warehouse(spark, source))

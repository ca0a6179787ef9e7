"""Queries for the silver tables, article attribution and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import names
from touchline.plans import build, weekly
from touchline.queries.context import (
    FRESHNESS_CLOCK,
    RUN_CLOCK,
    open_live_views,
    open_warehouse,
)
from touchline.sources.warehouse import Source


def canonical_team_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each club spelling in matches and news, its canonical name, and whether it is in the lookup table."""
    views = open_live_views(spark, source)
    return names.summarize_name_usage(
        views.raw_matches, views.history, views.raw_articles, views.spellings
    )


def silver_fixtures(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated fixtures, played or not, with canonical team names."""
    return open_live_views(spark, source).silver_fixtures


def silver_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated finished matches with the result, points and goal difference for both teams."""
    return open_live_views(spark, source).silver_matches


def silver_news_articles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest titled version of each article, with its parsed date and the queried club."""
    return open_live_views(spark, source).silver_news_articles


def alias_mentions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the clubs mentioned in each article, falling back to the queried club."""
    return open_live_views(spark, source).mentions.drop("published_at")


def mention_fixtures(spark: SparkSession, source: Source) -> DataFrame:
    """Return each mentioned club's next and previous fixture as of the publication time."""
    return open_live_views(spark, source).placed_mentions.drop(
        "first_pos", "is_fallback"
    )


def article_polarity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each article's polarity for each club it mentions, and the upcoming match it is attributed to."""
    return open_live_views(spark, source).article_polarity


def team_week_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean signed sentiment and article count before each match of each club."""
    return open_live_views(spark, source).team_week_sentiment


def dim_team(spark: SparkSession, source: Source) -> DataFrame:
    """Return the team dimension: one row per club with its key and latest attributes."""
    return open_live_views(spark, source).dim_team


def dim_matchweek(spark: SparkSession, source: Source) -> DataFrame:
    """Return the matchweek dimension: one row per matchweek with its dates and progress."""
    return open_live_views(spark, source).dim_matchweek


def fact_team_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored fact table: pre-match sentiment, result and running totals per club and played match."""
    return build.store(open_live_views(spark, source), build.FACT_TEAM_SENTIMENT)


def current_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current standings with each club's record and last five results."""
    return open_live_views(spark, source).standings


def remaining_fixtures(spark: SparkSession, source: Source) -> DataFrame:
    """Return the live season's unfinished fixtures."""
    return open_live_views(spark, source).remaining


def played_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Return all historical and live-season results with canonical team names."""
    return open_live_views(spark, source).played


def warehouse_build(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild and validate the seven derived tables; return row counts and failed column rules per league and table."""
    return build.build_warehouse(
        open_live_views(spark, source), FRESHNESS_CLOCK, strict=False
    )

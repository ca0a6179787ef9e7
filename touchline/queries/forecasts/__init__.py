"""Queries for training models, forecasting matches and seasons, and publishing forecasts."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models import goals, match_model
from touchline.operators.relational import semi_join_leagues
from touchline.plans import forecasting
from touchline.queries.context import RUN_CLOCK, open_live_views, open_warehouse
from touchline.seasons import LIVE_SEASON
from touchline.sources.warehouse import Source


def elo_fixture_probabilities(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast every remaining fixture from the current Elo ratings."""
    return forecasting.build_elo_forecasts(open_live_views(spark, source)).drop(
        "matchday", "utc_date", "status"
    )


def poisson_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each league's Poisson goal model and return the stored coefficients."""
    models = forecasting.fit_goal_models(open_live_views(spark, source))
    return models.selectExpr(
        "league", "term", "team_name", "coefficient", "exp(coefficient) AS multiplier"
    )


def poisson_fixture_probabilities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the goal model's expected goals and outcome probabilities for every remaining fixture."""
    views = open_live_views(spark, source)
    expected_goals = goals.with_expected_goals(
        views.remaining, forecasting.fit_goal_models(views)
    )
    return goals.with_poisson_probabilities(expected_goals).selectExpr(
        "league",
        "match_id",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        "poisson.*",
    )


def blend_probabilities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the equally weighted blend of the three stored forecasts for each match."""
    return match_model.blend_stored_forecasts(
        open_live_views(spark, source).predictions
    )


def scenario_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate 1,000 final standings per league by sampling from the stored forecasts."""
    return forecasting.simulate_from_stored_forecasts(
        open_live_views(spark, source)
    ).standings()


def rank_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's probability of finishing in each position."""
    return forecasting.simulate_from_stored_forecasts(
        open_live_views(spark, source)
    ).rank_distribution()


def season_outlook(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's title, top-four and relegation probabilities and projected points from the stored forecasts."""
    scenarios = forecasting.simulate_from_stored_forecasts(
        open_live_views(spark, source)
    )
    return scenarios.outlook(LIVE_SEASON.year, match_model.SERVED_VERSION)


def title_history_publish(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill all legacy runs into the forecast history and return the updated table."""
    return forecasting.backfill_legacy_runs(open_warehouse(spark, source))


def forecast_refresh_freeze(spark: SparkSession, source: Source) -> DataFrame:
    """Refresh the Elo forecasts for unplayed fixtures and return the stored match forecasts."""
    views = open_live_views(spark, source)
    elo_forecasts = semi_join_leagues(
        forecasting.build_elo_forecasts(views), views.results
    )
    version = match_model.STORED_VERSIONS["elo"]
    return forecasting.publish_fixture_forecasts(
        views.warehouse, elo_forecasts, LIVE_SEASON.year, version, RUN_CLOCK
    )

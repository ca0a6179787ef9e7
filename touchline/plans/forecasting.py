"""Forecast the rest of the live season and publish the results."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.functions.forecasts import PROBABILITY_COLUMNS
from touchline.models import elo, goals, match_model
from touchline.models.trees import Booster
from touchline.operators import scenarios
from touchline.operators.relational import (
    semi_join_leagues,
    distinct_leagues,
    lookup_join,
)
from touchline.plans import checks, training
from touchline.plans.views import LiveViews
from touchline.quality import audit
from touchline.reports.title_race import get_latest_runs
from touchline.session import run_concurrently, materialize
from touchline.sources import tables
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse

GOAL_MODELS = Table("models", "goal_models")

# These columns were added to the season forecast schema at `LAYOUT_CHANGED_AT`.
NEW_LAYOUT_COLUMNS = (
    "top4_probability",
    "relegation_probability",
    "points_p10",
    "points_p90",
)
LAYOUT_CHANGED_AT = datetime(2026, 9, 28, tzinfo=UTC)


def fit_goal_models(views: LiveViews) -> DataFrame:
    """Fit each league's goal model on all its played matches, and store the coefficients."""
    return views.warehouse.replace(GOAL_MODELS, goals.fit(views.played))


def build_elo_forecasts(views: LiveViews) -> DataFrame:
    """Return the remaining fixtures with home and away Elo ratings and the resulting outcome probabilities."""
    teams_with_results = views.results.select("league", "team_name").distinct()
    ratings = views.ratings.join(teams_with_results, ["league", "team_name"])
    fixtures = views.remaining
    for side in ("home", "away"):
        fixtures = lookup_join(
            fixtures, ratings, {"league": "league", f"{side}_team": "team_name"}
        ).selectExpr(
            "* EXCEPT (elo_rating)",
            f"coalesce(elo_rating, {elo.MEAN_RATING}) AS {side}_elo",
        )
    return fixtures.withColumn(
        "forecast", elo.probabilities("home_elo - away_elo")
    ).selectExpr("* EXCEPT (forecast)", "forecast.*")


def build_served_forecasts(
    views: LiveViews,
    model: Booster,
    weights: Mapping[str, float] = match_model.SERVED_WEIGHTS,
) -> DataFrame:
    """Return blended and component forecasts for remaining fixtures in leagues that have started and have a goal model."""
    views.keep("played", "results")
    goal_models, _ = run_concurrently(
        views.warehouse.spark,
        lambda: fit_goal_models(views),
        lambda: views.keep("club_state"),
    )
    active_league_fixtures = semi_join_leagues(views.described_fixtures, views.results)
    return match_model.with_forecasts(
        goals.with_expected_goals(active_league_fixtures, goal_models),
        {0: model},
        "0",
        weights,
    )


def simulate_from_stored_forecasts(
    views: LiveViews, num_simulations: int = scenarios.SCENARIOS, seed: int = 0
) -> scenarios.Scenarios:
    """Simulate the rest of the season `num_simulations` times using the blend of the stored match forecasts."""
    forecasts = views.remaining.join(
        match_model.blend_stored_forecasts(views.predictions), ["league", "match_id"]
    )
    return scenarios.play_out(
        views.standings, forecasts, views.margins, num_simulations, seed
    )


def publish_fixture_forecasts(
    warehouse: Warehouse,
    forecasts: DataFrame,
    season: int,
    model_version: str,
    run_time: datetime,
) -> DataFrame:
    """Upsert forecasts for the remaining fixtures. Finished matches are not included, so their forecasts stay frozen."""
    with_metadata = forecasts.withColumns(
        {"model_version": lit(model_version), "predicted_at": lit(run_time)}
    )
    predictions = with_metadata.filter(
        "home_team IS NOT NULL AND away_team IS NOT NULL"
    ).selectExpr(
        "league",
        "match_id",
        "model_version",
        f"{int(season)} AS season",
        "try_cast(matchday AS int) AS matchday",
        "utc_date",
        "home_team AS home_team_name",
        "away_team AS away_team_name",
        *PROBABILITY_COLUMNS,
        "predicted_at",
    )
    return warehouse.upsert(tables.FIXTURE_PREDICTIONS, predictions)


def publish_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Upsert the latest run per league, week and model version into the forecast history."""
    return warehouse.upsert(
        tables.TITLE_FORECAST_HISTORY,
        get_latest_runs(runs, tables.TITLE_FORECAST_HISTORY.key),
    )


def backfill_legacy_runs(
    warehouse: Warehouse, schema_changed_at: datetime = LAYOUT_CHANGED_AT
) -> DataFrame:
    """Backfill runs that predate the history table, each with the schema in use when it ran."""
    runs = warehouse.read(tables.TITLE_FORECAST_RUNS, missing_ok=True)
    publish_runs(
        warehouse,
        runs.filter(col("scored_at") < schema_changed_at).drop(*NEW_LAYOUT_COLUMNS),
    )
    return publish_runs(warehouse, runs.filter(col("scored_at") >= schema_changed_at))


def forecast_season(
    views: LiveViews,
    run_time: datetime,
    strict: bool = True,
    num_simulations: int = scenarios.SCENARIOS,
    seed: int = 0,
) -> DataFrame:
    """Forecast with the saved model, publish and validate the three forecast tables, and return the season forecast.

    Each write replaces rows by key, so a run that fails between writes can be completed by rerunning it.
    """
    warehouse = views.warehouse
    year = views.season.year
    model_version = match_model.SERVED_VERSION
    served_forecasts = build_served_forecasts(views, training.load_model(warehouse))
    forecasts = materialize(
        served_forecasts.selectExpr(*views.remaining.columns, "blend.*")
    )

    def publish_season_forecast() -> DataFrame:
        standings = semi_join_leagues(views.standings, warehouse.read(GOAL_MODELS))
        season_forecast = scenarios.play_out(
            standings, forecasts, views.margins, num_simulations, seed
        ).outlook(year, model_version)
        return warehouse.replace(
            tables.LATEST_TITLE_FORECAST,
            season_forecast.withColumn("scored_at", lit(run_time)),
        )

    def initialize_history() -> None:
        if not warehouse.exists(tables.TITLE_FORECAST_HISTORY):
            publish_runs(warehouse, views.forecast_runs)

    latest, predictions, _ = run_concurrently(
        warehouse.spark,
        publish_season_forecast,
        lambda: publish_fixture_forecasts(
            warehouse, forecasts, year, model_version, run_time
        ),
        initialize_history,
    )
    publish_runs(warehouse, latest)
    check_results = audit.forecast_checks(
        distinct_leagues(latest),
        latest,
        semi_join_leagues(views.remaining, latest),
        predictions,
    )
    checks.record_check_results(
        warehouse,
        "forecast_checks",
        check_results,
        strict,
        passed="sums_to_one AND all_forecast",
    )
    return latest

"""Queries for team form, ratings and other match model features."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models import elo
from touchline.operators import form, history
from touchline.queries.context import (
    open_live_views,
    open_warehouse,
    open_history_views,
)
from touchline.seasons import CHECKPOINTS, TEST_SEASONS
from touchline.sources.warehouse import Source


def team_form(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's running totals, five-match form, win streak and position after every historical match."""
    return form.compute_team_form(open_history_views(spark, source).matches)


def final_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Return the final standings and champion of every past season."""
    return history.compute_final_tables(open_history_views(spark, source).matches)


def outcome_prior(spark: SparkSession, source: Source) -> DataFrame:
    """Return each league's historical home win, draw and away win rates."""
    return history.compute_outcome_prior(open_history_views(spark, source).history)


def margin_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return each league's distribution of winning margins."""
    return open_live_views(spark, source).margins


def elo_match_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return both teams' Elo ratings before and after every historical match."""
    rated_matches = open_history_views(spark, source).rated_matches.drop(
        "season_label", "score_home", "score_away"
    )
    return rated_matches.withColumnsRenamed(
        {"home_team": "home_team_name", "away_team": "away_team_name"}
    )


def elo_current_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's Elo rating after all historical and live-season results."""
    views = open_live_views(spark, source)
    return views.ratings.join(
        elo.summarize_rating_history(views.played), ["league", "team_name"]
    )


def model_training_frame(spark: SparkSession, source: Source) -> DataFrame:
    """Return the match model's training data, with class weights that would balance the three outcomes."""
    return form.with_class_weights(
        open_history_views(spark, source, "training_frame").training_frame
    )


def match_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the matches used to compare all models, with home and away team features."""
    return open_history_views(spark, source).pairs.selectExpr(
        "* EXCEPT (home, away, elo_gap, outcome)",
        "home.elo_rating AS home_elo",
        "away.elo_rating AS away_elo",
        "elo_gap",
        "outcome",
    )


def live_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's form after every live-season match, with its current rating."""
    return open_live_views(spark, source).live_features


def fixture_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the model features for both teams in every remaining fixture."""
    views = open_live_views(spark, source)
    views.keep("club_state")
    unpivoted = views.described_fixtures.selectExpr(
        "*", "stack(2, home_team, home, away_team, away) AS (team_name, side)"
    )
    return unpivoted.selectExpr(
        "league",
        "match_id",
        "side.is_home",
        "team_name",
        *(f"side.{feature}" for feature in form.FEATURES[1:]),
    )


def checkpoint_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's standings, form and rating after each checkpoint matchday of the test seasons."""
    return form.build_checkpoint_state(
        open_history_views(spark, source).rated_matches, TEST_SEASONS, CHECKPOINTS
    )

"""Reporting tables for a website or dashboard.

Every report accepts a `league` filter, which is pushed down to the reads. Weekly reports also accept a
`matchweek` filter. Both return exactly the matching rows of the full report; an unknown value returns no rows.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.relational import where_given
from touchline.plans import publishing
from touchline.queries.context import open_live_views, open_warehouse
from touchline.reports import fixtures, press, title_race
from touchline.sources import tables
from touchline.sources.warehouse import Source

League = str | None
OptionalMatchweek = int | None


def team_timeline(
    spark: SparkSession, source: Source, club: str | None = None, league: League = None
) -> DataFrame:
    """Return weekly results, sentiment and next-week coverage for all teams, or for one `club` (case-insensitive)."""
    return press.build_team_timeline(
        open_live_views(spark, source, league).press_results, club
    )


def matchweek_standings(
    spark: SparkSession,
    source: Source,
    league: League = None,
    matchweek: OptionalMatchweek = None,
) -> DataFrame:
    """Return the standings after every matchweek, with team details and sentiment."""
    views = open_live_views(spark, source, league)
    return press.build_matchweek_standings(
        where_given(views.press_results, matchweek_number=matchweek), views.dim_team
    )


def matchweek_totals(
    spark: SparkSession,
    source: Source,
    league: League = None,
    matchweek: OptionalMatchweek = None,
) -> DataFrame:
    """Return league-wide goals, article counts and mean sentiment for every matchweek."""
    return where_given(
        press.matchweek_totals(open_live_views(spark, source, league).press_results),
        matchweek_number=matchweek,
    )


def sentiment_top_bottom(
    spark: SparkSession,
    source: Source,
    league: League = None,
    matchweek: OptionalMatchweek = None,
) -> DataFrame:
    """Return the top five and bottom five teams by sentiment for every matchweek."""
    top_bottom = press.build_sentiment_top_bottom(
        open_live_views(spark, source, league).press_results
    )
    return where_given(top_bottom, matchweek_number=matchweek)


def covered_sentiment(
    spark: SparkSession,
    source: Source,
    league: League = None,
    matchweek: OptionalMatchweek = None,
) -> DataFrame:
    """Return sentiment and results for rows with enough articles for the sentiment to be meaningful."""
    return where_given(
        press.filter_well_covered(open_live_views(spark, source, league).press_results),
        matchweek_number=matchweek,
    )


def sentiment_pivot(
    spark: SparkSession, source: Source, league: League = None
) -> DataFrame:
    """Return sentiment pivoted by team and matchweek."""
    return press.build_sentiment_matrix(
        open_live_views(spark, source, league).press_results
    )


def title_board(
    spark: SparkSession, source: Source, league: League = None
) -> DataFrame:
    """Return each league's latest title forecast, with teams ranked."""
    return title_race.title_board(open_live_views(spark, source, league).forecast_runs)


def prediction_history(
    spark: SparkSession,
    source: Source,
    model_version: str | None = None,
    league: League = None,
) -> DataFrame:
    """Return all published season forecasts for `model_version`, which defaults to each league's latest version."""
    published_runs = title_race.get_latest_runs(
        open_live_views(spark, source, league).forecast_runs,
        tables.TITLE_FORECAST_HISTORY.key,
    )
    return title_race.get_version_history(published_runs, model_version)


def favourites_history(
    spark: SparkSession,
    source: Source,
    model_version: str | None = None,
    followed_club: str | None = None,
    league: League = None,
) -> DataFrame:
    """Return each team's title probability by week, with the current favourites flagged."""
    return title_race.build_favourites_history(
        prediction_history(spark, source, model_version, league), followed_club
    )


def top_shares_with_rest(
    spark: SparkSession,
    source: Source,
    followed_club: str | None = None,
    league: League = None,
) -> DataFrame:
    """Return the five favourites' shares of title probability and weekly coverage, aggregating the rest into one row."""
    views = open_live_views(spark, source, league)
    board = title_race.title_board(views.forecast_runs)
    return title_race.compute_favourite_shares(
        board, views.press_results, followed_club=followed_club
    )


def fixture_board(
    spark: SparkSession,
    source: Source,
    league: League = None,
    matchweek: OptionalMatchweek = None,
    next_week: bool = False,
) -> DataFrame:
    """Return stored match forecasts with status, score and a next-matchweek flag. `next_week` filters on that flag."""
    views = open_live_views(spark, source, league)
    board = fixtures.build_fixture_board(views.predictions, views.current_matches)
    return where_given(board, matchday=matchweek, is_next_week=next_week or None)


def matchweek_outlook(
    spark: SparkSession,
    source: Source,
    league: League = None,
    matchweek: OptionalMatchweek = None,
    next_week: bool = False,
) -> DataFrame:
    """Return each matchweek's mean forecast, expected home wins and highest-confidence prediction."""
    return fixtures.build_matchweek_outlook(
        fixture_board(spark, source, league, matchweek, next_week)
    )


def matchweek_reports_publish(
    spark: SparkSession,
    source: Source,
    league: League = None,
    matchweek: OptionalMatchweek = None,
) -> DataFrame:
    """Publish the five matchweek reports and return each week's leader, best and worst sentiment, totals and fixtures."""
    output_dir = open_warehouse(spark, source).output_dir
    return publishing.publish_matchweek_reports(
        spark, source, output_dir, league, matchweek
    )

"""Star schema for the live season: two dimensions, the fact table, and the standings derived from it."""

from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs
from touchline.operators.attribution import TEAM_WEEK
from touchline.operators.cleaning import IS_FINISHED, current_matches
from touchline.operators.names import with_canonical_names
from touchline.operators.relational import first_per_key

# Sort order for a team's running totals.
FACT_ORDER = "matchweek_number, match_id, is_home DESC"
CLUB_WINDOW = f"PARTITION BY league, team_name ORDER BY {FACT_ORDER}"

# Number of matches in the rolling window for a team's recent form.
FORM_MATCHES = 5


def build_team_dimension(raw_matches: DataFrame, spellings: DataFrame) -> DataFrame:
    """Build one row per team from its most recently ingested match, with surrogate keys assigned in name order."""
    sides = raw_matches.selectExpr(
        "league",
        "id",
        "ingested_at",
        """stack(2,
            true, home_team_name, home_team_id, home_team_short, home_team_tla, home_team_crest,
            false, away_team_name, away_team_id, away_team_short, away_team_tla, away_team_crest
        ) AS (is_home, spelling, team_id, short_name, tla, crest_url)""",
    ).filter("spelling IS NOT NULL")
    recency_order = "ingested_at DESC, id DESC, is_home DESC"
    latest_per_spelling = first_per_key(sides, ["league", "spelling"], recency_order)
    canonical_teams = with_canonical_names(
        latest_per_spelling, spellings, team_name="spelling"
    )
    return first_per_key(
        canonical_teams, ["league", "team_name"], recency_order
    ).selectExpr(
        "league",
        "team_name",
        "CAST(row_number() OVER (PARTITION BY league ORDER BY team_name) AS bigint) AS team_key",
        "team_id",
        "short_name",
        "tla",
        "crest_url",
    )


def build_matchweek_dimension(raw_matches: DataFrame) -> DataFrame:
    """Build one row per matchweek with its date range and finished match count."""
    scheduled_matches = current_matches(raw_matches).filter("matchday IS NOT NULL")
    return (
        scheduled_matches.withColumnRenamed("matchday", "matchweek_number")
        .groupBy("league", "matchweek_number")
        .agg(
            *exprs(
                "matchweek_number AS matchweek_key",
                "min(utc_date) AS start_date",
                "max(utc_date) AS end_date",
                "count(*) AS total_matches",
                f"count_if({IS_FINISHED}) AS matches_played",
                f"count(*) = count_if({IS_FINISHED}) AS is_complete",
            )
        )
    )


def build_team_results(finished_matches: DataFrame) -> DataFrame:
    """Unpivot finished matches to one row per side, with cumulative points and goal difference."""
    sides = finished_matches.filter("matchday IS NOT NULL").selectExpr(
        "league",
        "id AS match_id",
        "matchday AS matchweek_number",
        """stack(2,
            true, home_team, home_result, home_goals, away_goals, home_points, home_gd,
            false, away_team, away_result, away_goals, home_goals, away_points, away_gd
        ) AS (is_home, team_name, result, goals_for, goals_against, points, goal_difference)""",
    )
    cumulative_window = f"({CLUB_WINDOW} ROWS UNBOUNDED PRECEDING)"
    return sides.filter("team_name IS NOT NULL").selectExpr(
        "*",
        f"sum(points) OVER {cumulative_window} AS cumulative_points",
        f"sum(coalesce(goal_difference, 0)) OVER {cumulative_window} AS cumulative_gd",
    )


def with_sentiment(results: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Add pre-match sentiment (0 without coverage) to `build_team_results`, giving fact rows without dimension keys."""
    return results.join(sentiment, list(TEAM_WEEK), "left").fillna(
        0, ["avg_sentiment_score", "article_count"]
    )


def build_sentiment_fact(
    results_with_sentiment: DataFrame, team_dim: DataFrame, matchweek_dim: DataFrame
) -> DataFrame:
    """Build the fact table by joining both dimension keys onto `with_sentiment` output."""
    fact = results_with_sentiment.join(
        team_dim.select("league", "team_name", "team_key"),
        ["league", "team_name"],
        "left",
    )
    matchweek_keys = matchweek_dim.select("league", "matchweek_number", "matchweek_key")
    return fact.join(matchweek_keys, ["league", "matchweek_number"], "left").selectExpr(
        "league",
        "match_id",
        "is_home",
        "team_key",
        "matchweek_key",
        "team_name",
        "matchweek_number",
        "result",
        "goals_for",
        "goals_against",
        "points",
        "goal_difference",
        "avg_sentiment_score",
        "article_count",
        "cumulative_points",
        "cumulative_gd",
    )


def standings(results: DataFrame) -> DataFrame:
    """Compute the league table, with each team's record and recent form, from `build_team_results` or the fact table."""
    lagged_results_sql = ", ".join(
        f"lag(result, {offset}) OVER ({CLUB_WINDOW})"
        for offset in range(FORM_MATCHES - 1, 0, -1)
    )
    numbered_results = results.selectExpr(
        "*",
        f"row_number() OVER ({CLUB_WINDOW}) AS match_number",
        f"concat_ws(' ', {lagged_results_sql}, result) AS form",
    )
    team_totals = numbered_results.groupBy("league", "team_name").agg(
        *exprs(
            "max(matchweek_number) AS last_matchweek",
            "count(*) AS played",
            "count_if(result = 'W') AS wins",
            "count_if(result = 'D') AS draws",
            "count_if(result = 'L') AS losses",
            "coalesce(sum(goals_for), 0) AS goals_for",
            "coalesce(sum(goals_against), 0) AS goals_against",
            "sum(points) AS current_points",
            "coalesce(sum(goal_difference), 0) AS current_gd",
            "max(cumulative_gd) AS peak_gd",
            "max_by(form, match_number) AS form",
        )
    )
    standings_window = (
        "(PARTITION BY league ORDER BY current_points DESC, current_gd DESC, team_name)"
    )
    return team_totals.selectExpr(
        "league",
        "team_name",
        f"row_number() OVER {standings_window} AS position",
        "* EXCEPT (league, team_name)",
    )

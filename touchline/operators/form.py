"""Team form after each match, and the training and inference features for match models.

Training and serving both use `with_form`, which prevents training-serving skew in feature definitions.
Windows are partitioned by team and season or by matchday, never by league alone.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from touchline.functions.expressions import exprs, int_array
from touchline.models.elo import MEAN_RATING
from touchline.operators.cleaning import points_sql, result
from touchline.operators.marts import FORM_MATCHES
from touchline.operators.relational import first_per_key, lookup_join
from touchline.session import get_task_count

# Form features and their default values for a team that has not played yet.
FORM_DEFAULTS = {
    "rolling_points_5": 5,
    "rolling_gd_5": 0,
    "season_points": 0,
    "season_gd": 0,
    "season_position": 10,
    "win_rate": 0.33,
    "games_played": 1,
    "rolling_goals_for_5": 1,
    "rolling_goals_against_5": 1,
    "recent_win_streak": 0,
}
FORM_COLUMNS = tuple(FORM_DEFAULTS)
# Full feature set for one side: the venue and ratings of the upcoming match, plus the form features.
FEATURES = ("is_home", "elo_rating", "elo_diff", *FORM_COLUMNS)

# Approximate cap on matches per task, since a task holds both sides of each match in several sorts at once.
MATCHES_PER_TASK = 80_000

_CLUB_SEASON_WINDOW = (
    "PARTITION BY team, league, season ORDER BY matchday, id, is_home DESC"
)


def explode_match_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per side, including Elo ratings if present."""
    side_exprs = {
        "is_home": ("1L", "0L"),
        "team": ("home_team", "away_team"),
        "opponent": ("away_team", "home_team"),
        "goals_for": ("score_home", "score_away"),
        "goals_against": ("score_away", "score_home"),
        "gd": ("score_home - score_away", "score_away - score_home"),
    }
    if "home_elo" in matches.columns:
        side_exprs["elo_before"] = ("home_elo", "away_elo")
        side_exprs["elo_lead"] = ("home_elo - away_elo", "away_elo - home_elo")
        side_exprs["elo_after"] = ("home_elo_after", "away_elo_after")
    home_sql, away_sql = (", ".join(values) for values in zip(*side_exprs.values()))
    sides = matches.selectExpr(
        "league",
        "id",
        "season",
        "season_label",
        "matchday",
        f"stack(2, {home_sql}, {away_sql}) AS ({', '.join(side_exprs)})",
    )
    return sides.selectExpr(
        "*",
        f"{result('gd')} AS result",
        f"CAST({points_sql('gd')} AS bigint) AS points",
    )


def _partition_rated_sides(rated_matches: DataFrame, size: int = 0) -> DataFrame:
    """Repartition by league and season, then `explode_match_sides`, so all downstream windows share one shuffle.

    The rating step already processes each league in a single task, so this adds no bottleneck.
    """
    num_partitions = max(
        get_task_count(rated_matches.sparkSession), math.ceil(size / MATCHES_PER_TASK)
    )
    return explode_match_sides(
        rated_matches.repartition(num_partitions, "league", "season")
    )


def with_form(sides: DataFrame) -> DataFrame:
    """Add running totals, rolling form, win streak and table position, including the current match.

    Each matchday's ranking covers only the teams that played on it.
    """
    season_window = f"({_CLUB_SEASON_WINDOW} ROWS UNBOUNDED PRECEDING)"
    rolling_window = f"({_CLUB_SEASON_WINDOW} ROWS {FORM_MATCHES - 1} PRECEDING)"
    totals = sides.selectExpr(
        "*",
        f"sum(points) OVER {season_window} AS season_points",
        f"sum(gd) OVER {season_window} AS season_gd",
        f"sum(goals_for) OVER {season_window} AS season_goals_for",
        f"sum(goals_against) OVER {season_window} AS season_goals_against",
        f"count(*) OVER {season_window} AS games_played",
        f"avg(IF(result = 'W', 1, 0)) OVER {season_window} AS win_rate",
        f"CAST(sum(points) OVER {rolling_window} AS double) AS rolling_points_5",
        f"CAST(sum(gd) OVER {rolling_window} AS double) AS rolling_gd_5",
        f"avg(goals_for) OVER {rolling_window} AS rolling_goals_for_5",
        f"avg(goals_against) OVER {rolling_window} AS rolling_goals_against_5",
    )
    last_non_win_sql = f"max(IF(result = 'W', 0, games_played)) OVER {season_window}"
    standings_window = """(PARTITION BY league, season, matchday
        ORDER BY season_points DESC, season_gd DESC, season_goals_for DESC, team, id, is_home DESC)"""
    streaks = totals.selectExpr(
        "*", f"games_played - {last_non_win_sql} AS recent_win_streak"
    )
    return streaks.selectExpr(
        "*", f"CAST(row_number() OVER {standings_window} AS bigint) AS season_position"
    )


def compute_team_form(matches: DataFrame) -> DataFrame:
    """Compute the form of both teams after each match."""
    return with_form(explode_match_sides(matches)).selectExpr(
        "league",
        "id",
        "team",
        "season",
        "matchday",
        "opponent",
        "is_home",
        "goals_for",
        "goals_against",
        "gd",
        "result",
        "points",
        "season_goals_for",
        "season_goals_against",
        *FORM_COLUMNS,
    )


def build_training_features(matches: DataFrame) -> DataFrame:
    """Return a team's form after each match except its last of the season, with the next result as the target."""
    sides = explode_match_sides(matches).selectExpr(
        "*", f"lead(result) OVER ({_CLUB_SEASON_WINDOW}) AS next_result"
    )
    return (
        with_form(sides)
        .filter("next_result IS NOT NULL")
        .selectExpr(
            "league",
            "id",
            "team",
            "season",
            "season_label",
            "matchday",
            "opponent",
            "goals_for",
            "goals_against",
            "is_home",
            "points",
            "result",
            "gd",
            "rolling_points_5",
            "rolling_gd_5",
            "season_points",
            "season_gd",
            "season_goals_for",
            "season_goals_against",
            "games_played",
            "CAST(result = 'W' AS bigint) AS is_win",
            "win_rate",
            "season_position",
            "next_result",
            "CAST(next_result = 'W' AS bigint) AS target_win",
            "CAST(next_result = 'D' AS bigint) AS target_draw",
            "CAST(next_result = 'L' AS bigint) AS target_loss",
        )
    )


def training_frame(rated_matches: DataFrame, size: int = 0) -> DataFrame:
    """Return the `FEATURES` known before a team's next match, labelled with that match's result.

    Form is as of the current match; venue and ratings come from the next. A team's first and last matches
    of a season are never targets. `size` is the approximate match count, if known, and scales the partition count.
    """
    over_clause = f"OVER ({_CLUB_SEASON_WINDOW})"
    sides = _partition_rated_sides(rated_matches, size).selectExpr(
        "*",
        f"lead(struct(id, result, is_home, elo_before, elo_lead)) {over_clause} AS coming",
        f"lead(id, 2) {over_clause} IS NOT NULL AS is_predicted",
    )
    return (
        with_form(sides)
        .filter("is_predicted")
        .selectExpr(
            "league",
            "id",
            "team",
            "season",
            "matchday",
            "coming.id AS next_id",
            "coming.result AS next_result",
            "coming.is_home AS is_home",
            "coming.elo_before AS elo_rating",
            "coming.elo_lead AS elo_diff",
            *FORM_COLUMNS,
        )
    )


def with_class_weights(training_data: DataFrame) -> DataFrame:
    """Add a balanced `class_weight` so that wins, draws and losses have equal total weight."""
    class_counts = training_data.agg(
        *exprs(
            "count(*) AS n",
            *(f"count_if(next_result = '{label}') AS {label}" for label in "WDL"),
        )
    )
    weights_sql = ", ".join(f"'{label}', try_divide(n, 3 * {label})" for label in "WDL")
    class_weights = class_counts.selectExpr(
        f"stack(3, {weights_sql}) AS (next_result, class_weight)"
    )
    return training_data.join(broadcast(class_weights), "next_result").selectExpr(
        *training_data.columns, "class_weight"
    )


def build_match_pairs(training_data: DataFrame) -> DataFrame:
    """Pivot `training_frame` output to one row per match with `home` and `away` structs. Both sides are required."""
    sides = training_data.selectExpr(
        "*", f"struct(next_result, {', '.join(FEATURES)}) AS side"
    )
    over_clause = "OVER (PARTITION BY next_id, league, season ORDER BY is_home DESC)"
    pairs = sides.selectExpr(
        "league",
        "next_id AS match_id",
        "season",
        "team AS home_team",
        f"lead(team) {over_clause} AS away_team",
        "id AS home_previous_id",
        f"lead(id) {over_clause} AS away_previous_id",
        "side AS home",
        f"lead(side) {over_clause} AS away",
    )
    return pairs.filter("away_team IS NOT NULL").selectExpr(
        "*",
        "home.elo_rating - away.elo_rating AS elo_gap",
        "CASE home.next_result WHEN 'W' THEN 0 WHEN 'D' THEN 1 ELSE 2 END AS outcome",
    )


def unpivot_match_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot `build_match_pairs` output back to one training row per side."""
    return pairs.selectExpr(
        "league", "season", "match_id AS next_id", "inline(array(home, away))"
    )


def live_features(results: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the form after each live result, with the team's current rating. Null goals count as 0."""
    sides = results.selectExpr(
        "league",
        "match_id AS id",
        "0 AS season",
        "matchweek_number AS matchday",
        "is_home",
        "team_name AS team",
        "coalesce(goals_for, 0) AS goals_for",
        "coalesce(goals_against, 0) AS goals_against",
        "coalesce(goal_difference, 0) AS gd",
        "result",
        "points",
    )
    current_ratings = ratings.select("league", "team_name", "elo_rating")
    return lookup_join(
        with_form(sides), current_ratings, {"league": "league", "team": "team_name"}
    ).selectExpr(
        "league",
        "id AS match_id",
        "is_home",
        "team AS team_name",
        "matchday AS matchweek_number",
        f"coalesce(elo_rating, {MEAN_RATING}) AS elo_rating",
        *FORM_COLUMNS,
    )


def get_latest_team_state(live_form: DataFrame) -> DataFrame:
    """Return the latest `live_features` row for each `team`."""
    latest_form = first_per_key(live_form, ["league", "team_name"], "games_played DESC")
    return latest_form.selectExpr(
        "league", "team_name AS team", "elo_rating", *FORM_COLUMNS
    )


def with_side_features(
    fixtures: DataFrame,
    team_state: DataFrame,
    scope: Sequence[str] = ("league",),
    how: str = "left",
) -> DataFrame:
    """Add `home` and `away` structs holding each side's `FEATURES`, looked up in `team_state`.

    A team missing from `team_state` gets the default form and the mean rating; with `how="inner"` its
    fixtures are dropped instead.
    """
    defaults = {"elo_rating": MEAN_RATING, **FORM_DEFAULTS}
    for side in ("home", "away"):
        side_state = team_state.selectExpr(
            *scope,
            f"team AS {side}_team",
            f"struct({', '.join(defaults)}) AS {side}_state",
        )
        fixtures = lookup_join(fixtures, side_state, [*scope, f"{side}_team"], how)

    def features_sql(side: str, opponent_side: str) -> str:
        feature_exprs = {
            name: f"coalesce({side}_state.{name}, {default})"
            for name, default in defaults.items()
        }
        feature_exprs["is_home"] = "1L" if side == "home" else "0L"
        feature_exprs["elo_diff"] = (
            f"{feature_exprs['elo_rating']} - coalesce({opponent_side}_state.elo_rating, {MEAN_RATING})"
        )
        return f"struct({', '.join(f'{feature_exprs[name]} AS {name}' for name in FEATURES)}) AS {side}"

    return fixtures.selectExpr(
        "* EXCEPT (home_state, away_state)",
        features_sql("home", "away"),
        features_sql("away", "home"),
    )


def build_checkpoint_state(
    rated_matches: DataFrame, seasons: Sequence[int], checkpoints: Sequence[int]
) -> DataFrame:
    """Return each team's form, rating and remaining match count as of each matchday in `checkpoints`.

    A form row is valid until the team's next match, so it is forward-filled to the checkpoints in between.
    """
    sides = _partition_rated_sides(
        rated_matches.filter(col("season").isin(list(seasons)))
    ).selectExpr(
        "*",
        f"lead(matchday) OVER ({_CLUB_SEASON_WINDOW}) AS next_matchday",
        "count(*) OVER (PARTITION BY league, season, team) AS season_matches",
    )
    validity_condition = (
        "day >= matchday AND (next_matchday IS NULL OR day < next_matchday)"
    )
    return with_form(sides).selectExpr(
        "league",
        "season",
        f"explode(filter({int_array(checkpoints)}, day -> {validity_condition})) AS checkpoint",
        "team",
        "matchday AS last_matchday",
        "elo_after AS elo_rating",
        "season_matches - games_played AS remaining",
        *FORM_COLUMNS,
    )

"""Reports on stored match forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.functions.expressions import exprs
from touchline.functions.forecasts import PROBABILITY_COLUMNS, most_likely_outcome
from touchline.operators.cleaning import IS_FINISHED
from touchline.operators.relational import lookup_join


def build_fixture_board(
    predictions: DataFrame, current_matches: DataFrame
) -> DataFrame:
    """Join forecasts to match status and score, number them by kickoff, and flag the earliest unfinished week."""
    status_df = current_matches.selectExpr(
        "league", "id AS match_id", "status", "score_home", "score_away"
    )
    scheduled_df = predictions.filter("matchday IS NOT NULL").join(
        status_df, ["league", "match_id"]
    )
    unfinished_groups = scheduled_df.filter(f"NOT {IS_FINISHED}").groupBy(
        "league", "model_version"
    )
    with_next_week_df = lookup_join(
        scheduled_df,
        unfinished_groups.agg(expr("min(matchday) AS next_week")),
        ["league", "model_version"],
    )
    kickoff_window = "(PARTITION BY league, model_version, matchday ORDER BY utc_date NULLS LAST, match_id)"
    return with_next_week_df.selectExpr(
        "league",
        "match_id",
        "model_version",
        "matchday",
        f"row_number() OVER {kickoff_window} AS board_order",
        "utc_date",
        "home_team_name",
        "away_team_name",
        *PROBABILITY_COLUMNS,
        f"({IS_FINISHED}) IS TRUE AS played",
        "score_home",
        "score_away",
        "matchday <=> next_week AS is_next_week",
    )


def build_matchweek_outlook(board: DataFrame) -> DataFrame:
    """Return each week's mean probabilities, expected number of home wins and most confident prediction."""
    prediction_struct = f"""named_struct('probability', greatest({", ".join(PROBABILITY_COLUMNS)}), 'precedence', -board_order,
        'match_id', match_id, 'pick', array('home', 'draw', 'away')[{most_likely_outcome()}])"""
    weekly_df = board.groupBy("league", "model_version", "matchday").agg(
        *exprs(
            "count(*) AS fixtures",
            "avg(p_home) AS mean_home",
            "avg(p_draw) AS mean_draw",
            "avg(p_away) AS mean_away",
            "sum(p_home) AS expected_home_wins",
            f"max({prediction_struct}) AS surest",
        )
    )
    return weekly_df.selectExpr(
        "* EXCEPT (surest)",
        *(
            f"surest.{name} AS surest_{name}"
            for name in ("match_id", "pick", "probability")
        ),
    )

"""Audit checks on stored tables and published forecasts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.functions.expressions import round_for_comparison
from touchline.operators.cleaning import IS_FINISHED, current_matches
from touchline.operators.relational import sum_by_league, union_all

# Maximum deviation from 1 allowed for the sum of a league's title probabilities.
TOTAL_TOLERANCE = 0.01


def forecast_checks(
    leagues: DataFrame,
    title_forecast: DataFrame,
    remaining_fixtures: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    """Check per league that title probabilities sum to 1 and every remaining fixture has a forecast."""
    missing = remaining_fixtures.join(
        predictions, ["league", "match_id"], "anti"
    ).selectExpr("league", "1 AS missing_forecasts")
    totals = title_forecast.groupBy("league").agg(expr("sum(win_probability) AS total"))
    return (
        sum_by_league(leagues, missing)
        .join(totals, "league", "left")
        .selectExpr(
            "league",
            "coalesce(total, 0) AS total_probability",
            f"{round_for_comparison('abs(coalesce(total, 0) - 1)')} <= {TOTAL_TOLERANCE}D AS sums_to_one",
            "missing_forecasts",
            "missing_forecasts = 0 AS all_forecast",
        )
    )


def run_audit_checks(
    tables: Mapping[str, DataFrame], team_results: DataFrame, live_season: int
) -> DataFrame:
    """Report row counts for `tables`, first-week coverage, and leakage between live and training seasons."""
    history = tables["historical_matches"]
    live_matches = current_matches(tables["raw_matches"])
    teams = (
        live_matches.selectExpr(
            "league", "explode(array(home_team_name, away_team_name)) AS name"
        )
        .dropna()
        .distinct()
    )
    first_week_teams = (
        team_results.filter("matchweek_number = 1")
        .select("league", "team_name")
        .distinct()
    )
    totals = sum_by_league(
        *(
            df.groupBy("league").agg(expr(f"count(*) AS {name}"))
            for name, df in tables.items()
        ),
        history.filter(f"season = {int(live_season)}").selectExpr(
            "league", "1 AS live_in_history"
        ),
        live_matches.selectExpr(
            "league",
            f"season <> {int(live_season)} AS other_season_in_live",
            "matchday = 1 AS week1_matches",
            f"matchday = 1 AND {IS_FINISHED} AS week1_finished",
        ),
        teams.selectExpr("league", "1 AS live_teams"),
        first_week_teams.selectExpr("league", "1 AS week1_fact_teams"),
    )
    metric_cols = totals.columns[1:]
    stack_args = ", ".join(
        f"'rows', '{name}', {name}" if name in tables else f"'{name}', '', {name}"
        for name in metric_cols
    )
    season_counts = history.groupBy("league", "season").count()
    return union_all(
        [
            totals.selectExpr(
                "league",
                f"stack({len(metric_cols)}, {stack_args}) AS (measure, detail, n)",
            ),
            season_counts.selectExpr(
                "league",
                "'history_season' AS measure",
                "string(season) AS detail",
                "count AS n",
            ),
        ]
    )

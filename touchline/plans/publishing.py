"""Publish the matchweek reports, either in full or for a single league or matchweek."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs
from touchline.operators.relational import where_given
from touchline.plans.views import LiveViews
from touchline.reports import fixtures, press
from touchline.session import run_concurrently
from touchline.sources.tables import Table
from touchline.sources.warehouse import Source, Warehouse

STANDINGS = Table(
    "reports",
    "matchweek_standings",
    """league string, matchweek_number bigint, position int, team_name string, match_id bigint, short_name string,
    tla string, crest_url string, result string, goals_for int, goals_against int, points int,
    avg_sentiment_score double, article_count bigint, cumulative_points bigint, cumulative_gd bigint""",
    key=("league", "matchweek_number"),
)
TOTALS = Table(
    "reports",
    "matchweek_totals",
    """league string, matchweek_number bigint, team_rows bigint, total_goals bigint, total_articles bigint,
    avg_sentiment double, well_covered bigint""",
    key=("league", "matchweek_number"),
)
TOP_BOTTOM = Table(
    "reports",
    "sentiment_top_bottom",
    """league string, matchweek_number bigint, side string, list_rank int, team_name string,
    avg_sentiment_score double, article_count bigint""",
    key=("league", "matchweek_number"),
)
FIXTURE_BOARD = Table(
    "reports",
    "fixture_board",
    """league string, match_id bigint, model_version string, matchday int, board_order int, utc_date timestamp,
    home_team_name string, away_team_name string, p_home double, p_draw double, p_away double, played boolean,
    score_home bigint, score_away bigint, is_next_week boolean""",
    key=("league", "matchday"),
)
OUTLOOK = Table(
    "reports",
    "matchweek_outlook",
    """league string, model_version string, matchday int, fixtures bigint, mean_home double, mean_draw double,
    mean_away double, expected_home_wins double, surest_match_id bigint, surest_pick string,
    surest_probability double""",
    key=("league", "matchday"),
)


def publish_matchweek_reports(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    league: str | None = None,
    matchweek: int | None = None,
) -> DataFrame:
    """Write the five reports and return a summary with one row per league and matchweek.

    If `league` or `matchweek` is given, only the matching rows are replaced. Running totals and the next
    matchweek are still computed from the whole season.
    """
    warehouse = Warehouse(spark, source, output_dir)
    views = LiveViews(warehouse, league=league)
    views.keep("press_results")
    fixture_board = fixtures.build_fixture_board(
        views.predictions, views.current_matches
    )
    reports = {
        STANDINGS: press.build_matchweek_standings(views.press_results, views.dim_team),
        TOTALS: press.matchweek_totals(views.press_results),
        TOP_BOTTOM: press.build_sentiment_top_bottom(views.press_results),
        FIXTURE_BOARD: fixture_board,
        OUTLOOK: fixtures.build_matchweek_outlook(fixture_board),
    }

    def publish(table: Table, df: DataFrame) -> DataFrame:
        if league is None and matchweek is None:
            return warehouse.replace(table, df)
        filter_to_scope = partial(
            where_given, **dict(zip(table.key, (league, matchweek)))
        )
        stale_keys = (
            filter_to_scope(warehouse.read(table, missing_ok=True))
            .select(*table.key)
            .distinct()
        )
        return filter_to_scope(
            warehouse.upsert(table, filter_to_scope(df), clear=stale_keys)
        )

    return _digest(
        *run_concurrently(
            spark, *(partial(publish, *report) for report in reports.items())
        )[:-1]
    )


def _digest(
    standings: DataFrame,
    totals: DataFrame,
    top_bottom: DataFrame,
    fixture_board: DataFrame,
) -> DataFrame:
    matchweek_expr = "matchweek_number AS matchweek"
    report_dfs = (
        standings.filter("position = 1").selectExpr(
            "league", matchweek_expr, "team_name AS leader"
        ),
        totals.selectExpr(
            "league", matchweek_expr, "total_goals", "total_articles", "avg_sentiment"
        ),
        top_bottom.filter("list_rank = 1").selectExpr(
            "league", matchweek_expr, "side", "team_name"
        ),
        fixture_board.selectExpr(
            "league", "bigint(matchday) AS matchweek", "match_id", "is_next_week"
        ),
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        report_dfs,
    )
    return combined.groupBy("league", "matchweek").agg(
        F.max("leader").alias("leader"),
        *exprs(
            *(
                f"max(IF(side = '{side}', team_name, NULL)) AS most_{side}"
                for side in ("positive", "negative")
            )
        ),
        *(
            F.max(name).alias(name)
            for name in ("total_goals", "total_articles", "avg_sentiment")
        ),
        *exprs(
            "count(DISTINCT match_id) AS fixtures",
            "any(is_next_week IS TRUE) AS is_next_week",
        ),
    )

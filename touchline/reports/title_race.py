"""Reports on stored season forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.functions.expressions import exprs
from touchline.operators.relational import lookup_join

# Top-four probability above which a club is considered all but certain to qualify.
NEAR_CERTAIN_THRESHOLD = 0.9
FAVOURITES_TRACKED = 6
FAVOURITES_NAMED = 5

_ORDER_BY_ODDS = "ORDER BY win_probability DESC NULLS LAST, team_name"


def get_latest_runs(
    runs: DataFrame, partition_by: Sequence[str] = ("league",)
) -> DataFrame:
    """Return all rows of the latest run in each group. Each map task shuffles only its own latest run."""
    latest_first = "scored_at DESC, season DESC, matchweek DESC, model_version DESC"
    ranked_df = runs.selectExpr(
        "*",
        f"rank() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {latest_first}) AS age",
    )
    return ranked_df.filter("age = 1").drop("age")


def title_board(runs: DataFrame) -> DataFrame:
    """Rank each league's latest forecast, adding total probability, leader gap and the near-certain top-four count."""
    rank_window = f"PARTITION BY league {_ORDER_BY_ODDS}"
    unbounded_window = (
        f"({rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return get_latest_runs(runs).selectExpr(
        "league",
        "team_name",
        f"row_number() OVER ({rank_window}) AS board_rank",
        "season",
        "matchweek",
        "model_version",
        "win_probability",
        "avg_final_points",
        "avg_final_rank",
        "top4_probability",
        "relegation_probability",
        "points_p10",
        "points_p90",
        f"coalesce(sum(win_probability) OVER {unbounded_window}, 0) AS total_probability",
        f"first(win_probability) OVER {unbounded_window} - nth_value(win_probability, 2) OVER {unbounded_window} AS leader_gap",
        f"count_if(top4_probability > {NEAR_CERTAIN_THRESHOLD}D) OVER {unbounded_window} AS top4_locks",
    )


def get_version_history(
    history: DataFrame, model_version: str | None = None
) -> DataFrame:
    """Return the published weeks of one model version, by default each league's latest. Versions are never mixed."""
    if model_version is not None:
        return history.filter(col("model_version") == model_version)
    latest_versions_df = (
        get_latest_runs(history).select("league", "model_version").distinct()
    )
    return lookup_join(
        history, latest_versions_df, ["league", "model_version"], "inner"
    )


def build_favourites_history(
    version_history: DataFrame, followed_club: str | None = None
) -> DataFrame:
    """Rank the weekly title odds returned by `get_version_history`.

    Once there are at least two weeks to plot, the latest week's leading clubs and the
    `followed_club` are flagged as favourites on all their rows.
    """
    week_ranges_df = version_history.groupBy("league").agg(
        *exprs(
            "min(struct(season, matchweek)) AS first_week",
            "max(struct(season, matchweek)) AS last_week",
        )
    )
    ranked_df = lookup_join(
        version_history, week_ranges_df, ["league"], "inner"
    ).selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY league, season, matchweek {_ORDER_BY_ODDS}) AS week_rank",
    )
    is_latest_favourite = f"""any(
        struct(season, matchweek) = last_week AND week_rank <= {FAVOURITES_TRACKED} AND win_probability IS NOT NULL
    ) OVER (PARTITION BY league, team_name)"""
    return ranked_df.withColumn(
        "is_followed", col("team_name").eqNullSafe(followed_club)
    ).selectExpr(
        "league",
        "season",
        "matchweek",
        "team_name",
        "model_version",
        "win_probability",
        "week_rank",
        f"first_week < last_week AND (is_followed OR {is_latest_favourite}) AS is_favourite",
    )


def compute_favourite_shares(
    board: DataFrame,
    fact_df: DataFrame,
    num_favourites: int = FAVOURITES_NAMED,
    followed_club: str | None = None,
) -> DataFrame:
    """Compute the favourites' shares of the title odds and weekly coverage, grouping other clubs into a final row.

    The `followed_club` also gets its own row in the coverage breakdown.
    """
    is_favourite = f"board_rank <= {int(num_favourites)}"
    odds_df = board.selectExpr(
        "league",
        "'title' AS measure",
        "CAST(matchweek AS bigint) AS matchweek",
        f"IF({is_favourite}, team_name, NULL) AS team_name",
        "coalesce(win_probability, 0) AS amount",
        "board_rank AS precedence",
    )
    article_counts_df = fact_df.filter("article_count > 0").select(
        "league", "matchweek_number", "team_name", "article_count"
    )
    ranks_df = board.select("league", "team_name", "board_rank")
    club_weeks_df = article_counts_df.distinct().withColumn(
        "is_followed", col("team_name").eqNullSafe(followed_club)
    )
    coverage_df = lookup_join(
        club_weeks_df, ranks_df, ["league", "team_name"]
    ).selectExpr(
        "league",
        "'coverage' AS measure",
        "matchweek_number AS matchweek",
        f"IF(is_followed OR {is_favourite}, team_name, NULL) AS team_name",
        "CAST(article_count AS double) AS amount",
        "-article_count AS precedence",
    )
    aggregated_df = (
        odds_df.unionByName(coverage_df)
        .groupBy("league", "measure", "matchweek", "team_name")
        .agg(
            *exprs(
                "count(*) AS teams",
                "sum(amount) AS amount",
                "min(precedence) AS precedence",
            )
        )
    )
    slot_window = "(PARTITION BY league, measure, matchweek ORDER BY team_name IS NULL, precedence, team_name)"
    return aggregated_df.selectExpr(
        "league",
        "measure",
        "matchweek",
        f"row_number() OVER {slot_window} AS slot",
        "team_name",
        "teams",
        "amount",
    )

"""Aggregations over historical results: final tables, base rates and winning margins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.functions.expressions import exprs, int_array
from touchline.functions.forecasts import PROBABILITY_COLUMNS, outcome_code
from touchline.operators.cleaning import HAS_SCORE
from touchline.operators.form import explode_match_sides

# Default match count per winning margin, used for groups with no wins yet.
DEFAULT_MARGINS = {1: 3, 2: 2, 3: 1}


def compute_final_tables(matches: DataFrame) -> DataFrame:
    """Compute each season's league table, ranked by points, goal difference and team name."""
    totals = (
        explode_match_sides(matches)
        .groupBy("league", "season", "team")
        .agg(*exprs("count(*) AS played", "sum(points) AS points", "sum(gd) AS gd"))
    )
    position_sql = "row_number() OVER (PARTITION BY league, season ORDER BY points DESC, gd DESC, team)"
    return totals.selectExpr(
        "*", f"{position_sql} AS position", f"{position_sql} = 1 AS is_champion"
    )


def compute_outcome_shares(
    outcomes: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute each group's match count and the relative frequency of each `outcome`, as forecast probabilities."""
    share_exprs = (
        f"count_if(outcome = {code}) / count(*) AS {column}"
        for code, column in enumerate(PROBABILITY_COLUMNS)
    )
    return outcomes.groupBy(*group_columns).agg(*exprs("count(*) AS n", *share_exprs))


def compute_outcome_prior(history: DataFrame) -> DataFrame:
    """Compute each league's home win, draw and away win rates over all historical matches with a score."""
    return compute_outcome_shares(
        history.filter(HAS_SCORE).withColumn("outcome", outcome_code()), ["league"]
    )


def expand_to_test_seasons(df: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Repeat each row for every `test_season` in `seasons` that is later than the row's `season`."""
    later_seasons_sql = (
        f"filter({int_array(seasons, 'bigint')}, tested -> tested > season)"
    )
    return df.filter(f"season < {max(seasons, default=0)}").selectExpr(
        "*", f"explode({later_seasons_sql}) AS test_season"
    )


def count_margins(matches: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Count the `matches` won by each `margin` in each group."""
    win_margins = matches.filter("score_home <> score_away").selectExpr(
        *group_columns, "abs(score_home - score_away) AS margin"
    )
    return win_margins.groupBy(*group_columns, "margin").agg(
        expr("count(*) AS matches")
    )


def compute_margin_distribution(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Normalize `count_margins` output to a distribution per row of `groups`, whose columns must exist in `counts`."""
    group_columns = groups.columns
    counts = groups.join(
        counts.groupBy(*group_columns, "margin").agg(expr("sum(matches) AS matches")),
        group_columns,
        "left",
    )
    defaults_sql = ", ".join(
        f"struct({margin}L AS margin, {count}L AS matches)"
        for margin, count in DEFAULT_MARGINS.items()
    )
    filled_counts = counts.selectExpr(
        *group_columns,
        f"inline(IF(margin IS NULL, array({defaults_sql}), array(struct(margin, matches))))",
        "margin IS NULL AS is_default",
    )
    partition_clause = f"PARTITION BY {', '.join(group_columns)}"
    return filled_counts.selectExpr(
        *group_columns,
        "margin",
        "matches",
        f"matches / sum(matches) OVER ({partition_clause}) AS probability",
        f"sum(matches) OVER ({partition_clause} ORDER BY margin) / sum(matches) OVER ({partition_clause}) AS cumulative",
        "is_default",
    )


def collect_margin_cdf(
    distribution: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Collect `compute_margin_distribution` output into two ascending arrays per group, one element per margin."""
    return distribution.groupBy(*group_columns).agg(
        *exprs(
            "sort_array(collect_list(margin)) AS margins",
            "sort_array(collect_list(cumulative)) AS cumulative",
        )
    )

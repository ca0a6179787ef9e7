"""Per-league rank correlations between match results and the news sentiment before and after them."""

from pyspark.sql import DataFrame

from touchline.functions.expressions import round_for_comparison, exprs
from touchline.functions.statistics import correlation_p_value

# Minimum sample size; groups with fewer pairs get a null coefficient.
MIN_PAIRS = 8


def spearman_correlation(pairs_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute Spearman's `rho`, its `p_value` and the count `n` of non-null `x, y` pairs per group.

    Duplicate pairs are first aggregated into one weighted row, and ranks are derived from cumulative counts.
    """
    counts_df = pairs_df.groupBy(*group_cols, "x", "y").agg(
        *exprs("count_if(x IS NOT NULL AND y IS NOT NULL) AS weight")
    )
    partition_by = f"PARTITION BY {', '.join(group_cols)}"

    def centred_rank(column: str) -> str:
        cumulative_count = f"sum(weight) OVER ({partition_by} ORDER BY {column})"
        tie_count = (
            f"sum(weight) OVER ({partition_by} ORDER BY {column} RANGE CURRENT ROW)"
        )
        return f"{cumulative_count} - ({tie_count} + sum(weight) OVER ({partition_by})) / 2 AS {column}_rank"

    ranked_df = counts_df.selectExpr("*", centred_rank("x"), centred_rank("y"))
    denominator = "sqrt(sum(weight * x_rank * x_rank) * sum(weight * y_rank * y_rank))"
    coefficients_df = ranked_df.groupBy(*group_cols).agg(
        *exprs(
            "sum(weight) AS n",
            f"IF(sum(weight) < {MIN_PAIRS}, NULL, try_divide(sum(weight * x_rank * y_rank), {denominator})) AS rho",
        )
    )
    return coefficients_df.withColumn("p_value", correlation_p_value("rho", "n"))


def sentiment_correlation(timeline_df: DataFrame) -> DataFrame:
    """Compute three sentiment-result correlations per league over weeks with articles, plus coverage counts."""
    current_sentiment = (
        f"IF(article_count > 0, {round_for_comparison('avg_sentiment_score')}, NULL)"
    )
    next_sentiment = (
        f"IF(next_article_count > 0, {round_for_comparison('next_sentiment')}, NULL)"
    )
    pairs_df = timeline_df.selectExpr(
        "league",
        f"""stack(3,
            'sentiment_points', {current_sentiment}, points,
            'sentiment_gd', {current_sentiment}, goal_difference,
            'points_next_sentiment', {next_sentiment}, points
        ) AS (relationship, x, y)""",
    )
    coverage_df = timeline_df.groupBy("league").agg(
        *exprs(
            "count(DISTINCT matchweek_number) AS matchweeks",
            "count_if(article_count > 0) AS covered_rows",
            "sum(article_count) AS articles",
        )
    )
    return spearman_correlation(pairs_df, ["league", "relationship"]).join(
        coverage_df, "league"
    )

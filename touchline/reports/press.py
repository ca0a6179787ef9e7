"""Reports comparing results with press sentiment. They accept the fact table with or without its dimension keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower

from touchline.functions.expressions import round_for_comparison, exprs
from touchline.operators.marts import CLUB_WINDOW

# Mean sentiment is unreliable with fewer articles than this.
MIN_COVERAGE_ARTICLES = 8
# Minimum number of well-covered rows to compare clubs within a week, and weeks within a club.
MIN_CLUBS_TO_COMPARE = 4
MIN_WEEKS_TO_COMPARE = 3

TOP_BOTTOM_SIZE = 5
MATCHWEEKS = 38

_MATCHWEEK_WINDOW = "PARTITION BY league, matchweek_number"
_COMPARABLE_SENTIMENT = round_for_comparison("avg_sentiment_score")


def build_team_timeline(fact_df: DataFrame, club: str | None = None) -> DataFrame:
    """Number each club's matches and add the next matchweek's coverage. The `club` filter is case-insensitive."""
    if club is not None:
        fact_df = fact_df.filter(lower("team_name") == lower(lit(club)))
    next_week_window = "(PARTITION BY league, team_name ORDER BY matchweek_number RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)"
    return fact_df.selectExpr(
        "league",
        "match_id",
        "is_home",
        "team_name",
        "lower(team_name) AS search_name",
        f"row_number() OVER ({CLUB_WINDOW}) AS match_number",
        "matchweek_number",
        "result",
        "goals_for",
        "goals_against",
        "points",
        "goal_difference",
        "cumulative_points",
        "cumulative_gd",
        "avg_sentiment_score",
        "article_count",
        f"max(avg_sentiment_score) OVER {next_week_window} AS next_sentiment",
        f"max(article_count) OVER {next_week_window} AS next_article_count",
    )


def _with_position(fact_df: DataFrame) -> DataFrame:
    standings_window = f"({_MATCHWEEK_WINDOW} ORDER BY cumulative_points DESC, cumulative_gd DESC, team_name, match_id, is_home DESC)"
    return fact_df.selectExpr("*", f"row_number() OVER {standings_window} AS position")


def build_matchweek_standings(fact_df: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Return the standings after each matchweek for the clubs that played in it, with display names."""
    return (
        _with_position(fact_df)
        .join(teams_df.drop("team_key"), ["league", "team_name"], "left")
        .selectExpr(
            "league",
            "matchweek_number",
            "position",
            "team_name",
            "match_id",
            "IF(short_name <> '', short_name, team_name) AS short_name",
            "IF(tla <> '', tla, upper(left(team_name, 3))) AS tla",
            "crest_url",
            "result",
            "goals_for",
            "goals_against",
            "points",
            "avg_sentiment_score",
            "article_count",
            "cumulative_points",
            "cumulative_gd",
        )
    )


def matchweek_totals(fact_df: DataFrame) -> DataFrame:
    """Aggregate goals, articles and mean club sentiment per matchweek. A club with no coverage counts as 0."""
    return fact_df.groupBy("league", "matchweek_number").agg(
        *exprs(
            "count(*) AS team_rows",
            "coalesce(sum(goals_for), 0) AS total_goals",
            "sum(article_count) AS total_articles",
            "avg(avg_sentiment_score) AS avg_sentiment",
            f"count_if(article_count >= {MIN_COVERAGE_ARTICLES}) AS well_covered",
        )
    )


def build_sentiment_top_bottom(
    fact_df: DataFrame, top_n: int = TOP_BOTTOM_SIZE
) -> DataFrame:
    """Return each matchweek's top and bottom clubs by sentiment, breaking ties by position. The lists may overlap."""
    ranked_df = _with_position(fact_df).selectExpr(
        "*",
        f"row_number() OVER ({_MATCHWEEK_WINDOW} ORDER BY {_COMPARABLE_SENTIMENT} DESC, position) AS place",
        f"CAST(count(*) OVER ({_MATCHWEEK_WINDOW}) AS int) AS places",
    )
    return ranked_df.selectExpr(
        "league",
        "matchweek_number",
        "stack(2, 'positive', place, 'negative', places + 1 - place) AS (side, list_rank)",
        "team_name",
        "avg_sentiment_score",
        "article_count",
    ).filter(f"list_rank <= {int(top_n)}")


def filter_well_covered(
    fact_df: DataFrame, min_articles: int = MIN_COVERAGE_ARTICLES
) -> DataFrame:
    """Keep rows with at least `min_articles` articles, and flag whether their week and club have enough data to compare."""
    sentiment_varies = f"min({_COMPARABLE_SENTIMENT}) OVER ({_MATCHWEEK_WINDOW}) < max({_COMPARABLE_SENTIMENT}) OVER ({_MATCHWEEK_WINDOW})"
    return fact_df.filter(f"article_count >= {int(min_articles)}").selectExpr(
        "league",
        "match_id",
        "is_home",
        "team_name",
        "matchweek_number",
        "avg_sentiment_score",
        "article_count",
        "points",
        "goal_difference",
        f"count(*) OVER ({_MATCHWEEK_WINDOW}) >= {MIN_CLUBS_TO_COMPARE} AND {sentiment_varies} AS week_comparable",
        f"count(*) OVER (PARTITION BY league, team_name) >= {MIN_WEEKS_TO_COMPARE} AS team_comparable",
    )


def build_sentiment_matrix(
    fact_df: DataFrame,
    matchweeks: int = MATCHWEEKS,
    min_articles: int = MIN_COVERAGE_ARTICLES,
) -> DataFrame:
    """Pivot sentiment to one column per matchweek and rank clubs by their mean. Cells below `min_articles` are null."""
    week_columns = [f"mw_{week}" for week in range(1, matchweeks + 1)]
    long_df = fact_df.selectExpr(
        "league",
        "team_name",
        "concat('mw_', matchweek_number) AS cell",
        f"IF(article_count >= {int(min_articles)}, avg_sentiment_score, NULL) AS sentiment",
    )
    wide_df = (
        long_df.groupBy("league", "team_name")
        .pivot("cell", week_columns)
        .max("sentiment")
    )
    non_null_scores = f"array_compact(array({', '.join(week_columns)}))"
    score_sum = f"aggregate({non_null_scores}, 0D, (so_far, cell) -> so_far + cell)"
    with_mean_df = wide_df.selectExpr(
        "*", f"try_divide({score_sum}, size({non_null_scores})) AS mean_sentiment"
    )
    rank_window = f"(PARTITION BY league ORDER BY {round_for_comparison('mean_sentiment')} DESC NULLS LAST, team_name)"
    return with_mean_df.selectExpr(
        "league",
        "team_name",
        f"row_number() OVER {rank_window} AS row_rank",
        "mean_sentiment",
        *week_columns,
    )

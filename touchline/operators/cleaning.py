"""Clean and deduplicate raw loads to one row per match or article.

Where a filter is applied before deduplication, an older row that passes the filter is kept
over a newer one that does not.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from touchline.functions.dates import parse_publication_time
from touchline.operators.names import with_canonical_teams
from touchline.operators.relational import LeagueSalts, latest_per_key

HAS_TITLE = "trim(title) <> ''"
IS_DATED = "matchday IS NOT NULL AND utc_date IS NOT NULL"
IS_FINISHED = "status = 'FINISHED'"
HAS_SCORE = "score_home IS NOT NULL AND score_away IS NOT NULL"


def result(goal_difference: str) -> str:
    """Return the SQL expression for a team's result (W, D or L). A null score counts as a loss."""
    return f"CASE WHEN {goal_difference} > 0 THEN 'W' WHEN {goal_difference} = 0 THEN 'D' ELSE 'L' END"


def points_sql(goal_difference: str) -> str:
    """Return the SQL expression for the points awarded for `result`."""
    return f"CASE WHEN {goal_difference} > 0 THEN 3 WHEN {goal_difference} = 0 THEN 1 ELSE 0 END"


def current_matches(raw_matches: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each match."""
    return latest_per_key(raw_matches, "league", "id")


def clean_fixtures(raw_matches: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return every match that has a matchday and a kickoff time, whether played or not."""
    dated_matches = current_matches(raw_matches.filter(IS_DATED))
    return with_canonical_teams(dated_matches, spellings).selectExpr(
        "league",
        "id",
        "matchday",
        "status",
        "utc_date AS match_date",
        "home_team",
        "away_team",
        "season",
    )


def get_finished_matches(raw_matches: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return the latest finished version of each match, with result, points and goal difference per side."""
    finished_matches = with_canonical_teams(
        current_matches(raw_matches.filter(IS_FINISHED)), spellings
    )
    typed_matches = finished_matches.selectExpr(
        "league",
        "id",
        "season",
        "matchday",
        "status",
        "utc_date AS match_date",
        "home_team",
        "away_team",
        *(
            f"{side}_team_{field}"
            for field in ("id", "short", "tla", "crest")
            for side in ("home", "away")
        ),
        "try_cast(score_home AS int) AS home_goals",
        "try_cast(score_away AS int) AS away_goals",
        "try_cast(score_home_ht AS int) AS home_goals_ht",
        "try_cast(score_away_ht AS int) AS away_goals_ht",
        "score_winner",
        "last_updated",
        "ingested_at",
    )
    margins = {"home": "home_goals - away_goals", "away": "away_goals - home_goals"}
    return typed_matches.selectExpr(
        "*",
        *(f"{result(margin)} AS {side}_result" for side, margin in margins.items()),
        *(f"{points_sql(margin)} AS {side}_points" for side, margin in margins.items()),
        *(f"{margin} AS {side}_gd" for side, margin in margins.items()),
    )


def get_remaining_fixtures(
    raw_matches: DataFrame, spellings: DataFrame, season: int
) -> DataFrame:
    """Return the season's unfinished matches, including postponed, cancelled and in-play ones."""
    unfinished_matches = current_matches(raw_matches).filter(
        f"season = {int(season)} AND NOT {IS_FINISHED}"
    )
    return with_canonical_teams(unfinished_matches, spellings).selectExpr(
        "league",
        "id AS match_id",
        "matchday",
        "utc_date",
        "status",
        "home_team",
        "away_team",
    )


def filter_valid_history(history: DataFrame) -> DataFrame:
    """Return historical matches with a matchday, a score and two distinct teams. Names are not canonicalized."""
    valid_matches = history.filter(
        f"matchday IS NOT NULL AND {HAS_SCORE} AND home_team_name <> away_team_name"
    )
    return valid_matches.selectExpr(
        "league",
        "id",
        "season",
        "season_label",
        "matchday",
        "home_team_name AS home_team",
        "away_team_name AS away_team",
        "score_home",
        "score_away",
    )


def combine_played_matches(
    history: DataFrame, raw_matches: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Union historical and live results under canonical names, as training data for ratings and goal models."""
    columns = (
        "league",
        "id",
        "season",
        "matchday",
        "home_team_name",
        "away_team_name",
        "score_home",
        "score_away",
    )
    historical_matches = history.selectExpr(*columns, "'history' AS origin")
    live_matches = (
        current_matches(raw_matches)
        .filter(IS_FINISHED)
        .selectExpr(*columns, "'live' AS origin")
    )
    scored_matches = historical_matches.union(live_matches).filter(
        f"matchday IS NOT NULL AND {HAS_SCORE}"
    )
    canonical_matches = with_canonical_teams(scored_matches, spellings).filter(
        "home_team <> away_team"
    )
    return canonical_matches.selectExpr(
        "league",
        "origin",
        "id",
        "season",
        "matchday",
        "home_team",
        "away_team",
        "score_home",
        "score_away",
    )


def parse_publication_times(
    raw_articles: DataFrame, season_start: datetime
) -> DataFrame:
    """Return each load's raw publication date, its parsed timestamp and an `in_season` flag."""
    loads = raw_articles.select(
        "league", "url", "ingested_at", "published_at"
    ).distinct()
    parsed_loads = loads.withColumn(
        "published_utc", parse_publication_time("published_at")
    )
    return parsed_loads.withColumn(
        "in_season", coalesce(col("published_utc") >= season_start, lit(False))
    )


def get_latest_articles(raw_articles: DataFrame) -> DataFrame:
    """Return the latest version of each article that has a non-blank title."""
    return latest_per_key(raw_articles.filter(HAS_TITLE), "league", "url")


def clean_articles(
    raw_articles: DataFrame, spellings: DataFrame, salts: LeagueSalts
) -> DataFrame:
    """Return the `get_latest_articles` rows that have a team query, with a canonical team name and parsed date.

    Each league's spellings are collected into one map, so the name lookup and the deduplication
    share a single shuffle on league and salt, and no team's articles are skewed into one task.
    """
    name_maps = spellings.filter("name IS NOT NULL").groupBy("league")
    name_maps = name_maps.agg(
        expr(
            "map_from_entries(collect_list(struct(name, canonical_name))) AS canonical"
        )
    )
    versions = salts.spread(raw_articles.filter(HAS_TITLE), "url").join(
        salts.copy(name_maps), ["league", "salt"], "left"
    )
    versions = versions.selectExpr(
        "* EXCEPT (canonical)",
        "coalesce(canonical[team_query], team_query) AS team_name",
    )
    latest_articles = latest_per_key(versions, "url", "league", "salt").filter(
        "team_query IS NOT NULL"
    )
    return latest_articles.withColumn(
        "published_at", parse_publication_time("published_at")
    ).selectExpr(
        "league",
        "url AS article_url",
        "title",
        "description",
        "content",
        "source_name",
        "published_at",
        "team_name",
        "team_query AS original_team_query",
        "ingested_at",
    )

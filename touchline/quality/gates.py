"""Quality gates that validate the raw tables before downstream tables are built."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, unix_micros

from touchline.functions.dates import parse_publication_time
from touchline.functions.expressions import exprs
from touchline.operators import names
from touchline.operators.cleaning import current_matches
from touchline.operators.relational import latest_per_key, sum_by_league, lookup_join
from touchline.quality.results import unpivot_checks

# Match statuses documented by the provider.
MATCH_STATUSES = (
    "SCHEDULED",
    "TIMED",
    "LIVE",
    "IN_PLAY",
    "PAUSED",
    "FINISHED",
    "POSTPONED",
    "SUSPENDED",
    "CANCELLED",
    "AWARDED",
)

# Plausible (min, max) row counts per league and season.
MATCH_ROW_COUNT_RANGE = (10, 400)
ARTICLE_ROW_COUNT_RANGE = (1, 100_000)

# Freshness thresholds per source, in days: (warn after, error after).
FRESHNESS_DAYS = {"raw_matches": (8, 30), "raw_news_articles": (2, 14)}


def match_gate(
    raw_matches: DataFrame,
    lookup: DataFrame,
    rows: tuple[int, int] = MATCH_ROW_COUNT_RANGE,
) -> DataFrame:
    """Validate required fields, teams, statuses, value ranges and matchday completeness for a double round robin."""
    roster = names.get_roster(lookup)
    matches = current_matches(raw_matches)
    for side in ("home", "away"):
        known_teams = roster.selectExpr("*", f"true AS {side}_listed")
        matches = lookup_join(
            matches, known_teams, {"league": "league", f"{side}_team_name": "api_name"}
        )
    required_cols = (
        "home_team_name",
        "away_team_name",
        "matchday",
        "utc_date",
        "status",
    )
    matchday_counts = matches.groupBy("league", "matchday").agg(
        *exprs(
            *(
                f"count_if({column} IS NULL) AS null_{column}"
                for column in required_cols
            ),
            "count_if(home_team_name IS NOT NULL AND home_listed IS NULL) AS unknown_home_team",
            "count_if(away_team_name IS NOT NULL AND away_listed IS NULL) AS unknown_away_team",
            f"count_if(status NOT IN {MATCH_STATUSES}) AS bad_status",
            "count_if(score_home < 0 OR score_away < 0) AS negative_score",
            "count(*) AS row_count",
        )
    )
    league_sizes = roster.groupBy("league").agg(expr("count(*) AS clubs"))
    check_metrics = lookup_join(matchday_counts, league_sizes, ["league"]).selectExpr(
        "* EXCEPT (matchday, clubs)",
        "IF(matchday NOT BETWEEN 1 AND 2 * (coalesce(clubs, 0) - 1), row_count, 0) AS matchday_range",
        "2 * row_count <> coalesce(clubs, 0) AS matchday_size",
    )
    return unpivot_checks(sum_by_league(check_metrics), {"row_count": rows})


def news_gate(
    raw_articles: DataFrame,
    lookup: DataFrame,
    season_start: datetime,
    rows: tuple[int, int] = ARTICLE_ROW_COUNT_RANGE,
) -> DataFrame:
    """Validate required fields, search terms and row counts, and check that no article predates the season."""
    articles = latest_per_key(raw_articles, "league", "url").withColumn(
        "before_season", parse_publication_time("published_at") < season_start
    )
    check_metrics = lookup_join(
        articles, names.get_search_terms(lookup), ["league", "team_query"]
    ).selectExpr(
        "league",
        *(
            f"{column} IS NULL AS null_{column}"
            for column in ("title", "published_at", "team_query", "url")
        ),
        "team_query IS NOT NULL AND search_order IS NULL AS unknown_team_query",
        "before_season",
        "1 AS row_count",
    )
    return unpivot_checks(
        sum_by_league(check_metrics, lookup.select("league")), {"row_count": rows}
    )


def source_freshness(
    raw_matches: DataFrame, raw_articles: DataFrame, as_of: datetime
) -> DataFrame:
    """Check the age of each league's latest match and news loads at `as_of`. A source never loaded is an error."""
    loads = raw_matches.selectExpr("league", "ingested_at AS raw_matches").unionByName(
        raw_articles.selectExpr("league", "ingested_at AS raw_news_articles"),
        allowMissingColumns=True,
    )
    latest_loads = loads.groupBy("league").agg(
        *exprs(*(f"max({source}) AS {source}" for source in FRESHNESS_DAYS))
    )
    stack_args = ", ".join(
        f"'{source}', {source}, {warn}, {error}"
        for source, (warn, error) in FRESHNESS_DAYS.items()
    )
    unpivoted = latest_loads.selectExpr(
        "league",
        f"stack(2, {stack_args}) AS (source, last_loaded, warn_after, error_after)",
    )
    age_days = (unix_micros(lit(as_of)) - unix_micros("last_loaded")) / 86_400e6
    return unpivoted.withColumn("age_days", age_days).selectExpr(
        "league",
        "source",
        "last_loaded",
        "age_days",
        """CASE WHEN age_days <= warn_after THEN 'pass' WHEN age_days <= error_after THEN 'warn'
            ELSE 'error' END AS status""",
    )

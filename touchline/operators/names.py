"""Map each source's team name spellings to canonical names using a manually maintained lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.operators.relational import lookup_join, union_all


def spellings(lookup: DataFrame) -> DataFrame:
    """Return one row per league and known `name`, with its `canonical_name`.

    A spelling that maps to several teams resolves to the first in code point order, so joins never fan out.
    """
    names = lookup.selectExpr(
        "league", "explode(array(api_name, news_name)) AS name", "canonical_name"
    )
    return names.groupBy("league", "name").agg(
        expr("min(canonical_name) AS canonical_name")
    )


def with_canonical_names(
    df: DataFrame, name_mapping: DataFrame, **columns: str
) -> DataFrame:
    """Add a canonical name column per `target=source` pair, using `spellings` output. Unknown names pass through."""
    for target, source in columns.items():
        df = lookup_join(df, name_mapping, {"league": "league", source: "name"})
        df = df.withColumn(target, expr(f"coalesce(canonical_name, {source})")).drop(
            "canonical_name"
        )
    return df


def with_canonical_teams(matches: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Add canonical `home_team` and `away_team` columns to matches."""
    return with_canonical_names(
        matches, name_mapping, home_team="home_team_name", away_team="away_team_name"
    )


def summarize_name_usage(
    matches: DataFrame, history: DataFrame, articles: DataFrame, name_mapping: DataFrame
) -> DataFrame:
    """List every spelling in use with its count and canonical name, to help maintain the lookup table."""
    team_names_sql = "explode(array(home_team_name, away_team_name)) AS name"
    occurrences = union_all(
        [
            matches.selectExpr("league", team_names_sql),
            history.selectExpr("league", team_names_sql),
            articles.selectExpr("league", "team_query AS name"),
        ]
    )
    usage_counts = (
        occurrences.filter("name IS NOT NULL")
        .groupBy("league", "name")
        .agg(expr("count(*) AS uses"))
    )
    return usage_counts.join(name_mapping, ["league", "name"], "left").selectExpr(
        "league",
        "name",
        "coalesce(canonical_name, name) AS canonical_name",
        "canonical_name IS NOT NULL AS is_known",
        "uses",
    )


def get_roster(lookup: DataFrame) -> DataFrame:
    """Return the teams in each league's live season, using the match provider's names."""
    return (
        lookup.filter("search_order IS NOT NULL")
        .select("league", "api_name")
        .distinct()
    )


def get_search_terms(lookup: DataFrame) -> DataFrame:
    """Return the `team_query` values used to query news sources, with their search order."""
    active_teams = lookup.filter("search_order IS NOT NULL").withColumnRenamed(
        "news_name", "team_query"
    )
    return active_teams.groupBy("league", "team_query").agg(
        expr("min(search_order) AS search_order")
    )


def get_provider_name_mapping(lookup: DataFrame) -> DataFrame:
    """Map each `csv_name` in the result files to the match provider's `api_name`."""
    csv_teams = lookup.filter("csv_name IS NOT NULL")
    return csv_teams.groupBy("league", "csv_name").agg(
        expr("min(api_name) AS api_name")
    )

"""Filter and deduplicate the news entries fetched by a daily run into articles."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.functions.dates import format_utc_timestamp
from touchline.functions.text import headline_text
from touchline.operators.relational import first_per_key, lookup_join

_RUN_KEY = ["league", "run_at"]


def filter_in_season(entries: DataFrame, season_start: datetime) -> DataFrame:
    """Return entries that have a URL and were published on or after `season_start`."""
    return entries.filter((col("url") != "") & (col("published_at") >= season_start))


def assign_by_keyword(rss_items: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Return one row per RSS item and search term found in its headline, ignoring case.

    Items are compared only with their own league's terms, and the match is part of the join
    condition, so non-matching pairs are never materialized.
    """
    headlines = rss_items.drop("team_query").selectExpr(
        "*", f"lower({headline_text()}) AS text"
    )
    keywords = search_terms.selectExpr("*", "lower(team_query) AS keyword")
    matched_items = lookup_join(
        headlines, keywords, ["league"], "inner", where="contains(text, keyword)"
    )
    return matched_items.selectExpr("* EXCEPT (text, keyword)", "md5(url) AS url_hash")


def deduplicate_articles(entries: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Deduplicate `filter_in_season` output to one entry per run and URL.

    A URL is assigned to the first team in search order that found it, preferring full text to headline-only
    entries. Teams left with no entries fall back to RSS items that mention them and that no search returned.
    """
    priority_order = "search_order, team_query, kind = 'headline', payload_id, position"
    search_results = lookup_join(
        entries.filter("kind <> 'rss'"), search_terms, ["league", "team_query"], "inner"
    )
    covered_teams = (
        first_per_key(search_results, [*_RUN_KEY, "url"], priority_order)
        .select(*_RUN_KEY, "team_query")
        .distinct()
    )
    rss_mentions = assign_by_keyword(entries.filter("kind = 'rss'"), search_terms)
    rss_fallback = lookup_join(
        rss_mentions, covered_teams, [*_RUN_KEY, "team_query"], "anti"
    )
    candidates = search_results.unionByName(rss_fallback, allowMissingColumns=True)
    return first_per_key(
        candidates, [*_RUN_KEY, "url"], f"kind = 'rss', {priority_order}"
    ).drop("search_order")


def to_raw_articles(selected_entries: DataFrame) -> DataFrame:
    """Format selected entries for the raw table: `published_at` as a string and `ingested_at` set to the run time."""
    return selected_entries.withColumns(
        {
            "published_at": format_utc_timestamp("published_at"),
            "ingested_at": col("run_at"),
        }
    )

"""Queries for parsing and ingesting landed payloads and files."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import cleaning, names, news_selection
from touchline.operators.relational import union_all
from touchline.plans import ingestion
from touchline.plans.ingestion import NEWS_FEED_REJECTS
from touchline.queries.context import RUN_CLOCK, open_live_views, open_warehouse
from touchline.seasons import LIVE_SEASON
from touchline.session import materialize
from touchline.sources import news_feed, payloads, tables
from touchline.sources.warehouse import Source, Warehouse


def match_feed_load(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the live season's payloads into the raw matches table and return it, one row per match."""
    return ingestion.load_matches(open_warehouse(spark, source))


def history_feed_load(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the feed's finished matches from past seasons into the training history and return it."""
    return ingestion.load_history(open_warehouse(spark, source))


def history_csv_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill seasons missing from the history using the CSV result files and return the added matches."""
    return ingestion.backfill_history(open_warehouse(spark, source), RUN_CLOCK)


def history_source_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the match provider with the result files for each team pairing in the seasons both cover."""
    return ingestion.reconcile_history(open_warehouse(spark, source))


def _load_news_entries(warehouse: Warehouse, kind: str) -> DataFrame:
    feed = warehouse.read_payloads(tables.NEWS_FEED).filter(f"kind = '{kind}'")
    entries = ingestion.parse_and_quarantine(
        warehouse, feed, lambda df: news_feed.parse(df, [kind]), NEWS_FEED_REJECTS
    )
    return entries.drop("kind")


def news_fulltext_flatten(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the full-text search results into the common article schema."""
    return _load_news_entries(open_warehouse(spark, source), "fulltext")


def news_headline_flatten(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the headline search results into the common article schema."""
    return _load_news_entries(open_warehouse(spark, source), "headline")


def rss_item_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Return RSS items that have a link and an in-season date. Malformed feeds are quarantined."""
    items = news_selection.filter_in_season(
        _load_news_entries(open_warehouse(spark, source), "rss"), LIVE_SEASON.start
    )
    return items.selectExpr(
        "payload_id",
        "position",
        "league",
        "run_at",
        "url AS link",
        "title",
        "description",
        "published_at",
        "source_name",
    )


def rss_keyword_join(spark: SparkSession, source: Source) -> DataFrame:
    """Join in-season RSS items to teams by search term, returning one row per item and matching team."""
    views = open_live_views(spark, source)
    items = payloads.get_accepted_rows(
        news_feed.parse(views.warehouse.read_payloads(tables.NEWS_FEED), ["rss"])
    )
    in_season_items = news_selection.filter_in_season(items, LIVE_SEASON.start)
    return news_selection.assign_by_keyword(
        in_season_items, names.get_search_terms(views.lookup)
    ).selectExpr(
        "payload_id",
        "position",
        "team_query",
        "league",
        "run_at",
        "url",
        "url_hash",
        "title",
        "description",
        "content",
        "source_name",
        "published_at",
    )


def news_source_fallback(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the articles in each daily run, falling back to RSS for teams with no search results."""
    views = open_live_views(spark, source)
    parsed = materialize(
        news_feed.parse(views.warehouse.read_payloads(tables.NEWS_FEED)).drop("content")
    )
    in_season_articles = news_selection.filter_in_season(
        payloads.get_accepted_rows(parsed), LIVE_SEASON.start
    )
    return news_selection.deduplicate_articles(
        in_season_articles, names.get_search_terms(views.lookup)
    ).selectExpr(
        "league",
        "run_at",
        "url",
        "team_query",
        "kind",
        "payload_id",
        "position",
        "title",
        "source_name",
        "published_at",
    )


def daily_news_load(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the landed news into the raw articles table and return it, one row per URL."""
    return ingestion.load_news(open_warehouse(spark, source))


def normalize_published_at(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each raw article row's publication date as a UTC timestamp and flag whether it is in the live season."""
    return cleaning.parse_publication_times(
        open_live_views(spark, source).raw_articles, LIVE_SEASON.start
    )

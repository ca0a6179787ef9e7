"""Ingest landed payloads and files into the raw tables and the training history.

Unparseable input is written to a quarantine table with the rejection reason and does not fail the job.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from touchline.functions.expressions import season_label
from touchline.operators import backfill, names, news_selection
from touchline.operators.cleaning import IS_FINISHED
from touchline.operators.relational import latest_per_key, lookup_join
from touchline.seasons import HISTORY_SEASONS, LIVE_SEASON
from touchline.session import run_concurrently, materialize
from touchline.sources import match_feed, news_feed, payloads, result_files, tables
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse

MATCH_FEED_REJECTS = Table(
    "quarantine",
    "match_feed_rejects",
    "payload_id bigint, league string, season bigint, position int, reason string",
    key=("payload_id",),
)
NEWS_FEED_REJECTS = Table(
    "quarantine",
    "news_feed_rejects",
    "payload_id bigint, league string, run_at timestamp, kind string, team_query string, reason string",
    key=("payload_id",),
)
RESULT_FILE_REJECTS = Table(
    "quarantine",
    "result_file_rejects",
    "file_path string, league string, season bigint, record_number int, record string, reason string",
    key=("file_path",),
)
FAILED_SEASONS = Table("reports", "history_failed_seasons")
SKIPPED_SEASONS = Table("reports", "backfill_skipped_seasons")
REFUSED_LEAGUES = Table("reports", "backfill_refused_leagues")
RECONCILIATION = Table("reports", "history_reconciliation")
RECONCILED_SEASONS = Table("reports", "history_reconciliation_seasons")


def parse_and_quarantine(
    warehouse: Warehouse,
    landed: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    rejects_table: Table,
) -> DataFrame:
    """Parse `landed` once, quarantine the rejected rows, and return the accepted rows.

    Any rows already in `rejects_table` for the same payloads are replaced.
    """
    parsed = materialize(parse(landed))
    key = list(rejects_table.key)
    reprocessed = (
        warehouse.read(rejects_table).select(key).distinct().join(landed, key)
        if warehouse.exists(rejects_table)
        else None
    )
    warehouse.upsert(
        rejects_table,
        payloads.get_rejected_rows(parsed, *rejects_table.columns[:-1]),
        clear=reprocessed,
    )
    return payloads.get_accepted_rows(parsed)


def load_matches(
    warehouse: Warehouse, season: int = LIVE_SEASON.year, matchday: int | None = None
) -> DataFrame:
    """Merge the feed's matches for `season`, optionally limited to one `matchday`, into the raw matches table."""
    feed = warehouse.read_payloads(tables.MATCH_FEED).filter(col("season") == season)
    matches = parse_and_quarantine(
        warehouse, feed, match_feed.parse, MATCH_FEED_REJECTS
    )
    if matchday is not None:
        matches = matches.filter(col("matchday") == matchday)
    return warehouse.merge_latest(tables.RAW_MATCHES, match_feed.newest(matches))


def load_news(
    warehouse: Warehouse,
    season_start: datetime = LIVE_SEASON.start,
    sources: Sequence[str] = news_feed.FEED_KINDS,
    feed: DataFrame | None = None,
    publishers: news_feed.Publishers = news_feed.Publishers(),
) -> DataFrame:
    """Merge in-season articles from `sources` into the raw articles table. `feed` defaults to all landed payloads."""
    feed = warehouse.read_payloads(tables.NEWS_FEED) if feed is None else feed
    filtered_feed = feed.filter(col("kind").isin(*sources))
    entries = parse_and_quarantine(
        warehouse,
        filtered_feed,
        lambda df: news_feed.parse(df, sources, publishers),
        NEWS_FEED_REJECTS,
    )
    return warehouse.merge_latest(
        tables.RAW_NEWS_ARTICLES,
        select_latest_articles(warehouse, entries, season_start),
    )


def select_latest_articles(
    warehouse: Warehouse, entries: DataFrame, season_start: datetime
) -> DataFrame:
    """Deduplicate in-season entries to one raw article per league and URL, keeping the latest daily run's entry."""
    search_terms = names.get_search_terms(warehouse.read(tables.TEAM_NAME_LOOKUP))
    deduplicated = news_selection.deduplicate_articles(
        news_selection.filter_in_season(entries, season_start), search_terms
    )
    return latest_per_key(news_selection.to_raw_articles(deduplicated), "league", "url")


def load_history(
    warehouse: Warehouse, seasons: Sequence[int] = HISTORY_SEASONS
) -> DataFrame:
    """Upsert the feed's finished matches for past `seasons` into the history, and report failed payloads."""
    season_filter = col("season").isin(list(seasons))
    feed = warehouse.read_payloads(tables.MATCH_FEED).filter(season_filter)
    matches = parse_and_quarantine(
        warehouse, feed, match_feed.parse, MATCH_FEED_REJECTS
    )
    failed_payloads = warehouse.read(MATCH_FEED_REJECTS).filter(
        season_filter & col("position").isNull()
    )
    failure_counts = failed_payloads.groupBy("league", "season").agg(
        expr("count(*) AS payloads")
    )
    stored, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(tables.HISTORICAL_MATCHES, _to_history_rows(matches)),
        lambda: warehouse.replace(FAILED_SEASONS, failure_counts),
    )
    return stored


def backfill_history(
    warehouse: Warehouse, run_time: datetime, seasons: Sequence[int] = HISTORY_SEASONS
) -> DataFrame:
    """Backfill the `seasons` missing from the history using result files, and return the appended matches.

    A season with any stored row is skipped, because the files and the feed use different match
    IDs. A league whose files contain an unknown team name is rejected entirely, because a misspelt
    name would split the club's rating history in two. Both cases are written to report tables.
    """
    season_key = ["league", "season"]
    season_filter = col("season").isin(list(seasons))
    loaded_seasons = (
        warehouse.read(tables.HISTORICAL_MATCHES, missing_ok=True)
        .filter(season_filter)
        .select(*season_key)
        .distinct()
    )
    pending_files = lookup_join(
        warehouse.read_payloads(tables.RESULT_FILES).filter(season_filter),
        loaded_seasons,
        season_key,
        "anti",
    )
    records = parse_and_quarantine(
        warehouse, pending_files, result_files.parse, RESULT_FILE_REJECTS
    )
    name_mapping = names.get_provider_name_mapping(
        warehouse.read(tables.TEAM_NAME_LOOKUP)
    )
    rejected_leagues, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            REFUSED_LEAGUES, backfill.unknown_names(records, name_mapping)
        ),
        lambda: warehouse.replace(SKIPPED_SEASONS, loaded_seasons),
    )
    matches = backfill.derive_rounds(
        result_files.number_matches(
            lookup_join(records, rejected_leagues, ["league"], "anti")
        )
    )
    new_matches = materialize(
        backfill.with_provider_names(matches, name_mapping).selectExpr(
            "league",
            "season",
            "id",
            "season_label",
            "matchday",
            "'FINISHED' AS status",
            "* EXCEPT (league, season, id, season_label, matchday)",
        )
    )
    warehouse.append(
        tables.HISTORICAL_MATCHES, new_matches.withColumn("ingested_at", lit(run_time))
    )
    return new_matches


def reconcile_history(
    warehouse: Warehouse, seasons: Sequence[int] = HISTORY_SEASONS
) -> DataFrame:
    """Reconcile the result files against the history `load_history` would produce; store and return the report.

    Pairing counts per league, season and status are also stored. The history table is not modified.
    """
    key = list(tables.HISTORICAL_MATCHES.key)
    stored = warehouse.read(tables.HISTORICAL_MATCHES, missing_ok=True)
    feed = warehouse.read_payloads(tables.MATCH_FEED).filter(
        col("season").isin(list(seasons))
    )
    feed_matches, file_records = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            _to_history_rows(payloads.get_accepted_rows(match_feed.parse(feed)))
        ),
        lambda: materialize(
            payloads.get_accepted_rows(
                result_files.parse(warehouse.read_payloads(tables.RESULT_FILES))
            )
        ),
    )
    history = stored.join(feed_matches, key, "anti").unionByName(feed_matches)
    file_matches = backfill.with_provider_names(
        file_records,
        names.get_provider_name_mapping(warehouse.read(tables.TEAM_NAME_LOOKUP)),
    )
    pairings = warehouse.replace(
        RECONCILIATION, backfill.reconcile(history, file_matches)
    )
    status_counts = pairings.groupBy("league", "season", "status").agg(
        expr("count(*) AS pairings")
    )
    warehouse.replace(RECONCILED_SEASONS, status_counts)
    return pairings


def _to_history_rows(matches: DataFrame) -> DataFrame:
    """Return the latest feed record for each finished match, projected to the history table schema."""
    finished = match_feed.newest(matches.filter(IS_FINISHED)).withColumn(
        "season_label", expr(season_label("season"))
    )
    return finished.selectExpr(*tables.HISTORICAL_MATCHES.columns)

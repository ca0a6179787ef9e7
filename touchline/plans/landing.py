"""Load a folder of payload files, logging the outcome of every record and every malformed file."""

from pyspark.sql import DataFrame

from touchline.operators import news_selection
from touchline.operators.relational import union_all
from touchline.plans import ingestion
from touchline.plans.ingestion import MATCH_FEED_REJECTS, NEWS_FEED_REJECTS
from touchline.seasons import LIVE_SEASON, Season
from touchline.session import run_concurrently, materialize
from touchline.sources import match_feed, news_feed, payload_files, tables
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse

LOAD_LOG = Table(
    "reports",
    "load_log",
    """feed string, payload_id bigint, position int, league string, match_id bigint, url string, title string,
    event_time timestamp, outcome string""",
    key=("feed", "payload_id"),
    bucketed=True,
)
FILE_REJECTS = Table(
    "quarantine",
    "file_rejects",
    "file_path string, feed string, payload_id bigint, league string, position int, reason string",
    key=("file_path",),
)

NOT_IN_MANIFEST_REASON = "no complete line in the manifest"

_RECORD_KEY = ["payload_id", "position"]


def load_files(
    warehouse: Warehouse, folder: str, season: Season = LIVE_SEASON
) -> DataFrame:
    """Merge the matches and articles for `season` from a folder of payload files, and return the stored load log.

    The raw tables end up as if the payloads had landed in the feed tables. The log has one row for each match with
    an ID, each search result and each in-season RSS item. Its outcome is `stored` if the target table held that exact
    record at the end of its load, and `skipped` otherwise. A malformed file gets one `unreadable` row at position -1.
    Rejected input is quarantined in `FILE_REJECTS` with its file path. Reloading a file replaces its earlier rows
    in both tables, so rerun the job to resume a load or to pick up a corrected file.
    """
    return merge_files(
        warehouse, payload_files.read_payload_files(warehouse.spark, folder), season
    )


def merge_files(
    warehouse: Warehouse, files: DataFrame, season: Season = LIVE_SEASON
) -> DataFrame:
    """Merge `files` already read by `payload_files`. See `load_files` for details."""
    spark, files = warehouse.spark, materialize(files)
    listed_files = files.filter("is_listed")
    payload_key = list(LOAD_LOG.key)
    matches, articles = run_concurrently(
        spark,
        lambda: _load_matches(
            warehouse,
            listed_files.filter("feed = 'match'").select(tables.MATCH_FEED.columns),
            season,
        ),
        lambda: _load_news(
            warehouse,
            listed_files.filter("feed = 'news'").select(tables.NEWS_FEED.columns),
            season,
        ),
    )
    records = matches.unionByName(articles, allowMissingColumns=True)
    payloads_with_records = (
        records.select(payload_key).distinct().selectExpr("*", "true AS has_records")
    )
    malformed_files = listed_files.join(
        payloads_with_records, payload_key, "left"
    ).filter(f"IF(has_records, false, NOT {payload_files.IS_WELL_FORMED})")
    unreadable_entries = malformed_files.selectExpr(
        *payload_key, "league", "-1 AS position", "'unreadable' AS outcome"
    )
    log_entries = records.unionByName(unreadable_entries, allowMissingColumns=True)
    load_log, _ = run_concurrently(
        spark,
        lambda: warehouse.upsert(LOAD_LOG, log_entries, clear=listed_files),
        lambda: warehouse.upsert(
            FILE_REJECTS, _collect_rejects(warehouse, files), clear=files
        ),
    )
    return load_log


def _load_matches(warehouse: Warehouse, feed: DataFrame, season: Season) -> DataFrame:
    matches = ingestion.parse_and_quarantine(
        warehouse, feed, match_feed.parse, MATCH_FEED_REJECTS
    )
    latest = match_feed.newest(matches.filter(f"season = {int(season.year)}"))
    outcomes = _merge_with_outcomes(warehouse, tables.RAW_MATCHES, matches, latest)
    return outcomes.selectExpr(
        "'match' AS feed",
        *_RECORD_KEY,
        "league",
        "id match_id",
        "utc_date event_time",
        "outcome",
    )


def _load_news(warehouse: Warehouse, feed: DataFrame, season: Season) -> DataFrame:
    entries = ingestion.parse_and_quarantine(
        warehouse, feed, news_feed.parse, NEWS_FEED_REJECTS
    )
    entries_to_log = entries.filter("kind <> 'rss'").union(
        news_selection.filter_in_season(entries.filter("kind = 'rss'"), season.start)
    )
    latest = ingestion.select_latest_articles(warehouse, entries, season.start)
    outcomes = _merge_with_outcomes(
        warehouse, tables.RAW_NEWS_ARTICLES, entries_to_log, latest
    )
    return outcomes.selectExpr(
        "'news' AS feed",
        *_RECORD_KEY,
        "league",
        "url",
        "title",
        "published_at event_time",
        "outcome",
    )


def _merge_with_outcomes(
    warehouse: Warehouse, table: Table, records: DataFrame, latest: DataFrame
) -> DataFrame:
    """Merge `latest`, the latest of `records` per key, into `table`, and return `records` with an `outcome` column."""
    latest = materialize(latest)
    warehouse.merge_latest(table, latest)
    stored = latest.join(
        warehouse.lookup(table, latest), [*table.key, "ingested_at"], "semi"
    )
    outcomes = records.join(
        stored.selectExpr(*_RECORD_KEY, "'stored' AS outcome"), _RECORD_KEY, "left"
    )
    return outcomes.fillna({"outcome": "skipped"})


def _collect_rejects(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the rows quarantined from `files` by either feed parser, plus the files not listed in the manifest."""
    file_metadata = files.select(
        "file_path", "feed", "payload_id", "league", "is_listed"
    )
    reject_dfs = [
        file_metadata.filter("NOT is_listed").selectExpr(
            "*", "int(NULL) AS position", f"'{NOT_IN_MANIFEST_REASON}' AS reason"
        )
    ]
    for feed, table in {"match": MATCH_FEED_REJECTS, "news": NEWS_FEED_REJECTS}.items():
        position_expr = (
            "position" if "position" in table.columns else "int(NULL) AS position"
        )
        feed_rejects = warehouse.read(table).selectExpr(
            "payload_id", position_expr, "reason"
        )
        reject_dfs.append(
            file_metadata.filter(f"is_listed AND feed = '{feed}'").join(
                feed_rejects, "payload_id"
            )
        )
    return union_all(reject_dfs).drop("is_listed")

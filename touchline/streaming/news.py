"""Streaming jobs that ingest news payloads and score article sentiment."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.models.sentiment import Scorer
from touchline.operators import cleaning, scoring
from touchline.operators.relational import latest_per_key
from touchline.plans import ingestion, sentiment
from touchline.seasons import LIVE_SEASON
from touchline.session import materialize
from touchline.sources import tables
from touchline.sources.warehouse import Warehouse
from touchline.streaming import runner


def score_new_articles(
    warehouse: Warehouse, raw_articles: DataFrame, scorer: Scorer, clock: datetime
) -> None:
    """Score a batch's unscored articles and store the results in one write. Only the batch's keys are looked up."""
    valid_df = scoring.with_scoring_text(
        raw_articles.filter(f"{cleaning.HAS_TITLE} AND team_query IS NOT NULL")
    )
    texts_df = latest_per_key(valid_df, "league", "url").selectExpr(
        "league", "url AS article_url", "scoring_text"
    )
    texts_df = materialize(texts_df)
    unscored_df = scoring.filter_unscored(
        texts_df, warehouse.lookup(tables.SENTIMENT_SCORES, texts_df)
    )
    sentiment.add_scores(
        warehouse, materialize(scoring.score(unscored_df, scorer, clock))
    )


def follow_news_feed(
    warehouse: Warehouse,
    payloads: DataFrame,
    season_start: datetime = LIVE_SEASON.start,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that loads news payloads as raw articles. A league's daily run must arrive in one micro-batch."""
    return runner.start(
        warehouse,
        "news_feed",
        payloads,
        lambda batch: ingestion.load_news(warehouse, season_start, feed=batch),
        every,
    )


def follow_scores(
    warehouse: Warehouse,
    raw_articles: DataFrame,
    scorer: Scorer | None = None,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that scores each article in the stream exactly once."""
    scorer = scorer or sentiment.default_scorer(warehouse)
    return runner.start(
        warehouse,
        "scores",
        raw_articles,
        lambda batch: score_new_articles(warehouse, batch, scorer, clock()),
        every,
    )

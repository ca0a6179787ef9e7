"""The weekly pipeline, from ingesting landed payloads to publishing forecasts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from touchline.functions.expressions import exprs
from touchline.models.sentiment import Scorer
from touchline.operators.relational import lookup_join
from touchline.plans import build, checks, forecasting, ingestion, sentiment
from touchline.plans.views import LiveViews
from touchline.seasons import LIVE_SEASON, Season
from touchline.session import run_concurrently
from touchline.sources.warehouse import Source, Warehouse


def refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    season: Season = LIVE_SEASON,
    run_time: datetime | None = None,
    strict: bool = True,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Load and validate both feeds, score new articles, rebuild the warehouse and publish forecasts.

    `source` is the input directory. Requires a saved match model. In `strict` mode, a failed
    check aborts all downstream stages.

    Each stage reads the persisted output of earlier stages and is idempotent, so an interrupted
    run can be resumed by rerunning it. Returns one summary row per team that has played.
    """
    warehouse = Warehouse(spark, source, output_dir)
    run_time = run_time or datetime.now(UTC)
    *_, scorer = run_concurrently(
        spark,
        lambda: ingestion.load_matches(warehouse, season.year),
        lambda: ingestion.load_news(warehouse, season.start),
        lambda: scorer or sentiment.default_scorer(warehouse),
    )
    raw_views = LiveViews(warehouse, season)
    match_checks, news_checks = run_concurrently(
        spark,
        lambda: checks.validate_raw_matches(raw_views, strict),
        lambda: checks.validate_raw_news(raw_views, strict),
    )
    sentiment.score_articles(warehouse, run_time, scorer)
    views = LiveViews(warehouse, season)
    build.build_warehouse(views, run_time, strict)
    forecast = forecasting.forecast_season(views, run_time, strict)
    return _build_summary(
        views.fact_team_sentiment, match_checks.union(news_checks), forecast
    )


def _build_summary(
    fact: DataFrame, check_results: DataFrame, forecast: DataFrame
) -> DataFrame:
    team_keys = ["league", "team_name"]
    team_stats = fact.groupBy(*team_keys).agg(
        *exprs(
            "count(*) AS played",
            "sum(points) AS current_points",
            "coalesce(sum(goal_difference), 0) AS current_gd",
            "sum(article_count) AS article_count",
            "avg(avg_sentiment_score) AS avg_sentiment",
        )
    )
    check_status = check_results.groupBy("league").agg(
        expr("every(passed) AS gates_passed")
    )
    summary = team_stats.join(
        forecast.select(*team_keys, "win_probability"), team_keys, "left"
    )
    return lookup_join(summary, check_status, ["league"]).select(
        *team_keys, "gates_passed", *summary.columns[2:]
    )

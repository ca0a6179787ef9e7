"""Rebuild the silver, dimension and fact tables from the raw tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from touchline.operators.relational import sum_by_league
from touchline.plans import checks
from touchline.plans.views import LiveViews
from touchline.quality import constraints, gates
from touchline.quality.constraints import RowRuleObserver
from touchline.session import run_concurrently, materialize
from touchline.sources.tables import Table

SILVER_FIXTURES = Table("silver", "silver_fixtures")
SILVER_MATCHES = Table("silver", "silver_matches")
SILVER_NEWS_ARTICLES = Table("silver", "silver_news_articles")
ARTICLE_POLARITY = Table("silver", "article_polarity")
DIM_TEAM = Table("gold", "dim_team")
DIM_MATCHWEEK = Table("gold", "dim_matchweek")
FACT_TEAM_SENTIMENT = Table("gold", "fact_team_sentiment")
SOURCE_FRESHNESS = Table("quality", "source_freshness")

TABLES_FROM_RAW = (
    SILVER_FIXTURES,
    SILVER_MATCHES,
    SILVER_NEWS_ARTICLES,
    DIM_TEAM,
    DIM_MATCHWEEK,
)
BUILT_TABLES = (*TABLES_FROM_RAW, ARTICLE_POLARITY, FACT_TEAM_SENTIMENT)


def store(
    views: LiveViews, table: Table, watch: RowRuleObserver | None = None
) -> DataFrame:
    """Overwrite `table` with the view of the same name, then point that view at the stored table."""
    df = getattr(views, table.name)
    stored = views.warehouse.replace(
        table, watch.attach(table.name, df) if watch else df
    )
    setattr(views, table.name, stored)
    return stored


def build_warehouse(
    views: LiveViews, run_time: datetime, strict: bool = True
) -> DataFrame:
    """Rebuild and validate `BUILT_TABLES`; return row counts and failed column constraint counts per league and table.

    Row-level rules are observed during the writes. Only violated rules are then counted by league, in the
    same scan that computes the row counts. Source freshness is also recorded, but stale data never fails a build.
    """
    spark = views.warehouse.spark
    freshness = gates.source_freshness(views.raw_matches, views.raw_articles, run_time)
    observer = RowRuleObserver()
    store_freshness = partial(views.warehouse.replace, SOURCE_FRESHNESS, freshness)
    freshness, *_ = run_concurrently(
        spark,
        store_freshness,
        *(partial(store, views, table, observer) for table in TABLES_FROM_RAW),
    )
    views.leagues = freshness.select("league").distinct()
    store(views, ARTICLE_POLARITY, observer)
    store(views, FACT_TEAM_SENTIMENT, observer)

    def count_rows_and_check_columns() -> tuple[DataFrame, DataFrame]:
        row_counts = materialize(
            constraints.row_totals(checks.get_built_tables(views), observer.broken())
        )
        return row_counts, checks.check_columns(views, strict, row_counts)

    (row_counts, column_results), _ = run_concurrently(
        spark,
        count_rows_and_check_columns,
        partial(checks.check_invariants, views, strict),
    )
    table_names = [table.name for table in BUILT_TABLES]
    totals = sum_by_league(
        column_results.selectExpr(
            "league",
            *(
                f"table_name = '{name}' AND NOT passed AS failed_{name}"
                for name in table_names
            ),
        ),
        row_counts.select("league", *table_names),
    )
    stack_args = ", ".join(f"'{name}', {name}, failed_{name}" for name in table_names)
    return totals.selectExpr(
        "league",
        f"stack({len(table_names)}, {stack_args}) AS (table_name, row_count, failed_constraints)",
    )

"""Run data quality checks. Results are stored first; a failure then raises if `strict`, or logs a warning otherwise."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from touchline.operators import cleaning, marts, names
from touchline.plans.views import LiveViews
from touchline.quality import audit, constraints, gates
from touchline.quality.results import enforce_checks
from touchline.seasons import LIVE_SEASON
from touchline.sources import tables
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AUDITED_TABLES = (
    tables.RAW_MATCHES,
    tables.RAW_NEWS_ARTICLES,
    tables.HISTORICAL_MATCHES,
    tables.SENTIMENT_SCORES,
)


def record_check_results(
    warehouse: Warehouse,
    name: str,
    results: DataFrame,
    strict: bool,
    passed: str = "passed",
) -> DataFrame:
    """Write `results` to the quality table `name`, raise or warn on failures, and return the stored rows."""
    return enforce_checks(
        name, warehouse.replace(Table("quality", name), results), strict, passed
    )


def validate_raw_matches(views: LiveViews, strict: bool) -> DataFrame:
    """Run the data quality checks on the raw matches."""
    return record_check_results(
        views.warehouse,
        "match_gate",
        gates.match_gate(views.raw_matches, views.lookup),
        strict,
    )


def validate_raw_news(views: LiveViews, strict: bool) -> DataFrame:
    """Run the data quality checks on the raw articles."""
    results = gates.news_gate(views.raw_articles, views.lookup, views.season.start)
    return record_check_results(views.warehouse, "news_gate", results, strict)


def check_columns(
    views: LiveViews, strict: bool, row_totals: DataFrame | None = None
) -> DataFrame:
    """Check the column constraints of the built tables."""
    results = constraints.column_constraints(
        get_built_tables(views), views.leagues, row_totals
    )
    return record_check_results(views.warehouse, "column_constraints", results, strict)


def check_invariants(views: LiveViews, strict: bool) -> DataFrame:
    """Check the cross-row invariants of the built tables."""
    results = constraints.invariants(
        get_built_tables(views), views.aliases, views.leagues
    )
    return record_check_results(views.warehouse, "model_invariants", results, strict)


def audit_warehouse(
    warehouse: Warehouse, live_season: int = LIVE_SEASON.year
) -> DataFrame:
    """Audit the stored data. A missing table is treated as empty and adds a `missing_table` row for each league."""
    required_tables = (*AUDITED_TABLES, tables.TEAM_NAME_LOOKUP)
    dfs_by_name = {
        table.name: warehouse.read(table, missing_ok=True) for table in required_tables
    }
    spellings = names.spellings(dfs_by_name.pop(tables.TEAM_NAME_LOOKUP.name))
    team_results = marts.build_team_results(
        cleaning.get_finished_matches(dfs_by_name[tables.RAW_MATCHES.name], spellings)
    )
    report = audit.run_audit_checks(dfs_by_name, team_results, live_season)
    if missing_tables := [
        table.name for table in required_tables if not warehouse.exists(table)
    ]:
        log.warning("missing tables: %s", ", ".join(missing_tables))
        missing_table_rows = (
            report.select("league")
            .distinct()
            .withColumn("detail", explode(lit(missing_tables)))
        )
        report = report.unionByName(
            missing_table_rows.selectExpr("*", "'missing_table' AS measure", "1L AS n")
        )
    return report


def get_built_tables(views: LiveViews) -> dict[str, DataFrame]:
    """Return the tables produced by a build, keyed by name."""
    return {name: getattr(views, name) for name in constraints.NOT_NULL}

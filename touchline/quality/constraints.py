"""Column constraints and cross-row invariants for the derived tables."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from touchline.functions.expressions import exprs
from touchline.operators.marts import CLUB_WINDOW
from touchline.operators.relational import sum_by_league
from touchline.quality.results import unpivot_checks

NOT_NULL = {
    "silver_matches": ("id", "home_team", "away_team", "matchday"),
    "silver_news_articles": ("article_url", "title", "team_name"),
    "silver_fixtures": ("id", "match_date", "home_team", "away_team"),
    "article_polarity": ("article_url", "team_name"),
    "dim_team": ("team_key", "team_name"),
    "dim_matchweek": ("matchweek_key", "matchweek_number"),
    "fact_team_sentiment": ("team_name", "matchweek_number"),
}
UNIQUE = (
    ("silver_matches", "id"),
    ("silver_news_articles", "article_url"),
    ("silver_fixtures", "id"),
    ("dim_team", "team_key"),
    ("dim_team", "team_name"),
    ("dim_matchweek", "matchweek_key"),
)
ACCEPTED_VALUES = {
    ("silver_matches", "home_result"): ("W", "D", "L"),
    ("silver_matches", "away_result"): ("W", "D", "L"),
    ("fact_team_sentiment", "result"): ("W", "D", "L"),
    ("fact_team_sentiment", "points"): (0, 1, 3),
    ("article_polarity", "polarity"): (-1, 0, 1),
}
RELATIONSHIPS = {
    ("article_polarity", "next_fixture_id"): ("silver_fixtures", "id"),
    ("fact_team_sentiment", "team_name"): ("dim_team", "team_name"),
}


class ColumnRule(NamedTuple):
    """A constraint on a single column of a table."""

    table: str
    column: str
    kind: str

    @property
    def name(self) -> str:
        return "__".join(self)


# Row-level rules, each mapped to the SQL predicate that matches a violating row.
ROW_RULES = {
    ColumnRule(table, column, "not_null"): f"{column} IS NULL"
    for table in NOT_NULL
    for column in NOT_NULL[table]
} | {
    ColumnRule(table, column, "accepted_values"): f"{column} NOT IN {values}"
    for (table, column), values in ACCEPTED_VALUES.items()
}


class RowRuleObserver:
    """Detects `ROW_RULES` violations while the tables are being written, avoiding an extra scan."""

    def __init__(self):
        self._observations: dict[str, Observation] = {}

    def attach(self, table: str, rows: DataFrame) -> DataFrame:
        """Attach violation counters to `rows`. The caller must run one action on the result to populate them."""
        count_exprs = (
            f"count_if({predicate}) AS {rule.name}"
            for rule, predicate in ROW_RULES.items()
            if rule.table == table
        )
        self._observations[table] = Observation()
        return rows.observe(self._observations[table], *exprs(*count_exprs))

    def broken(self) -> list[ColumnRule]:
        """Return the rules violated by any written row, plus all rules for tables that were not observed."""
        violations = {
            name: count
            for observation in self._observations.values()
            for name, count in observation.get.items()
        }
        return [rule for rule in ROW_RULES if violations.get(rule.name, 1)]


def row_totals(
    tables: Mapping[str, DataFrame], broken: Collection[ColumnRule] = ROW_RULES
) -> DataFrame:
    """Count rows and row-level rule violations per league, scanning each table once.

    Each row count column is named after its table. Rules not in `broken` are known to have no
    violations, so their columns are not read.
    """

    def flag_violations(table: str) -> DataFrame:
        predicates = {
            rule.name: sql if rule in broken else "false"
            for rule, sql in ROW_RULES.items()
            if rule.table == table
        }
        return tables[table].selectExpr(
            "league",
            f"1 AS {table}",
            *(f"{sql} AS {name}" for name, sql in predicates.items()),
        )

    return sum_by_league(*(sum_by_league(flag_violations(table)) for table in NOT_NULL))


def column_constraints(
    tables: Mapping[str, DataFrame], leagues: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Count violations of each column rule per league. Pass `totals` to reuse precomputed `row_totals`.

    All rules except `not_null` ignore nulls.
    """
    rules = list(ROW_RULES)
    count_dfs = [leagues, row_totals(tables) if totals is None else totals]
    for table, column in UNIQUE:
        rules.append(ColumnRule(table, column, "unique"))
        duplicates = _value_counts(tables[table], column).filter("count > 1")
        count_dfs.append(duplicates.selectExpr("league", f"1 AS {rules[-1].name}"))
    for (table, column), (parent, key) in RELATIONSHIPS.items():
        rules.append(ColumnRule(table, column, "relationship"))
        parent_keys = tables[parent].selectExpr(
            "league", f"{key} AS {column}", "true AS is_known"
        )
        orphans = (
            _value_counts(tables[table], column)
            .join(parent_keys, ["league", column], "left")
            .filter("is_known IS NULL")
        )
        count_dfs.append(orphans.selectExpr("league", f"count AS {rules[-1].name}"))

    stack_args = ", ".join(
        f"'{rule.table}', '{rule.column}', '{rule.kind}', {rule.name}" for rule in rules
    )
    unpivoted = sum_by_league(*count_dfs).selectExpr(
        "league",
        f"stack({len(rules)}, {stack_args}) AS (table_name, column_name, rule, observed)",
    )
    return unpivoted.selectExpr("*", "observed = 0 AS passed")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.filter(f"{column} IS NOT NULL").groupBy("league", column).count()


def invariants(
    tables: Mapping[str, DataFrame], aliases: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Count per-league violations of the eight invariants on attribution and the fact table."""
    polarity = tables["article_polarity"]
    fact = tables["fact_team_sentiment"]
    publication_times = tables["silver_news_articles"].select(
        "league", "article_url", "published_at"
    )
    head_to_heads = polarity.filter("is_head_to_head").groupBy("league", "article_url")
    totals = sum_by_league(
        leagues,
        polarity.join(publication_times, ["league", "article_url"], "left").selectExpr(
            "league",
            "next_kickoff < published_at AS pre_match",
            "teams_mentioned >= 3 AND polarity <> 0 AS round_ups_excluded",
        ),
        head_to_heads.agg(expr("sum(polarity) <> 0 AS head_to_head_cancels")).drop(
            "article_url"
        ),
        fact.selectExpr(
            "league",
            f"cumulative_points < lag(cumulative_points) OVER ({CLUB_WINDOW}) AS points_never_fall",
            "(result, points) NOT IN (('W', 3), ('D', 1), ('L', 0)) AS points_match_result",
            "avg_sentiment_score NOT BETWEEN -1 AND 1 AS sentiment_in_range",
            "1 AS two_rows_per_match",
        ),
        tables["silver_matches"]
        .filter("home_goals IS NOT NULL")
        .selectExpr("league", "-2 AS two_rows_per_match"),
        aliases.selectExpr(
            "league", r"""alias NOT RLIKE r"\A[A-Za-z '&]+\z" AS plain_aliases"""
        ),
    )
    return unpivot_checks(
        totals.withColumn("two_rows_per_match", F.abs("two_rows_per_match"))
    )

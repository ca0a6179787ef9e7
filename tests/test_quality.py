"""Data quality checks pass on clean data, fail on injected errors, and abort a run only in strict mode."""

import pytest
from pyspark.sql.functions import expr, lit

from tests import league
from tests.league import make_article, make_match
from tests.support import (
    NO_BROADCAST_NO_AQE_CONF,
    at,
    make_df,
    steps,
    values,
    write_inputs,
)
from touchline.plans import build, checks
from touchline.plans.views import LiveViews
from touchline.quality import constraints, gates
from touchline.quality.results import QualityError
from touchline.sources import tables
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("built")
    views = LiveViews(
        Warehouse(
            spark,
            write_inputs(folder, **league.TABLES | {"sentiment_scores": None}),
            folder,
        )
    )
    build.build_warehouse(views, at("2030-01-01"), strict=True)
    return views


def get_failed_checks(results_df, *columns):
    return values(
        results_df.filter("NOT passed"), *(columns or ["check_name"]), "observed"
    )


def test_strict_build_succeeds_with_stale_sources_and_no_sentiment_scores(built):
    assert values(built.warehouse.read(build.SOURCE_FRESHNESS), "status") == [
        "error",
        "error",
    ]
    assert (
        values(built.warehouse.read(build.FACT_TEAM_SENTIMENT), "article_count")
        == [0] * 8
    )


def test_counts_injected_constraint_violations(spark, built):
    invalid_dfs = {
        table.name: getattr(built, table.name) for table in build.BUILT_TABLES
    }
    invalid_dfs["dim_team"] = built.dim_team.filter("team_key > 1").withColumn(
        "team_key", expr("nullif(team_key % 2, 1)")
    )
    invalid_dfs["article_polarity"] = built.article_polarity.withColumns(
        {
            "polarity": lit(2),
            "next_fixture_id": expr("next_fixture_id + 1"),
            "next_kickoff": lit(at("2026-08-30")),
        }
    )
    invalid_dfs["fact_team_sentiment"] = built.fact_team_sentiment.filter(
        "match_id > 1 OR is_home"
    ).withColumns(
        {
            "points": lit(3),
            "cumulative_points": expr("-matchweek_number"),
            "avg_sentiment_score": lit(-1.5),
        }
    )
    assert get_failed_checks(
        constraints.column_constraints(invalid_dfs, built.leagues),
        "table_name",
        "column_name",
        "rule",
    ) == [
        ("article_polarity", "next_fixture_id", "relationship", 1),
        ("article_polarity", "polarity", "accepted_values", 11),
        ("dim_team", "team_key", "not_null", 1),
        ("dim_team", "team_key", "unique", 1),
        ("fact_team_sentiment", "team_name", "relationship", 2),
    ]
    aliases_df = make_df(
        spark,
        "league string, alias string",
        [("L", alias) for alias in ("", "A.F.C", "Ash\n", "King's & Co")],
    )
    assert get_failed_checks(
        constraints.invariants(invalid_dfs, aliases_df, built.leagues)
    ) == [
        ("head_to_head_cancels", 2),
        ("plain_aliases", 3),
        ("points_match_result", 4),
        ("points_never_fall", 3),
        ("pre_match", 2),
        ("round_ups_excluded", 3),
        ("sentiment_in_range", 7),
        ("two_rows_per_match", 1),
    ]


def test_match_and_news_checks_report_failures_by_name(spark):
    lookup_df = make_df(spark, tables.TEAM_NAME_LOOKUP, league.TEAM_NAME_LOOKUP_ROWS)
    assert (
        get_failed_checks(
            gates.match_gate(
                make_df(spark, tables.RAW_MATCHES, league.MATCHES),
                lookup_df,
                rows=(6, 6),
            )
        )
        == []
    )
    invalid_match = make_match(
        7, 7, "09-20", "Elsewhere", "Calder", (-1, 0), status="finished", utc_date=None
    )
    assert get_failed_checks(
        gates.match_gate(
            make_df(spark, tables.RAW_MATCHES, [*league.MATCHES, invalid_match]),
            lookup_df,
        )
    ) == [
        ("bad_status", 1),
        ("matchday_range", 1),
        ("matchday_size", 1),
        ("negative_score", 1),
        ("null_utc_date", 1),
        ("row_count", 7),
        ("unknown_home_team", 1),
    ]
    articles = [
        make_article("early", "08-14 23:59", "", "Nobody"),
        make_article("undated", "junk", None),
    ]
    results_df = gates.news_gate(
        make_df(spark, tables.RAW_NEWS_ARTICLES, articles), lookup_df, at("2026-08-15")
    )
    assert get_failed_checks(results_df) == [
        ("before_season", 1),
        ("null_title", 1),
        ("unknown_team_query", 1),
    ]


def test_check_results_are_persisted_before_strict_mode_raises(spark, tmp_path, caplog):
    views = LiveViews(
        Warehouse(spark, write_inputs(tmp_path, **league.TABLES), tmp_path)
    )
    with pytest.raises(QualityError, match="row_count"):
        checks.validate_raw_matches(views, strict=True)
    assert get_failed_checks(views.warehouse.read(Table("quality", "match_gate"))) == [
        ("row_count", 6)
    ]
    assert checks.validate_raw_matches(views, strict=False).count() == 12
    assert "match_gate failed" in caplog.text


def test_audit_reports_missing_table_and_continues(spark, tmp_path):
    report_df = checks.audit_warehouse(
        Warehouse(
            spark, write_inputs(tmp_path, **league.TABLES, historical_matches=None)
        )
    )
    metrics = values(report_df, "measure", "detail", "n")
    assert {
        ("missing_table", "historical_matches", 1),
        ("rows", "raw_matches", 6),
        ("week1_fact_teams", "", 4),
    } < set(metrics)


def test_row_level_checks_are_observed_during_writes_without_extra_scans(
    spark, tmp_path, settings, monkeypatch
):
    null_team_match = league.make_match(
        7, 4, "09-20", "Ashford", "Calder", away_team_name=None
    )
    folder = write_inputs(
        tmp_path / "in",
        **league.TABLES | {"raw_matches": [*league.MATCHES, null_team_match]}
    )
    views = LiveViews(Warehouse(spark, folder, tmp_path / "out"))
    original_row_totals = constraints.row_totals
    captured_dfs = []
    monkeypatch.setattr(
        constraints,
        "row_totals",
        lambda *args: captured_dfs.append(original_row_totals(*args))
        or captured_dfs[0],
    )
    with pytest.raises(
        QualityError,
        match="'silver_fixtures', 'column_name': 'away_team', 'rule': 'not_null'",
    ):
        build.build_warehouse(views, league.LOADED_AT)

    (counts_df,) = captured_dfs
    with settings(NO_BROADCAST_NO_AQE_CONF):
        scanned_columns = [
            node.schema().fieldNames()
            for node in steps(counts_df.select("*"))
            if node.nodeName().startswith("Scan")
        ]
    assert sorted(map(list, scanned_columns)) == [["league"]] * 6 + [
        ["league", "away_team"]
    ]


def test_empty_tables_can_be_built_and_observed(spark, tmp_path):
    views = LiveViews(Warehouse(spark, write_inputs(tmp_path / "in"), tmp_path / "out"))
    assert build.build_warehouse(views, league.LOADED_AT).collect() == []

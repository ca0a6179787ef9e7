"""Tests for the physical plans used at scale, where growing tables are too large to broadcast."""

import re

import pytest

from tests.support import NO_BROADCAST_NO_AQE_CONF, assert_same_rows, run_sql, steps
from touchline.operators import form, relational
from touchline.queries import reports
from touchline.queries.context import open_live_views, open_history_views
from touchline.queries.specifications import build_specification_sql


def get_article_shuffle_keys(df) -> list[list[str]]:
    """Return the partitioning keys of every shuffle of article rows in the plan."""
    shuffles = (node for node in steps(df) if node.nodeName() == "Exchange")
    article_shuffles = (
        node
        for node in shuffles
        if {"url", "article_url"} & set(node.schema().fieldNames())
    )
    return [
        re.findall(r"(\w+)#", node.outputPartitioning().toString())
        for node in article_shuffles
    ]


def test_bodies_shuffle_once_and_headlines_twice_without_skewed_keys(
    spark, tiny, settings
):
    with settings(NO_BROADCAST_NO_AQE_CONF):
        views = open_live_views(spark, tiny)
        assert get_article_shuffle_keys(views.silver_news_articles) == [
            ["league", "salt"]
        ]
        assert get_article_shuffle_keys(views.mentions) == [["league", "salt"]] * 2
        assert all(
            {"salt", "article_url"} & set(key)
            for key in get_article_shuffle_keys(views.fact_team_sentiment)
        )


def test_salting_large_league_does_not_change_results(
    spark, tiny, settings, monkeypatch
):
    monkeypatch.setattr(relational, "ROWS_PER_SALT", 50)
    with settings(NO_BROADCAST_NO_AQE_CONF):
        assert_same_rows(
            open_live_views(spark, tiny).article_polarity,
            run_sql(tiny, build_specification_sql("article_polarity")),
        )


@pytest.mark.parametrize(
    "report",
    [reports.matchweek_standings, reports.fixture_board, reports.top_shares_with_rest],
)
def test_league_filter_is_pushed_down_to_every_scan(spark, tiny, settings, report):
    with settings(NO_BROADCAST_NO_AQE_CONF):
        scans = [
            node
            for node in steps(report(spark, tiny, league="L00001"))
            if node.nodeName().startswith("Scan")
        ]
    assert scans
    assert all(
        "EqualTo(league,L00001)" in scan.metadata().apply("PushedFilters")
        for scan in scans
    )


def test_pair_partitions_scale_with_history_size_without_changing_results(
    spark, made_up, monkeypatch
):
    baseline_views = open_history_views(spark, made_up)
    expected_pairs = baseline_views.pairs.drop("home", "away").toArrow()
    history_count = baseline_views.history.count()
    monkeypatch.setattr(form, "MATCHES_PER_TASK", history_count // 20, raising=False)
    pairs_df = open_history_views(spark, made_up).pairs.drop("home", "away")
    assert pairs_df.rdd.getNumPartitions() >= 20
    assert len(expected_pairs) > 0
    assert_same_rows(pairs_df, expected_pairs)

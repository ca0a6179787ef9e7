"""Tests for the pipeline from articles to the sentiment fact table, using a league with hand-computed results."""

import pytest

from tests import league
from tests.league import make_article, make_match
from tests.support import at, values, write_inputs
from touchline.plans.views import LiveViews
from touchline.sources.warehouse import Warehouse


@pytest.fixture
def views_with(spark, tmp_path):
    return lambda **overrides: LiveViews(
        Warehouse(spark, write_inputs(tmp_path, **league.TABLES | overrides))
    )


def test_fact_table_matches_hand_computed_values(views_with):
    views = views_with()
    assert values(
        views.article_polarity,
        "article_url",
        "team_name",
        "polarity",
        "next_fixture_id",
    ) == [
        ("aside", "Brookby", 1, 3),
        ("aside", "Dunmere", 0, 4),
        ("nameless", "Dunmere", 1, 2),
        ("preview", "Ashford", 1, 1),
        ("preview", "Brookby", -1, 1),
        ("report", "Ashford", 1, 5),
        ("report", "Dunmere", -1, 6),
        ("round-up", "Ashford", 0, 4),
        ("round-up", "Brookby", 0, 3),
        ("round-up", "Calder", 0, 3),
        ("single", "Calder", 1, 3),
    ]
    columns = (
        "result",
        "avg_sentiment_score",
        "article_count",
        "cumulative_points",
        "cumulative_gd",
    )
    assert values(views.fact_team_sentiment, "matchweek_key", "team_key", *columns) == [
        (1, 1, "W", 0.9, 1, 3, 2),
        (1, 2, "L", -0.9, 1, 0, -2),
        (1, 3, "D", 0, 0, 1, 0),
        (1, 4, "D", 0, 1, 1, 0),
        (2, 1, "W", 0, 0, 6, 3),
        (2, 2, "L", 0.5, 1, 0, -5),
        (2, 3, "W", -0.8, 1, 4, 3),
        (2, 4, "L", 0, 0, 1, -1),
    ]
    assert values(
        views.standings, "position", "team_name", "current_gd", "peak_gd", "form"
    ) == [
        (1, "Ashford", 3, 3, "W W"),
        (2, "Calder", 3, 3, "D W"),
        (3, "Dunmere", -1, 0, "D L"),
        (4, "Brookby", -5, -2, "L L"),
    ]


def test_aliases_match_as_whole_words_but_rank_by_first_substring(views_with):
    aliases = [
        ("Ash", "Ashford"),
        ("ASH", "Ashford"),
        ("B.F.C", "Brookby"),
        ("King's Écluse", "Calder"),
        ("⚽", "Dunmere"),
    ]
    aliases += [("Reds", "Ashford"), ("Reds", "Calder"), ("", "Brookby")]
    articles = [
        make_article("inside", "09-01 09:00", "😀 Smashing: b.f.c beat (Ash)"),
        make_article(
            "partial",
            "09-01 09:00",
            "Ashé, ash_fans, ash2, bxfxc and king's  écluse",
            "Calder",
            content="Ash",
        ),
        make_article("split", "09-01 09:00", "KING'S", description="ÉCLUSE!"),
        make_article("shared", "09-01 09:00", "Reds ⚽"),
        make_article(
            "long",
            "09-01 09:00",
            "News",
            description=" ".join(f"w{n}" for n in range(30_000)) + " ash",
        ),
    ]
    views = views_with(
        team_aliases=[(alias, "L", team) for alias, team in aliases],
        raw_news_articles=articles,
    )
    assert values(
        views.mentions, "article_url", "team_name", "first_pos", "is_fallback"
    ) == [
        ("inside", "Ashford", 5, False),
        ("inside", "Brookby", 13, False),
        ("long", "Ashford", len(articles[-1]["description"]) + 3, False),
        ("partial", "Calder", 100_000, True),
        ("shared", "Ashford", 1, False),
        ("shared", "Calder", 1, False),
        ("shared", "Dunmere", 6, False),
        ("split", "Calder", 1, False),
    ]


def test_previous_and_next_fixtures_are_assigned_by_kickoff_time(views_with):
    matches = [
        make_match(9, 1, "10-10", "Ashford", "Brookby", status="POSTPONED"),
        make_match(4, 2, "09-05", "Calder", "Ashford"),
        make_match(3, 3, "09-05", "Ashford", "Dunmere"),
    ]
    articles = [
        make_article("at kickoff", "09-05 15:00", "Ashford"),
        make_article("just after", "09-05 15:01", "Ashford"),
        make_article("after all", "12-01 09:00", "Ashford"),
        make_article("undated", "", "Ashford"),
        make_article("no fixtures", "09-01 09:00", "Nobody", "Elsewhere"),
    ]
    mentions_df = views_with(
        raw_matches=matches, raw_news_articles=articles
    ).placed_mentions
    assert values(
        mentions_df,
        "article_url",
        "previous_fixture_id",
        "next_fixture_id",
        "next_matchweek",
    ) == [
        ("after all", 9, None, None),
        ("at kickoff", None, 3, 3),
        ("just after", 3, 9, 1),
        ("no fixtures", None, None, None),
        ("undated", None, None, None),
    ]


def test_deduplication_precedence_across_loads(views_with):
    reingested_at = at("2026-09-02")
    matches = [
        make_match(1, 1, "08-22", "Ashford", "Brookby", (2, 0)),
        make_match(
            1,
            None,
            "08-22",
            "Ashford",
            "Brookby",
            status="AWARDED",
            ingested_at=reingested_at,
        ),
        make_match(2, 1, "08-22", "Calder", "Dunmere", (None, 1)),
    ]
    articles = [
        make_article("blanked", "08-20 09:00", "First title"),
        make_article("blanked", "08-20 09:00", "  ", ingested_at=reingested_at),
        make_article("disowned", "08-20 09:00", "First title"),
        make_article(
            "disowned", "08-20 09:00", "Second title", None, ingested_at=reingested_at
        ),
    ]
    views = views_with(raw_matches=matches * 2, raw_news_articles=articles * 2)
    assert values(views.silver_matches, "id", "home_result", "away_result") == [
        (1, "W", "L"),
        (2, "L", "L"),
    ]
    assert values(views.silver_fixtures, "id", "status") == [
        (1, "FINISHED"),
        (2, "FINISHED"),
    ]
    assert values(views.remaining, "match_id", "status") == [(1, "AWARDED")]
    assert values(views.silver_news_articles, "article_url", "title") == [
        ("blanked", "First title")
    ]

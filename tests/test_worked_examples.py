"""Query tests against hand-computed results for synthetic leagues that include ties and nulls."""

from datetime import timedelta
from math import log

import pytest

from tests import league
from tests.league import make_article, make_match, score
from tests.support import at, to_records, values, write_inputs
from touchline.plans import publishing
from touchline.queries import features, forecasts, quality, reports, warehouse
from touchline.queries.context import FRESHNESS_CLOCK
from touchline.sources.warehouse import Warehouse


def make_historical_match(match_id, matchday, home, away, goals, season=2020) -> dict:
    result_fields = {
        "home_team_name": home,
        "away_team_name": away,
        "score_home": goals[0],
        "score_away": goals[1],
    }
    return {
        "league": "L",
        "id": match_id,
        "season": season,
        "matchday": matchday,
        **result_fields,
    }


def make_prediction(
    match_id, matchday, probabilities, model_version="elo_v2", **overrides
) -> dict:
    probability_fields = dict(zip(("p_home", "p_draw", "p_away"), probabilities))
    return {
        "league": "L",
        "match_id": match_id,
        "model_version": model_version,
        "matchday": matchday,
        **probability_fields,
        **overrides,
    }


def make_scored_articles(
    team, day, label, confidence, count=8
) -> list[tuple[dict, dict]]:
    urls = [f"{team}/{day}/{i}" for i in range(count)]
    return [
        (
            make_article(url, f"{day} 09:00", f"News from {team}", team),
            score(url, label, confidence),
        )
        for url in urls
    ]


HISTORICAL_MATCHES = [
    make_historical_match(1, 1, "A", "B", (1, 0)),
    make_historical_match(2, 1, "D", "C", (0, 1)),
    make_historical_match(3, 2, "C", "A", (0, 2)),
    make_historical_match(4, 2, "B", "D", (None, 1)),
    make_historical_match(5, 4, "A", "D", (3, 3)),
    make_historical_match(6, None, "B", "C", (1, 1)),
    make_historical_match(7, 1, "B", "A", (2, 0), season=2021),
    make_historical_match(8, 2, None, "A", (2, 0), season=2021),
]
MATCHES = [
    make_match(
        1,
        1,
        "08-22",
        "Ashford",
        "Brookby",
        (2, 0),
        home_team_tla="AFC",
        home_team_short="Ash",
    ),
    make_match(2, 1, "08-23", "Calder", "Dunmere", (1, 1), home_team_tla=""),
    make_match(
        3, 2, "08-30", "Brookby", "Calder", (0, 3), ingested_at=at("2026-08-31")
    ),
    make_match(
        4, 2, "08-30", "Dunmere", "Ashford", (0, 1), ingested_at=at("2026-08-31")
    ),
    make_match(
        5, 3, "09-13", "Ashford", "Calder", (1, 1), ingested_at=at("2026-08-31")
    ),
    make_match(5, 4, "09-20", "Ashford", "Calder", ingested_at=at("2026-08-01")),
    make_match(6, 3, "09-13", "Elm", "Fir", utc_date=None),
    make_match(
        7,
        None,
        "09-27",
        "Brookby",
        "Elm",
        away_team_name=None,
        ingested_at=at("2026-08-31"),
    ),
]
SCORED_ARTICLES = [
    *make_scored_articles("Ashford", "08-20", "POSITIVE", 0.5),
    *make_scored_articles("Brookby", "08-20", "POSITIVE", 0.5),
    *make_scored_articles("Calder", "08-20", "NEGATIVE", 0.25),
    *make_scored_articles("Dunmere", "08-20", "NEUTRAL", 0.9),
    *make_scored_articles("Ashford", "08-25", "POSITIVE", 0.75),
    *make_scored_articles("Calder", "08-25", "NEGATIVE", 1.0, count=7),
    *make_scored_articles("Ashford", "09-05", "POSITIVE", 0.25),
]
PREDICTIONS = [
    make_prediction(1, 1, (0.5, 0.5, 0.0), utc_date=None),
    make_prediction(2, 1, (0.5, 0.0, 0.5), utc_date=at("2026-08-23")),
    make_prediction(3, None, (0.0, 0.0, 1.0)),
    make_prediction(6, 3, (0.25, 0.25, 0.5)),
    make_prediction(6, 3, (0.25, 0.5, 0.25), "trees_v2"),
]
RUN_METADATA = {
    "league": "L",
    "season": 2026,
    "matchweek": 2,
    "model_version": "blend_v3",
    "scored_at": league.LOADED_AT,
}
LABELLED_HEADLINE_ROWS = [
    ("Ashford/08-20/0", " positive"),
    ("Ashford/08-20/0", "NEGATIVE"),
    ("Calder/08-20/0", "Negative"),
]
LABELLED_HEADLINE_ROWS += [
    ("Calder/08-20/1", None),
    ("Calder/08-20/2", "unsure"),
    (None, "POSITIVE"),
]
TABLES = {
    "historical_matches": HISTORICAL_MATCHES,
    "raw_matches": MATCHES,
    "team_name_lookup": [
        *league.TEAM_NAME_LOOKUP_ROWS,
        league.TEAM_NAME_LOOKUP_ROWS[0],
        ("Dunmere FC", "L", "Dunmere", "Zed", None, None),
    ],
    "team_aliases": league.TEAM_ALIAS_ROWS,
    "raw_news_articles": [row for row, _ in SCORED_ARTICLES]
    + [make_article("lost", "08-20 09:00", "No club", None)],
    "sentiment_scores": [row for _, row in SCORED_ARTICLES],
    "fixture_predictions": PREDICTIONS,
    "title_forecast_runs": [
        RUN_METADATA | {"team_name": team, "win_probability": p}
        for team, p in zip("ABC", (0.495, 0.495, None))
    ],
    "labelled_headlines": [
        {"league": "L", "article_url": url, "text": "t", "label": label}
        for url, label in LABELLED_HEADLINE_ROWS
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("worked"), **TABLES)


def test_team_form(spark, folder):
    columns = (
        "season",
        "matchday",
        "season_position",
        "team",
        "season_points",
        "season_gd",
        "recent_win_streak",
    )
    assert values(
        features.team_form(spark, folder), *columns, "rolling_goals_for_5", "win_rate"
    ) == [
        (2020, 1, 1, "A", 3, 1, 1, 1, 1),
        (2020, 1, 2, "C", 3, 1, 1, 1, 1),
        (2020, 1, 3, "B", 0, -1, 0, 0, 0),
        (2020, 1, 4, "D", 0, -1, 0, 0, 0),
        (2020, 2, 1, "A", 6, 3, 2, 1.5, 1),
        (2020, 2, 2, "C", 3, -1, 0, 0.5, 0.5),
        (2020, 4, 1, "A", 7, 3, 0, 2, 2 / 3),
        (2020, 4, 2, "D", 1, -1, 0, 1.5, 0),
        (2021, 1, 1, "B", 3, 2, 1, 2, 1),
        (2021, 1, 2, "A", 0, -2, 0, 0, 0),
    ]


def test_outcome_prior(spark, folder):
    prior_df = features.outcome_prior(spark, folder)
    assert values(prior_df, "n", "p_home", "p_draw", "p_away") == [
        (7, 3 / 7, 2 / 7, 2 / 7)
    ]


def test_live_features(spark, folder):
    rows = to_records(features.live_features(spark, folder))
    assert values(
        rows,
        "matchweek_number",
        "season_position",
        "team_name",
        "rolling_points_5",
        "season_gd",
    ) == [
        (1, 1, "Ashford", 3, 2),
        (1, 2, "Calder", 1, 0),
        (1, 3, "Dunmere", 1, 0),
        (1, 4, "Brookby", 0, -2),
        (2, 1, "Ashford", 6, 3),
        (2, 2, "Calder", 4, 3),
        (2, 3, "Dunmere", 1, -1),
        (2, 4, "Brookby", 0, -5),
        (3, 1, "Ashford", 7, 3),
        (3, 2, "Calder", 5, 3),
    ]
    assert sum(
        rating for _, rating in set(values(rows, "team_name", "elo_rating"))
    ) == pytest.approx(4 * 1450)


def test_fixture_features(spark, folder):
    rows = to_records(features.fixture_features(spark, folder))
    assert values(
        rows,
        "match_id",
        "is_home",
        "team_name",
        "rolling_points_5",
        "season_position",
        "win_rate",
    ) == [
        (6, 0, "Fir FC", 5, 10, 0.33),
        (6, 1, "Elm FC", 5, 10, 0.33),
        (7, 0, None, 5, 10, 0.33),
        (7, 1, "Brookby", 0, 4, 0),
    ]
    (brookby_row,) = (row for row in rows if row["team_name"] == "Brookby")
    elo_gap = 1500 - brookby_row["elo_rating"]
    assert elo_gap > 50 and values(rows, "elo_diff") == [-elo_gap, 0, 0, elo_gap]


def test_canonical_team_names(spark, folder):
    rows = values(
        warehouse.canonical_team_names(spark, folder),
        "name",
        "canonical_name",
        "is_known",
        "uses",
    )
    assert [row for row in rows if row[0][0] in "ADE"] == [
        ("A", "A", False, 5),
        ("Ashford", "Ashford", True, 24),
        ("Ashford FC", "Ashford", True, 4),
        ("D", "D", False, 3),
        ("Dunmere", "Dunmere", True, 8),
        ("Dunmere FC", "Dunmere", True, 2),
        ("Elm FC", "Elm FC", False, 1),
    ]


def test_dim_matchweek(spark, folder):
    columns = (
        "matchweek_key",
        "start_date",
        "end_date",
        "total_matches",
        "matches_played",
        "is_complete",
    )
    assert values(warehouse.dim_matchweek(spark, folder), *columns) == [
        (1, at("2026-08-22 15:00"), at("2026-08-23 15:00"), 2, 2, True),
        (2, at("2026-08-30 15:00"), at("2026-08-30 15:00"), 2, 2, True),
        (3, at("2026-09-13 15:00"), at("2026-09-13 15:00"), 2, 1, False),
    ]


def test_forecast_refresh_freeze(spark, folder):
    predictions_df = forecasts.forecast_refresh_freeze(spark, folder)
    assert values(predictions_df, "match_id", "model_version", "p_home", "season") == [
        (1, "elo_v2", 0.5, None),
        (2, "elo_v2", 0.5, None),
        (3, "elo_v2", 0, None),
        (6, "elo_v2", pytest.approx(0.78 / (1 + 10 ** (-90 / 400))), 2026),
        (6, "trees_v2", 0.25, None),
    ]


def test_forecast_checks(spark, folder):
    columns = ("total_probability", "sums_to_one", "missing_forecasts", "all_forecast")
    assert values(quality.forecast_checks(spark, folder), *columns) == [
        (0.99, True, 1, False)
    ]


def test_matchweek_standings(spark, folder):
    columns = (
        "position",
        "short_name",
        "tla",
        "crest_url",
        "cumulative_points",
        "avg_sentiment_score",
    )
    assert values(
        reports.matchweek_standings(spark, folder, matchweek=1), *columns
    ) == [
        (1, "Ash", "AFC", None, 3, 0.5),
        (2, "Calder", "CAL", None, 1, -0.25),
        (3, "Dunmere", "DUN", None, 1, 0),
        (4, "Brookby", "BRO", None, 0, 0.5),
    ]


def test_matchweek_totals(spark, folder):
    columns = (
        "matchweek_number",
        "team_rows",
        "total_goals",
        "total_articles",
        "avg_sentiment",
        "well_covered",
    )
    assert values(reports.matchweek_totals(spark, folder), *columns) == [
        (1, 4, 4, 32, 0.1875, 4),
        (2, 4, 4, 15, -0.0625, 1),
        (3, 2, 2, 8, 0.125, 1),
    ]


def test_sentiment_top_bottom(spark, folder):
    rows = values(
        reports.sentiment_top_bottom(spark, folder, "L", 1),
        "side",
        "list_rank",
        "team_name",
    )
    ranked_teams = ["Ashford", "Brookby", "Dunmere", "Calder"]
    assert rows[:4] == [
        ("negative", rank, team) for rank, team in enumerate(ranked_teams[::-1], 1)
    ]
    assert rows[4:] == [
        ("positive", rank, team) for rank, team in enumerate(ranked_teams, 1)
    ]


def test_covered_sentiment(spark, folder):
    columns = ("matchweek_number", "team_name", "week_comparable", "team_comparable")
    assert values(reports.covered_sentiment(spark, folder), *columns) == [
        (1, "Ashford", True, True),
        (1, "Brookby", True, False),
        (1, "Calder", True, False),
        (1, "Dunmere", True, False),
        (2, "Ashford", False, True),
        (3, "Ashford", False, True),
    ]


def test_sentiment_pivot(spark, folder):
    columns = (
        "row_rank",
        "team_name",
        "mean_sentiment",
        "mw_1",
        "mw_2",
        "mw_3",
        "mw_38",
    )
    assert values(reports.sentiment_pivot(spark, folder), *columns) == [
        (1, "Ashford", 0.5, 0.5, 0.75, 0.25, None),
        (2, "Brookby", 0.5, 0.5, None, None, None),
        (3, "Dunmere", 0, 0, None, None, None),
        (4, "Calder", -0.25, -0.25, None, None, None),
    ]


def test_matchweek_outlook(spark, folder):
    columns = (
        "model_version",
        "matchday",
        "fixtures",
        "mean_draw",
        "expected_home_wins",
        "surest_match_id",
    )
    assert values(
        reports.matchweek_outlook(spark, folder), *columns, "surest_pick"
    ) == [
        ("elo_v2", 1, 2, 0.25, 1, 2, "home"),
        ("elo_v2", 3, 1, 0.25, 0.25, 6, "away"),
        ("trees_v2", 3, 1, 0.5, 0.25, 6, "draw"),
    ]
    assert values(reports.fixture_board(spark, folder, next_week=True), "match_id") == [
        6,
        6,
    ]


def test_publishing_one_matchweek_overwrites_only_that_matchweek(
    spark, folder, tmp_path
):
    def publish(source, **filters):
        digest_df = publishing.publish_matchweek_reports(
            spark, source, tmp_path / "out", **filters
        )
        return values(
            digest_df,
            "matchweek",
            "leader",
            "most_negative",
            "total_articles",
            "fixtures",
            "is_next_week",
        )

    assert publish(folder) == [
        (1, "Ashford", "Calder", 32, 2, False),
        (2, "Ashford", "Calder", 15, 0, False),
        (3, "Ashford", "Calder", 8, 1, True),
    ]
    unscored_folder = write_inputs(
        tmp_path / "bare",
        **TABLES | {"sentiment_scores": [], "fixture_predictions": None},
    )
    assert publish(unscored_folder, league="L", matchweek=3) == [
        (3, "Ashford", "Calder", 0, 0, False)
    ]
    assert publish(unscored_folder, league="unknown") == []
    read_table = Warehouse(spark, folder, tmp_path / "out").read
    assert values(
        read_table(publishing.TOTALS), "matchweek_number", "total_articles"
    ) == [(1, 32), (2, 15), (3, 0)]
    assert values(read_table(publishing.OUTLOOK), "matchday") == [1]
    assert values(
        read_table(publishing.STANDINGS).filter("matchweek_number = 3"),
        "cumulative_points",
    ) == [5, 7]
    assert [
        len(to_records(read_table(table)))
        for table in (publishing.TOP_BOTTOM, publishing.FIXTURE_BOARD)
    ] == [20, 2]


def test_class_weights_correct_class_imbalance(spark, tmp_path):
    # A team's first and last matches are never used as the next-match label. Four of the other five have a winner.
    scorelines = [(0, 0), (1, 0), (2, 0), (0, 1), (3, 1), (2, 2), (0, 0)]
    history = [
        make_historical_match(matchday, matchday, "A", "B", goals)
        for matchday, goals in enumerate(scorelines, 1)
    ]
    training_df = features.model_training_frame(
        spark, write_inputs(tmp_path, historical_matches=history)
    )
    weights = values(training_df, "next_result", "class_weight")
    assert weights == [("D", 10 / 6)] * 2 + [("L", 10 / 12)] * 4 + [("W", 10 / 12)] * 4


def test_prediction_history_returns_latest_run_per_matchweek_for_one_model_version(
    spark, tmp_path
):
    def make_run(model_version, matchweek, day, **probabilities) -> list[dict]:
        run_metadata = RUN_METADATA | {
            "model_version": model_version,
            "matchweek": matchweek,
            "scored_at": at(f"2026-09-{day}"),
        }
        return [
            run_metadata | {"team_name": team, "win_probability": p}
            for team, p in probabilities.items()
        ]

    runs = make_run("old", 3, 12, A=0.9, B=0.1) + make_run("new", 1, 10, A=0.5, B=0.5)
    runs += make_run("new", 2, 11, A=0.6, B=0.4) + make_run("new", 2, 13, A=1.0)
    folder = write_inputs(tmp_path, title_forecast_runs=runs)
    columns = ("matchweek", "team_name", "win_probability")
    assert values(reports.prediction_history(spark, folder), *columns) == [
        (1, "A", 0.5),
        (1, "B", 0.5),
        (2, "A", 1.0),
    ]
    assert values(reports.prediction_history(spark, folder, "old"), *columns) == [
        (3, "A", 0.9),
        (3, "B", 0.1),
    ]


def test_source_freshness_warns_and_errors_only_above_thresholds(spark, tmp_path):
    def make_overrides(name, days, seconds) -> dict:
        return {
            "league": name,
            "ingested_at": FRESHNESS_CLOCK - timedelta(days, seconds),
        }

    ages = {
        "1 pass": (8, 2, 0),
        "2 warn": (8, 2, 1),
        "3 warn": (30, 14, 0),
        "4 error": (30, 14, 1),
    }
    ages["5 pass"] = (-1, -1, 0)
    matches = [
        league.MATCHES[0] | make_overrides(name, days, seconds)
        for name, (days, _, seconds) in ages.items()
    ]
    articles = [
        league.ARTICLES[0] | make_overrides(name, days, seconds)
        for name, (_, days, seconds) in ages.items()
    ]
    freshness_df = quality.source_freshness(
        spark, write_inputs(tmp_path, raw_matches=matches, raw_news_articles=articles)
    )
    assert values(freshness_df, "league", "status") == sorted(
        [(name, name[2:]) for name in ages] * 2
    )

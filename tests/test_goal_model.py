"""Tests for the Poisson goal model against a dense reference solver with the same objective."""

import math

import numpy as np
import pytest

from tests.plain_models import fit_goal_coefficients, goal_forecast, scoreline_forecast
from tests.support import MATCHES_SCHEMA, make_df, to_pandas, to_records, values
from touchline.models import goals
from touchline.queries import features, forecasts, warehouse


def test_sample_coefficients_and_forecasts_match_reference(spark, small):
    played = to_records(warehouse.played_matches(spark, small))
    fitted = to_records(forecasts.poisson_fit(spark, small))
    fixtures = to_records(forecasts.poisson_fixture_probabilities(spark, small))
    assert len(fixtures) == warehouse.remaining_fixtures(spark, small).count()
    for league in {match["league"] for match in played}:
        expected = fit_goal_coefficients(
            [match for match in played if match["league"] == league]
        )
        actual = {
            (row["term"], row["team_name"]): math.log(row["multiplier"])
            for row in fitted
            if row["league"] == league
        }
        assert actual == pytest.approx(expected, abs=1e-8)
        for row in (row for row in fixtures if row["league"] == league):
            forecast = goal_forecast(expected, row["home_team"], row["away_team"])
            assert (row["p_home"], row["p_draw"], row["p_away"]) == pytest.approx(
                forecast
            )


def test_handles_goalless_leagues_extreme_scores_and_unknown_teams(spark):
    rows = [
        ("goalless", 1, 2020, 1, "A", "B", 0, 0),
        ("goalless", 2, 2020, 2, "A", "B", -1, 4),
        ("lopsided", 3, 2010, 1, "A", "B", 90, 0),
        ("lopsided", 4, 2020, 1, "C", "D", 0, 1),
    ]
    matches = make_df(spark, MATCHES_SCHEMA, rows)
    models = goals.fit(matches)
    coefficients = {
        (term, team): value
        for term, team, value in values(models, "term", "team_name", "coefficient")
    }
    assert coefficients == pytest.approx(
        fit_goal_coefficients(to_records(matches)[2:]), abs=1e-8
    )
    assert set(values(models, "league")) == {"lopsided"}

    fixtures = make_df(
        spark,
        "league string, home_team string, away_team string",
        [("goalless", "A", "B"), ("lopsided", "New", None)],
    )
    predictions = to_pandas(
        goals.with_expected_goals(fixtures, models, how="left")
    ).set_index("league")
    assert predictions.home_goals["goalless"] == 0
    assert predictions.away_goals["lopsided"] == pytest.approx(
        math.exp(coefficients["intercept", ""])
    )


def test_poisson_probabilities_match_reference(spark):
    means = [(2.0, 0.5), (1.3, 1.3), (9.0, 0.01), (0.0, 0.0)]
    for row in goals.with_poisson_probabilities(
        make_df(spark, "home_goals double, away_goals double", means)
    ).collect():
        assert tuple(row.poisson) == pytest.approx(
            scoreline_forecast(row.home_goals, row.away_goals)
        )


def test_fixtures_are_shuffled_once_regardless_of_candidate_model_count(
    spark, shuffled_rows
):
    terms = [
        ("intercept", "", 0.1),
        ("home", "", 0.2),
        ("attack", "A", 0.3),
        ("defence", "A", -0.4),
    ]
    models = make_df(
        spark,
        "league string, alpha double, half_life double, term string, team_name string, coefficient double",
        [
            ("L", float(alpha), 1.0, term, team, alpha * value)
            for alpha in range(10)
            for term, team, value in terms
        ],
    )
    fixtures = spark.range(1000).selectExpr(
        "id", "IF(id < 0, '', 'L') league", "'A' home_team", "string(id) away_team"
    )
    assert (
        shuffled_rows(lambda: goals.with_expected_goals(fixtures, models).collect())
        < 1100
    )
    actual = (
        goals.with_expected_goals(fixtures.limit(1), models).orderBy("alpha").collect()
    )
    assert [row.home_goals for row in actual] == pytest.approx(
        np.exp(0.6 * np.arange(10))
    )
    assert [row.away_goals for row in actual] == pytest.approx(
        np.exp(-0.3 * np.arange(10))
    )

"""Tests for Elo ratings and the logistic baseline built on them."""

import math

import numpy as np
import pytest

from tests.support import MATCHES_SCHEMA, assert_same_rows, make_df, to_records, values
from touchline.models import elo
from touchline.models.elo import EloSettings
from touchline.queries import features
from touchline.queries.context import open_history_views

PAIRS_SCHEMA = "league string, elo_gap double, outcome int"


def test_400_point_rating_gap_gives_ten_to_one_odds(spark):
    (row,) = spark.range(1).select(elo.probabilities("310")).first()
    assert tuple(row) == pytest.approx((0.78 * 10 / 11, 0.22, 0.78 / 11))


def test_new_teams_start_lower_and_inactive_teams_regress_to_mean(spark):
    matches_df = make_df(
        spark,
        MATCHES_SCHEMA,
        [("L", 2, 2021, 1, "C", "D", 0, 0), ("L", 1, 2019, 1, "A", "B", 3, 0)],
    )
    ratings_df = elo.compute_current_ratings(
        matches_df, EloSettings(home_advantage=0, regression=0.5)
    )
    rating_gain = 32 * math.log(4) / 2
    assert dict(values(ratings_df, "team_name", "elo_rating")) == pytest.approx(
        {"A": 1500 + rating_gain / 2, "B": 1500 - rating_gain / 2, "C": 1450, "D": 1450}
    )


def test_ratings_are_independent_of_batch_size_row_order_other_leagues_and_future_matches(
    spark, tiny, settings
):
    matches_df = open_history_views(spark, tiny).matches
    predicate = "league = 'L00001' AND season < 2022"
    expected = to_records(elo.with_elo_ratings(matches_df).filter(predicate))
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}):
        assert_same_rows(
            elo.with_elo_ratings(
                matches_df.filter(predicate).repartition(5, "away_team")
            ),
            expected,
            tolerance=0,
        )

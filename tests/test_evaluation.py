"""Tests for the offline evaluation on the sample dataset, plus unit tests for its statistics."""

import math

import numpy as np
import pytest
from tests.support import make_df, to_pandas, to_records, values
from touchline.evaluation import correlation
from touchline.queries import evaluation as queries
from touchline.queries import features, reports, sentiment

PROBABILITY_COLUMNS = ["p_home", "p_draw", "p_away"]


def test_sample_correlations_match_pandas(spark, small):
    timeline = to_pandas(reports.team_timeline(spark, small)).round(9)
    columns = {
        "sentiment_points": ("article_count", "avg_sentiment_score", "points"),
        "sentiment_gd": ("article_count", "avg_sentiment_score", "goal_difference"),
        "points_next_sentiment": ("next_article_count", "next_sentiment", "points"),
    }
    actual = to_records(sentiment.sentiment_correlation(spark, small))
    assert len(actual) == 9
    for row in actual:
        league_pdf, (count_col, x, y) = (
            timeline[timeline.league == row["league"]],
            columns[row["relationship"]],
        )
        ranks = league_pdf[league_pdf[count_col] > 0][[x, y]].dropna().rank()
        assert (row["n"], row["rho"]) == pytest.approx(
            (len(ranks), ranks[x].corr(ranks[y]))
        )
        assert (row["matchweeks"], row["articles"]) == (
            league_pdf.matchweek_number.nunique(),
            league_pdf.article_count.sum(),
        )


def test_correlation_is_null_for_small_or_constant_samples(spark):
    rows = [("few", n, n if n < 7 else None) for n in range(9)] + [
        ("flat", n, 1) for n in range(9)
    ]
    rows += [("falling", n // 2, -((n // 2) ** 3)) for n in range(9)] + [
        ("empty", None, 1)
    ]
    result_df = correlation.spearman_correlation(
        make_df(spark, "name string, x int, y int", rows), ["name"]
    )
    assert values(result_df, "name", "n", "rho", "p_value") == [
        ("empty", 0, None, None),
        ("falling", 9, -1, 0),
        ("few", 7, None, None),
        ("flat", 9, None, None),
    ]

"""Tests for report options and the handling of tables that do not exist yet."""

import pyarrow.parquet as pq
import pytest

from tests import league
from tests.support import make_arrow_table, at, values, write_inputs
from touchline.queries import reports


def run(matchweek, model_version, probabilities):
    run_metadata = {
        "league": "L",
        "season": 2026,
        "matchweek": matchweek,
        "model_version": model_version,
        "scored_at": at(f"2026-09-0{matchweek}"),
    }
    return [
        run_metadata | {"team_name": team, "win_probability": p}
        for team, p in zip("ABCDEFGH", probabilities)
    ]


def test_club_filter_is_case_insensitive(spark, tmp_path):
    timeline_df = reports.team_timeline(
        spark, write_inputs(tmp_path, **league.TABLES), club="bROOKBY"
    )
    assert values(timeline_df, "match_number", "team_name", "next_sentiment") == [
        (1, "Brookby", 0.5),
        (2, "Brookby", None),
    ]


def test_favourites_history_respects_model_version_and_followed_club(spark, tmp_path):
    descending_probs = [0.3, 0.2, 0.15, 0.1, 0.1, 0.08, 0.05, 0.02]
    folder = write_inputs(
        tmp_path,
        title_forecast_runs=run(1, "old", descending_probs[::-1])
        + run(2, "old", descending_probs)
        + run(3, "new", descending_probs),
    )
    assert set(
        values(
            reports.favourites_history(spark, folder), "model_version", "is_favourite"
        )
    ) == {("new", False)}
    favourites_df = reports.favourites_history(
        spark, folder, "old", followed_club="H"
    ).filter("is_favourite AND matchweek = 1")
    assert values(favourites_df, "team_name") == list("ABCDEFH")


def test_followed_club_is_not_aggregated_into_remainder(spark, tmp_path):
    shares_df = reports.top_shares_with_rest(
        spark, write_inputs(tmp_path, **league.TABLES), followed_club="Dunmere"
    )
    assert values(shares_df.filter("matchweek = 1"), "slot", "team_name", "amount") == [
        (1, "Dunmere", 1),
        (2, None, 2),
    ]


def test_columns_missing_from_legacy_forecasts_read_as_null(spark, tmp_path):
    legacy_schema = "league string, season int, matchweek int, model_version string, scored_at timestamp, team_name string"
    legacy_table = make_arrow_table(
        f"{legacy_schema}, win_probability double", run(1, "old", [0.25, 0.75])
    )
    pq.write_table(legacy_table, tmp_path / "title_forecast_runs.parquet")
    board_df = reports.title_board(spark, str(tmp_path))
    assert values(
        board_df,
        "board_rank",
        "team_name",
        "leader_gap",
        "top4_probability",
        "top4_locks",
    ) == [
        (1, "B", 0.5, None, 0),
        (2, "A", 0.5, None, 0),
    ]

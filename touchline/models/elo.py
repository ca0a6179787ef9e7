"""Elo ratings.

Every update depends on all earlier matches in the league, so each league is replayed in order.
Its matches stream through a task that keeps one rating per team; leagues run in parallel.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from touchline.functions.expressions import exprs
from touchline.functions.forecasts import forecast_struct
from touchline.operators.relational import scan_groups

MEAN_RATING = 1500
# A team rated this many points higher has ten times its opponent's expected score.
RATING_SCALE = 400


@dataclass(frozen=True)
class EloSettings:
    """Elo hyperparameters. The defaults are the production settings."""

    k: float = 32
    home_advantage: float = 90
    # The fraction by which every rating regresses to the mean between seasons.
    regression: float = 0
    # The initial rating of teams that join after the league's first season.
    new_team_elo: float = 1450
    draw_rate: float = 0.22


def probabilities(rating_gap: str, settings: EloSettings = EloSettings()) -> Column:
    """Return the forecast for a match in which the home team is rated `rating_gap` points higher."""
    expected_home = f"1 / (1 + pow(10, -(({rating_gap}) + {settings.home_advantage}) / {RATING_SCALE}))"
    return expected_score_to_probabilities(expected_home, f"{settings.draw_rate}D")


def expected_score_to_probabilities(expected_home: str, draw_rate: str) -> Column:
    """Return a forecast with a fixed draw probability and the remainder split according to the expected score."""
    return forecast_struct(
        f"(1 - {draw_rate}) * ({expected_home})",
        draw_rate,
        f"(1 - {draw_rate}) * (1 - ({expected_home}))",
    )


def with_elo_ratings(
    matches: DataFrame, settings: EloSettings = EloSettings()
) -> DataFrame:
    """Add both teams' pre-match and post-match ratings, and the home team's expected score."""
    output_columns = (
        "home_elo",
        "away_elo",
        "expected_home",
        "home_elo_after",
        "away_elo_after",
    )

    def replay_league(
        _: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        league_ratings = _LeagueRatings(settings)
        for batch in batches:
            for name, values in zip(output_columns, zip(*league_ratings.play(batch))):
                batch = batch.append_column(name, pa.array(values, pa.float64()))
            yield batch

    schema = ", ".join(
        [matches.schema.toDDL(), *(f"{name} double" for name in output_columns)]
    )
    return scan_groups(
        matches, ["league"], _match_order_columns(matches), replay_league, schema
    )


def compute_current_ratings(
    matches: DataFrame, settings: EloSettings = EloSettings()
) -> DataFrame:
    """Return each team's `elo_rating` after all `matches` in its league."""

    def replay_league(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        league_ratings = _LeagueRatings(settings)
        for batch in batches:
            league_ratings.play(batch)
        ratings = pa.array(league_ratings.ratings.values(), pa.float64())
        yield pa.record_batch(
            {
                "league": key * len(ratings),
                "team_name": list(league_ratings.ratings),
                "elo_rating": ratings,
            }
        )

    schema = "league string, team_name string, elo_rating double"
    return scan_groups(
        matches, ["league"], _match_order_columns(matches), replay_league, schema
    )


def summarize_rating_history(matches: DataFrame) -> DataFrame:
    """Return the match count and the first and last season for each team in each league."""
    team_matches_df = matches.selectExpr(
        "league", "explode(array(home_team, away_team)) AS team_name", "season"
    )
    return team_matches_df.groupBy("league", "team_name").agg(
        *exprs(
            "count(*) AS matches",
            "min(season) AS first_season",
            "max(season) AS last_season",
        )
    )


def compute_expected_scores(
    matches: DataFrame, candidates: Sequence[EloSettings], seasons: Sequence[int]
) -> DataFrame:
    """Return the matches in `seasons` with an `expected_home` array that has one element per candidate.

    All candidates are evaluated in a single vectorized pass over each league.
    """
    vectorized_settings = EloSettings(
        **{
            name: np.array(
                [getattr(candidate, name) for candidate in candidates], float
            )
            for name in vars(EloSettings())
        }
    )

    def replay_league(
        _: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        league_ratings = _LeagueRatings(vectorized_settings)
        for batch in batches:
            season_mask = np.isin(batch["season"], seasons)
            expected = np.array([update[2] for update in league_ratings.play(batch)])[
                season_mask
            ]
            offsets = np.arange(len(expected) + 1, dtype=np.int32) * len(candidates)
            expected_per_match = pa.ListArray.from_arrays(offsets, expected.ravel())
            yield batch.filter(season_mask).append_column(
                "expected_home", expected_per_match
            )

    history_df = matches.filter(col("season") <= max(seasons))
    schema = f"{history_df.schema.toDDL()}, expected_home array<double>"
    return scan_groups(
        history_df, ["league"], _match_order_columns(history_df), replay_league, schema
    )


def _match_order_columns(matches: DataFrame) -> list[str]:
    """Return the sort columns for a replay. Historical rows sort before live rows with the same id."""
    return [
        "season",
        "matchday",
        "id",
        *(["origin"] if "origin" in matches.columns else []),
    ]


class _LeagueRatings:
    """The rating state of one league. Settings may be vectors, in which case ratings are too."""

    def __init__(self, settings: EloSettings):
        self.settings = settings
        self.ratings = {}
        self.season = None
        self.first_rating = float(MEAN_RATING)

    def play(self, batch: pa.RecordBatch) -> list[tuple]:
        """Apply a batch of matches, returning the pre-match ratings, expected score and post-match ratings of each."""
        columns = ("season", "home_team", "away_team", "score_home", "score_away")
        return list(
            map(
                self._play_match,
                *(np.asarray(batch[name]).tolist() for name in columns),
            )
        )

    def _play_match(
        self, season: int, home: str, away: str, home_goals: int, away_goals: int
    ) -> tuple:
        if self.season not in (None, season):
            self._turn_season()
        self.season = season
        before = self.ratings.get(home, self.first_rating), self.ratings.get(
            away, self.first_rating
        )
        expected_score = 1 / (
            1
            + 10
            ** ((before[1] - before[0] - self.settings.home_advantage) / RATING_SCALE)
        )
        goal_diff = home_goals - away_goals
        actual_score = 0.5 if goal_diff == 0 else float(goal_diff > 0)
        delta = (
            self.settings.k
            * math.log1p(max(abs(goal_diff), 1))
            * (actual_score - expected_score)
        )
        after = self.ratings[home], self.ratings[away] = (
            before[0] + delta,
            before[1] - delta,
        )
        return *before, expected_score, *after

    def _turn_season(self) -> None:
        regression = self.settings.regression
        self.ratings = {
            team: rating + regression * (MEAN_RATING - rating)
            for team, rating in self.ratings.items()
        }
        self.first_rating = self.settings.new_team_elo

"""Synthetic leagues with known team strengths and the data quality issues found in real feeds.

- `tidy` has complete seasons from 2015 onwards and is partway through the live season.
- `messy` is similar, but starts in 2016, skips 2021, promotes a team and has invalid and duplicate rows.
- `goalless` has only 0-0 results.
- `young` starts in 2024 and has not begun its live season.
"""

import numpy as np

from tests.support import at

TEAM_STRENGTHS = {
    "Alder": 1.0,
    "Birch": 0.6,
    "Cedar": 0.2,
    "Damson": -0.2,
    "Elm": -0.6,
    "Fir": -1.0,
}
PLAYED_WEEKS = 7


def double_round_robin(teams: list[str]) -> list[tuple[int, str, str]]:
    """Return (matchday, home team, away team) for every match in a double round-robin schedule."""
    fixtures, n_weeks = [], len(teams) - 1
    for week in range(n_weeks):
        rotation = [teams[0], *teams[1 + week :], *teams[1 : 1 + week]]
        for home, away in zip(rotation[: len(teams) // 2], rotation[::-1]):
            fixtures += [(week + 1, home, away), (week + 1 + n_weeks, away, home)]
    return sorted(fixtures)


def season(league: str, year: int, rng: np.random.Generator) -> list[dict]:
    """Generate a full season of finished matches."""
    matches = []
    for i, (matchday, home, away) in enumerate(
        double_round_robin(list(TEAM_STRENGTHS))
    ):
        strength_diff = 0.5 * (TEAM_STRENGTHS[home] - TEAM_STRENGTHS[away])
        goals = rng.poisson(
            np.exp([0.25 + strength_diff, -strength_diff]) * (league != "goalless")
        ).tolist()
        names = [
            "Gorse" if (league, team) == ("messy", "Fir") and year >= 2019 else team
            for team in (home, away)
        ]
        matches.append(
            {
                "league": league,
                "id": year * 100 + i,
                "season": year,
                "season_label": str(year),
            }
            | {
                "matchday": matchday,
                "status": "FINISHED",
                "ingested_at": at("2026-12-01"),
            }
            | dict(
                zip(
                    ("home_team_name", "away_team_name", "score_home", "score_away"),
                    names + goals,
                )
            )
        )
    return matches


def build_tables() -> dict[str, list[dict]]:
    """Build the historical matches, live matches and stored predictions for the four leagues."""
    rng = np.random.default_rng(11)
    years_by_league = {
        "tidy": range(2015, 2026),
        "messy": [year for year in range(2016, 2026) if year != 2021],
        "goalless": range(2017, 2022),
        "young": (2024, 2025),
    }
    history = [
        match
        for league, years in years_by_league.items()
        for year in years
        for match in season(league, year, rng)
    ]
    corruptions = [
        {"score_home": None},
        {"matchday": None},
        {"away_team_name": None},
        {"score_away": -1},
        {"matchday": 2},
    ]
    corruptions.append({"home_team_name": "Elm", "away_team_name": "Elm"})
    messy_matches = [match for match in history if match["league"] == "messy"]
    for i, match in enumerate(messy_matches[::11]):
        match.update(corruptions[i % len(corruptions)])
    history += [match | {"id": -match["id"]} for match in messy_matches[5::40]]

    live_matches = [
        match for league in years_by_league for match in season(league, 2026, rng)
    ]
    for match in live_matches:
        if match["matchday"] > PLAYED_WEEKS or match["league"] == "young":
            match.update(status="TIMED", score_home=None, score_away=None)
    live_matches.append(
        live_matches[-1] | {"league": "messy", "id": 1, "home_team_name": None}
    )

    forecasts_by_model = {
        "trees_v2": (0.5, 0.2, 0.3),
        "elo_v2": (1.0, 0.0, 0.0),
        "poisson_v2": (0.3, 0.4, 0.3),
    }
    predictions = [
        {"league": match["league"], "match_id": match["id"], "model_version": version}
        | dict(zip(("p_home", "p_draw", "p_away"), forecast))
        for match in live_matches
        for version, forecast in forecasts_by_model.items()
        if match["league"] == "tidy" and match["matchday"] == 10
    ]
    return {
        "historical_matches": history,
        "raw_matches": live_matches,
        "fixture_predictions": predictions,
    }

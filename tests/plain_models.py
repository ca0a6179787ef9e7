"""Unoptimised reference implementations of the models, used to verify results in tests."""

import itertools
import math
from collections import Counter

import numpy as np


def fit_goal_coefficients(
    matches, alpha=0.001, half_life=0.75
) -> dict[tuple[str, str], float]:
    """Fit the Poisson goal model by iteratively reweighted least squares, with one dense row per team per match."""
    matches = [
        match for match in matches if min(match["score_home"], match["score_away"]) >= 0
    ]
    teams = sorted(
        {match[side] for match in matches for side in ("home_team", "away_team")}
    )
    terms = [
        ("intercept", ""),
        ("home", ""),
        *itertools.product(("attack", "defence"), teams),
    ]
    latest_season = max(match["season"] for match in matches)
    rows = []
    goals = []
    weights = []
    for match, (side, opponent_side) in itertools.product(
        matches, (("home", "away"), ("away", "home"))
    ):
        active_terms = {
            ("intercept", ""),
            (side, ""),
            ("attack", match[f"{side}_team"]),
            ("defence", match[f"{opponent_side}_team"]),
        }
        rows.append([term in active_terms for term in terms])
        goals.append(match[f"score_{side}"])
        weights.append(
            0.5 ** ((latest_season - match["season"]) / half_life) if half_life else 1
        )
    design = np.array(rows, float)
    weights = np.array(weights) / sum(weights)
    ridge = np.diag([0] + [alpha] * (len(terms) - 1))
    beta = np.zeros(len(terms))
    for _ in range(40):
        mean = np.exp(design @ beta)
        hessian = design.T * (weights * mean) @ design + ridge
        step = np.linalg.solve(
            hessian, design.T @ (weights * (mean - goals)) + ridge @ beta
        )
        beta -= step / max(1, np.abs(step).max())
    return dict(zip(terms, beta))


def scoreline_forecast(home_mean, away_mean) -> tuple[float, float, float]:
    """Return home win, draw and away win probabilities, normalised over the 121 scorelines from 0-0 to 10-10."""
    goal_probs = (
        [math.exp(-mean) * mean**n / math.factorial(n) for n in range(11)]
        for mean in (home_mean, away_mean)
    )
    grid = np.outer(*goal_probs)
    return tuple(
        np.array([np.tril(grid, -1).sum(), grid.trace(), np.triu(grid, 1).sum()])
        / grid.sum()
    )


def goal_forecast(model, home, away) -> tuple[float, float, float]:
    """Predict a fixture's outcome probabilities using a model from `fit_goal_coefficients`."""

    def log_mean(team, opponent):
        return (
            model["intercept", ""]
            + model.get(("attack", team), 0)
            + model.get(("defence", opponent), 0)
        )

    return scoreline_forecast(
        math.exp(log_mean(home, away) + model["home", ""]),
        math.exp(log_mean(away, home)),
    )


def exact_rank_probabilities(standings, fixtures, margin_probs) -> Counter:
    """Compute the exact probability of each (team, rank) by enumerating every outcome and margin of every fixture.

    `standings` maps each team to its points and goal difference. Each fixture is a (home, away, forecast) tuple.
    """
    state_probs = Counter(
        {tuple((team, *record) for team, record in standings.items()): 1.0}
    )
    for home, away, (p_home, p_draw, p_away) in fixtures:
        outcomes = [(0, p_draw)] + [
            (s * m, p * q)
            for m, q in margin_probs.items()
            for s, p in ((1, p_home), (-1, p_away))
        ]
        prev_state_probs = state_probs
        state_probs = Counter()
        for (rows, state_prob), (margin, p) in itertools.product(
            prev_state_probs.items(), outcomes
        ):
            goal_diffs = {home: margin, away: -margin}
            points = {
                team: 3 * (diff > 0) + (diff == 0) for team, diff in goal_diffs.items()
            }
            state_probs[
                tuple(
                    (team, pts + points.get(team, 0), gd + goal_diffs.get(team, 0))
                    for team, pts, gd in rows
                )
            ] += (state_prob * p)
    rank_probs = Counter()
    for rows, state_prob in state_probs.items():
        for rank, (team, *_) in enumerate(
            sorted(rows, key=lambda row: (-row[1], -row[2], row[0])), 1
        ):
            rank_probs[team, rank] += state_prob
    return rank_probs


def boosted_probabilities(
    features, thresholds, labels, weights, settings
) -> np.ndarray:
    """Fit gradient-boosted trees sequentially, without subsampling, and return the training rows' class probabilities."""

    def grow_tree(mask, gradient, hessian, depth):
        def node_score(node_mask):
            return gradient[node_mask].sum() ** 2 / (
                hessian[node_mask].sum() + settings.l2_penalty
            )

        splits = [
            (mask & (x <= t), mask & (x > t))
            for x, candidates in zip(features, thresholds)
            for t in candidates
            if depth
        ]
        splits = [
            split
            for split in splits
            if min(hessian[child].sum() for child in split) >= settings.min_leaf_weight
        ]
        best_split = max(
            splits, key=lambda split: sum(map(node_score, split)), default=None
        )
        if best_split is None or sum(map(node_score, best_split)) <= node_score(mask):
            return (
                mask
                * -gradient[mask].sum()
                / (hessian[mask].sum() + settings.l2_penalty)
            )
        return sum(
            grow_tree(child, gradient, hessian, depth - 1) for child in best_split
        )

    margins = np.zeros((3, len(labels)))
    for _ in range(settings.rounds):
        for label, p in enumerate(np.exp(margins) / np.exp(margins).sum(axis=0)):
            derivatives = weights * (p - (labels == label)), weights * 2 * p * (1 - p)
            margins[label] += settings.learning_rate * grow_tree(
                np.ones(len(labels), bool), *derivatives, settings.depth
            )
    return np.exp(margins) / np.exp(margins).sum(axis=0)

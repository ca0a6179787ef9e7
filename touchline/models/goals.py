"""The goal model: a ridge Poisson regression of goals on attack, defence and home advantage.

Each league and training window has its own model, which MLlib would fit one call at a time.
Instead, Spark aggregates matches by season and team pairing, which gives sufficient statistics
for the likelihood, and tasks fit the many small models in parallel. Each fit takes time and
memory linear in its number of pairings.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs
from touchline.functions.forecasts import forecast_struct
from touchline.operators.relational import lookup_join
from touchline.session import get_task_count

# Maximum goals per team when summing scoreline probabilities.
MAX_GOALS = 10

_MAX_NEWTON_STEPS = 100
# Up to this many coefficients, a direct solve with the dense Hessian is faster than a matrix-free iterative one.
_MAX_DENSE_WIDTH = 160


@dataclass(frozen=True)
class GoalModelSettings:
    """Goal model hyperparameters. The defaults are the production settings."""

    # Ridge penalty on all coefficients except the intercept.
    alpha: float = 0.001
    # Half-life of the match weights, in seasons; 0 disables time decay.
    half_life: float = 0.75


def fit(
    matches: DataFrame,
    by: Sequence[str] = (),
    candidates: Sequence[GoalModelSettings] = (GoalModelSettings(),),
    checkpoints: Sequence[int] | None = None,
) -> DataFrame:
    """Fit one model per league, `by` group and candidate (`alpha`, `half_life`) and return the coefficients.

    `term` is intercept or home, with an empty `team_name`, or a team's attack or defence.
    Matches with negative scores are ignored, and groups with no goals produce no model. If `checkpoints`
    is given, one model is fitted per `checkpoint`, on the matches with `known_from <= checkpoint`.
    """
    keys = ["league", *by]
    valid_matches = matches.filter("score_home >= 0 AND score_away >= 0")
    valid_matches = (
        valid_matches
        if checkpoints
        else valid_matches.selectExpr("*", "0 AS known_from")
    )
    totals = valid_matches.groupBy(
        *keys, "known_from", "season", "home_team", "away_team"
    ).agg(
        *exprs(
            "count(*) AS matches",
            "sum(score_home) AS home_goals",
            "sum(score_away) AS away_goals",
        )
    )
    schema = f"""{totals.select(*keys).schema.toDDL()}, checkpoint int, alpha double, half_life double,
        term string, team_name string, coefficient double"""

    def fit_group(group: pa.Table) -> pa.Table:
        results = []
        for checkpoint in checkpoints or [0]:
            train_totals = group.filter(group["known_from"].to_numpy() <= checkpoint)
            if np.any(train_totals["home_goals"]) or np.any(train_totals["away_goals"]):
                models = _fit_candidates(train_totals, candidates)
                key_values = {c: group[c][0] for c in keys} | {
                    "checkpoint": pa.scalar(checkpoint, pa.int32())
                }
                results.append(
                    pa.table(
                        {
                            c: pa.repeat(key_values[c], len(models["term"]))
                            for c in key_values
                        }
                        | models
                    )
                )
        return pa.concat_tables(results) if results else pa.table({})

    repartitioned = totals.repartition(get_task_count(matches.sparkSession), *keys)
    models = repartitioned.groupBy(*keys).applyInArrow(fit_group, schema)
    return models if checkpoints else models.drop("checkpoint")


def with_expected_goals(
    fixtures: DataFrame, models: DataFrame, by: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Add `home_goals` and `away_goals`, with one row per candidate fitted for the fixture's league and `by` group.

    Teams unseen in training are treated as average. With `how="left"`, fixtures without a model
    are kept with zero expected goals, since no goals have been observed in their league yet.

    Each model is packed into one row that grows with the team count, so fixtures fan out by candidate in a single join.
    """
    global_aggs = (
        f"max(IF(term = '{name}', coefficient, NULL)) AS {name}_effect"
        for name in ("intercept", "home")
    )
    team_aggs = (
        f"map_from_entries(collect_set(IF(term = '{name}', struct(team_name, coefficient), NULL))) AS {name}_effects"
        for name in ("attack", "defence")
    )
    packed_models = models.groupBy("league", *by, "alpha", "half_life").agg(
        *exprs(*global_aggs, *team_aggs)
    )
    joined = lookup_join(fixtures, packed_models, ["league", *by], how)
    home = "intercept_effect + home_effect + nvl(attack_effects[home_team], 0) + nvl(defence_effects[away_team], 0)"
    away = "intercept_effect + nvl(attack_effects[away_team], 0) + nvl(defence_effects[home_team], 0)"
    return joined.selectExpr(
        *fixtures.columns,
        "alpha",
        "half_life",
        f"coalesce(exp({home}), 0) AS home_goals",
        f"coalesce(exp({away}), 0) AS away_goals",
    )


def with_poisson_probabilities(fixtures: DataFrame) -> DataFrame:
    """Add the forecast struct `poisson`, assuming independent scores with means `home_goals` and `away_goals`.

    The sum over all scorelines up to `MAX_GOALS` is unrolled so that Spark can compile the arithmetic
    with codegen. The `exp(-mean)` factors are omitted because they cancel during normalisation.
    """
    scores = range(MAX_GOALS + 1)

    def pmf_sql(side: str, goals: int) -> str:
        return " * ".join([f"{1 / math.factorial(goals)}D", *[f"{side}_goals"] * goals])

    def win_sql(side: str, opponent: str) -> str:
        return " + ".join(
            f"_{side}{n} * ({' + '.join(f'_{opponent}{k}' for k in range(n))})"
            for n in scores[1:]
        )

    terms = (
        f"{pmf_sql(side, n)} AS _{side}{n}" for side in ("home", "away") for n in scores
    )
    unnormalised = fixtures.selectExpr("*", *terms).selectExpr(
        *fixtures.columns,
        f"{win_sql('home', 'away')} AS _home",
        f"{' + '.join(f'_home{n} * _away{n}' for n in scores)} AS _draw",
        f"{win_sql('away', 'home')} AS _away",
    )
    outcomes = ("_home", "_draw", "_away")
    probability_exprs = (
        f"{outcome} / ({' + '.join(outcomes)})" for outcome in outcomes
    )
    return unnormalised.withColumn("poisson", forecast_struct(*probability_exprs)).drop(
        *outcomes
    )


def _fit_candidates(
    totals: pa.Table, candidates: Sequence[GoalModelSettings]
) -> dict[str, Sequence]:
    totals = totals.sort_by([("season", "ascending"), ("known_from", "ascending")])
    teams = pc.unique(
        pa.chunked_array([*totals["home_team"].chunks, *totals["away_team"].chunks])
    ).sort()
    home, away = (
        pc.index_in(totals[side], teams).to_numpy().astype(np.intp)
        for side in ("home_team", "away_team")
    )
    season, *counts = (
        totals[name].to_numpy()
        for name in ("season", "matches", "home_goals", "away_goals")
    )
    pairings, pairing_idx = np.unique(home * len(teams) + away, return_inverse=True)
    design = _DesignMatrix(*np.divmod(pairings, len(teams)), len(teams))

    solutions = []
    for settings in candidates:
        weight = 0.5 ** ((season.max() - season) / (settings.half_life or np.inf))
        weight /= 2 * weight @ counts[0]
        matches, *goals = (np.bincount(pairing_idx, weight * count) for count in counts)
        start = solutions[-1] if solutions else np.zeros(design.width)
        solutions.append(
            _minimise(
                design,
                np.tile(matches, 2),
                np.concatenate(goals),
                settings.alpha,
                start,
            )
        )

    terms = ["intercept", "home", *["attack"] * len(teams), *["defence"] * len(teams)]
    return {
        "alpha": np.repeat(
            [float(settings.alpha) for settings in candidates], len(terms)
        ),
        "half_life": np.repeat(
            [float(settings.half_life) for settings in candidates], len(terms)
        ),
        "term": terms * len(candidates),
        "team_name": ["", "", *teams.to_pylist() * 2] * len(candidates),
        "coefficient": np.concatenate(solutions),
    }


class _DesignMatrix:
    """Sparse one-hot design matrix `X`, stored as indices so that memory is linear in the number of pairings.

    Rows are the home teams of all pairings, followed by the away teams. Columns are the intercept,
    the home effect, each team's attack and each team's defence.
    """

    def __init__(self, home_idx: np.ndarray, away_idx: np.ndarray, num_teams: int):
        self.width = 2 + 2 * num_teams
        self.at_home = slice(len(home_idx))
        self.attack = 2 + np.concatenate([home_idx, away_idx])
        self.defence = 2 + num_teams + np.concatenate([away_idx, home_idx])

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        values = (
            coefficients[0] + coefficients[self.attack] + coefficients[self.defence]
        )
        values[self.at_home] += coefficients[1]
        return values

    def column_sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.bincount(self.attack, values, self.width) + np.bincount(
            self.defence, values, self.width
        )
        sums[0], sums[1] = values.sum(), values[self.at_home].sum()
        return sums

    def products(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted Gram matrix `X.T @ diag(weights) @ X`."""
        cross = np.bincount(
            self.attack * self.width + self.defence, weights, self.width**2
        ).reshape(self.width, -1)
        sums = self.column_sums(weights)
        home_weights = np.zeros(len(weights))
        home_weights[self.at_home] = weights[self.at_home]
        gram = cross + cross.T + np.diag(sums)
        gram[0] = gram[:, 0] = sums
        gram[1] = gram[:, 1] = self.column_sums(home_weights)
        return gram


def _minimise(
    design: _DesignMatrix,
    exposure: np.ndarray,
    goals: np.ndarray,
    alpha: float,
    start: np.ndarray,
) -> np.ndarray:
    """Minimise the penalised Poisson loss of weighted `goals` with Newton's method. `exposure` must sum to 1."""
    penalty = alpha * (np.arange(design.width) > 0)
    coefficients = start.copy()
    coefficients[0] += np.log(goals.sum() / (exposure @ np.exp(design.times(start))))
    for _ in range(_MAX_NEWTON_STEPS):
        expected = exposure * np.exp(design.times(coefficients))
        step = _newton_step(
            design,
            expected,
            penalty,
            design.column_sums(goals - expected) - penalty * coefficients,
        )
        # Damp the step so that no log mean changes by more than 1, which guarantees that the Poisson loss decreases.
        coefficients += step / np.abs(design.times(step)).max(initial=1)
        if np.abs(step).max() < 1e-7:
            break
    return coefficients


def _newton_step(
    design: _DesignMatrix,
    expected: np.ndarray,
    penalty: np.ndarray,
    residual: np.ndarray,
) -> np.ndarray:
    """Compute the Newton step with Jacobi-preconditioned conjugate gradients, without forming the Hessian.

    Small systems are solved directly instead, provided the penalty keeps the Hessian well conditioned.
    """
    if design.width <= _MAX_DENSE_WIDTH and penalty[-1] > 1e-8 * expected.sum():
        return np.linalg.solve(design.products(expected) + np.diag(penalty), residual)
    diagonal = design.column_sums(expected) + penalty
    step = np.zeros(design.width)
    direction = residual / diagonal
    sq_norm = residual @ direction
    tolerance = max(sq_norm * min(1e-3, max(sq_norm, 1e-8)), 1e-30)
    for _ in range(4 * design.width):
        if sq_norm <= tolerance:
            break
        hessian_product = (
            design.column_sums(expected * design.times(direction)) + penalty * direction
        )
        step_size = sq_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        preconditioned = residual / diagonal
        sq_norm, prev_sq_norm = residual @ preconditioned, sq_norm
        direction = preconditioned + sq_norm / prev_sq_norm * direction
    return step

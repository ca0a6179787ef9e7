"""Match forecasts as `(p_home, p_draw, p_away)` structs, and the loss functions used to evaluate them."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from touchline.functions.expressions import exprs

# Ordered by outcome code: 0 home win, 1 draw, 2 away win.
PROBABILITY_COLUMNS = ("p_home", "p_draw", "p_away")

# Clipping bound that keeps log loss finite when the actual outcome was given zero probability.
MIN_PROBABILITY = 1e-15


def forecast_struct(home: str, draw: str, away: str) -> Column:
    """Build a forecast struct from three probabilities."""
    return expr(f"named_struct('p_home', {home}, 'p_draw', {draw}, 'p_away', {away})")


def weighted_sum(weights: Mapping[str, float | str]) -> Column:
    """Return the weighted sum of forecast structs, given a constant or per-row weight for each column name."""
    weight_exprs = {
        name: f"CAST({weight} AS double)" for name, weight in weights.items()
    }
    return forecast_struct(
        *(
            " + ".join(f"{weight_exprs[name]} * {name}.{p}" for name in weight_exprs)
            for p in PROBABILITY_COLUMNS
        )
    )


def outcome_code(
    home_goals: str = "score_home", away_goals: str = "score_away"
) -> Column:
    """Return the outcome code for a score: 0 home win, 1 draw, 2 away win."""
    return expr(f"CAST(1 - signum({home_goals} - {away_goals}) AS int)")


def loss_columns() -> dict[str, Column]:
    """Return log loss, ranked probability score, Brier score and a hit flag for each forecast.

    Compares `p_home, p_draw, p_away` with `outcome`, without normalising. Ties resolve to home, then draw.
    """
    home_error, draw_error, away_error = (
        f"({p} - IF(outcome = {code}, 1, 0))"
        for code, p in enumerate(PROBABILITY_COLUMNS)
    )
    outcome_probability = (
        "CASE outcome WHEN 0 THEN p_home WHEN 1 THEN p_draw ELSE p_away END"
    )
    return {
        "log_loss": expr(
            f"0 - ln(least(greatest({outcome_probability}, {MIN_PROBABILITY}), 1))"
        ),
        "rps": expr(
            f"({home_error} * {home_error} + ({home_error} + {draw_error}) * ({home_error} + {draw_error})) / 2"
        ),
        "brier": expr(
            f"{home_error} * {home_error} + {draw_error} * {draw_error} + {away_error} * {away_error}"
        ),
        "is_hit": expr(f"outcome = {most_likely_outcome()}"),
    }


def most_likely_outcome(
    home: str = "p_home", draw: str = "p_draw", away: str = "p_away"
) -> str:
    """Return SQL for the code of the most likely outcome. Ties resolve to the lowest code."""
    return f"CASE WHEN {home} >= greatest({draw}, {away}) THEN 0 WHEN {draw} >= {away} THEN 1 ELSE 2 END"


def mean_loss_aggregates() -> list[Column]:
    """Return aggregates over the output of `loss_columns`: match count, three mean losses and accuracy."""
    return exprs(
        "count(*) AS n",
        "avg(log_loss) AS log_loss",
        "avg(rps) AS rps",
        "avg(brier) AS brier",
        "avg(CAST(is_hit AS int)) AS accuracy",
    )

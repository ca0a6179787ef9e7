"""Boosted-tree model of a team's next result, and the production forecast that blends it with Elo and Poisson."""

from collections.abc import Hashable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pandas_udf

from touchline.functions.forecasts import PROBABILITY_COLUMNS, weighted_sum
from touchline.models import elo, goals
from touchline.models.boosting import TrainingSet
from touchline.models.trees import Booster
from touchline.operators.form import FEATURES

RESULTS = ("W", "D", "L")

SERVED_WEIGHTS = {"trees": 1 / 3, "elo": 1 / 3, "poisson": 1 / 3}
SERVED_VERSION = "blend_v3"
# The `model_version` under which each component's forecasts are stored.
STORED_VERSIONS = {"trees": "trees_v2", "elo": "elo_v2", "poisson": "poisson_v2"}


def build_training_set(df: DataFrame) -> TrainingSet:
    """Build a `TrainingSet` for boosting from a materialized training DataFrame."""
    return TrainingSet(
        df, "next_result", RESULTS, ["league", "next_id", "is_home"], FEATURES
    )


def predict_result_probabilities(
    boosters: Mapping[Hashable, Booster], key_expr: str, features_expr: str
) -> Column:
    """Predict a struct of `W`, `D` and `L` from the struct `features_expr`, using the booster keyed by `key_expr`."""

    @pandas_udf(", ".join(f"{result} double" for result in RESULTS))
    def predict(keys: pd.Series, features: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_predict(boosters, keys, features), columns=RESULTS)

    return predict(expr(key_expr), expr(features_expr))


def probabilities(boosters: Mapping[Hashable, Booster], key_expr: str) -> Column:
    """Forecast a match by averaging the predictions for the `home` and `away` feature structs."""

    @pandas_udf(", ".join(f"{name} double" for name in PROBABILITY_COLUMNS))
    def predict(
        keys: pd.Series, home: pd.DataFrame, away: pd.DataFrame
    ) -> pd.DataFrame:
        home_probs, away_probs = np.split(
            _predict(boosters, pd.concat([keys, keys]), pd.concat([home, away])), 2
        )
        return pd.DataFrame(
            (home_probs + away_probs[:, ::-1]) / 2, columns=PROBABILITY_COLUMNS
        )

    return predict(expr(key_expr), "home", "away")


def _predict(
    boosters: Mapping[Hashable, Booster], keys: pd.Series, features: pd.DataFrame
) -> np.ndarray:
    predictions = np.empty((len(keys), len(RESULTS)))
    for key, rows in keys.groupby(keys.to_numpy()).indices.items():
        booster = boosters[key]
        columns = np.stack(
            [features[feature].to_numpy(float)[rows] for feature in booster.features]
        )
        predictions[rows] = booster.probabilities(columns)[
            [booster.classes.index(result) for result in RESULTS]
        ].T
    return predictions


def with_forecasts(
    fixtures: DataFrame,
    boosters: Mapping[Hashable, Booster],
    key_expr: str,
    weights: Mapping[str, float] = SERVED_WEIGHTS,
) -> DataFrame:
    """Add the forecast structs `elo`, `poisson`, `trees` and `blend` to fixtures with features and expected goals."""
    components = {
        "elo": elo.probabilities("home.elo_diff"),
        "trees": probabilities(boosters, key_expr),
    }
    normalised = {
        name: weight / sum(weights.values()) for name, weight in weights.items()
    }
    return (
        goals.with_poisson_probabilities(fixtures)
        .withColumns(components)
        .withColumn("blend", weighted_sum(normalised))
    )


def pivot_stored_forecasts(predictions: DataFrame) -> DataFrame:
    """Pivot stored forecasts into one struct column per component, dropping matches that are missing any."""
    struct_sql = f"struct({', '.join(PROBABILITY_COLUMNS)})"
    aggs = (
        expr(f"max(IF(model_version = '{v}', {struct_sql}, NULL)) AS {name}")
        for name, v in STORED_VERSIONS.items()
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in STORED_VERSIONS)
    component_forecasts = predictions.where(
        col("model_version").isin(*STORED_VERSIONS.values())
    )
    return (
        component_forecasts.groupBy("league", "match_id").agg(*aggs).where(is_complete)
    )


def blend_stored_forecasts(
    predictions: DataFrame, weights: Mapping[str, float] = SERVED_WEIGHTS
) -> DataFrame:
    """Return the normalised weighted sum of the stored component forecasts, for matches with a positive total."""
    blended = pivot_stored_forecasts(predictions).withColumn(
        "blend", weighted_sum(weights)
    )
    total = " + ".join(f"blend.{p}" for p in PROBABILITY_COLUMNS)
    return blended.where(f"{total} > 0").selectExpr(
        "league",
        "match_id",
        *(f"try_divide(blend.{p}, {total}) AS {p}" for p in PROBABILITY_COLUMNS),
    )

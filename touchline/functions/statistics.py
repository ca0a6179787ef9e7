"""Significance testing for correlations, which Spark SQL does not provide."""

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def _regularized_incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function using its hypergeometric series (DLMF 8.17.8)."""
    if x <= 0:
        return 0.0
    if x > (a + 1) / (a + b + 2):
        return 1 - _regularized_incomplete_beta(1 - x, b, a)
    total, term, k = 1.0, 1.0, 0
    while term > 1e-17 * total:
        term *= x * (a + b + k) / (a + 1 + k)
        total, k = total + term, k + 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) * total / a


def _compute_p_values(rho: pd.Series, n: pd.Series) -> pd.Series:
    p_values = [
        (
            None
            if pd.isna(r)
            else _regularized_incomplete_beta(1 - r * r, (size - 2) / 2, 0.5)
        )
        for r, size in zip(rho, n)
    ]
    return pd.Series(p_values, dtype="float64")


def correlation_p_value(rho: str, n: str) -> Column:
    """Return the two-sided p-value of a correlation over `n` pairs (Student's t, n - 2 degrees of freedom)."""
    return pandas_udf(_compute_p_values, "double")(rho, n)

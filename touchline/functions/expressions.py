"""Helpers for building columns from SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Mathematically equal means can differ by floating-point error, depending on summation
# order. Rankings compare them at this many decimal places.
COMPARISON_DECIMALS = 9


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, so that `agg` can be used like `selectExpr`."""
    return [expr(expression) for expression in expressions]


def round_for_comparison(value: str) -> str:
    """Return SQL that rounds a double so that floating-point error does not break ties."""
    return f"round({value}, {COMPARISON_DECIMALS})"


def int_array(values: Iterable[int], element_type: str = "int") -> str:
    """Return SQL for an integer array literal."""
    return f"CAST(array({', '.join(str(int(value)) for value in values)}) AS array<{element_type}>)"


def uniform(*keys: str) -> str:
    """Return SQL for a uniform value in [0, 1) derived from a hash of `keys`.

    Unlike `rand`, it is deterministic across task retries and independent of partitioning.
    """
    return f"(shiftrightunsigned(xxhash64({', '.join(keys)}), 11) / {2**53}D)"


def season_label(season: str) -> str:
    """Return SQL for a season's two-year label, such as 2015-2016."""
    return f"concat({season}, '-', {season} + 1)"

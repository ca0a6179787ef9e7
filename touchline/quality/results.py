"""Result schema and failure handling for data quality checks."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# Maximum number of failures listed in a message. The results table contains all of them.
_MAX_FAILURES_SHOWN = 5


class QualityError(RuntimeError):
    """Raised when a data quality check fails in strict mode."""


def unpivot_checks(
    counts: DataFrame, allowed_ranges: Mapping[str, tuple[int, int]] | None = None
) -> DataFrame:
    """Unpivot one count column per check into rows of `league`, `check_name`, `observed` and `passed`.

    A check passes when its count is 0, unless `allowed_ranges` specifies an inclusive range for it.
    """
    ranges = {name: (0, 0) for name in counts.columns if name != "league"} | dict(
        allowed_ranges or {}
    )
    stack_args = ", ".join(
        f"'{name}', {name}, {name} BETWEEN {low} AND {high}"
        for name, (low, high) in ranges.items()
    )
    return counts.selectExpr(
        "league",
        f"stack({len(ranges)}, {stack_args}) AS (check_name, observed, passed)",
    )


def enforce_checks(
    name: str, results: DataFrame, strict: bool, pass_condition: str = "passed"
) -> DataFrame:
    """Return the stored `results`. If any check failed, raise in `strict` mode or log a warning otherwise."""
    failures = results.filter(f"NOT ({pass_condition})").take(_MAX_FAILURES_SHOWN)
    if failures:
        message = f"{name} failed, for example: " + "; ".join(
            str(row.asDict()) for row in failures
        )
        if strict:
            raise QualityError(message)
        log.warning(message)
    return results

"""Tests that a stored fit is reused if and only if its input rows and arguments are unchanged."""

from unittest.mock import Mock

from tests.support import make_df, values
from touchline.models.fit_store import NO_OP_STORE, FitStore

SCORES_SCHEMA = "home bigint, away bigint"


def total(rows, factor):
    return rows.selectExpr(f"{factor} * sum(home) AS total")


def test_fit_is_reused_regardless_of_row_order(spark, warehouse):
    fit_spy = Mock(side_effect=total)
    rows = [(1, 0), (2, 2), (2, 2)]
    for input_df in (
        make_df(spark, SCORES_SCHEMA, rows),
        make_df(spark, SCORES_SCHEMA, rows[::-1]).repartition(2),
    ):
        assert values(
            FitStore(warehouse).table("totals", fit_spy, input_df, 10), "total"
        ) == [50]
    assert fit_spy.call_count == 1


def test_changed_argument_duplicate_row_or_null_position_triggers_refit(
    spark, warehouse
):
    cases = [
        ([(1, None)], 2, 2),
        ([(1, None)], 7, 7),
        ([(1, None)] * 3, 2, 6),
        ([(None, 1)], 2, None),
        ([], 2, None),
    ]
    for rows, factor, expected in cases:
        for store in (FitStore(warehouse), NO_OP_STORE):
            assert values(
                store.table(
                    "totals", total, make_df(spark, SCORES_SCHEMA, rows), factor
                ),
                "total",
            ) == [expected]

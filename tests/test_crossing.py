"""Tests for distributed fits that derive a round's second tree level from joint histograms instead of a rescan."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from touchline.models import boosting
from touchline.models.boosting import BoostingSettings, FitSpec, TrainingSet

FEATURES = ("a", "b", "c", "d", "e")
SETTINGS = BoostingSettings(rounds=8, bins=16, min_leaf_weight=1)


@pytest.fixture(scope="module")
def rows(spark):
    """Build a synthetic training set whose label depends strongly on `c` and weakly on `a`."""
    rng = np.random.default_rng(3)
    columns = dict(zip(FEATURES, rng.normal(size=(len(FEATURES), 3000))))
    labels = np.digitize(
        2 * columns["c"] + columns["a"] + rng.normal(size=3000), [-0.5, 1.5]
    )
    table = pa.table(
        columns
        | {
            "id": np.arange(3000),
            "season": [1] * 3000,
            "kind": np.array(list("xyz"))[labels],
        }
    )
    return TrainingSet(spark.createDataFrame(table), "kind", "xyz", ["id"], FEATURES)


def assert_distributed_fit_matches_single_task(
    dataset: TrainingSet, *fits: FitSpec
) -> None:
    expected = dataset.train(dict(enumerate(fits)))
    actual = dataset.train(dict(enumerate(fits)), max_rows_in_task=0)
    for fit_id, booster in expected.items():
        for name, expected_array in vars(booster.forest).items():
            assert getattr(actual[fit_id].forest, name) == pytest.approx(
                expected_array, abs=1e-8
            )


def test_most_rounds_scan_rows_only_once(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "_ROWS_PER_CROSSED_CELL", 0, raising=False)
    monkeypatch.setattr(
        boosting,
        "_summed_histograms",
        rescan_spy := Mock(wraps=boosting._summed_histograms),
    )
    initial_rdd_ids = set(spark._jsc.getPersistentRDDs())
    assert_distributed_fit_matches_single_task(rows, FitSpec((1,), FEATURES, SETTINGS))
    assert 0 < rescan_spy.call_count <= SETTINGS.rounds / 2
    assert set(spark._jsc.getPersistentRDDs()) <= initial_rdd_ids


@pytest.mark.parametrize("depth", [2, 3])
def test_trees_are_unaffected_by_mispredicted_root_features_unsplit_roots_and_diverging_fits(
    rows, monkeypatch, depth
):
    monkeypatch.setattr(boosting, "_ROWS_PER_CROSSED_CELL", 0)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 7)
    settings = replace(SETTINGS, rounds=6, depth=depth, learning_rate=0.8)
    assert_distributed_fit_matches_single_task(
        rows,
        *(
            FitSpec((1,), FEATURES, replace(settings, min_leaf_weight=weight))
            for weight in (1, 150, 10_000)
        ),
        FitSpec((1,), FEATURES, settings, balanced=True),
        FitSpec((1,), ("c",), settings),
    )

"""Tests for distributed gradient boosting, including comparisons with a reference implementation."""

import gc
from dataclasses import replace
from unittest.mock import DEFAULT, Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.plain_models import boosted_probabilities
from tests.support import assert_same_rows
from touchline.models import boosting
from touchline.models.boosting import BoostingSettings, FitSpec, TrainingSet
from touchline.models.fit_store import FitStore
from touchline.models.growth import Growth
from touchline.models.trees import Forest
from touchline.sources import filesystem

CLASSES = ("W", "D", "L")
FEATURES = ("strong", "weak", "noise")
NO_SAMPLING_SETTINGS = BoostingSettings(row_sample=1, column_sample=1)
COARSE_SETTINGS = replace(
    NO_SAMPLING_SETTINGS, learning_rate=0.5, min_leaf_weight=5, bins=16
)
FITS = {
    "served": FitSpec((1, 2), FEATURES, NO_SAMPLING_SETTINGS),
    "stumps": FitSpec((1, 2), FEATURES, replace(COARSE_SETTINGS, rounds=6, depth=1)),
    "deep": FitSpec((1, 2), FEATURES, replace(COARSE_SETTINGS, rounds=3, depth=4)),
    "fine": FitSpec((1, 2), FEATURES, replace(COARSE_SETTINGS, rounds=2, bins=400)),
    "balanced": FitSpec(
        (1, 2), FEATURES, replace(COARSE_SETTINGS, rounds=2, depth=3), balanced=True
    ),
    "sampled": FitSpec((1, 2), FEATURES, BoostingSettings(rounds=44)),
    "sampled, fewer rounds": FitSpec((1, 2), FEATURES, BoostingSettings(rounds=5)),
    "one season": FitSpec((3,), FEATURES[::-1], BoostingSettings(rounds=4)),
    "no rows": FitSpec((7,), FEATURES, balanced=True),
}


@pytest.fixture(scope="module")
def data():
    """Generate synthetic data for seasons 1 to 3, with a label that depends on two of the three features.

    The noise feature has a much larger scale in season 3.
    """
    rng = np.random.default_rng(3)
    seasons = np.arange(1800) % 3 + 1
    columns = rng.normal(size=(3, 1800))
    latent_score = 1.5 * columns[0] + (columns[1] > 0.5) + rng.logistic(size=1800)
    columns[1:] = np.round(columns[1]), np.round(
        columns[2] * np.where(seasons == 3, 1e6, 2)
    )
    return columns, np.digitize(-latent_score, [0, 1]), seasons


@pytest.fixture(scope="module")
def rows(spark, data):
    columns, labels, seasons = data
    table = {
        "id": np.arange(len(labels)),
        "season": seasons,
        "result": np.array(CLASSES)[labels],
    }
    return spark.createDataFrame(pa.table(table | dict(zip(FEATURES, columns))))


@pytest.fixture(scope="module")
def training_set(rows):
    return TrainingSet(rows, "result", CLASSES, ["id"], FEATURES)


@pytest.fixture(scope="module")
def boosters(training_set):
    return training_set.train(FITS)


@pytest.mark.parametrize("name", ["served", "stumps", "deep", "fine", "balanced"])
def test_matches_reference_implementation_without_sampling(
    name, data, training_set, boosters
):
    columns, labels, seasons = data
    columns = columns[:, seasons < 3]
    labels = labels[seasons < 3]
    weights = (
        (len(labels) / 3 / np.bincount(labels))[labels] if FITS[name].balanced else 1
    )
    expected = boosted_probabilities(
        columns, training_set.cuts(FITS[name]), labels, weights, FITS[name].settings
    )
    assert boosters[name].probabilities(columns) == pytest.approx(expected, abs=1e-9)


def test_cuts_are_quantiles_or_distinct_values_of_training_seasons(data, training_set):
    columns, _, seasons = data
    strong_cuts, weak_cuts, noise_cuts = training_set.cuts(FITS["stumps"])
    assert np.bincount(
        np.searchsorted(strong_cuts, columns[0, seasons < 3])
    ) == pytest.approx([75] * 16, abs=3)
    assert weak_cuts.tolist() == np.unique(columns[1, seasons < 3])[:-1].tolist()
    assert noise_cuts.max() < 10 < 1e6 < training_set.cuts(FITS["one season"])[0].max()


def test_rows_are_sampled_independently_each_round():
    growth = Growth(BoostingSettings(depth=1), [np.arange(3.0)], np.ones(3))
    keys = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)

    def next_sample_mask() -> np.ndarray:
        level = growth.level(0)
        growth.split(np.zeros(level.shape))
        return (
            level.slopes(np.zeros(len(keys), int), keys, np.zeros((3, len(keys)))).imag[
                0
            ]
            > 0
        )

    first = next_sample_mask()
    second = next_sample_mask()
    assert [first.mean(), second.mean(), (first & second).mean()] == pytest.approx(
        [0.8, 0.8, 0.64], abs=0.015
    )


def test_subsampled_model_beats_class_priors_on_held_out_season(data, boosters):
    columns, labels, seasons = data
    true_class_probs = boosters["sampled"].probabilities(columns)[
        labels, np.arange(len(labels))
    ]
    priors = (np.bincount(labels) / len(labels))[labels]
    assert np.log(true_class_probs / priors)[seasons == 3].mean() > 0.08
    importances = boosters["sampled"].importances()
    assert importances["strong"] > importances["weak"] > importances["noise"]
    assert sum(importances.values()) == pytest.approx(1)


def test_shorter_fit_is_a_prefix_and_empty_fit_predicts_uniformly(data, boosters):
    assert (
        boosters["sampled"].first(5).to_table()
        == boosters["sampled, fewer rounds"].to_table()
    )
    assert boosters["no rows"].probabilities(data[0]) == pytest.approx(1 / 3)


def test_model_is_independent_of_partitioning_and_later_seasons(rows, boosters):
    earlier_seasons = TrainingSet(
        rows.filter("season < 3").repartition(5), "result", CLASSES, ["id"], FEATURES
    )
    assert (
        earlier_seasons.train({0: FITS["sampled"]})[0].to_table()
        == boosters["sampled"].to_table()
    )


def test_distributed_fits_match_single_task_fits(
    data, training_set, boosters, monkeypatch, settings
):
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 5)
    # Early passes exceed this limit and aggregate before collecting; later passes, with fewer fits left, do not.
    monkeypatch.setattr(boosting, "MAX_FETCHED_CELLS", 12_000)
    short_fits = {name: fit for name, fit in FITS.items() if fit.settings.rounds < 10}
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        for name, distributed in training_set.train(
            short_fits, max_rows_in_task=0
        ).items():
            assert np.array_equal(distributed.forest.cut, boosters[name].forest.cut)
            assert distributed.probabilities(data[0]) == pytest.approx(
                boosters[name].probabilities(data[0]), abs=1e-12
            )


def test_distributed_fit_survives_cache_eviction(
    spark, training_set, boosters, monkeypatch
):
    original_split = Growth.split
    monkeypatch.setattr(
        Growth,
        "split",
        lambda *args: (original_split(*args), spark.catalog.clearCache()),
    )
    distributed = training_set.train({0: FITS["balanced"]}, max_rows_in_task=0)[0]
    assert_same_rows(distributed.splits(), boosters["balanced"].splits())


def test_histograms_below_root_aggregate_at_most_half_the_weight(data):
    columns, labels, _ = data
    cuts = [np.quantile(column, np.arange(1, 16) / 16) for column in columns]
    bins = np.stack(
        [
            feature_cuts.searchsorted(column)
            for feature_cuts, column in zip(cuts, columns)
        ]
    )
    growth = Growth(replace(COARSE_SETTINGS, rounds=1, depth=4), cuts, np.ones(3))
    weights = []
    while not growth.is_finished:
        level = growth.level(0)
        histograms = level.histograms(
            bins,
            level.slopes(labels, np.arange(len(labels)), np.zeros((3, len(labels)))),
        )
        weights.append(histograms[1].sum())
        growth.split(histograms)
    assert (
        len(weights) == 4 and 0 < min(weights[1:]) <= max(weights[1:]) <= weights[0] / 2
    )


def test_stored_fit_is_reused_until_training_rows_or_settings_change(
    rows, training_set, warehouse, monkeypatch
):
    fits = {name: FITS[name] for name in ("stumps", "one season", "no rows")}
    original = training_set.train(fits, FitStore(warehouse))
    grow_spy = Mock(wraps=boosting._grow_side_by_side)
    monkeypatch.setattr(boosting, "_grow_side_by_side", grow_spy)
    reused = TrainingSet(
        rows.repartition(3), "result", CLASSES, ["id"], FEATURES
    ).train(fits, FitStore(warehouse))
    assert not grow_spy.called and all(
        reused[name].to_table() == original[name].to_table() for name in fits
    )

    updated_df = rows.selectExpr(
        "* EXCEPT (weak)", "IF(id = 2, weak + 1, weak) AS weak"
    )
    fits["deep"] = FITS["deep"]
    TrainingSet(updated_df, "result", CLASSES, ["id"], FEATURES).train(
        fits, FitStore(warehouse)
    )
    assert [fit.settings for fit in grow_spy.call_args.args[1]] == [
        fits["one season"].settings,
        fits["deep"].settings,
    ]


def test_interrupted_distributed_fit_resumes_from_stored_rounds(
    training_set, boosters, warehouse, monkeypatch
):
    def train(name: str, max_rows_in_task: int):
        return training_set.train(
            {0: FITS[name]}, FitStore(warehouse), max_rows_in_task
        )[0].splits()

    histogram_spy = Mock(
        wraps=boosting._summed_histograms,
        side_effect=[DEFAULT] * 7 + [OSError("stopped")] + [DEFAULT] * 4,
    )
    monkeypatch.setattr(boosting, "_summed_histograms", histogram_spy)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 3)
    with pytest.raises(OSError, match="stopped"):
        train("sampled, fewer rounds", 0)
    assert_same_rows(
        train("sampled, fewer rounds", 0), boosters["sampled, fewer rounds"].splits()
    )
    assert histogram_spy.call_count == 12
    assert_same_rows(
        train("sampled", boosting.MAX_ROWS_IN_TASK), boosters["sampled"].splits()
    )


def test_rejects_invalid_settings():
    for overrides in ({"rounds": 0}, {"learning_rate": -1}, {"row_sample": 1.5}):
        with pytest.raises(ValueError, match="must be"):
            BoostingSettings(**overrides)


@pytest.mark.parametrize("depth", [1, 3])
def test_large_blocks_aggregate_two_features_per_scan(depth, monkeypatch):
    rng, num_rows = np.random.default_rng(1), 20_000
    bins = rng.integers(8, size=(5, num_rows), dtype=np.uint8)
    keys = rng.integers(2**63, size=num_rows)
    labels = np.digitize(bins[:3].sum(axis=0) + rng.normal(size=num_rows), [9, 12])
    growth = Growth(
        replace(COARSE_SETTINGS, rounds=1, depth=depth, bins=8),
        [np.arange(7.0)] * 5,
        np.ones(3),
    )
    while not growth.is_finished:
        level = growth.level(0)
        gradients = level.slopes(labels, keys, np.zeros((3, num_rows)))
        add_spy = Mock(wraps=np.add)
        with monkeypatch.context() as patched:
            patched.setattr(np, "add", add_spy)
            actual = level.histograms(bins, gradients)
        assert add_spy.at.call_count == 3 * 3
        for label, feature, node_index in np.ndindex(actual.shape[1:4]):
            node = np.zeros(num_rows, int)
            for _ in range(level.depth):
                split_feature_bins = bins[
                    growth.forest.feature[0, label, node], np.arange(num_rows)
                ]
                node = (
                    2 * node
                    + 1
                    + (split_feature_bins > growth.forest.cut[0, label, node])
                )
            node_grads = gradients[label] * (node == level.summed[label, node_index])
            expected = np.array(
                [
                    np.bincount(bins[feature], part, 8)
                    for part in (node_grads.real, node_grads.imag)
                ]
            )
            assert actual[:, label, feature, node_index] == pytest.approx(
                expected, abs=1e-8
            )
        growth.split(actual)


def test_distributed_blocks_recover_from_latest_checkpoint(
    spark, training_set, boosters, monkeypatch
):
    original_histograms = boosting._summed_histograms
    checkpoints = []

    def aggregate_then_unpersist(blocks, levels):
        histograms = original_histograms(blocks, levels)
        blocks.unpersist(blocking=True)
        if blocks.isCheckpointed():
            checkpoints.append(blocks.getCheckpointFile())
        assert (
            1 <= sum(filesystem.exists(spark, path) for path in set(checkpoints)) <= 2
        )
        return histograms

    monkeypatch.setattr(boosting, "_summed_histograms", aggregate_then_unpersist)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 5)
    monkeypatch.setattr(boosting, "PASSES_PER_REFRESH", 2)
    distributed = training_set.train({0: FITS["deep"]}, max_rows_in_task=0)[0]
    assert_same_rows(distributed.splits(), boosters["deep"].splits())
    assert len(set(checkpoints)) == 3 and not any(
        filesystem.exists(spark, path) for path in checkpoints
    )


def test_histograms_of_multiple_fits_are_aggregated_before_collect(
    spark, shuffled_rows
):
    rng = np.random.default_rng(4)
    level = Growth(BoostingSettings(), [np.arange(63.0)] * 13, np.ones(3)).level(0)
    labels = rng.integers(3, size=40)
    keys = rng.integers(2**63, size=40)
    margins = np.zeros((3, 40))
    bins = rng.integers(64, size=(13, 40), dtype=np.uint8)
    blocks = [boosting._Block(fit_id, labels, keys, bins, margins) for fit_id in (0, 1)]
    blocks, actual = spark.sparkContext.parallelize(blocks * 12, 12), {}
    assert (
        shuffled_rows(
            lambda: actual.update(
                boosting._summed_histograms(blocks, {0: level, 1: level})
            )
        )
        > 0
    )
    for fit_id in (0, 1):
        assert actual[fit_id] == pytest.approx(
            12 * level.histograms(bins, level.slopes(labels, keys, margins))
        )


def test_rechunk_fills_blocks_to_size_limit_across_batches(monkeypatch):
    monkeypatch.setattr(boosting, "_BLOCK_ROWS", 4)
    keys = np.arange(9)
    bins = np.stack([keys, -keys])
    blocks = list(
        boosting._rechunk(None, (keys[:3], bins[:, :3]), (keys[3:], bins[:, 3:]))
    )
    assert [block_keys.tolist() for block_keys, _ in blocks] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8],
    ]
    assert all(
        np.array_equal(block_bins, [block_keys, -block_keys])
        for block_keys, block_bins in blocks
    )
    assert len(list(boosting._rechunk((keys[:8], bins[:, :8])))) == 2


def make_random_block(rows: int, num_features: int, num_bins: int) -> boosting._Block:
    rng = np.random.default_rng(5)
    bins = rng.integers(num_bins, size=(num_features, rows), dtype=np.uint8)
    keys = rng.integers(2**63, size=rows)
    labels = np.digitize(
        bins[:3].mean(axis=0) / num_bins + rng.normal(0, 0.1, rows), [0.4, 0.5]
    )
    return boosting._Block(0, labels, keys, bins, np.zeros((3, rows)))


@pytest.mark.parametrize("class_weights", [(1, 1, 1), (0.5, 2, 1)])
def test_pass_over_cached_blocks_avoids_per_row_exp(class_weights, monkeypatch):
    block = make_random_block(5000, 5, 8)
    growth = Growth(
        BoostingSettings(rounds=4, depth=3, bins=8),
        [np.arange(7.0)] * 5,
        np.array(class_weights),
    )
    cached = list(boosting._apply_finished_rounds({0: growth.level(0)}, [block]))
    while not growth.is_finished:
        level, exp_spy = growth.level(0), Mock(wraps=np.exp)
        with monkeypatch.context() as patched:
            patched.setattr(np, "exp", exp_spy)
            actual = dict(boosting._partial_histograms({0: level}, cached))[0]
        assert all(call.args[0].size <= 256 for call in exp_spy.call_args_list)
        gradients = level.slopes(
            block.labels, block.keys, level.finished.margins(block.bins)
        )
        assert actual == pytest.approx(
            level.histograms(block.bins, gradients), abs=1e-9
        )
        growth.split(actual)


def test_histograms_are_correct_when_margins_would_overflow_odds():
    block = make_random_block(2000, 3, 8)
    growth = Growth(
        replace(COARSE_SETTINGS, rounds=4, bins=8), [np.arange(7.0)] * 3, np.ones(3)
    )
    cached = [block]
    rounds = 0
    while not growth.is_finished:
        growth.forest.leaf[1, 1] = 900, -900, 1, 0
        cached = list(
            boosting._apply_finished_rounds({0: growth.level(rounds)}, cached)
        )
        rounds = growth.number
        actual = dict(boosting._partial_histograms({0: growth.level(rounds)}, cached))[
            0
        ]
        level = growth.level(0)
        gradients = level.slopes(
            block.labels, block.keys, level.finished.margins(block.bins)
        )
        assert actual == pytest.approx(
            level.histograms(block.bins, gradients), abs=1e-9
        )
        growth.split(actual)


def test_fits_differing_in_min_leaf_weight_share_histograms_until_trees_diverge(
    training_set, monkeypatch
):
    fits = {
        w: FitSpec(
            (1, 2), FEATURES, replace(COARSE_SETTINGS, rounds=2, min_leaf_weight=w)
        )
        for w in (1, 1.5, 120)
    }
    histogram_spy = Mock(wraps=boosting._summed_histograms)
    monkeypatch.setattr(boosting, "_summed_histograms", histogram_spy)
    single_task = training_set.train(fits)
    distributed = training_set.train(fits, max_rows_in_task=0)
    assert [len(call.args[1]) for call in histogram_spy.call_args_list] == [1, 1, 2, 2]
    for weight in fits:
        assert_same_rows(distributed[weight].splits(), single_task[weight].splits())


def test_fits_differing_in_min_leaf_weight_resume_from_their_own_stored_rounds(
    training_set, warehouse
):
    def make_fit_spec(rounds: int, weight: float) -> FitSpec:
        return FitSpec(
            (1, 2),
            FEATURES,
            replace(COARSE_SETTINGS, rounds=rounds, min_leaf_weight=weight),
        )

    training_set.train({0: make_fit_spec(1, 1)}, FitStore(warehouse))
    fits = {weight: make_fit_spec(2, weight) for weight in (1, 1.5)}
    single_task = training_set.train(fits)
    resumed = training_set.train(fits, FitStore(warehouse), max_rows_in_task=0)
    for weight in fits:
        assert_same_rows(resumed[weight].splits(), single_task[weight].splits())


def test_deep_tree_routes_rows_to_correct_leaves():
    rng = np.random.default_rng(6)
    bins = make_random_block(1003, 5, 8).bins
    feature = rng.integers(5, size=(1, 1, 63))
    cut = rng.integers(1, 8, size=(1, 1, 63))
    node = np.zeros(1003, int)
    for _ in range(6):
        node = (
            2 * node
            + 1
            + (bins[feature[0, 0, node], np.arange(1003)] > cut[0, 0, node])
        )
    forest = Forest(feature, cut, 1.0 * (cut < 7), np.zeros((1, 1, 64)))
    assert np.array_equal(forest.descend(bins, 0, 0, 6), node - 63)


def test_cached_row_count_stays_bounded_with_multiple_fits(
    spark, training_set, boosters, monkeypatch
):
    original_histograms = boosting._summed_histograms
    row_counts = []
    cores = spark.sparkContext.defaultParallelism

    def count_rows_then_aggregate(blocks, levels):
        row_counts.append(blocks.map(lambda block: len(block.keys)).sum())
        return original_histograms(blocks, levels)

    monkeypatch.setattr(boosting, "_summed_histograms", count_rows_then_aggregate)
    monkeypatch.setattr(boosting, "_SPREAD_ROWS_PER_TASK", 2000 // cores)
    fits = {name: FITS[name] for name in ("fine", "balanced", "one season")}
    for name, distributed in training_set.train(fits, max_rows_in_task=0).items():
        assert_same_rows(distributed.splits(), boosters[name].splits())
    assert set(row_counts) == {1200, 1800}


def test_histogram_workers_exclude_imported_objects_from_gc(spark):
    level = Growth(BoostingSettings(), [np.arange(7.0)] * 3, np.ones(3)).level(0)
    gc_object_count = spark.sparkContext.accumulator(0)

    def instrument_partition(blocks):
        def yield_then_count_objects():
            yield from blocks
            gc_object_count.add(len(gc.get_objects()))

        gc.unfreeze()
        return yield_then_count_objects()

    blocks = spark.sparkContext.parallelize([make_random_block(40, 3, 8)], 1)
    boosting._summed_histograms(blocks.mapPartitions(instrument_partition), {0: level})
    assert 0 < gc_object_count.value < 10_000

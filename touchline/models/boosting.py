"""Histogram-based multi-class gradient boosting over a DataFrame (Chen and Guestrin, 2016).

MLlib's boosting is binary only and supports neither leaf regularization nor a minimum leaf weight. Here
every level of every round is split using the gradients from all earlier rounds, aggregated over all rows by
tree node and feature bin.

Rows are binned once per fit, to one byte per feature. As in MLlib's linear models they are then stacked into blocks,
because passing a single row to a Python worker costs several times as much as aggregating it. Training runs in one
of two modes, which produce the same trees. Fits that are small enough for a single task run in parallel, one
per task, as is usual for cross-validation and grid search. Larger fits stay distributed and share one pass per
level: each task computes partial histograms, which are then summed. Their blocks are cached as an RDD, which passes
the bytes to Python unchanged, whereas a DataFrame would convert them again in each of several hundred passes.
With many rows per task, the root pass caches `JointGradientSums`, which usually saves the next pass a scan of the rows.
"""

import gc
import math
from collections import defaultdict
from collections.abc import (
    Callable,
    Collection,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, xxhash64

from touchline.functions.expressions import exprs
from touchline.models.crossing import JointGradientSums
from touchline.models.fit_store import (
    CHECKSUM_SQL,
    NO_OP_STORE,
    FitStore,
    compute_cache_key,
)
from touchline.models.growth import BoostingSettings, Growth, LevelState
from touchline.models.trees import Booster, softmax
from touchline.session import get_shared_folder
from touchline.sources import filesystem

# By default a fit with at most this many rows is trained in a single task, which needs about 200 MB.
MAX_ROWS_IN_TASK = 500_000
# Distributed training adds finished trees to the cached margins after this many passes. In between, each pass
# re-evaluates those trees, which costs a few byte comparisons per row and is far cheaper than re-caching the row.
PASSES_PER_REFRESH = 14
# After this many passes the blocks are also checkpointed to the shared folder, and the finished rounds are saved.
PASSES_PER_CHECKPOINT = 40
# Up to this many histogram cells across all tasks of a pass are collected directly, which saves a stage.
# That is at most 400 KB in each of several hundred passes. Larger results are reduced on the executors first.
MAX_FETCHED_CELLS = 25_000

# Quantiles are computed from counts of values rounded up to this many significant bits. Unlike a sample
# or a sketch, these counts do not depend on partitioning. Rows are binned by their exact values.
_THRESHOLD_DIGITS = 10
# A block of this many rows is large enough to aggregate its features in pairs. With the production features it stays
# under 2 MB; a block just over that can take twice its size on the executor heap.
_BLOCK_ROWS = 40_000
# Fits share passes as long as each core gets at most this many of their rows, so that the cached blocks stay in memory
# regardless of the number of fits. A single fit that exceeds the limit gets several tasks per core.
_SPREAD_ROWS_PER_TASK = 4_000_000
_CELLS_PER_REDUCER = 500_000
# Joint gradient sums are worth caching once a task has this many rows per cell.
_ROWS_PER_CROSSED_CELL = 2
# A Python process with fewer frozen objects than this has not yet frozen its imports.
_GC_FREEZE_THRESHOLD = 10_000
_BLOCK_SCHEMA = "fit int, labels binary, keys binary, bins binary"
_TREE_SCHEMA = ", ".join(
    f"{name} array<double>" for name in ("feature", "cut", "gain", "leaf")
)


@dataclass(frozen=True)
class FitSpec:
    """A model to train on the rows of `seasons`. If `balanced`, every class has the same total weight."""

    seasons: tuple[int, ...]
    features: tuple[str, ...]
    settings: BoostingSettings = BoostingSettings()
    balanced: bool = False


class TrainingSet:
    """Training rows with a `season`, a `label` column holding one of `classes`, a unique `key` and numeric `features`.

    The input is scanned several times, so pass a materialized DataFrame rather than one with a long lineage.
    """

    def __init__(
        self,
        rows: DataFrame,
        label: str,
        classes: Sequence[str],
        key: Sequence[str],
        features: Sequence[str],
    ):
        self.classes = tuple(classes)
        self.features = tuple(features)
        self._rows = rows.select(
            "season",
            (array_position(lit(list(classes)), col(label)) - 1)
            .cast("smallint")
            .alias("label"),
            xxhash64(*key).alias("key"),
            F.array(*features).cast("array<double>").alias("values"),
        )
        class_count_exprs = (
            f"count_if(label = {class_index})" for class_index in range(len(classes))
        )
        season_stats = (
            self._rows.groupBy("season")
            .agg(*exprs(CHECKSUM_SQL, *class_count_exprs))
            .collect()
        )
        self._class_counts = {
            season: np.array(counts) for season, _, *counts in season_stats
        }
        self._checksums = {season: checksum for season, checksum, *_ in season_stats}
        self.seasons = tuple(sorted(self._class_counts))

        step = (
            f"pow(2, floor(log2(greatest(abs(value), 1e-9))) - {_THRESHOLD_DIGITS - 1})"
        )
        values_df = self._rows.selectExpr(
            "season", "posexplode(values) AS (feature, value)"
        )
        counts_df = values_df.groupBy(
            "season", "feature", expr(f"ceil(value / {step}) * {step} AS value")
        ).count()
        self._value_counts = counts_df.toArrow().to_pandas()

    def before(self, season: int) -> tuple[int, ...]:
        """Return the seasons in the training set that precede `season`."""
        return tuple(earlier for earlier in self.seasons if earlier < season)

    def class_counts(self, seasons: Sequence[int]) -> np.ndarray:
        """Return the row count per class in `seasons`."""
        return sum(
            (self._class_counts.get(season, 0) for season in seasons),
            np.zeros(len(self.classes), int),
        )

    def cuts(self, fit: FitSpec) -> list[np.ndarray]:
        """Return candidate split thresholds per feature from the fit's seasons: all values, or quantiles if too many."""
        fit_counts = self._value_counts[self._value_counts["season"].isin(fit.seasons)]
        cuts = []
        for name in fit.features:
            counts = (
                fit_counts[fit_counts["feature"] == self.features.index(name)]
                .groupby("value")["count"]
                .sum()
            )
            values = counts.index.to_numpy(float)
            if len(values) > fit.settings.bins:
                ranks = (
                    counts.sum()
                    * np.arange(1, fit.settings.bins + 1)
                    / fit.settings.bins
                )
                values = np.unique(
                    values[np.searchsorted(counts.cumsum().to_numpy(), ranks)]
                )
            cuts.append(values[:-1])
        return cuts

    def train(
        self,
        fits: Mapping[Hashable, FitSpec],
        store: FitStore = NO_OP_STORE,
        max_rows_in_task: int = MAX_ROWS_IN_TASK,
    ) -> dict[Hashable, Booster]:
        """Train all `fits` together, skipping those already cached in `store` for the same rows and settings.

        A fit with more than `max_rows_in_task` rows is trained across the executors. Its finished rounds are saved to
        `store` periodically, and a later call resumes from there. A fit with no rows predicts the same probability
        for every class.
        """
        boosters = self._longest_stored(set(fits.values()), store)
        pending_fits = (
            fit
            for fit in fits.values()
            if fit not in boosters or boosters[fit].rounds < fit.settings.rounds
        )
        growths = {
            fit: self._growth(fit, boosters.get(fit))
            for fit in dict.fromkeys(pending_fits)
        }

        def save_boosters(to_save: Mapping[FitSpec, Growth]) -> None:
            boosters.update(
                {
                    fit: Booster(
                        fit.features, self.classes, to_save[fit].finished_forest()
                    )
                    for fit in to_save
                }
            )
            store.add_boosters(
                {
                    self._digest(fit): boosters[fit]
                    for fit in sorted(to_save, key=lambda f: to_save[f].number)
                }
            )

        row_counts = {fit: self.class_counts(fit.seasons).sum() for fit in growths}
        if small_fits := {
            fit: growth
            for fit, growth in growths.items()
            if 0 < row_counts[fit] <= max_rows_in_task
        }:
            _grow_side_by_side(
                self._binned(self._rows, small_fits), list(small_fits.values())
            )
        save_boosters(
            {fit: growth for fit, growth in growths.items() if growth.is_finished}
        )
        num_cores = self._rows.sparkSession.sparkContext.defaultParallelism
        families = _group_fit_families(
            {fit: growth for fit, growth in growths.items() if not growth.is_finished}
        )
        for batch in _batch_fits(
            {fit: row_counts[fit] for fit in families},
            num_cores * _SPREAD_ROWS_PER_TASK,
        ):
            num_rows = sum(map(row_counts.get, batch))
            num_tasks = num_cores * math.ceil(
                num_rows / (num_cores * _SPREAD_ROWS_PER_TASK)
            )
            binned = self._binned(self._rows.repartition(num_tasks, "key"), batch)
            batch_growths = {
                fit: growth
                for first in batch
                for fit, growth in families[first].items()
            }
            batch_families = [list(families[first].values()) for first in batch]
            _train_distributed(
                binned,
                batch_families,
                partial(save_boosters, batch_growths),
                num_rows / num_tasks,
            )
        return {
            name: boosters[fit].first(fit.settings.rounds) for name, fit in fits.items()
        }

    def _digest(self, fit: FitSpec) -> str:
        """Return the fit's cache key. It ignores the round count, since a shorter run is a prefix of a longer one."""
        settings = replace(fit.settings, rounds=1)
        return compute_cache_key(
            replace(fit, settings=settings),
            self.classes,
            *map(self._checksums.get, fit.seasons),
        )

    def _longest_stored(
        self, fits: set[FitSpec], store: FitStore
    ) -> dict[FitSpec, Booster]:
        stored = store.boosters(map(self._digest, fits))
        return {
            fit: stored[cache_key]
            for fit in fits
            if (cache_key := self._digest(fit)) in stored
        }

    def _growth(self, fit: FitSpec, init_booster: Booster | None) -> Growth:
        counts = self.class_counts(fit.seasons)
        balanced_weights = counts.sum() / (len(counts) * np.maximum(counts, 1))
        growth = Growth(
            fit.settings,
            self.cuts(fit),
            balanced_weights if fit.balanced else np.ones(len(counts)),
        )
        if not counts.any():
            growth.begin_round(fit.settings.rounds)
        elif init_booster:
            growth.resume(init_booster.forest)
        return growth

    def _binned(self, rows: DataFrame, fits: Collection[FitSpec]) -> DataFrame:
        """Bin `rows` into blocks for each fit. A fit is identified by its index in `fits`."""
        bin_specs = [
            (fit, list(zip(map(self.features.index, fit.features), self.cuts(fit))))
            for fit in fits
        ]

        def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffers = {}
            for batch in batches:
                for fit_index, (fit, feature_cuts) in enumerate(bin_specs):
                    if fit_rows := batch.filter(np.isin(batch["season"], fit.seasons)):
                        values = (
                            pc.list_flatten(fit_rows["values"])
                            .to_numpy(False)
                            .reshape(len(fit_rows), -1)
                        )
                        bins = [
                            cuts.searchsorted(values[:, feature_index])
                            for feature_index, cuts in feature_cuts
                        ]
                        bins = np.array(bins, _bin_dtype(fit.settings.bins))
                        new_chunk = (
                            fit_rows["label"].to_numpy(),
                            fit_rows["key"].to_numpy(),
                            bins,
                        )
                        *full_blocks, buffers[fit_index] = _rechunk(
                            buffers.get(fit_index), new_chunk
                        )
                        yield from (
                            _serialize_block(fit_index, block) for block in full_blocks
                        )
            yield from (
                _serialize_block(fit_index, block)
                for fit_index, block in buffers.items()
            )

        seasons = sorted({season for fit in fits for season in fit.seasons})
        return rows.where(col("season").isin(seasons)).mapInArrow(
            bin_rows, _BLOCK_SCHEMA
        )


def _group_fit_families(
    growths: Mapping[FitSpec, Growth],
) -> dict[FitSpec, dict[FitSpec, Growth]]:
    """Group fits that differ only in `min_leaf_weight` into families, each keyed by its first fit."""
    families = defaultdict(dict)
    for fit, growth in growths.items():
        families[replace(fit, settings=replace(fit.settings, min_leaf_weight=0))][
            fit
        ] = growth
    return {next(iter(family)): family for family in families.values()}


def _batch_fits(
    row_counts: Mapping[FitSpec, int], max_rows: int
) -> list[list[FitSpec]]:
    """Pack fits into batches of at most `max_rows` rows, most passes first. An oversized fit gets its own batch."""
    batches = []
    for fit in sorted(
        row_counts,
        key=lambda fit: (fit.settings.rounds * fit.settings.depth, row_counts[fit]),
        reverse=True,
    ):
        if candidates := [
            batch
            for batch in batches
            if sum(map(row_counts.get, batch)) + row_counts[fit] <= max_rows
        ]:
            candidates[0].append(fit)
        else:
            batches.append([fit])
    return batches


class _Block(NamedTuple):
    """A block of rows for one fit. `bins` has shape (features, rows) and `margins` has shape (classes, rows).

    Distributed training instead stores the `odds` of each other class against the first, as long as they fit in doubles.
    That is one less column to transfer in every pass, and probabilities can be derived without exponentials.
    """

    fit: int
    labels: np.ndarray
    keys: np.ndarray
    bins: np.ndarray
    margins: np.ndarray | None
    odds: np.ndarray | None = None


def _bin_dtype(bins: int) -> np.dtype:
    return np.min_scalar_type(bins - 1)


def _rechunk(*chunks: Sequence[np.ndarray] | None) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate chunks of labels, keys and bins and split them every `_BLOCK_ROWS` rows. The last may be smaller."""
    arrays = [np.concatenate(parts, axis=-1) for parts in zip(*filter(None, chunks))]
    return zip(
        *(
            np.split(array, range(_BLOCK_ROWS, array.shape[-1], _BLOCK_ROWS), axis=-1)
            for array in arrays
        )
    )


def _serialize_block(fit: int, block: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Serialize labels, keys and bins into one row of `_BLOCK_SCHEMA`."""
    arrays = (pa.array([part.tobytes()]) for part in block)
    return pa.record_batch(
        [pa.array([fit], pa.int32()), *arrays], ["fit", "labels", "keys", "bins"]
    )


def _deserialize_block(row: Mapping, bin_count: int, classes: int) -> _Block:
    """Deserialize a row of `_BLOCK_SCHEMA` into a block with zero margins."""
    labels = np.frombuffer(row["labels"], np.int16)
    keys = np.frombuffer(row["keys"], np.int64)
    bins = np.frombuffer(row["bins"], _bin_dtype(bin_count)).reshape(-1, len(keys))
    return _Block(row["fit"], labels, keys, bins, np.zeros((classes, len(keys))))


def _sort_blocks_by_key(blocks: Sequence[_Block]) -> list[list[np.ndarray]]:
    """Sort the labels, keys and bins of `blocks` by key and rechunk them, so that sums do not depend on partitioning."""
    fields = zip(*((block.labels, block.keys, block.bins) for block in blocks))
    labels, keys, bins = (np.concatenate(parts, axis=-1) for parts in fields)
    index_chunks = np.array_split(keys.argsort(), len(keys) // _BLOCK_ROWS + 1)
    return [
        [array.take(indices, axis=-1) for indices in index_chunks]
        for array in (labels, keys, bins)
    ]


def _grow_side_by_side(binned: DataFrame, growths: Sequence[Growth]) -> None:
    """Train fits in parallel by partitioning the blocks by fit, so that one task grows all of a fit's trees."""

    def train_fit(table: pa.Table) -> pa.Table:
        growth = growths[table["fit"][0].as_py()]
        layout = growth.settings.bins, len(growth.class_weights)
        labels, keys, bins = _sort_blocks_by_key(
            [_deserialize_block(row, *layout) for row in table.to_pylist()]
        )
        margins = [growth.forest[: growth.number].margins(chunk) for chunk in bins]
        for round_index in range(growth.number, growth.settings.rounds):
            gradients = list(
                map(growth.level(round_index).slopes, labels, keys, margins)
            )
            while growth.number == round_index:
                growth.split(
                    sum(map(growth.level(round_index).histograms, bins, gradients))
                )
            margins = list(
                map(growth.forest[round_index : round_index + 1].margins, bins, margins)
            )
        trees = {
            name: [1.0 * array.ravel()] for name, array in vars(growth.forest).items()
        }
        return pa.table({"fit": table["fit"][:1]} | trees)

    grouped_by_fit = binned.repartitionById(len(growths), "fit").groupBy("fit")
    for trees in (
        grouped_by_fit.applyInArrow(train_fit, f"fit int, {_TREE_SCHEMA}")
        .toArrow()
        .to_pylist()
    ):
        growth = growths[trees["fit"]]
        for name, array in vars(growth.forest).items():
            array.flat = trees[name]
        growth.begin_round(growth.settings.rounds)


def _train_distributed(
    binned: DataFrame,
    families: Sequence[Sequence[Growth]],
    save: Callable[[], None],
    rows_per_task: float,
) -> None:
    """Grow one level of every unfinished fit per pass over the `binned` blocks of its family.

    With many rows the minimum leaf weight rarely affects a split, so a family shares blocks and histograms while its
    trees are identical. A fit whose trees diverge continues with its own copy of the blocks.

    Blocks are cached on top of a checkpoint, so losing an executor only costs rereading its partitions and reapplying
    newer trees. Each checkpoint created here is deleted once the next is written. `save` is called after its last pass.
    """
    spark, families, cached_rounds = (
        binned.sparkSession,
        list(families),
        [0] * len(families),
    )
    layouts = [
        (first.settings.bins, len(first.class_weights)) for first, *_ in families
    ]
    cached_rdds = [
        binned.rdd.map(lambda row: _deserialize_block(row, *layouts[row["fit"]]))
    ]
    checkpointed_rdds = []
    joint_sum_rdds = []
    get_shared_folder(spark)

    def get_next_levels() -> dict[int, LevelState]:
        return {
            fit: family[0].level(cached_rounds[fit])
            for fit, family in enumerate(families)
            if not family[0].is_finished
        }

    def is_finished() -> bool:
        return all(growth.is_finished for family in families for growth in family)

    def fork_diverged_fits() -> dict[int, list[int]]:
        copies = defaultdict(list)
        for fit, (first, *others) in enumerate(families):
            if diverged := [other for other in others if not other.agrees_with(first)]:
                copies[fit] += range(len(families), len(families) + len(diverged))
                families[fit] = [
                    growth for growth in families[fit] if growth not in diverged
                ]
                families.extend([growth] for growth in diverged)
                cached_rounds.extend([cached_rounds[fit]] * len(diverged))
        return copies

    def run_pass(
        levels: Mapping[int, LevelState], is_refreshed: bool
    ) -> dict[int, np.ndarray]:
        derived_histograms = {}
        if joint_sum_rdds:
            # Refreshed blocks must be materialized now, while their parent RDD is still available.
            if not is_refreshed and (
                derivable_levels := {
                    fit: level for fit, level in levels.items() if level.follows_leads
                }
            ):
                derived_histograms = _histograms_from_joint_sums(
                    joint_sum_rdds[0], derivable_levels
                )
            joint_sum_rdds.pop().unpersist()
        is_root_pass = all(
            level.depth == 0 and families[fit][0].settings.depth > 1
            for fit, level in levels.items()
        )
        num_cells = sum(level.cells * level.bins for level in levels.values())
        if is_root_pass and rows_per_task >= _ROWS_PER_CROSSED_CELL * num_cells:
            joint_sums = (
                cached_rdds[-1]
                .mapPartitions(_with_gc_freeze)
                .mapPartitions(partial(_partial_joint_sums, levels))
            )
            joint_sum_rdds.append(
                joint_sums.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            )
            return _histograms_from_joint_sums(joint_sums, levels)
        remaining_levels = {
            fit: level for fit, level in levels.items() if fit not in derived_histograms
        }
        return (
            derived_histograms | _summed_histograms(cached_rdds[-1], remaining_levels)
            if remaining_levels
            else derived_histograms
        )

    def release_rdds(keep_last: int) -> None:
        while len(joint_sum_rdds) > keep_last:
            joint_sum_rdds.pop().unpersist()
        while len(cached_rdds) > keep_last:
            cached_rdds.pop(0).unpersist()
        while len(checkpointed_rdds) > keep_last:
            if checkpoint_dir := checkpointed_rdds.pop(0).getCheckpointFile():
                filesystem.remove_own_folder(spark, checkpoint_dir)

    try:
        while not is_finished():
            for pass_index, _ in zip(
                range(PASSES_PER_CHECKPOINT), iter(is_finished, True)
            ):
                copies = fork_diverged_fits()
                if is_refreshed := bool(copies) or pass_index % PASSES_PER_REFRESH == 0:
                    blocks = cached_rdds[-1].flatMap(partial(_replicate_block, copies))
                    refreshed = blocks.mapPartitions(
                        partial(_apply_finished_rounds, get_next_levels())
                    )
                    cached_rdds.append(
                        refreshed.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                    )
                    cached_rounds = [first.number for first, *_ in families]
                if pass_index == 0:
                    cached_rdds[-1].checkpoint()
                    checkpointed_rdds.append(cached_rdds[-1])
                for fit, histograms in run_pass(
                    get_next_levels(), is_refreshed
                ).items():
                    for growth in families[fit]:
                        growth.split(histograms)
                release_rdds(keep_last=1)
            save()
    finally:
        release_rdds(keep_last=0)


def _summed_histograms(
    blocks: RDD, levels: Mapping[int, LevelState]
) -> dict[int, np.ndarray]:
    """Compute the histograms of all rows for each of the `levels` in a single pass."""
    return _aggregate_histograms(blocks, partial(_partial_histograms, levels), levels)


def _histograms_from_joint_sums(
    joint_sums: RDD, levels: Mapping[int, LevelState]
) -> dict[int, np.ndarray]:
    """Derive the same result as `_summed_histograms` from the output of `_partial_joint_sums`."""

    def derive_histograms(
        partition: Iterable[tuple[int, JointGradientSums]],
    ) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (fit, sums.histograms(levels[fit]))
            for fit, sums in partition
            if fit in levels
        )

    return _aggregate_histograms(joint_sums, derive_histograms, levels)


def _aggregate_histograms(
    parts: RDD, histogram_fn: Callable[..., Iterator], levels: Mapping[int, LevelState]
) -> dict[int, np.ndarray]:
    """Sum the per-partition histograms from `histogram_fn` for the `levels`. Only nonzero cells are collected."""
    histograms = parts.mapPartitions(_with_gc_freeze).mapPartitions(histogram_fn)
    num_cells = parts.getNumPartitions() * sum(level.cells for level in levels.values())
    if num_cells > MAX_FETCHED_CELLS:
        histograms = histograms.reduceByKey(
            np.add, min(len(levels), math.ceil(num_cells / _CELLS_PER_REDUCER))
        )
    totals = {fit: np.zeros(level.shape) for fit, level in levels.items()}
    for fit, (nonzero_mask, values) in histograms.mapValues(
        lambda hist: (np.packbits(hist != 0), hist[hist != 0])
    ).collect():
        totals[fit].ravel()[np.flatnonzero(np.unpackbits(nonzero_mask))] += values
    return totals


def _with_gc_freeze(blocks: Iterator[_Block]) -> Iterator[_Block]:
    """Exempt the worker's imports from garbage collection, once per process, and return `blocks` unchanged.

    A reused worker runs GC after every task, and traversing pandas and Arrow takes as long as aggregating many blocks.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.freeze()
    return blocks


def _replicate_block(
    copies: Mapping[int, Sequence[int]], block: _Block
) -> list[_Block]:
    return [block, *(block._replace(fit=fit) for fit in copies.get(block.fit, ()))]


def _apply_finished_rounds(
    levels: Mapping[int, LevelState], blocks: Iterable[_Block]
) -> Iterator[_Block]:
    """Yield the blocks of unfinished fits, with all finished rounds applied to their margins or odds."""
    for block in blocks:
        if not (level := levels.get(block.fit)):
            continue
        if level.odds_fit:
            odds = (
                np.exp(block.margins[1:] - block.margins[0])
                if block.odds is None
                else block.odds
            )
            yield block._replace(
                margins=None, odds=level.finished.odds(block.bins, odds)
            )
        else:
            margins = (
                block.margins
                if block.odds is None
                else np.insert(np.log(block.odds), 0, 0, axis=0)
            )
            yield block._replace(
                margins=level.finished.margins(block.bins, margins), odds=None
            )


def _class_probabilities(block: _Block) -> Sequence[np.ndarray]:
    if block.odds is None:
        return softmax(block.margins)
    first_class_prob = 1 / block.odds.sum(axis=0, initial=1)
    return [
        first_class_prob,
        *(first_class_prob * class_odds for class_odds in block.odds),
    ]


def _partial_histograms(
    levels: Mapping[int, LevelState], blocks: Iterable[_Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute one partition's histograms for each of the `levels`."""
    totals = defaultdict(float)
    for block in _apply_finished_rounds(levels, blocks):
        fit, labels, keys, bins, *_ = block
        totals[fit] += levels[fit].histograms_at(
            bins, labels, keys, _class_probabilities(block)
        )
    yield from totals.items()


def _partial_joint_sums(
    roots: Mapping[int, LevelState], blocks: Iterable[_Block]
) -> Iterator[tuple[int, JointGradientSums]]:
    """Compute one partition's joint gradient sums for each of the `roots`."""
    totals = {fit: JointGradientSums(root) for fit, root in roots.items()}
    for block in _apply_finished_rounds(roots, blocks):
        fit, labels, keys, bins, *_ = block
        totals[fit].add(roots[fit], bins, labels, keys, _class_probabilities(block))
    yield from totals.items()

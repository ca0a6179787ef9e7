"""Level-wise, histogram-based growth of boosted trees, independent of how the rows are partitioned.

Any number of tasks aggregate their rows into the histograms specified by a `LevelState`. `Growth` takes the merged
histograms, splits the level, and advances to the next. Below the root, only the lower-weight child of each node is
aggregated. Its sibling comes from histogram subtraction (Ke et al., 2017), which skips at least half of the weight.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import NamedTuple

import numpy as np

from touchline.models.trees import Forest, softmax

# Gradients are computed in chunks of this many rows so that intermediate arrays stay in the CPU cache.
_GRADIENT_CHUNK_ROWS = 8192
# The odds between two classes fit in a double as long as their margins differ by less than this.
_MAX_MARGIN_GAP = 600


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters, with production defaults. Each feature is split into at most `bins` quantile bins."""

    rounds: int = 200
    depth: int = 2
    learning_rate: float = 0.03
    row_sample: float = 0.8
    column_sample: float = 0.8
    min_leaf_weight: float = 30
    l2_penalty: float = 5
    bins: int = 64
    seed: int = 42

    def __post_init__(self):
        if min(self.rounds, self.depth, self.learning_rate, self.bins) <= 0:
            raise ValueError("rounds, depth, learning_rate and bins must be positive")
        if not (0 < self.row_sample <= 1 and 0 < self.column_sample <= 1):
            raise ValueError(
                "row_sample and column_sample must be above 0 and at most 1"
            )


class LevelState(NamedTuple):
    """State that tasks need to build histograms for the next tree level. Its size depends only on the settings.

    `finished` holds the completed rounds not yet applied to the rows' margins, and `growing` is the current round.
    Per class, `columns` are the sampled features and `summed` the nodes at this `depth` that need histograms.
    `odds_fit` is true if no row's odds can have overflowed or underflowed a double so far. `leads` are the sampled
    features on which the roots are expected to split.
    """

    finished: Forest
    growing: Forest
    depth: int
    columns: np.ndarray
    summed: np.ndarray
    bins: int
    class_weights: np.ndarray
    row_sample: float
    multiplier: np.uint64
    odds_fit: bool
    leads: np.ndarray

    @property
    def shape(self) -> tuple[int, ...]:
        """The histogram shape: (gradient or Hessian, class, sampled feature, aggregated node, bin)."""
        return 2, *self.columns.shape, self.summed.shape[1], self.bins

    @property
    def cells(self) -> int:
        """The number of histogram cells, each holding a gradient sum and a Hessian sum."""
        return math.prod(self.shape[1:])

    @property
    def follows_leads(self) -> bool:
        """Whether this is depth 1 and every root that split used its expected feature from `leads`."""
        is_unexpected = self.growing.feature[0, :, 0] != self.leads
        return self.depth == 1 and not self.growing.gain[0, is_unexpected, 0].any()

    def slopes(
        self, labels: np.ndarray, keys: np.ndarray, margins: np.ndarray
    ) -> np.ndarray:
        """Compute gradients and Hessians by class and row, with 0 for rows outside this round's sample.

        Each pair is packed into the real and imaginary parts of a complex number, so one pass sums both.
        """
        weights = self.class_weights.take(labels, mode="wrap") * self.is_sampled(keys)
        gradients = np.empty(margins.shape, complex)
        for start in range(0, len(keys), _GRADIENT_CHUNK_ROWS):
            rows = slice(start, start + _GRADIENT_CHUNK_ROWS)
            for label, (p, class_gradients) in enumerate(
                zip(softmax(margins[:, rows]), gradients[:, rows])
            ):
                _fill_gradients(
                    class_gradients, p, labels[rows] == label, weights[rows]
                )
        return gradients

    def histograms(self, bins: np.ndarray, gradients: np.ndarray) -> np.ndarray:
        """Aggregate `gradients` into histograms of the level's `shape`. `bins` has shape (features, rows)."""
        return self._sums(
            bins, None, lambda label, rows: _take_rows(gradients[label], rows)
        )

    def histograms_at(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        keys: np.ndarray,
        probabilities: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Build `histograms` without cached gradients, computing them only for the rows being aggregated."""
        return self._sums(
            bins, self.is_sampled(keys), self.slopes_at(labels, probabilities)
        )

    def slopes_at(
        self, labels: np.ndarray, probabilities: Sequence[np.ndarray]
    ) -> Callable[..., np.ndarray]:
        """Return a function that computes one class's gradients and Hessians for a subset of rows."""
        weights = (
            None
            if (self.class_weights == 1).all()
            else self.class_weights.take(labels, mode="wrap")
        )

        def compute_gradients(label: int, rows: np.ndarray) -> np.ndarray:
            p = _take_rows(probabilities[label], rows)
            is_target = _take_rows(labels, rows) == label
            row_weights = None if weights is None else _take_rows(weights, rows)
            return _fill_gradients(np.empty(len(p), complex), p, is_target, row_weights)

        return compute_gradients

    def is_sampled(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the rows in this round's sample, based on their hashed keys."""
        return (
            keys.view(np.uint64) * self.multiplier
            <= (math.ceil(self.row_sample * 2**32) << 32) - 1
        )

    def _sums(
        self,
        bins: np.ndarray,
        mask: np.ndarray | None,
        gradient_fn: Callable[..., np.ndarray],
    ) -> np.ndarray:
        """Sum `gradient_fn(class, rows)` over the rows in the `summed` nodes, filtered by `mask` if given.

        When rows outnumber bin pairs, one pass builds a joint histogram of two features and takes its marginals.
        """
        num_nodes = self.summed.shape[1]
        sums = np.empty(self.shape[1:], complex)
        cell_dtype = np.min_scalar_type(num_nodes * self.bins**2)
        rows = None if mask is None or self.depth else np.flatnonzero(mask)
        for label, features in enumerate(self.columns.tolist()):
            if self.depth:
                rows, parent_idx = self._summed_rows(bins, label, mask)
            gradients = gradient_fn(label, rows)
            for batch in batched(
                range(len(features)),
                2 if len(gradients) > num_nodes * self.bins**2 else 1,
            ):
                hist = np.zeros((num_nodes, *[self.bins] * len(batch)), complex)
                cell_idx = bins[features[batch[0]]]
                if len(batch) == 2:
                    cell_idx = cell_idx.astype(cell_dtype)
                    cell_idx *= self.bins
                    cell_idx = cell_idx + bins[features[batch[1]]]
                cell_idx = _take_rows(cell_idx, rows)
                if num_nodes > 1:
                    cell_idx = cell_idx + parent_idx * cell_dtype.type(hist[0].size)
                np.add.at(hist.ravel(), cell_idx.astype(np.intp), gradients)
                sums[label, batch] = (
                    (hist.sum(axis=2), hist.sum(axis=1)) if len(batch) == 2 else hist
                )
        return np.stack([sums.real, sums.imag])

    def _summed_rows(
        self, bins: np.ndarray, label: int, mask: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in a class's non-root `summed` nodes, and each row's parent index within its level."""
        node_idx = self.growing.descend(bins, 0, label, self.depth)
        target_nodes = (self.summed[label] - (2**self.depth - 1)).astype(node_idx.dtype)
        in_target_node = (node_idx == target_nodes[:, None]).any(axis=0)
        rows = np.flatnonzero(in_target_node if mask is None else in_target_node & mask)
        return rows, _take_rows(node_idx, rows) >> 1


def _take_rows(values: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
    return values if rows is None else values.take(rows, mode="wrap")


def _fill_gradients(
    out: np.ndarray, p: np.ndarray, is_target: np.ndarray, weights: np.ndarray | None
) -> np.ndarray:
    """Write one class's gradients and Hessians to `out`, given its probabilities `p` and label mask `is_target`."""
    weighted_p, target = (
        (p, is_target) if weights is None else (p * weights, weights * is_target)
    )
    np.subtract(weighted_p, target, out=out.real)
    np.multiply(weighted_p, 2 - 2 * p, out=out.imag)
    return out


class Growth:
    """Training state of one model, at level `depth` of round `number`. Thresholds are bin indices during training."""

    def __init__(
        self,
        settings: BoostingSettings,
        cuts: Sequence[np.ndarray],
        class_weights: np.ndarray,
    ):
        self.settings = settings
        self.class_weights = class_weights
        self._cut_values = np.stack(
            [
                np.append(edges, [np.inf] * (settings.bins - len(edges)))
                for edges in cuts
            ]
        )
        forest_shape = (settings.rounds, len(class_weights))
        num_leaves = 2**settings.depth
        self.forest = Forest(
            feature=np.zeros((*forest_shape, num_leaves - 1), int),
            cut=np.full((*forest_shape, num_leaves - 1), settings.bins - 1),
            gain=np.zeros((*forest_shape, num_leaves - 1)),
            leaf=np.zeros((*forest_shape, num_leaves)),
        )
        column_rng, row_rng = np.random.default_rng(settings.seed).spawn(2)
        num_sampled = max(1, int(settings.column_sample * len(cuts)))
        self._columns = np.sort(
            column_rng.random((*forest_shape, len(cuts))).argsort()[..., :num_sampled]
        )
        self._multipliers = (
            row_rng.integers(2**64, size=settings.rounds, dtype=np.uint64) | 1
        )
        # Best root split gain per class and feature, as of the last round in which the feature was sampled.
        self._root_gains = np.zeros((len(class_weights), len(cuts)))
        self.begin_round(0)

    @property
    def is_finished(self) -> bool:
        """Whether all boosting rounds are complete."""
        return self.number == self.settings.rounds

    def level(self, applied_rounds: int) -> LevelState:
        """Return the state of the next level, for rows whose margins include the first `applied_rounds` rounds."""
        return LevelState(
            finished=self.forest[applied_rounds : self.number],
            growing=self.forest[self.number : self.number + 1],
            depth=self.depth,
            columns=self._columns[self.number],
            summed=self._summed,
            bins=self.settings.bins,
            class_weights=self.class_weights,
            row_sample=self.settings.row_sample,
            multiplier=self._multipliers[self.number],
            odds_fit=2 * np.abs(self.forest.leaf[: self.number]).max(axis=(1, 2)).sum()
            < _MAX_MARGIN_GAP,
            leads=self._leads,
        )

    def split(self, histograms: np.ndarray) -> None:
        """Choose each node's best split from the `histograms` of all rows, then advance to the next level."""
        settings = self.settings
        width = 2**self.depth
        sums = self._with_siblings(histograms)
        left = (
            sums.cumsum(axis=-1)
            .swapaxes(2, 3)
            .reshape(2, -1, width, sums.shape[2] * settings.bins)
        )
        total = left[..., -1:]
        right = total - left

        def leaf_value(stats: np.ndarray) -> np.ndarray:
            return -stats[0] / np.maximum(stats[1] + settings.l2_penalty, 1e-9)

        gains = (
            total[0] * leaf_value(total)
            - left[0] * leaf_value(left)
            - right[0] * leaf_value(right)
        )
        gains[np.minimum(left[1], right[1]) < settings.min_leaf_weight] = 0
        if self.depth == 0:
            feature_gains = gains.reshape(len(gains), -1, settings.bins).max(axis=-1)
            np.put_along_axis(
                self._root_gains, self._columns[self.number], feature_gains, axis=-1
            )
        max_gain = gains.max(axis=-1)
        is_split = max_gain > 1e-6
        # Break ties within rounding error by taking the first gain, so the result is independent of summation order.
        best = np.where(
            is_split,
            (gains >= max_gain[..., None] * (1 - 1e-9)).argmax(axis=-1),
            settings.bins - 1,
        )
        nodes = np.s_[self.number, :, width - 1 : 2 * width - 1]
        self.forest.feature[nodes] = np.take_along_axis(
            self._columns[self.number], best // settings.bins, axis=-1
        )
        self.forest.cut[nodes] = best % settings.bins
        self.forest.gain[nodes] = max_gain * is_split

        left, right = (
            np.take_along_axis(side, best[None, ..., None], axis=-1)[..., 0]
            for side in (left, right)
        )
        if self.depth + 1 < settings.depth:
            self._summed = (
                2 * np.arange(width - 1, 2 * width - 1) + 1 + (right[1] < left[1])
            )
            self._parents, self.depth = sums, self.depth + 1
        else:
            for offset, side in enumerate((left, right)):
                self.forest.leaf[self.number, :, offset::2] = (
                    settings.learning_rate * leaf_value(side)
                )
            self.begin_round(self.number + 1)

    def agrees_with(self, other: "Growth") -> bool:
        """Return whether both models are at the same round and level, with identical trees."""
        state, other_state = (
            (g.number, g.depth, g._summed, *vars(g.forest).values())
            for g in (self, other)
        )
        return all(map(np.array_equal, state, other_state))

    def finished_forest(self) -> Forest:
        """Return the completed rounds, with thresholds converted from bin indices to feature values."""
        return replace(
            self.forest, cut=self._cut_values[self.forest.feature, self.forest.cut]
        )[: self.number]

    def resume(self, checkpoint: Forest) -> None:
        """Resume training from the `finished_forest` of an earlier run with the same rows and settings."""
        binned = replace(
            checkpoint,
            cut=(self._cut_values[checkpoint.feature] <= checkpoint.cut[..., None]).sum(
                axis=-1
            )
            - 1,
        )
        for name, values in vars(binned).items():
            getattr(self.forest, name)[: len(values)] = values
        self.begin_round(len(checkpoint.leaf))

    def begin_round(self, round_idx: int) -> None:
        """Start round `round_idx`, treating all earlier rounds as complete."""
        self.number, self.depth = round_idx, 0
        self._parents, self._summed = None, np.zeros((len(self.class_weights), 1), int)
        if not self.is_finished:
            per_class = zip(self._columns[round_idx], self._root_gains)
            self._leads = np.array(
                [features[gains[features].argmax()] for features, gains in per_class]
            )

    def _with_siblings(self, children: np.ndarray) -> np.ndarray:
        """Return histograms for all nodes in the level, deriving each child's sibling by subtraction from the parent."""
        if self._parents is None:
            return children
        siblings = self._parents - children
        is_left = (self._summed % 2 == 1)[None, :, None, :, None]
        pairs = np.stack(
            [
                np.where(is_left, children, siblings),
                np.where(is_left, siblings, children),
            ],
            axis=-2,
        )
        return pairs.reshape(*children.shape[:3], -1, self.settings.bins)

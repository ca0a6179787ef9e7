"""Array-backed boosted trees with vectorised inference on batches of shape (features, rows)."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, product

import numpy as np
import pyarrow as pa

# For levels with at least this many nodes, it is faster to bit-pack the split decisions, eight rows per byte.
_PACKED_NODES = 8


@dataclass(frozen=True)
class Forest:
    """One complete binary tree per round and class, with nodes numbered in level order.

    A row goes right if its value of `feature` exceeds the threshold `cut`. A node that does not split has
    a threshold that no value exceeds, and zero gain.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray

    def __getitem__(self, rounds: slice) -> "Forest":
        return Forest(
            self.feature[rounds], self.cut[rounds], self.gain[rounds], self.leaf[rounds]
        )

    def descend(
        self, columns: np.ndarray, round_idx: int, label: int, depth: int
    ) -> np.ndarray:
        """Return each row's node index at `depth` in the tree for `round_idx` and class `label`, with 0 leftmost.

        Comparing whole columns at every split node is much faster than gathering one value per row.
        """
        features, cuts, gains = (
            array[round_idx, label].tolist()
            for array in (self.feature, self.cut, self.gain)
        )
        node_idx = np.zeros(columns.shape[1], np.min_scalar_type(2**depth - 1))
        path = []
        all_false = np.zeros(len(node_idx), bool)
        for level in range(depth):
            nodes = range(2**level - 1, 2 ** (level + 1) - 1)
            decisions = (
                columns[features[node]] > cuts[node] if gains[node] else all_false
                for node in nodes
            )
            if len(nodes) < _PACKED_NODES:
                path.append(_select_node_decisions(decisions, path))
            else:
                packed = _select_node_decisions(
                    map(np.packbits, decisions), list(map(np.packbits, path))
                )
                path.append(np.unpackbits(packed, count=len(node_idx)).view(bool))
            node_idx += node_idx
            node_idx += path[-1].view(np.uint8)
        return node_idx

    def margins(
        self, columns: np.ndarray, base_margins: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf values summed over all rounds, plus any `base_margins`. Both have shape (classes, rows)."""
        totals = (
            np.zeros((self.leaf.shape[1], columns.shape[1]))
            if base_margins is None
            else base_margins.copy()
        )
        for label, leaf_idx, sums in self._leaf_sums(columns):
            totals[label] += sums.take(leaf_idx, mode="wrap")
        return totals

    def odds(self, columns: np.ndarray, base_odds: np.ndarray) -> np.ndarray:
        """Return the odds of every other class against the first, after applying all rounds to `base_odds`.

        Each leaf multiplies the odds by a constant factor, which avoids computing an exponential per row.
        """
        odds = base_odds.copy() if len(self.leaf) else base_odds
        for label, leaf_idx, sums in self._leaf_sums(columns):
            affected_odds = odds[label - 1] if label else odds
            affected_odds *= np.exp(sums if label else -sums).take(
                leaf_idx, mode="wrap"
            )
        return odds

    def _leaf_sums(
        self, columns: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (class, per-row lookup index, lookup table of summed leaf values) for each batch of trees.

        Gathering leaf values costs more than traversal, so each batch holds as many trees as a one-byte index allows.
        """
        num_rounds, num_classes, num_leaves = self.leaf.shape
        columns = np.ascontiguousarray(columns)
        depth = num_leaves.bit_length() - 1
        for round_batch, label in product(
            batched(range(num_rounds), max(8 // depth, 1)), range(num_classes)
        ):
            leaf_idx = self.descend(columns, round_batch[0], label, depth)
            sums = self.leaf[round_batch[0], label]
            for round_idx in round_batch[1:]:
                leaf_idx *= num_leaves
                leaf_idx += self.descend(columns, round_idx, label, depth)
                sums = np.add.outer(sums, self.leaf[round_idx, label])
            yield label, leaf_idx, sums


def _select_node_decisions(
    decisions: Iterable[np.ndarray], path: Sequence[np.ndarray]
) -> np.ndarray:
    """Select each row's split decision at the node its `path` leads to. Bitwise ops are much faster than `where`."""
    for went_right in reversed(path):
        decisions = [
            left ^ (went_right & (left ^ right))
            for left, right in batched(decisions, 2)
        ]
    return next(iter(decisions))


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins to class probabilities. Both have shape (classes, rows)."""
    odds = margins - margins.max(axis=0)
    np.exp(odds, out=odds)
    return np.divide(odds, odds.sum(axis=0), out=odds)


@dataclass(frozen=True)
class Booster:
    """A trained classifier. Its size depends on its settings, not on the number of training rows."""

    features: tuple[str, ...]
    classes: tuple[str, ...]
    forest: Forest

    @property
    def rounds(self) -> int:
        """The number of boosting rounds."""
        return len(self.forest.leaf)

    def probabilities(self, columns: np.ndarray) -> np.ndarray:
        """Predict probabilities of shape (`classes`, rows) from `columns` of shape (`features`, rows)."""
        return softmax(self.forest.margins(columns))

    def first(self, rounds: int) -> "Booster":
        """Return the classifier truncated to its first `rounds` rounds, as if training had stopped there."""
        return replace(self, forest=self.forest[:rounds])

    def importances(self) -> dict[str, float]:
        """Return each feature's mean gain per split, normalised by the total over all features."""
        is_split = self.forest.gain > 0
        feature_idx = self.forest.feature[is_split]
        n = len(self.features)
        means = np.bincount(feature_idx, self.forest.gain[is_split], n) / np.maximum(
            np.bincount(feature_idx, None, n), 1
        )
        return dict(zip(self.features, (means / (means.sum() or 1)).tolist()))

    def splits(self) -> pa.Table:
        """Return one row per split, with its 1-based `round`, class `label`, `node`, `feature`, `cut` and `gain`."""
        idx = rounds, labels, nodes = np.nonzero(self.forest.gain)
        node_cols = {"label": pa.array(self.classes).take(labels), "node": nodes}
        split_cols = {
            "feature": pa.array(self.features).take(self.forest.feature[idx]),
            "cut": self.forest.cut[idx],
        }
        return pa.table(
            {
                "round": rounds + 1,
                **node_cols,
                **split_cols,
                "gain": self.forest.gain[idx],
            }
        )

    def to_table(self) -> pa.Table:
        """Serialize the classifier to a single-row Arrow table, including its feature and class order."""
        arrays = {name: [values.tolist()] for name, values in vars(self.forest).items()}
        return pa.table(
            {"features": [self.features], "classes": [self.classes], **arrays}
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> "Booster":
        """Deserialize a classifier from the output of `to_table`."""
        (row,) = table.to_pylist()
        features = tuple(row.pop("features"))
        classes = tuple(row.pop("classes"))
        return cls(
            features,
            classes,
            Forest(**{name: np.array(values) for name, values in row.items()}),
        )

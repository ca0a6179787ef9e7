"""Joint gradient histograms that yield the first two tree levels of a boosting round from a single scan of the rows.

A root nearly always splits on the lead feature, which ranked best for its class when last sampled. Gradients are thus
summed into 2D histograms of the lead feature against every other feature. Their marginals are the root's histograms,
and their sums on either side of any threshold of the lead feature are its children's. A misprediction does not change
the trees: the rows are then rescanned for the children.
"""

from collections.abc import Sequence

import numpy as np

from touchline.models.growth import LevelState


class JointGradientSums:
    """Gradient statistics at a `root` level, summed by class, sampled feature, lead feature bin and feature bin."""

    def __init__(self, root: LevelState):
        self._tables = np.zeros((*root.columns.shape, root.bins, root.bins), complex)

    def add(
        self,
        root: LevelState,
        bins: np.ndarray,
        labels: np.ndarray,
        keys: np.ndarray,
        probabilities: Sequence[np.ndarray],
    ) -> None:
        """Accumulate the sampled rows. A lead feature is paired with itself only if no other feature is sampled."""
        row_indices = np.flatnonzero(root.is_sampled(keys))
        cell_dtype = np.min_scalar_type(root.bins**2)
        sampled_bins = {
            i: bins[i].take(row_indices, mode="wrap").astype(cell_dtype)
            for i in set(root.columns.flat)
        }
        gradient_fn = root.slopes_at(labels, probabilities)
        for label, (lead_feature, features) in enumerate(zip(root.leads, root.columns)):
            gradients = gradient_fn(label, row_indices)
            offsets = sampled_bins[lead_feature] * cell_dtype.type(root.bins)
            for feature, table in zip(features, self._tables[label]):
                if feature != lead_feature or len(features) == 1:
                    np.add.at(
                        table.ravel(),
                        (offsets + sampled_bins[feature]).astype(np.intp),
                        gradients,
                    )

    def histograms(self, level: LevelState) -> np.ndarray:
        """Return the histograms for the root level, or for the next level if its `follows_leads` is true."""
        sums = np.empty(level.shape[1:], complex)
        lead_bins = np.arange(level.bins)
        for label, (lead_feature, features, tables) in enumerate(
            zip(level.leads, level.columns, self._tables)
        ):
            goes_right = lead_bins > level.growing.cut[0, label, 0]
            bin_mask = (goes_right == (level.summed[label, 0] == 2)) | (
                level.depth == 0
            )
            sums[label, :, 0] = tables[:, bin_mask].sum(axis=1)
            sums[label, features == lead_feature, 0] = (
                tables[(features != lead_feature).argmax()].sum(axis=1) * bin_mask
            )
        return np.stack([sums.real, sums.imag])

"""Geometry for the subspace pigeonhole similarity join.

Unit vectors with cosine similarity of at least `c` have a squared distance of at most `2 - 2c`. If their
coordinates are split into equal blocks, at least one block contributes no more than an equal share of that
distance. A random rotation is applied first to spread the variance evenly across the blocks.

Rotated coordinates are quantized to integers, and the distance budget is widened by the worst-case rounding
error. All tasks therefore agree exactly on which pairs are near in each block, with no false negatives.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from statistics import NormalDist

import numpy as np

from touchline.llm.texts import concat_ranges

_QUANTIZATION_SCALE = 2**15 - 1
_MAX_DEPTH = 40
_BOX_ROWS = 128
_SAMPLE_POINTS = 128
# Shuffle overhead per row, excluding its coordinates.
_ROW_BYTES = 24


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the rows of `vectors` in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Subspaces:
    """A split of `dimension` coordinates into blocks of `block_size`, each with a grid of up to 2 ** `depth` cells."""

    dimension: int
    block_size: int
    cosine: float
    depth: int
    seed: int

    @property
    def blocks(self) -> int:
        """The number of blocks."""
        return math.ceil(self.dimension / self.block_size)

    @property
    def budget(self) -> int:
        """The squared distance threshold for a single block."""
        distance = (
            _QUANTIZATION_SCALE * math.sqrt(2 - 2 * self.cosine)
            + math.sqrt(self.blocks * self.block_size)
            + 1
        )
        return math.ceil(distance**2 / self.blocks)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize `vectors`, returning an array of shape (vectors, blocks, block_size)."""
        rotation = _random_rotation(
            self.blocks * self.block_size, self.dimension, self.seed
        )
        rotated = np.rint(normalize_vectors(vectors) @ rotation.T * _QUANTIZATION_SCALE)
        return rotated.astype(np.int16).reshape(-1, self.blocks, self.block_size)

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the `left` and `right` rows within the distance budget, given one block of each."""
        left = left.astype(np.float64)
        right = right.astype(np.float64)
        return (
            2 * left @ right.T - (right**2).sum(axis=1)
            >= (left**2).sum(axis=1, keepdims=True) - self.budget
        )

    def range_join(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray, cell: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each near pair of `left` and `right` rows in one block exactly once, if its midpoint is in `cell`.

        The two sides must be identical or disjoint. `left` is recursively bisected along its highest-variance axis, and
        `right` is pruned to the rows in range of each bounding box. Each leaf yields its matched rows and their pair mask.
        """
        stack = [(left, right)] if len(left) else []
        visit_order = np.full(len(points), len(points))
        num_visited = 0
        while stack:
            left, right = stack.pop()
            right = right[visit_order[right] >= num_visited]
            left_points = points[left].astype(np.float64)
            right_points = points[right].astype(np.float64)
            box_offsets = right_points - right_points.clip(
                left_points.min(axis=0), left_points.max(axis=0)
            )
            right = right[
                np.einsum("ij,ij->i", box_offsets, box_offsets) <= self.budget
            ]
            if len(left) > _BOX_ROWS and len(right):
                halves = np.array_split(
                    left[np.argsort(left_points[:, left_points.var(axis=0).argmax()])],
                    2,
                )
                stack += [(half, right) for half in halves]
                continue
            visit_order[left], num_visited = num_visited + np.arange(
                len(left)
            ), num_visited + len(left)
            pair_mask = self.near(points[left], points[right]) & (
                visit_order[left, None] < visit_order[right]
            )
            left, right, pair_mask = _drop_unpaired(left, right, pair_mask)
            if pair_mask.size:
                yield _drop_unpaired(
                    left,
                    right,
                    pair_mask & self._meet_in(cell, points[left], points[right]),
                )

    def shuffled_bytes(self, vectors: int, tile_rows: int) -> tuple[float, int]:
        """Estimate the shuffle bytes per vector and the partitions per cell for `vectors` uniformly distributed vectors.

        Each block is replicated to every nearby tile, and the full vector to the tiles with a chance candidate match.
        """
        sample = np.random.default_rng(self.seed).normal(
            0, self._spread, (_SAMPLE_POINTS, self.block_size)
        )
        cells_per_point = (
            len(
                self.cells_around(
                    sample.clip(-_QUANTIZATION_SCALE, _QUANTIZATION_SCALE)
                )[0]
            )
            / _SAMPLE_POINTS
        )
        num_partitions = math.ceil(
            vectors
            * cells_per_point
            / math.prod(len(boundaries) + 1 for boundaries in self._walls)
            / tile_rows
        )
        half_block_size = self.block_size / 2
        log_match_prob = half_block_size * math.log(
            self.budget / (4 * self._spread**2)
        ) - math.lgamma(half_block_size + 1)
        block_copies = cells_per_point * num_partitions
        vector_copies = min(
            cells_per_point * num_partitions, vectors * math.exp(min(log_match_prob, 0))
        )
        bytes_per_block = block_copies * (
            _ROW_BYTES + 2 * self.block_size
        ) + vector_copies * (_ROW_BYTES + 6 * self.dimension)
        return self.blocks * bytes_per_block, num_partitions

    def cell_between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the grid cell containing the midpoint of each pair of rows."""
        cells = np.zeros(len(left), np.int64)
        for axis, boundaries in enumerate(self._walls):
            doubled_midpoints = left[:, axis].astype(np.int64) + right[:, axis]
            cells = cells * (len(boundaries) + 1) + np.searchsorted(
                boundaries, doubled_midpoints, "right"
            )
        return cells

    def cells_around(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row indices, cells) for every cell that could contain the midpoint of a row and a near neighbor."""
        row_indices, radius = np.arange(len(points)), math.isqrt(self.budget)
        cells, squared_dist = np.zeros((2, len(points)), np.int64)
        for axis, boundaries in enumerate(self._walls):
            doubled_coords = 2 * points[row_indices, axis].astype(np.int64)
            first_bin = np.searchsorted(boundaries, doubled_coords - radius, "right")
            num_bins = (
                np.searchsorted(boundaries, doubled_coords + radius, "right")
                - first_bin
                + 1
            )
            bins = concat_ranges(first_bin, num_bins)
            row_indices, cells, squared_dist, doubled_coords = (
                np.repeat(values, num_bins)
                for values in (row_indices, cells, squared_dist, doubled_coords)
            )
            bin_edges = np.concatenate(
                [[-2 * _QUANTIZATION_SCALE], boundaries, [2 * _QUANTIZATION_SCALE]]
            )
            squared_dist = (
                squared_dist
                + (
                    doubled_coords
                    - np.clip(doubled_coords, bin_edges[bins], bin_edges[bins + 1])
                )
                ** 2
            )
            in_range = squared_dist <= self.budget
            row_indices, cells, squared_dist = (
                row_indices[in_range],
                (cells * (len(boundaries) + 1) + bins)[in_range],
                squared_dist[in_range],
            )
        return row_indices, cells

    def _meet_in(self, cell: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the `left` and `right` rows whose midpoint is in `cell`."""
        in_cell = np.ones((len(left), len(right)), bool)
        for axis, boundaries in reversed(list(enumerate(self._walls))):
            cell, bin_index = divmod(cell, len(boundaries) + 1)
            left_coords = left[:, axis, None].astype(np.int32)
            right_coords = right[:, axis].astype(np.int32)
            if (
                bin_index > 0
                and left_coords.min() + right_coords.min() < boundaries[bin_index - 1]
            ):
                in_cell &= right_coords >= boundaries[bin_index - 1] - left_coords
            if (
                bin_index < len(boundaries)
                and left_coords.max() + right_coords.max() >= boundaries[bin_index]
            ):
                in_cell &= right_coords < boundaries[bin_index] - left_coords
        return in_cell

    @property
    def _spread(self) -> float:
        """The standard deviation of a rotated coordinate."""
        return _QUANTIZATION_SCALE / math.sqrt(self.blocks * self.block_size)

    @cached_property
    def _walls(self) -> list[np.ndarray]:
        """Per-axis boundaries, in doubled coordinates, of equal-probability bins at least half the radius wide."""
        max_axis_depth = max(
            int(math.log2(2 * self._spread * math.sqrt(2 * math.pi / self.budget))), 0
        )
        boundaries = []
        for axis in range(self.block_size):
            num_bins = 2 ** min(
                len(range(axis, min(self.depth, _MAX_DEPTH), self.block_size)),
                max_axis_depth,
            )
            quantiles = [
                NormalDist(0, 2 * self._spread).inv_cdf(i / num_bins)
                for i in range(1, num_bins)
            ]
            boundaries.append(
                np.clip(
                    quantiles, -2 * _QUANTIZATION_SCALE, 2 * _QUANTIZATION_SCALE
                ).astype(np.int64)
            )
        return boundaries


@lru_cache(maxsize=1024)
def cheapest(
    vectors: int,
    dimension: int,
    block_sizes: Sequence[int],
    cosine: float,
    tile_rows: int,
    seed: int,
) -> Subspaces:
    """Choose the block size and grid depth that minimize the estimated shuffle bytes for this number of `vectors`.

    Larger blocks mean fewer blocks and fewer false positives, but more replication across grid boundaries.
    """
    costs = {}
    for block_size in block_sizes:
        for depth in range(_MAX_DEPTH + 1):
            candidate = Subspaces(dimension, block_size, cosine, depth, seed)
            costs[candidate], num_partitions = candidate.shuffled_bytes(
                vectors, tile_rows
            )
            if num_partitions == 1:
                break
    return min(costs, key=costs.get)


@lru_cache(maxsize=4)
def _random_rotation(coordinates: int, dimension: int, seed: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((coordinates, dimension))
    )[0]


def _drop_unpaired(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter `left`, `right` and `pair_mask` to the rows and columns with at least one pair."""
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return left[row_mask], right[column_mask], pair_mask[row_mask][:, column_mask]

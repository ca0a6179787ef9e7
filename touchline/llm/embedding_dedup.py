"""Find near-duplicate embeddings with an exact subspace pigeonhole join.

Each block of the rotated vectors is range-joined within its share of the squared distance (see
`subspaces`), and the resulting candidate pairs are verified by cosine similarity in double precision.
A pair is assigned to the first block in which it is within range, and to the cell containing its
midpoint in that block, so it is counted once. Tasks return only link counts and a spanning forest;
pairs are never shuffled.

Identical vectors are deduplicated before the join and weighted by their count. Each group uses the
cheapest block size and grid for its size, and cells that are still oversized are split into tiles. Tiles
are prefiltered on the coordinates of their own block, so a full vector is shuffled only to tiles in which
it has a candidate. Counting the links in a cluster of near-duplicates is quadratic in the cluster size,
but the work is distributed across its tiles.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    exists,
    expr,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from touchline.llm import subspaces
from touchline.llm.columns import flatten_struct, unique_column_name, with_struct_fields
from touchline.llm.components import connected_components, merge_labels
from touchline.llm.stages import salted_join, stage
from touchline.llm.subspaces import Subspaces, normalize_vectors
from touchline.llm.texts import to_list_array, to_struct_array
from touchline.session import get_task_count

BLOCK_SIZES = (4, 8, 12, 16)
# Approximate upper bound on the vector components per side of a tile, regardless of vector dimension.
MAX_TILE_COMPONENTS = 1 << 22

_PLAN_SCHEMA = "block_size int, depth int, tile_rows int"
_TILE_KEYS = ("cell", "low", "high")


@dataclass(frozen=True)
class EmbeddingSettings:
    """Deduplication settings. Two vectors are linked if their cosine similarity is at least `cosine`.

    The other settings affect performance but never the result: `block_size` is the number of coordinates
    per block (by default the cheapest of `BLOCK_SIZES`), `tile_rows` is the number of vectors on each side
    of a task's tile, and `seed` seeds the rotation.
    """

    cosine: float = 0.98
    block_size: int | None = None
    tile_rows: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if not -1 <= self.cosine <= 1 or min(*self.block_sizes, self.tile_rows) < 1:
            raise ValueError("cosine must be from -1 to 1, and all counts at least 1")

    @property
    def block_sizes(self) -> tuple[int, ...]:
        """The block sizes to choose from."""
        return BLOCK_SIZES if self.block_size is None else (self.block_size,)

    def subspaces(self, dimension: int, block_size: int, depth: int) -> Subspaces:
        """Return the subspace blocks and grids for vectors of the given dimension."""
        return Subspaces(dimension, block_size, self.cosine, depth, self.seed)


def near_duplicates(
    rows: DataFrame,
    settings: EmbeddingSettings = EmbeddingSettings(),
    id_column: str = "vec_id",
    vector: str = "embedding",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return `rows` with `n_links`, `component_id` and `kept` columns added.

    `component_id` is the smallest ID in the row's connected component, and `kept` is true if it equals
    the row's own ID.

    Rows are compared only if their vectors have the same dimension and their `within` columns match.
    A row has no links if its ID, its vector or any `within` column is null, or if the vector is zero,
    empty, or has a null or non-finite element. IDs must be integers. Rows that share an ID count as
    separate vectors in the same component.
    """
    key_col = unique_column_name(rows, "key")
    result_col = unique_column_name(rows, "result")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = is_finite & exists(vector, lambda x: x != 0)
    for col_name in (id_column, *within):
        is_valid &= col(col_name).isNotNull()
    group_key = to_json(struct(size(vector), *within))
    digest = concat_ws(
        ":", *(F.hex(xxhash64(lit(salt), group_key, vector)) for salt in range(2))
    )
    keyed_df = rows.withColumn(key_col, when(is_valid, digest))

    vectors_df = keyed_df.select(
        key_col, group_key, vector, col(id_column).cast("long")
    ).toDF("key", "group", "vector", "id")
    by_vector = vectors_df.dropna(subset="key").groupBy("key", "group", "vector")
    distinct_df = by_vector.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    # Point IDs are only read from the staged table, so a task retry cannot change them.
    points = stage(distinct_df.withColumn("point", monotonically_increasing_id()))
    assigned_df = _assign_cells(points, settings)
    verified_df = stage(
        _verified(
            stage(_screened(_assign_tiles(assigned_df), settings)),
            assigned_df,
            settings,
        )
    )

    link_counts_df = verified_df.groupBy("point").agg(F.sum("links").alias("links"))
    components_df = connected_components(verified_df.select("id", "root"))
    per_point_df = points.join(link_counts_df, "point", "left").join(
        components_df, "id", "left"
    )
    result_expr = "struct(copies - 1 + coalesce(links, 0) AS n_links, coalesce(component, id) AS component_id)"
    results_df = per_point_df.selectExpr(
        f"key AS {key_col}", f"{result_expr} AS {result_col}"
    )
    default_result = struct(
        lit(0).cast("long").alias("n_links"),
        col(id_column).cast("long").alias("component_id"),
    )
    joined_df = salted_join(
        keyed_df, results_df, key_col, id_column, "left"
    ).withColumn(result_col, coalesce(result_col, default_result))
    return flatten_struct(joined_df.drop(key_col), result_col).withColumn(
        "kept", col(id_column).eqNullSafe(col("component_id"))
    )


def _assign_cells(points: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Add each point's group plan, `rotated` coordinates and grid `cells`."""

    def choose_plans(counts: pa.Array, dimensions: pa.Array) -> pa.Array:
        plans = [
            _choose_plan(*group, settings)
            for group in zip(counts.to_pylist(), dimensions.to_pylist())
        ]
        block_size, depth, tile_rows = np.array(plans, np.int32).reshape(-1, 3).T
        return to_struct_array(block_size=block_size, depth=depth, tile_rows=tile_rows)

    def compute_cells(
        vectors: pa.Array, block_sizes: pa.Array, depths: pa.Array
    ) -> pa.Array:
        return _place(vectors, block_sizes.to_numpy(), depths.to_numpy(), settings)

    by_group = points.withColumn("dimension", size("vector")).groupBy(
        "group", "dimension"
    )
    group_stats_df = by_group.agg(
        F.count("*").alias("count"), F.min("point").alias("first_point")
    )
    plans_df = stage(
        with_struct_fields(
            group_stats_df, arrow_udf(choose_plans, _PLAN_SCHEMA)("count", "dimension")
        ).drop("count")
    )
    cells_udf = arrow_udf(
        compute_cells,
        "rotated array<short>, cells array<struct<block: int, number: long>>",
    )
    planned_df = salted_join(points.drop("key"), plans_df, "group", "point").drop(
        "group"
    )
    return stage(
        with_struct_fields(planned_df, cells_udf("vector", "block_size", "depth"))
    )


def _choose_plan(
    count: int, dimension: int, settings: EmbeddingSettings
) -> tuple[int, int, int]:
    """Return a group's `_PLAN_SCHEMA` values. `count` is rounded up to three significant bits so groups share plans."""
    tile_rows = min(settings.tile_rows, math.ceil(MAX_TILE_COMPONENTS / dimension))
    step = 1 << max(count.bit_length() - 3, 0)
    rounded_count = math.ceil(count / step) * step
    space = subspaces.cheapest(
        rounded_count,
        dimension,
        settings.block_sizes,
        settings.cosine,
        tile_rows,
        settings.seed,
    )
    return space.block_size, space.depth, tile_rows


def _place(
    vectors: pa.Array,
    block_sizes: np.ndarray,
    depths: np.ndarray,
    settings: EmbeddingSettings,
) -> pa.StructArray:
    """Return each vector's rotated coordinates and the cells it must be replicated to."""
    configs, row_to_config = np.unique(
        [pc.list_value_length(vectors), block_sizes, depths],
        axis=1,
        return_inverse=True,
    )
    chunks = []
    for config_index, config in enumerate(configs.T.tolist()):
        space = settings.subspaces(*config)
        rotated = space.rotate(
            _to_matrix(vectors.filter(row_to_config == config_index))
        )
        blocks = np.arange(space.blocks, dtype=np.int32)
        rows, cells = zip(*(space.cells_around(rotated[:, block]) for block in blocks))
        assignments = to_struct_array(
            block=np.repeat(blocks, [len(block_rows) for block_rows in rows]),
            number=np.concatenate(cells),
        )
        rows = np.concatenate(rows)
        coordinates = to_list_array(
            rotated.ravel(), np.full(len(rotated), rotated[0].size)
        )
        chunks.append(
            to_struct_array(
                rotated=coordinates,
                cells=to_list_array(
                    assignments.take(np.argsort(rows)), np.bincount(rows)
                ),
            )
        )
    return pa.concat_arrays(chunks).take(
        np.argsort(np.argsort(row_to_config, kind="stable"))
    )


def _assign_tiles(assigned_df: DataFrame) -> DataFrame:
    """Explode each point to one row per tile of its cells, with its `part` and that block's `coordinates`."""
    cell_points_df = assigned_df.select("*", inline("cells")).selectExpr(
        "struct(first_point, dimension, block_size, depth, block, number) AS cell",
        "slice(rotated, block * block_size + 1, block_size) AS coordinates",
        "point",
        "tile_rows",
    )
    oversized_cells_df = (
        cell_points_df.groupBy("cell")
        .agg(expr("ceil(count(*) / max(tile_rows)) AS parts"))
        .filter("parts > 1")
    )
    with_parts_df = salted_join(
        cell_points_df, stage(oversized_cells_df), "cell", "point", "left"
    ).fillna({"parts": 1})
    part_pairs_df = with_parts_df.selectExpr(
        "*",
        "pmod(xxhash64(point), parts) part",
        "explode(sequence(0, parts - 1)) partner",
    )
    side_exprs = "least(part, partner) AS low", "greatest(part, partner) AS high"
    return part_pairs_df.selectExpr("cell", *side_exprs, "part", "point", "coordinates")


def _screened(tiles_df: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Filter `tiles_df` to the points that have at least one candidate pair in their tile."""

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for left, right, _ in _find_candidate_pairs(
            tile, _to_matrix(tile["coordinates"]), settings
        ):
            has_candidate[left] = has_candidate[right] = True
        return tile.drop_columns("coordinates").filter(has_candidate)

    return _group_by_tile(tiles_df).applyInArrow(
        prefilter_tile, tiles_df.drop("coordinates").schema
    )


def _verified(
    candidates_df: DataFrame, assigned_df: DataFrame, settings: EmbeddingSettings
) -> DataFrame:
    """Verify the candidates and return `(point, id, links, root)` for each point and tile in which it has links."""

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, settings)

    with_vectors_df = candidates_df.join(
        assigned_df.select("point", "id", "copies", "vector", "rotated"), "point"
    )
    return _group_by_tile(with_vectors_df).applyInArrow(
        verify, "point long, id long, links long, root long"
    )


def _verify_tile(tile: pa.Table, settings: EmbeddingSettings) -> pa.Table:
    space = _get_tile_subspaces(tile, settings)
    block = tile["cell"][0]["block"].as_py()
    vectors = normalize_vectors(_to_matrix(tile["vector"]))
    rotated = np.split(_to_matrix(tile["rotated"]), space.blocks, axis=1)
    copies = tile["copies"].to_numpy()
    ids = tile["id"].to_numpy()

    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for left, right, is_candidate in _find_candidate_pairs(
        tile, rotated[block], settings
    ):
        for earlier_block in rotated[:block]:
            if is_candidate.any():
                is_candidate &= ~space.near(earlier_block[left], earlier_block[right])
        if is_candidate.any():
            is_linked = is_candidate & (
                vectors[left] @ vectors[right].T >= settings.cosine
            )
            link_counts[left] += np.einsum("ij,j->i", is_linked, copies[right])
            link_counts[right] += np.einsum("ij,i->j", is_linked, copies[left])
            rows, columns = np.nonzero(
                is_linked & (labels[left, None] != labels[right])
            )
            labels = merge_labels(labels, left[rows], right[columns])
    return pa.table(
        {"point": tile["point"], "id": ids, "links": link_counts, "root": ids[labels]}
    ).filter(link_counts > 0)


def _find_candidate_pairs(
    tile: pa.Table, coordinates: np.ndarray, settings: EmbeddingSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Range-join the two sides of a tile."""
    left, right = (
        np.flatnonzero(pc.equal(tile["part"], tile[side])) for side in ("low", "high")
    )
    return _get_tile_subspaces(tile, settings).range_join(
        coordinates, left, right, tile["cell"][0]["number"].as_py()
    )


def _get_tile_subspaces(tile: pa.Table, settings: EmbeddingSettings) -> Subspaces:
    cell = tile["cell"][0].as_py()
    return settings.subspaces(cell["dimension"], cell["block_size"], cell["depth"])


def _group_by_tile(df: DataFrame) -> GroupedData:
    return df.repartition(get_task_count(df.sparkSession), *_TILE_KEYS).groupBy(
        *_TILE_KEYS
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)

"""Tests for the pigeonhole similarity join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    reference_connected_components,
    add_conflicting_columns,
    write_tables,
)
from tests.support import to_records, values
from touchline.llm import embedding_dedup, queries
from touchline.llm.embedding_dedup import EmbeddingSettings
from touchline.llm.subspaces import Subspaces, cheapest, normalize_vectors


def table(rows, element_type=pa.float32()) -> pa.Table:
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(element_type), "label": pa.int32()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_clustered_vectors(dimension: int, count: int = 360) -> np.ndarray:
    """Generate vectors of varying magnitude with many pairwise cosine similarities close to 0.98.

    About a third belong to a single cluster, and some are exact duplicates.
    """
    rng = np.random.default_rng(dimension)
    centroids = normalize_vectors(rng.normal(size=(60, dimension)))[
        np.maximum(rng.integers(-30, 60, count), 0)
    ]
    vectors = (
        centroids + rng.normal(0, 0.14 / dimension**0.5, centroids.shape)
    ) * rng.uniform(0.1, 9, (count, 1))
    vectors[-40:] = vectors[:4].repeat(10, axis=0)
    return vectors.astype(np.float32)


@pytest.mark.parametrize(
    "dimension, block_size, depth", [(64, 8, 12), (10, 4, 6), (3, 8, 40), (16, 1, 2)]
)
def test_similar_pairs_are_candidates_and_share_a_grid_cell(
    dimension, block_size, depth
):
    vectors = make_clustered_vectors(dimension)
    subspaces = Subspaces(dimension, block_size, 0.98, depth, seed=1)
    blocks = subspaces.rotate(vectors).swapaxes(0, 1)
    candidates = np.any([subspaces.near(block, block) for block in blocks], axis=0)
    assert candidates[
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98
    ].all()
    assert block_size == 1 or candidates.mean() < 0.3
    left, right = np.nonzero(subspaces.near(blocks[0], blocks[0]))
    midpoint_cells = subspaces.cell_between(blocks[0][left], blocks[0][right])
    assert set(zip(left, midpoint_cells)) <= set(
        zip(*subspaces.cells_around(blocks[0]))
    )


@pytest.mark.parametrize(
    "dimension, tile_rows",
    [(64, 4096), (64, 50), (20, 25)],
    ids=["whole", "tiles", "grid"],
)
def test_link_counts_and_components_match_brute_force(spark, dimension, tile_rows):
    vectors = make_clustered_vectors(dimension)
    ids = range(len(vectors))
    labels = np.arange(len(vectors)) % 5 // 4
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(ids, np.argwhere(adjacency).tolist())
    df = spark.createDataFrame(table(zip(ids, vectors, labels)))
    result_df = embedding_dedup.near_duplicates(
        df, EmbeddingSettings(tile_rows=tile_rows), within=["label"]
    )
    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in ids
    ]
    assert values(result_df, "vec_id", "n_links", "component_id", "kept") == expected


@pytest.mark.parametrize(
    "sides", [(slice(None), slice(None)), (slice(0, None, 2), slice(1, None, 2))]
)
def test_range_join_emits_each_pair_once_in_its_midpoint_cell(sides):
    subspaces = Subspaces(16, 4, 0.98, depth=5, seed=1)
    points = subspaces.rotate(make_clustered_vectors(16, 900))[:, 1]
    left, right = (np.arange(len(points))[side] for side in sides)
    rows, columns = np.nonzero(subspaces.near(points[left], points[right]))
    cells = subspaces.cell_between(points[left[rows]], points[right[columns]])
    expected = {
        (min(a, b), max(a, b), cell)
        for a, b, cell in zip(left[rows], right[columns], cells)
        if a != b
    }
    actual = [
        (*sorted((left_ids[row], right_ids[column])), cell)
        for cell in range(2**5)
        for left_ids, right_ids, match_mask in subspaces.range_join(
            points, left, right, cell
        )
        for row, column in np.argwhere(match_mask)
    ]
    assert sorted(actual) == sorted(expected)


def test_grid_depth_grows_with_group_size_so_cells_fit_one_tile():
    sizes = (10**4, 10**6, 10**8)
    spaces = [
        cheapest(size, 64, embedding_dedup.BLOCK_SIZES, 0.98, 16_384, 0)
        for size in sizes
    ]
    assert 0 == spaces[0].depth < spaces[1].depth < spaces[2].depth
    assert [
        space.shuffled_bytes(size, 16_384)[1] for space, size in zip(spaces, sizes)
    ] == [1, 1, 1]


def test_shuffles_full_vectors_only_for_candidates(spark, monkeypatch):
    input_counts = {}
    for name in ("_screened", "_verified"):

        def count_input_rows(
            members, *args, name=name, original_fn=getattr(embedding_dedup, name)
        ):
            input_counts[name] = members.count()
            return original_fn(members, *args)

        monkeypatch.setattr(embedding_dedup, name, count_input_rows)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 64))
    vectors[-50:] = vectors[:50] + rng.normal(0, 0.05, (50, 64))
    df = spark.createDataFrame(
        table((i, vector, 1) for i, vector in enumerate(vectors.astype(np.float32)))
    )
    duplicates_df = embedding_dedup.near_duplicates(
        df, EmbeddingSettings(block_size=16, tile_rows=500)
    ).filter("NOT kept")
    assert values(duplicates_df, "vec_id", "n_links", "component_id") == [
        (2950 + i, 1, i) for i in range(50)
    ]
    assert input_counts["_screened"] > 4 * 3000 and input_counts["_verified"] <= 4 * 100


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1e200, 0.0], 1),
        (2, [1e-200, 0.0], 1),
        (2, [1e-200, 0.0], 1),
        (3, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], 2),
        (None, [1.0, 0.0], 1),
    ]
    input_df = add_conflicting_columns(
        spark.createDataFrame(table(rows, pa.float64())), "kept", "group", "vector"
    )
    actual = to_records(embedding_dedup.near_duplicates(input_df, within=["label"]))
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 6, *range(10, 22), None)
    ]
    expected_cluster = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)]
    assert (
        values(actual, "vec_id", "n_links", "component_id", "kept")
        == expected_cluster + expected_singletons
    )
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input(spark, tmp_path):
    assert (
        queries.near_duplicate_embeddings(
            spark, write_tables(tmp_path, embeddings=table([]))
        ).collect()
        == []
    )

"""Connected components of a graph given as an edge list."""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from touchline.llm.stages import salted_join, stage

# Merging more edges per task reduces the number of iterations.
LINKS_PER_TASK = 500_000
_BATCHES_PER_CHUNK = 100


def connected_components(links: DataFrame) -> DataFrame:
    """Return `(id, component)` for each non-root node, where `component` is the root: its component's smallest ID.

    `links` is an edge list with two integer columns. Duplicates are allowed; self-loops and edges with a null
    endpoint are ignored. Each iteration reconnects every edge to the smallest neighbour of its lower endpoint,
    then merges edges within each partition in bounded chunks. These are the large-star and small-star
    steps of Kiveris et al. (2014), and even a path graph converges in a logarithmic number of iterations.
    """
    edges_df = (
        links.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("bigint(greatest(a, b)) a", "bigint(least(a, b)) b")
    )
    edges_df = stage(edges_df)
    num_partitions = max(math.ceil(edges_df.count() / LINKS_PER_TASK), 1)
    stars_df = _merge_local_components(edges_df, num_partitions)
    while not _is_star_forest(stars_df):
        min_neighbours_df = stars_df.groupBy(col("id").alias("via")).agg(
            F.min("component").alias("lowest")
        )
        joined_df = salted_join(
            stars_df.toDF("id", "via"), min_neighbours_df, "via", "id", "left"
        )
        stars_df = _merge_local_components(
            joined_df.select("id", coalesce("lowest", "via")), num_partitions
        )
    return stars_df


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return `labels` updated with the edges from `left` to `right`. A label is its component's smallest index."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _merge_local_components(edges_df: DataFrame, num_partitions: int) -> DataFrame:
    partitioned_df = (
        edges_df.toDF("a", "b")
        .hint("rebalance", "a")
        .coalesce(num_partitions)
        .sortWithinPartitions("a")
    )
    return stage(
        partitioned_df.mapInArrow(_compute_local_stars, "id long, component long")
    )


def _compute_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        ids, endpoint_indices = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        components = ids[
            merge_labels(np.arange(len(ids)), *np.split(endpoint_indices, 2))
        ]
        non_root_mask = components != ids
        yield pa.record_batch(
            {"id": ids[non_root_mask], "component": components[non_root_mask]}
        )


def _is_star_forest(stars_df: DataFrame) -> bool:
    """Check that every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints_df = stars_df.selectExpr(
        "stack(2, id, 1, component, 0) AS (node, points)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("sum(points) > min(points) AS open"))
        .filter("open")
        .count()
        == 0
    )

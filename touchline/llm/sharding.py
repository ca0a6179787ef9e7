"""Assign rows to shards of nearly equal byte size using a k-d tree over metadata columns.

Each node is split at the byte-weighted median of its widest dimension, so a shard holds rows with
similar metadata and readers can prune most shards. A node that covers an odd number of shards
is split at the corresponding quantile instead.

Numeric values are ordered as doubles, and other values by their hash. A dimension's width in a node is
normalized by its range over the whole table. Nulls and non-finite numbers sort first. Ties within a dimension
are broken by a hash of the row's group and then of its id, so the split stays even when a single value, or a
single duplicated row, dominates the table. A null or negative size counts as 0. A very long text is only hashed
and shuffled, but it can push its shard over the target by its own size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from touchline.llm.columns import array_literal, let, unique_column_name
from touchline.llm.stages import stage, with_duplicate_tiebreaker
from touchline.session import get_task_count

# Bounds the size of the tree, which has one split per shard and is the only data collected or broadcast.
MAX_SHARDS = 1 << 20

# The tiebreaker packs the group hash (high bits) and the id hash (low bits) into a number that is exact as a double.
_GROUP_BITS, _ID_BITS = 26, 26
_HISTOGRAM_BINS = 4096
# Fraction of a shard by which a split may shift to keep a group in one shard.
_GROUP_TOLERANCE = 0.01
_PRIME = 2**61 - 1


@dataclass
class _Search:
    """Search state for a node's median, which lies `wanted` bytes into the rows with values from `low` to `high`.

    Once the search is `pinned` to a single value, `low` and `high` bound the tiebreaker of the rows with that value,
    in multiples of `unit`. The unit is first one group, so that no group spans two bins, and then 1.
    """

    low: float
    high: float
    wanted: float
    pinned: float = math.nan
    unit: float = 1


class _Tree:
    """A k-d tree in which split `i` separates the shards below `i` from the rest.

    A point is a row's value in each dimension, followed by its tiebreaker. It goes to the upper child if its
    (value, tiebreaker) is greater than that of the split.
    """

    def __init__(self, shards: int):
        self.shards = shards
        self.depth = (shards - 1).bit_length()
        self.dimensions = [0] * shards
        self.values = [-math.inf] * shards
        self.ties = [0.0] * shards

    def value(self, point: Column, split: Column) -> Column:
        """Return the value of `point` in the dimension used by `split`."""
        return point[array_literal(self.dimensions, "int")[split]]

    def node(self, point: Column, depth: int) -> Column:
        """Return the half-open shard range of the node at `depth` that contains `point`."""

        def descend(node: Column, _: Column) -> Column:
            split = _midpoint(node)
            threshold = array(
                *(
                    array_literal(field, "double")[split]
                    for field in (self.values, self.ties)
                )
            )
            is_above = (
                array(self.value(point, split), element_at(point, -1)) > threshold
            )
            return (
                when(split == node[0], node)
                .when(is_above, array(split, node[1]))
                .otherwise(array(node[0], split))
            )

        return aggregate(
            array_repeat(lit(0), depth), array(lit(0), lit(self.shards)), descend
        )


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size: Column,
    shards: int | None = None,
    target_bytes: int | None = None,
    id_column: str = "doc_id",
    group_column: str = "text",
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous 0-based position in the shard in pseudo-random order.

    Pass either the number of `shards` or `target_bytes`, an upper bound on the mean shard size. A group
    whose rows match in all dimensions stays in one shard, unless a split falls inside it and it is larger
    than both the largest row and 1% of a shard. Small inputs may leave some shards empty.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either shards or target_bytes"
        )
    weight = greatest(size.cast("long"), lit(0))
    values = array(*(_to_numeric(df, name) for name in dimensions))
    bucket_col, offset_col, count_col, order_col, duplicate_col = (
        unique_column_name(df, prefix)
        for prefix in ("part", "before", "count", "order", "own")
    )

    def compute_split_inputs(
        source_df: DataFrame, row_id: Column
    ) -> tuple[DataFrame, DataFrame]:
        tiebreaker = shiftleft(
            _hash_bits(col(group_column), _GROUP_BITS), _ID_BITS
        ) + _hash_bits(row_id, _ID_BITS)
        source_df = source_df.withColumn(order_col, tiebreaker)
        return source_df, stage(
            source_df.select(order_col, weight.alias("weight"), values.alias("values"))
        )

    df, weighted_df = compute_split_inputs(df, col(id_column))
    bounds_expr = _min_max_bounds(col("values"), len(dimensions))
    total_bytes, max_row_bytes, ranges = weighted_df.agg(
        F.sum("weight"), F.max("weight"), bounds_expr
    ).first()
    shards = (
        max(math.ceil((total_bytes or 0) / target_bytes), 1)
        if shards is None
        else shards
    )
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"{shards} shards are not between 1 and {MAX_SHARDS}")
    tolerance_bytes = max(
        max_row_bytes or 0, _GROUP_TOLERANCE * (total_bytes or 0) / shards
    )
    hot_keys_df = stage(
        weighted_df.groupBy(order_col)
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") > tolerance_bytes)
    )
    if not hot_keys_df.isEmpty():
        df, weighted_df = compute_split_inputs(
            with_duplicate_tiebreaker(df, hot_keys_df.select(order_col), duplicate_col),
            struct(id_column, duplicate_col),
        )
    points_df = weighted_df.withColumn(
        "point", _to_point(col("values"), col(order_col), ranges)
    )
    tree = _build_tree(
        points_df, [_half_width(*bounds) for bounds in ranges], shards, tolerance_bytes
    )

    # Number the rows within each bucket of a shard, then add the row count of the preceding buckets.
    buckets_per_shard = math.ceil(4 * get_task_count(df.sparkSession) / shards)

    def get_bucket(point: Column) -> Column:
        return array(
            tree.node(point, tree.depth)[0], pmod(F.hash(point), lit(buckets_per_shard))
        )

    shard_window = Window.partitionBy(col(bucket_col)[0])
    bucket_counts_df = (
        points_df.select(get_bucket(col("point")).alias(bucket_col))
        .groupBy(bucket_col)
        .count()
    )
    offsets_df = bucket_counts_df.select(
        bucket_col,
        (F.sum("count").over(shard_window.orderBy(bucket_col)) - col("count")).alias(
            offset_col
        ),
        F.sum("count").over(shard_window).alias(count_col),
    )
    bucketed_df = df.withColumn(
        bucket_col, let(_to_point(values, col(order_col), ranges), get_bucket)
    )
    row_number = col(offset_col) + F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(order_col)
    )
    # Modular multiplication by a prime permutes the slots and spreads duplicate rows apart.
    slot = (row_number.cast("decimal(18)") * _PRIME % col(count_col)).cast("long")
    sharded_df = bucketed_df.join(
        broadcast(offsets_df), bucket_col, "left"
    ).withColumns({"shard": col(bucket_col)[0], "slot": slot})
    return sharded_df.drop(bucket_col, offset_col, count_col, order_col, duplicate_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard.

    Each task writes a range of slots, so a shard can be any size. Reading a shard's files in name order
    yields its rows in slot order.
    """
    partitioned_df = sharded_df.repartitionByRange(
        get_task_count(sharded_df.sparkSession), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _midpoint(node: Column) -> Column:
    return shiftright(node[0] + node[1], 1)


def _hash_bits(value: Column, bits: int) -> Column:
    return shiftrightunsigned(xxhash64(value), 64 - bits)


def _to_numeric(df: DataFrame, column_name: str) -> Column:
    value = col(column_name)
    if not isinstance(df.select(value).schema[0].dataType, NumericType):
        value = when(value.isNotNull(), _hash_bits(value, _GROUP_BITS))
    return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _min_max_bounds(values: Column, num_dimensions: int) -> Column:
    return array(
        *(array(F.min(values[i]), F.max(values[i])) for i in range(num_dimensions))
    )


def _half_width(low: float | None, high: float | None) -> float:
    """Return half the width of the range, which unlike the full width cannot overflow."""
    return (high or 0) / 2 - (low or 0) / 2


def _to_point(
    values: Column, tiebreaker: Column, ranges: Sequence[Sequence[float | None]]
) -> Column:
    """Build a point from a row's values and tiebreaker, placing nulls just below their dimension's minimum."""
    filled_values = (
        coalesce(values[i], lit(math.nextafter(low or 0, -math.inf)))
        for i, (low, _) in enumerate(ranges)
    )
    return array(*filled_values, tiebreaker.cast("double"))


def _build_tree(
    points_df: DataFrame,
    global_widths: Sequence[float],
    shards: int,
    tolerance_bytes: float,
) -> _Tree:
    """Build the k-d tree level by level, splitting all nodes at the same depth together."""
    tree = _Tree(shards)
    for depth in range(tree.depth):
        nodes_df = points_df.select(
            "weight", "point", tree.node(col("point"), depth).alias("node")
        )
        searches = {}
        node_stats_df = nodes_df.groupBy("node").agg(
            F.sum("weight"), _min_max_bounds(col("point"), len(global_widths))
        )
        for (start, end), weight, ranges in node_stats_df.collect():
            if (split := (start + end) // 2) > start and weight:
                widths = [
                    global_width and _half_width(*bounds) / global_width
                    for bounds, global_width in zip(ranges, global_widths)
                ]
                tree.dimensions[split] = widths.index(max(widths))
                searches[split] = _Search(
                    *ranges[tree.dimensions[split]],
                    weight * (split - start) / (end - start),
                )

        splits_df = nodes_df.withColumns(
            {"cut": _midpoint(col("node")), "tie": element_at("point", -1)}
        )
        values_df = splits_df.select(
            "weight", "cut", "tie", tree.value(col("point"), col("cut")).alias("value")
        )
        while searches:
            bins = _find_median_bins(values_df, searches, shards)
            searches = {}
            for split, low, high, min_tie, max_tie, target_weight, weight in bins:
                group_range = min_tie // 2**_ID_BITS, max_tie // 2**_ID_BITS
                if low < high:
                    searches[split] = _Search(low, high, target_weight)
                elif group_range[0] < group_range[1]:
                    searches[split] = _Search(
                        *group_range, target_weight, pinned=low, unit=2**_ID_BITS
                    )
                elif min_tie == max_tie or weight <= tolerance_bytes:
                    tree.values[split], tree.ties[split] = low, (
                        max_tie if 2 * target_weight >= weight else min_tie - 1
                    )
                else:
                    searches[split] = _Search(
                        min_tie, max_tie, target_weight, pinned=low
                    )
    return tree


def _find_median_bins(
    values_df: DataFrame, searches: dict[int, _Search], shards: int
) -> list[tuple]:
    """Narrow each search to one histogram bin, returning its split, value and tiebreaker ranges, `wanted` and weight."""
    search_states = [
        vars(searches.get(split, _Search(1, 0, 0))) for split in range(shards)
    ]
    search_columns = {
        name: array_literal([search[name] for search in search_states], "double")[
            col("cut")
        ]
        for name in search_states[0]
    }
    position_sql = "CASE WHEN isnan(pinned) THEN value WHEN value = pinned THEN floor(tie / unit) END AS at"
    positions_df = values_df.withColumns(search_columns).selectExpr("*", position_sql)
    bin_sql = f"""CASE WHEN (at BETWEEN low AND high) IS NOT TRUE THEN -1 WHEN at = high THEN {_HISTOGRAM_BINS + 1}
        ELSE nvl(floor(try_divide(at / 2 - low / 2, high / 2 - low / 2) * {_HISTOGRAM_BINS}), 0) END AS bin"""
    bound_aggs = [
        agg(name).alias(f"{agg.__name__}_{name}")
        for name in ("value", "tie")
        for agg in (F.min, F.max)
    ]
    bins_df = positions_df.groupBy("cut", expr(bin_sql)).agg(
        *bound_aggs, F.sum("weight").alias("weight")
    )
    in_range_weight = when(col("bin") >= 0, col("weight")).otherwise(0)
    preceding_weight = (
        F.sum(in_range_weight).over(Window.partitionBy("cut").orderBy("bin"))
        - in_range_weight
    )
    candidates_df = bins_df.select(
        "cut",
        *bins_df.columns[2:6],
        (search_columns["wanted"] - preceding_weight).alias("wanted"),
        in_range_weight.alias("weight"),
    )
    return candidates_df.filter("wanted > 0 AND wanted <= weight").collect()

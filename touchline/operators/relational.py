"""Skew-safe joins, deduplication and ordered group scans."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from touchline.session import get_task_count

GroupScan = Callable[[tuple, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

ROWS_PER_SALT = 20_000
MAX_SALTED_LEAGUES = 10_000


def first_per_key(rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key, ordered by the SQL expression `order_by`.

    Spark runs this as a window group limit: each map task emits one row per key, so a heavily
    duplicated key does not overload a single reduce task.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by}) AS _place"
    return rows.selectExpr("*", row_number_expr).where("_place = 1").drop("_place")


def latest_per_key(rows: DataFrame, *key: str) -> DataFrame:
    """Deduplicate by `key`, keeping the most recently ingested row."""
    return first_per_key(rows, key, "ingested_at DESC")


def compute_signed_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Diff two sets of distinct rows and return all rows of each changed `key`, with a `sign` column.

    `sign` is -1 for a deleted row, 1 for an inserted row, and 0 for an unchanged row of a changed key.
    """
    combined = (
        before.selectExpr("*", "-1 AS sign")
        .unionByName(after.selectExpr("*", "1 AS sign"))
        .repartition(*key)
    )
    net_changes = combined.groupBy(*before.columns).agg(expr("int(sum(sign)) AS sign"))
    flagged = net_changes.selectExpr(
        "*", f"any(sign <> 0) OVER (PARTITION BY {', '.join(key)}) AS _differs"
    )
    return flagged.where("_differs").drop("_differs")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    where: str | None = None,
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a `lookup` with few rows per key.

    `on` lists shared join keys, or maps columns of `rows` to columns of `lookup`; `where` is an
    additional SQL join condition. Lookups grow with the number of leagues, so there is no broadcast
    hint: Spark broadcasts the lookup if it measures it as small, and shuffles otherwise.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and nothing downstream relies on their partitioning. A lookup that was just grouped
    by the join key would prevent that. The redundant condition on a hash of the first key does not
    change the result, but forces the join to use its own partitioning.
    """
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    lookup_aliases = {name: f"_lookup_{name}" for name in join_keys.values()}
    conditions = [
        f"{left} = {lookup_aliases[right]}" for left, right in join_keys.items()
    ]
    left_key, right_key = next(iter(join_keys.items()))
    conditions.append(
        f"hash(string({left_key})) = hash(string({lookup_aliases[right_key]}))"
    )
    if where:
        conditions.append(f"({where})")
    joined = rows.join(
        lookup.withColumnsRenamed(lookup_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*lookup_aliases.values())


class LeagueSalts:
    """Salts joins on league so that large leagues are distributed across several tasks.

    A league gets one salt value per `ROWS_PER_SALT` rows. Salt counts are broadcast only for the `MAX_SALTED_LEAGUES`
    largest leagues; any other league holds less than 1 / `MAX_SALTED_LEAGUES` of the rows and gets a single salt.
    """

    def __init__(self, rows: DataFrame):
        salt_counts = (
            rows.groupBy("league")
            .agg(expr(f"ceil(count(*) / {ROWS_PER_SALT}) AS salts"))
            .where("salts > 1")
        )
        self._counts = broadcast(
            salt_counts.orderBy(desc("salts"), "league").limit(MAX_SALTED_LEAGUES)
        )

    def spread(self, rows: DataFrame, hash_column: str) -> DataFrame:
        """Add a deterministic `salt` column by hashing `hash_column`."""
        return self._with_salt(rows, f"pmod(xxhash64({hash_column}), nvl(salts, 1))")

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per `salt` value of its league."""
        return self._with_salt(lookup, "explode(sequence(0, nvl(salts, 1) - 1))")

    def _with_salt(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        return (
            rows.join(self._counts, "league", "left")
            .withColumn("salt", expr(salt_expr))
            .drop("salts")
        )


def where_given(rows: DataFrame, **wanted: object) -> DataFrame:
    """Apply an equality filter for each `column=value` argument, skipping values that are None."""
    return reduce(
        DataFrame.where,
        (col(name) == value for name, value in wanted.items() if value is not None),
        rows,
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames in `parts` by column name."""
    return reduce(DataFrame.unionByName, parts)


def distinct_leagues(*tables: DataFrame) -> DataFrame:
    """Return the distinct leagues across all `tables`."""
    return union_all(table.select("league") for table in tables).distinct()


def semi_join_leagues(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Filter `rows` to the leagues present in `table`."""
    return lookup_join(rows, distinct_leagues(table), ["league"], "inner")


def sum_by_league(*parts: DataFrame) -> DataFrame:
    """Union `parts` and sum every other column by league.

    Booleans count as 0 or 1, and null sums become 0. A union and one partial aggregate
    avoid the chain of outer joins that per-league counts would otherwise need.
    """
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
    value_columns = (name for name in combined.columns if name != "league")
    return combined.groupBy("league").agg(
        *(expr(f"coalesce(sum(CAST({c} AS bigint)), 0) AS {c}") for c in value_columns)
    )


def scan_groups(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    scan_fn: GroupScan,
    schema: str,
) -> DataFrame:
    """Call `scan_fn(key_values, batches)` for each group, streaming its rows sorted by `order_by`.

    Use this for recurrences that window functions cannot express. Unlike `applyInPandas`, it never
    holds a whole group in memory: Spark sorts and spills, and `scan_fn` keeps only its own state
    between Arrow batches. Key columns must not be null.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_slices = (
            keyed_slice
            for batch in batches
            for keyed_slice in _split_batch_by_key(batch, key)
        )
        for key_values, group in groupby(keyed_slices, key=itemgetter(0)):
            yield from scan_fn(key_values, map(itemgetter(1), group))

    partitioned = rows.repartition(get_task_count(rows.sparkSession), *key)
    return partitioned.sortWithinPartitions(*key, *order_by).mapInArrow(
        scan_partition, schema
    )


def _split_batch_by_key(
    batch: pa.RecordBatch, key: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    if batch.num_rows == 0:
        return
    key_changed = reduce(
        pc.or_, (pc.not_equal(batch[name][1:], batch[name][:-1]) for name in key)
    )
    group_starts = np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1
    for start, end in pairwise([0, *group_starts.tolist(), batch.num_rows]):
        yield tuple(batch[name][start].as_py() for name in key), batch.slice(
            start, end - start
        )

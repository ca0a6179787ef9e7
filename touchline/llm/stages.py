"""Staging tables, joins and running aggregates that keep resource use bounded under key skew."""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from touchline.llm.columns import unique_column_name
from touchline.operators.relational import lookup_join
from touchline.session import materialize, get_task_count

MAX_HOT_KEYS = 10_000
IDS_PER_PIECE = 65_536
_ROWS_PER_SALT = 100
_COPIES_PER_CHUNK = 10_000
# Aggregates supported by `with_running_aggregate`, mapped to the SQL operator that merges two partial results.
_COMBINE_OPERATORS = {"sum": "+", "bit_xor": "^"}
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch table in the shared directory and have Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, which may be skewed on `key`, to a `lookup_df` with few rows per key.

    Each hot key is salted with a hash of `salt_by`, and more frequent keys are spread over more tasks.
    Only the `MAX_HOT_KEYS` most frequent keys are broadcast; any other key holds less than
    1 / `MAX_HOT_KEYS` of the rows. `rows` is read twice.
    """
    salt_count_col = unique_column_name(rows, "salts")
    salt_col = unique_column_name(rows, "salt")
    salt_counts_df = rows.groupBy(key).agg(
        ceil(F.count("*") / _ROWS_PER_SALT).alias(salt_count_col)
    )
    hot_keys_df = broadcast(
        salt_counts_df.filter(col(salt_count_col) > 1)
        .orderBy(desc(salt_count_col), key)
        .limit(MAX_HOT_KEYS)
    )
    num_tasks = get_task_count(rows.sparkSession)
    num_salts = when(col(key).isNull(), num_tasks).otherwise(
        least(coalesce(salt_count_col, lit(1)), lit(num_tasks))
    )

    salted_df = rows.join(hot_keys_df, key, "left").withColumn(
        salt_col, pmod(xxhash64(salt_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop(salt_count_col)
        .join(replicated_df.drop(salt_count_col), [key, salt_col], how)
        .drop(salt_col)
    )


def copies(rows: DataFrame, count: str, name: str, spread: bool = False) -> DataFrame:
    """Replicate each row `count` times, adding a 0-based copy index in column `name`.

    Copies are generated in chunks to limit the size of the exploded arrays. With `spread`, the chunks are
    repartitioned across tasks first.
    """
    start_col = unique_column_name(rows, "first")
    chunk_starts = when(
        col(count) > 0, sequence(lit(0), col(count) - 1, lit(_COPIES_PER_CHUNK))
    )
    chunks_df = rows.withColumn(start_col, explode(chunk_starts))
    chunks_df = (
        chunks_df.repartition(get_task_count(rows.sparkSession))
        if spread
        else chunks_df
    )
    copy_indices = sequence(
        start_col, least(col(start_col) + _COPIES_PER_CHUNK, col(count)) - 1
    )
    return chunks_df.withColumn(name, explode(copy_indices)).drop(start_col)


def with_duplicate_tiebreaker(
    rows: DataFrame, duplicate_keys_df: DataFrame, name: str
) -> DataFrame:
    """Add column `name`: a distinct hash for each row whose key is in the single-column `duplicate_keys_df`, else null.

    Identical rows are collapsed to a count before the shuffle, then re-expanded with a copy index. This keeps the
    hashes independent of partitioning and stops a heavily duplicated row from skewing one task.
    """
    matched_df, unmatched_df = (
        lookup_join(rows, duplicate_keys_df, duplicate_keys_df.columns, how)
        for how in ("semi", "anti")
    )
    hashed_df = matched_df.select(struct("*").alias("row")).withColumn(
        "digest", sha2(to_json("row", _LOSSLESS_JSON_OPTIONS), 256)
    )
    counts_df = hashed_df.groupBy("digest").agg(
        first("row").alias("row"), F.count("*").alias("count")
    )
    replicated_df = copies(counts_df, "count", "number", spread=True)
    disambiguated_df = stage(
        replicated_df.select("row.*", xxhash64("digest", "number").alias(name))
    )
    return unmatched_df.withColumn(name, lit(None).cast("long")).union(disambiguated_df)


def with_running_aggregate(
    rows: DataFrame,
    key: Sequence[str],
    block: str,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    how: str = "sum",
) -> DataFrame:
    """Add the running `sum` or `bit_xor` of integer `values` within each `key`, ordered by `block` and `order_by`.

    Blocks are scanned in parallel, and only their totals (one row per block) are shuffled to a single task per key.
    The key and block columns must not be null.
    """
    block_keys = [*key, block]
    offset_cols = {name: unique_column_name(rows, f"before_{name}") for name in values}
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = rows.groupBy(*block_keys).agg(
        *(call_function(how, value).alias(name) for name, value in values.items())
    )
    offsets_df = totals_df.select(
        *block_keys,
        *(
            expr(f"{how}({name})").over(preceding_window).alias(offset_cols[name])
            for name in values
        ),
    )
    joined_df = rows.join(offsets_df.dropna(), block_keys, "left")
    partial_df = joined_df.withColumns(
        {
            name: call_function(how, value).over(block_window)
            for name, value in values.items()
        }
    )
    running_totals = {
        name: expr(f"{name} {_COMBINE_OPERATORS[how]} coalesce({offset_cols[name]}, 0)")
        for name in values
    }
    return partial_df.withColumns(running_totals).drop(*offset_cols.values())


def compute_id_digests(rows: DataFrame, key: str, id_column: str) -> DataFrame:
    """Compute the `sha256` of each `key`'s integer ids, sorted ascending and joined by commas.

    Ids are concatenated in parallel, in chunks that each cover a bounded id range. Hashing is sequential, so a key's
    chunks are then streamed through a single task, which holds one batch in memory at a time.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["key"], batch["ids"].to_pylist())
        )
        for digests in batched(
            (
                (key_value, _sha256(key_chunks))
                for key_value, key_chunks in groupby(chunks, itemgetter(0))
            ),
            10_000,
        ):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*digests)], [key, "sha256"]
            )

    ids_df = rows.select(col(key).alias("key"), col(id_column).alias("id"))
    chunks_df = ids_df.groupBy("key", expr(f"id div {IDS_PER_PIECE} AS piece"))
    chunks_df = chunks_df.agg(
        expr(
            "array_join(CAST(sort_array(collect_list(id)) AS array<string>), ',') AS ids"
        )
    )
    sorted_df = chunks_df.repartition("key").sortWithinPartitions("key", "piece")
    return sorted_df.mapInArrow(
        hash_partition,
        f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string",
    )


def _sha256(chunks: Iterator[tuple[object, str]]) -> str:
    hasher = hashlib.sha256()
    for index, (_, ids) in enumerate(chunks):
        hasher.update(f",{ids}".encode() if index else ids.encode())
    return hasher.hexdigest()

"""Resample sources to target mixture weights using Poisson replication.

Each source gets a sampling rate: above 1 to upsample it and below 1 to downsample it. Each row is
repeated a Poisson-distributed number of times with that rate as the mean, so every source meets
its target in expectation.

A null source is treated as its own source. Null or negative sizes count as 0. Sources with zero size
or without a positive, finite weight are dropped, and weights of sources with no rows are ignored.
Sampling is deterministic given the seed and identity columns, and duplicate rows are still sampled independently.
Very long texts only add the cost of hashing and copying them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    element_at,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm.columns import let, cumulative_sum, uniform, unique_column_name
from touchline.llm.stages import copies, salted_join, stage, with_duplicate_tiebreaker

MAX_BROADCAST_NUMBERS = 1_000_000


def source_sizes(rows: DataFrame, size: Column, source: str = "source") -> DataFrame:
    """Return `(source, size)` with each source's total in the unit of `size`, such as bytes, tokens or rows."""
    row_size = greatest(size.cast("double"), lit(0.0))
    return stage(
        rows.groupBy(col(source).alias("source")).agg(F.sum(row_size).alias("size"))
    )


def temperature_scaled_weights(sizes: DataFrame, temperature: float) -> DataFrame:
    """Return `(source, weight)` with weight = size ** (1 / temperature).

    A temperature of 1 preserves the source proportions, and higher values make them more uniform.
    """
    return sizes.select("source", F.pow("size", 1 / temperature).alias("weight"))


def compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, epochs: float = 1.0
) -> DataFrame:
    """Return `(source, rate)` for a mixture with the given `(source, weight)` shares and `epochs` times the corpus size.

    Weights need not sum to 1, and multiple weights for the same source are summed.
    """
    combined_df = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = stage(
        combined_df.groupBy("source").agg(
            F.sum("size").alias("size"), F.sum("weight").alias("weight")
        )
    )
    is_valid = expr("size > 0 AND weight > 0 AND weight < double('inf')")
    total_size, total_weight = sources.agg(
        F.sum("size"), F.sum(when(is_valid, col("weight").cast("double")))
    ).first()
    size_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    return sources.filter(is_valid).select(
        "source", (col("weight") * size_per_weight / col("size")).alias("rate")
    )


def replicate(
    rows: DataFrame,
    rates: DataFrame,
    source: str = "source",
    identity_columns: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
    names: tuple[str, str] = ("copy", "shuffle_key"),
) -> DataFrame:
    """Repeat each row a Poisson-distributed number of times and sort the result by a pseudo-random key.

    `names` gives the output column names for the zero-based copy index and the sort key.

    The per-source CDFs are broadcast if they hold at most `MAX_BROADCAST_NUMBERS` values in total.
    Otherwise a salted join spreads large sources over many tasks.
    """
    join_key, distribution_col, tiebreaker_col, count_col, hash_col = (
        unique_column_name(rows, prefix)
        for prefix in ("source", "law", "own", "count", "hash")
    )
    distributions = stage(
        rates.filter("rate > 0").select(
            array("source").alias(join_key),
            _poisson_cdf(col("rate")).alias(distribution_col),
        )
    )
    (num_cdf_values,) = distributions.agg(
        F.sum(F.size(col(distribution_col)["cdf"]))
    ).first()
    keyed_df = rows.withColumns(
        {join_key: array(source), hash_col: xxhash64(lit(seed), *identity_columns)}
    )
    duplicate_hashes = stage(
        keyed_df.groupBy(hash_col).count().filter("count > 1").select(hash_col)
    )
    if not duplicate_hashes.isEmpty():
        keyed_df = (
            with_duplicate_tiebreaker(keyed_df, duplicate_hashes, tiebreaker_col)
            .withColumn(hash_col, coalesce(tiebreaker_col, hash_col))
            .drop(tiebreaker_col)
        )
    if (num_cdf_values or 0) <= MAX_BROADCAST_NUMBERS:
        joined_df = keyed_df.join(broadcast(distributions), join_key)
    else:
        joined_df = salted_join(keyed_df, distributions, join_key, hash_col)

    copy_col, sort_col = names
    replicated_df = copies(
        joined_df.withColumn(
            count_col, _inverse_cdf(col(distribution_col), uniform(hash_col))
        ),
        count_col,
        copy_col,
    )
    return (
        replicated_df.withColumn(sort_col, xxhash64(hash_col, copy_col))
        .drop(join_key, distribution_col, count_col, hash_col)
        .orderBy(sort_col)
    )


def _poisson_cdf(rate: Column) -> Column:
    """Return a truncated Poisson CDF as a `(least, cdf)` struct, where `cdf` starts at the count `least`.

    The truncated tails have less probability mass than a uniform draw can resolve. Probabilities are
    computed relative to that of `least` to avoid underflow at large rates.
    """
    half_width = 9 * sqrt(rate)
    min_count = greatest(floor(rate - half_width), lit(0))
    max_count = ceil(rate + half_width) + 20
    log_ratios = transform(
        sequence(min_count, max_count),
        lambda k: when(k > min_count, log(rate / k)).otherwise(0.0),
    )
    unnormalized_cdf = cumulative_sum(
        transform(cumulative_sum(log_ratios), lambda log_mass: exp(log_mass))
    )
    cdf = let(
        unnormalized_cdf,
        lambda sums: transform(sums, lambda mass: mass / element_at(sums, -1)),
    )
    return struct(min_count.alias("least"), cdf.alias("cdf"))


def _inverse_cdf(law: Column, uniform_draw: Column) -> Column:
    return law["least"] + F.size(
        F.filter(law["cdf"], lambda mass: mass <= uniform_draw)
    )

"""Bloom-filtered semi join for a small key set against a large table that is not clustered by those keys.

Spark only injects a runtime Bloom filter given a selective predicate and keys small enough to broadcast, and
exposes no function to build one. This module implements a blocked Bloom filter (Putze, Sanders and Singler, 2007)
in SQL: each key sets a few bits of one 64-bit word. It only prunes rows before the shuffle, so the result is exact.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, expr

# Two keys per word gives a false positive rate of about 1 in 3,000.
KEYS_PER_WORD = 2
# The filter is sent to every task, so cap it at 16 MiB. Additional keys only raise the false positive rate.
MAX_WORDS = 1 << 21

_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in range(0, 36, 6)
)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the `rows` that match `keys` on all of its columns. Key types must be the same on both sides.

    `keys` is read three times.
    """
    return (
        candidates(rows, keys)
        .join(keys, keys.columns, "semi")
        .selectExpr(*rows.columns)
    )


def candidates(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `rows` without shuffling them, returning the `semi_join` matches plus a few false positives."""
    num_words = min(math.ceil((keys.count() + 1) / KEYS_PER_WORD), MAX_WORDS)
    word_index_sql = f"int(shiftrightunsigned(_hash, 36) % {num_words})"

    def with_key_hash(df: DataFrame) -> DataFrame:
        # Wrapping the hash in a generator stops Spark from recomputing it for every bit.
        return df.selectExpr(
            "*", f"explode(array(xxhash64({', '.join(keys.columns)}))) AS _hash"
        )

    zero_words = keys.sparkSession.range(num_words, numPartitions=1).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        zero_words.union(with_key_hash(keys).selectExpr(word_index_sql, _BIT_MASK_SQL))
        .groupBy("word")
        .agg(expr("bit_or(bits) AS bits"))
    )
    bloom_filter = words.agg(
        expr("sort_array(collect_list(struct(word, bits))).bits")
    ).scalar()
    return (
        with_key_hash(rows)
        .filter(
            bitwise_not(bloom_filter[expr(word_index_sql)]).bitwiseAND(
                expr(_BIT_MASK_SQL)
            )
            == 0
        )
        .drop("_hash")
    )

"""Data skipping: predicates that let a scan skip Parquet row groups containing none of a small set of keys.

A join scans the whole of the other table, because Spark pushes only literal values down to Parquet. So the values of
each key column are collected into an IN filter, if there are few enough. Parquet checks them against each row group's
min/max statistics, dictionary and Bloom filter. The join is still required, as the predicate can match other rows too.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType, StringType

from touchline.session import run_concurrently

# Key columns with more distinct values than this are omitted from the predicate.
MAX_IN_FILTER_VALUES = 2_000
# Row group size limits, which bound how much a scan reads for a single key.
ROW_GROUP_BYTES = 16 << 20
ROW_GROUP_ROWS = 100_000
# Each Bloom filter is probed for every IN value, so false positives must be very rare. Costs about five bytes per value.
_FALSE_POSITIVE_RATE = 1e-6
# The writer keeps the smallest sufficient Bloom filter out of this many candidate sizes, halving from 1 MiB.
_NUM_BLOOM_FILTER_CANDIDATES = 9


def get_parquet_write_options(key_columns: Sequence[str]) -> dict[str, object]:
    """Return Parquet write options for small row groups with a Bloom filter on each key column."""
    bloom_options = {
        "enabled": True,
        "fpp": _FALSE_POSITIVE_RATE,
        "candidates.number": _NUM_BLOOM_FILTER_CANDIDATES,
    }
    return {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        "parquet.bloom.filter.adaptive.enabled": True,
        **{
            f"parquet.bloom.filter.{option}#{name}": value
            for option, value in bloom_options.items()
            for name in key_columns
        },
    }


def build_key_filter(keys_df: DataFrame) -> Column:
    """Build a predicate that keeps every row matching a key. `keys_df` is read once per column, so materialize it first."""

    def build_in_filter(name: str) -> Column:
        values = (
            keys_df.select(name)
            .dropna()
            .distinct()
            .limit(MAX_IN_FILTER_VALUES + 1)
            .toArrow()[name]
        )
        return (
            col(name).isin(values.to_pylist())
            if len(values) <= MAX_IN_FILTER_VALUES
            else lit(True)
        )

    filterable_columns = (
        field.name
        for field in keys_df.schema
        if isinstance(field.dataType, IntegralType | StringType)
    )
    return reduce(
        and_,
        run_concurrently(
            keys_df.sparkSession,
            *(partial(build_in_filter, name) for name in filterable_columns),
        ),
        lit(True),
    )

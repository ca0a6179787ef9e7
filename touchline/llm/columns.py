"""Column expressions shared by the corpus operators."""

import struct
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    exp,
    flatten,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)

_CHUNK_SIZE = 256
_STRUCT_CODES = {"int": "i", "long": "q", "double": "d"}


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to `df` as a column, evaluating the struct once per row."""
    name = unique_column_name(df, "record")
    return flatten_struct(df.withColumn(name, struct_col), name)


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace the struct column `name` with one top-level column per field."""
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a higher-order function."""
    return transform(array(value), lambda x: body(x))[0]


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an int, long or double array literal with one bulk JVM transfer; `lit` makes a call per element."""
    gateway = SparkSession.active().sparkContext._gateway
    packed = struct.pack(f">{len(values)}{_STRUCT_CODES[element_type]}", *values)
    java_array = gateway.new_array(getattr(gateway.jvm, element_type), len(values))
    getattr(
        gateway.jvm.java.nio.ByteBuffer.wrap(packed), f"as{element_type.title()}Buffer"
    )().get(java_array)
    return lit(java_array)


def cumulative_sum(values: Column) -> Column:
    """Return the cumulative sums of a numeric array, as doubles.

    `aggregate` copies its accumulator at each step, so long arrays are summed in chunks.
    """

    def prefix_sums(initial: Column, items: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_chunks(items: Column) -> Column:
        chunk_starts = sequence(lit(1), size(items) + 1, lit(_CHUNK_SIZE))
        return transform(chunk_starts, lambda start: F.slice(items, start, _CHUNK_SIZE))

    def accumulate_chunks(chunks: Column) -> Column:
        chunk_totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0.0), lambda acc, x: acc + x)
        )
        return let(
            prefix_sums(lit(0.0), chunk_totals),
            lambda offsets: transform(
                chunks,
                lambda chunk, i: F.slice(
                    prefix_sums(offsets[i], chunk), 2, _CHUNK_SIZE
                ),
            ),
        )

    return flatten(let(let(values, split_into_chunks), accumulate_chunks))


def uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a uniform value in [0, 1) that is deterministic across retries and partitionings."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + exp(-margin))

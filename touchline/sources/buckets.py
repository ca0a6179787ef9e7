"""Read and write bucketed Parquet folders, which can be joined on their bucket key without a shuffle.

Spark gets bucketing metadata only from its catalog, so a folder is temporarily registered as an external table while
it is written or opened. Dropping that table does not delete the files.

Spark's bucket pruning supports only single-column keys. It can, however, prune by file name, which ends in the bucket ID.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from touchline.sources import skipping

_BUCKET_OF_FILE = (
    "int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]', 1)) AS _bucket"
)


def write_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    key_columns: Sequence[str],
    num_buckets: int,
) -> None:
    """Write to the new folder `path`, bucketed and sorted by `key_columns`, with Bloom filters on those columns."""
    writer = writer.options(**skipping.get_parquet_write_options(key_columns))
    with _temporary_catalog_table(spark) as table_name:
        writer.bucketBy(num_buckets, *key_columns).sortBy(*key_columns).saveAsTable(
            table_name, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession,
    schema: str,
    path: str,
    key_columns: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a folder written by `write_bucketed` with the same `key_columns` and `num_buckets`, adding `_bucket`."""
    with _temporary_catalog_table(spark) as table_name:
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = (
            f"CLUSTERED BY ({', '.join(key_columns)}) INTO {num_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
        )
        return spark.table(table_name).selectExpr("*", _BUCKET_OF_FILE)


def bucket_pruning_filter(keys_df: DataFrame, num_buckets: int) -> Column:
    """Build a predicate that limits a `read_bucketed` scan to the files of the buckets that the keys hash to."""
    bucket_ids = (
        keys_df.select(pmod(F.hash(*keys_df.columns), lit(num_buckets)))
        .distinct()
        .collect()
    )
    if len(bucket_ids) in (0, num_buckets):
        return lit(bool(bucket_ids))
    return expr(
        f"_bucket IN ({', '.join(str(bucket_id) for (bucket_id,) in bucket_ids)})"
    )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"touchline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

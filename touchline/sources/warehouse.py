"""Merge-on-read Parquet tables that stay readable during writes.

Plain Parquet has no merge, and an overwrite deletes the existing data first. Each write therefore goes to
a new numbered folder, `<output>/<layer>/<table>/<number>-<mode>`, and is committed once Spark writes
its `_SUCCESS` marker. A table consists of its latest `replace` folder plus the later `append` and
`upsert` folders, so a daily load writes only that day's rows. When these accumulate, the most recent
are compacted into one `merge` folder, along with any older ones that are not much larger. This size-tiered
compaction rewrites a row only after a comparable amount of newer data has arrived, so small changes never rewrite
a large table. Each table must have a single writer. Nothing is deleted unless `remove_superseded` is called.

All folders of a bucketed table since its last `replace` share a bucket count, stored as a folder name suffix.
Spark can therefore use bucketed joins and shuffle only the changed or requested keys.
Lookups in large tables also prune buckets and skip row groups that cannot contain the requested keys.
"""

import math
import re
from collections.abc import Callable, Hashable
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from touchline.operators import bloom
from touchline.operators.relational import first_per_key, lookup_join, union_all
from touchline.session import materialize, get_task_count
from touchline.sources import buckets, csv_files, filesystem, skipping
from touchline.sources.tables import Table

# Compact after this many appends and upserts to keep read plans simple.
MAX_PARTIAL_WRITES = 8
# Include an older write in a compaction if it is at most this many times the total size of all newer writes.
MERGE_RATIO = 2
# A full rewrite uses one bucket per task, or more if the buckets would exceed this size.
BUCKET_BYTES = 256 << 20
# Below this many changed bytes per bucket, use a shuffled hash join on the changed keys to avoid sorting the table.
MAX_HASHED_BYTES = 16 << 20
# Up to this table size, a full scan is faster than the extra jobs needed to build data-skipping filters.
MAX_SCANNED_BYTES = 1 << 30

_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-([a-z]+)(?:-(\d+))?(?:\.(\d+)buckets)?")


class TableNotFoundError(LookupError):
    """Raised when a table is in neither the output folder nor the input folder."""


class _TableWrite(NamedTuple):
    number: int
    mode: str
    path: str
    # Sequence number of the oldest write that this one supersedes.
    covers_from: int
    buckets: int

    @property
    def replaces_keys(self) -> bool:
        return self.mode in ("upsert", "merge")


def _read_parquet(
    spark: SparkSession, schema: StructType | str | None, *paths: str
) -> DataFrame:
    return (spark.read.schema(schema) if schema else spark.read).parquet(*paths)


def _cast_key_columns(table: Table, rows: DataFrame) -> DataFrame:
    """Cast the key columns to their declared types, since the bucket hash depends on the type."""
    return rows.withColumns(
        {name: col(name).cast(table.types[name]) for name in table.key}
    )


class _InputFolder(NamedTuple):
    spark: SparkSession
    folder: str

    def exists(self, table: Table) -> bool:
        return self._find(table) is not None

    def size(self, table: Table) -> int:
        return filesystem.size(self.spark, path) if (path := self._find(table)) else 0

    def version(self, table: Table) -> Hashable:
        return (path := self._find(table)) and filesystem.get_file_signature(
            self.spark, path
        )

    def read(self, table: Table, missing_ok: bool) -> DataFrame:
        path = self._find(table)
        if path is None and missing_ok:
            return self.spark.createDataFrame([], table.schema).filter("false")
        if path is None:
            raise TableNotFoundError(
                f"table {table.name} has not been written and is not in {self.folder}"
            )
        if path.endswith(".csv"):
            return csv_files.read_table(self.spark, path, table)
        return _read_parquet(self.spark, table.schema, path)

    def _find(self, table: Table) -> str | None:
        paths = (
            f"{self.folder}/{table.name}.{extension}"
            for extension in ("parquet", "csv")
        )
        return next(
            (path for path in paths if filesystem.exists(self.spark, path)), None
        )


class Warehouse:
    """Reads and writes the tables of a deployment.

    A table is read from `output_dir` once a job has written it, and otherwise from the read-only `source`.
    The source is another warehouse or a folder of `<table>.parquet`; manually maintained tables
    may be `<table>.csv` with a header. Without `output_dir`, the warehouse is read-only.
    If `tidy` is set, streaming queries call `remove_superseded` after every micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: "Source",
        output_dir: str | None = None,
        tidy: bool = False,
    ):
        self.spark = spark
        self.source = (
            source
            if isinstance(source, Warehouse)
            else _InputFolder(spark, str(source))
        )
        self.output_dir = output_dir and str(output_dir)
        self.tidy = tidy
        self._own_folders: dict[str, Table] = {}
        self._scans: dict[Table, dict[_TableWrite, DataFrame]] = {}
        # Committed writes are immutable, so cache their sizes to avoid listing files on every batch.
        self._size_of = lru_cache(1024)(
            lambda write: filesystem.size(spark, write.path)
        )

    def exists(self, table: Table) -> bool:
        """Return whether `table` has been written or exists in the source."""
        return bool(self._current_writes(table)) or self.source.exists(table)

    def size(self, table: Table) -> int:
        """Return the total size in bytes of the table's current files."""
        writes = self._current_writes(table)
        return sum(map(self._size_of, writes)) if writes else self.source.size(table)

    def version(self, table: Table) -> Hashable:
        """Return a token that changes when `table` is written or its source files change. Reads only metadata."""
        return self.newest_folder(table) or self.source.version(table)

    def read(self, table: Table, missing_ok: bool = False) -> DataFrame:
        """Return a snapshot of `table`; later writes do not affect the returned DataFrame."""
        writes = self._current_writes(table)
        return (
            self._combine(table, writes)
            if writes
            else self.source.read(table, missing_ok)
        )

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows of `table` whose key is in `keys`, or an empty DataFrame if the table does not exist.

        Non-matching rows are not shuffled: bucketed tables use a bucketed join, and others a Bloom filter on the keys.
        """
        writes, keys = self._current_writes(table), _cast_key_columns(
            table, keys
        ).selectExpr(*table.key)
        if writes and writes[0].buckets:
            predicate = lit(True)
            if self._is_large(writes):
                keys = materialize(keys.distinct())
                predicate = buckets.bucket_pruning_filter(
                    keys, writes[0].buckets
                ) & skipping.build_key_filter(keys)
            # The generator acts as an optimizer barrier. Without it, Spark would shuffle the table if the keys had
            # their own partitioning, or a constant column that gets folded out of the join condition.
            keys = keys.selectExpr("inline(array(struct(*)))")
            return self._newest(
                table,
                writes,
                lambda rows: rows.filter(predicate).join(keys, list(table.key), "semi"),
            )
        if not writes and isinstance(self.source, Warehouse):
            return self.source.lookup(table, keys)
        rows = self.read(table, missing_ok=True)
        return bloom.semi_join(rows, keys) if self.exists(table) else rows

    def read_for_leagues(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read `table` for the leagues in `rows`, or return an empty DataFrame if the table does not exist.

        Buckets are sorted by league first, so scans of large tables skip the row groups of other leagues.
        Pruning is best-effort: the result may still include other leagues.
        """
        stored_df = self.read(table, missing_ok=True)
        if not self._is_large(self._current_writes(table)):
            return stored_df
        return stored_df.filter(skipping.build_key_filter(rows.select("league")))

    def unmatched(self, table: Table, other: Table) -> DataFrame:
        """Anti-join `table` with `other` on their keys. Both tables must have been written.

        Writes are joined one at a time because a union would be shuffled. Equal bucket counts avoid any shuffle.
        """

        def filter_unmatched(rows: DataFrame) -> DataFrame:
            rows = rows.withColumn("_held", lit(False))
            for write in self._current_writes(other):
                keys = (
                    self._rows_of(other, write)
                    .groupBy(*other.key)
                    .agg(expr("any(_removed IS NOT TRUE)"))
                )
                rows = rows.join(
                    keys.toDF(*table.key, "_holds"), list(table.key), "left"
                )
                rows = rows.withColumn("_held", coalesce("_holds", "_held")).drop(
                    "_holds"
                )
            return rows.filter("NOT _held")

        return self._newest(table, self._current_writes(table), filter_unmatched)

    def newest_folder(self, table: Table) -> str | None:
        """Return the folder of the latest committed write of `table`, or None if there is none."""
        return max((write.path for write in self._current_writes(table)), default=None)

    def read_payloads(self, table: Table) -> DataFrame:
        """Read a landing table of payloads into at least as many partitions as there are cores.

        Payloads compress so well that a few files can take minutes to parse. A table that
        already has enough files is not repartitioned.
        """
        rows = self.read(table)
        if len(rows.inputFiles()) >= self.spark.sparkContext.defaultParallelism:
            return rows
        return rows.repartition(get_task_count(self.spark), table.columns[0])

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the updated table."""
        path = self._write(table, rows, "replace")
        return (
            self.read(table)
            if table.schema
            else _read_parquet(self.spark, rows.schema, path)
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append `rows`, creating the table if needed, and return the updated table."""
        if self._current_writes(table):
            self._make_room(table)
            self._write(table, rows, "append")
            return self.read(table)
        stored_df = self.read(table, missing_ok=True)
        return self.replace(
            table, stored_df.unionByName(rows, allowMissingColumns=True)
        )

    def upsert(
        self, table: Table, rows: DataFrame, clear: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `rows` by key and return the updated table.

        Stored rows whose key is in `clear` are deleted even if no incoming row replaces them.
        """
        if not self.exists(table):
            return self.replace(table, rows)
        changes_df = rows.withColumn("_removed", lit(False))
        if clear is not None:
            tombstones_df = clear.selectExpr(*table.key, "true AS _removed")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if not self._current_writes(table):
            self.replace(table, self.read(table))
        self._make_room(table)
        self._write(table, changes_df, "upsert")
        return self.read(table)

    def merge_latest(
        self, table: Table, rows: DataFrame, time_col: str = "ingested_at"
    ) -> DataFrame:
        """Merge `rows` into the table, keeping the latest row per key by `time_col`. Ties go to the incoming row.

        `rows` must be unique by key. Late or duplicate deliveries never overwrite a newer row.
        """
        rows = rows.selectExpr(*table.columns)
        if self._current_writes(table):
            existing_df = self.lookup(table, rows).selectExpr(
                *table.key, f"{time_col} AS _stored_at"
            )
            return self.upsert(
                table,
                lookup_join(
                    rows, existing_df, table.key, "anti", f"_stored_at > {time_col}"
                ),
            )
        stored_df = self.read(table, missing_ok=True)
        union_df = stored_df.withColumn("_incoming", lit(False)).union(
            rows.withColumn("_incoming", lit(True))
        )
        latest_df = first_per_key(
            union_df, table.key, f"{time_col} DESC, _incoming DESC"
        )
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self._write(table, latest_df.drop("_incoming"), "replace", num_partitions)
        return self.read(table)

    def superseded(self, table: Table) -> list[str]:
        """Return the obsolete folders of `table`, needed only by readers of older snapshots."""
        current_writes = self._current_writes(table)
        older_writes = (
            write
            for write in self._all_writes(table)
            if current_writes and write < current_writes[-1]
        )
        return [write.path for write in older_writes if write not in current_writes]

    def remove_superseded(self) -> None:
        """Delete the `superseded` folders written by this instance. This invalidates DataFrames read earlier."""
        for table in set(self._own_folders.values()):
            for folder in self._own_folders.keys() & self.superseded(table):
                filesystem.remove_own_folder(self.spark, folder)
                del self._own_folders[folder]

    def _folder(self, table: Table) -> str:
        return f"{self.output_dir}/{table.layer}/{table.name}"

    def _all_writes(self, table: Table) -> list[_TableWrite]:
        writes = []
        for name in (
            filesystem.children(self.spark, self._folder(table))
            if self.output_dir
            else []
        ):
            if match := _FOLDER_NAME_PATTERN.fullmatch(name):
                number, mode, merged_from, num_buckets = match.groups()
                covers_from = 0 if mode == "replace" else int(merged_from or number)
                writes.append(
                    _TableWrite(
                        int(number),
                        mode,
                        f"{self._folder(table)}/{name}",
                        covers_from,
                        int(num_buckets or 0),
                    )
                )
        return writes

    def _current_writes(self, table: Table) -> list[_TableWrite]:
        """Return the committed writes that have not been superseded, oldest first."""
        current_writes = []
        for write in reversed(self._all_writes(table)):
            is_superseded = (
                current_writes and write.number >= current_writes[0].covers_from
            )
            if not is_superseded and filesystem.exists(
                self.spark, f"{write.path}/_SUCCESS"
            ):
                current_writes.insert(0, write)
        return current_writes

    def _is_large(self, writes: list[_TableWrite]) -> bool:
        return sum(map(self._size_of, writes)) > MAX_SCANNED_BYTES

    def _make_room(self, table: Table) -> None:
        """Compact the most recent writes if the table has more than `MAX_PARTIAL_WRITES`."""
        remaining = self._current_writes(table)
        if len(remaining) <= MAX_PARTIAL_WRITES:
            return
        sizes = {write: self._size_of(write) for write in remaining}
        to_compact = []
        while remaining and (
            len(to_compact) < 2
            or sizes[remaining[-1]] <= MERGE_RATIO * sum(map(sizes.get, to_compact))
        ):
            to_compact.insert(0, remaining.pop())
        rows = self._combine(table, to_compact)
        if remaining and table.key and any(write.replaces_keys for write in to_compact):
            tombstones_df = (
                self._replaced_keys(table, to_compact)
                .distinct()
                .selectExpr("*", "true AS _removed")
            )
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(
            table,
            rows,
            f"merge-{to_compact[0].covers_from}" if remaining else "replace",
        )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        mode: str,
        num_partitions: int | None = None,
    ) -> str:
        """Write `rows` to a new folder and return its path.

        Pass `num_partitions` if `rows` is already hash-partitioned by key. The rebalance is skipped
        when it is a multiple of the bucket count.
        """
        if self.output_dir is None:
            raise ValueError(
                f"cannot write {table.name}: this warehouse has no output folder"
            )
        number = 1 + max((write.number for write in self._all_writes(table)), default=0)
        path = f"{self._folder(table)}/{number:09d}-{mode}"
        num_buckets = self._bucket_count(table, mode)
        rows = _cast_key_columns(table, rows) if num_buckets else rows
        if num_buckets and (num_partitions is None or num_partitions % num_buckets):
            # Adaptive query execution splits a large bucket across several tasks, each writing one file.
            rows = rows.hint("rebalance", num_buckets, *table.key)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if num_buckets:
            path += f".{num_buckets}buckets"
            buckets.write_bucketed(
                self.spark,
                writer,
                filesystem.qualify_path(self.spark, path),
                table.key,
                num_buckets,
            )
        else:
            writer.partitionBy(*table.partitioned_by).parquet(path)
        self._own_folders[path] = table
        return path

    def _bucket_count(self, table: Table, mode: str) -> int:
        if not table.bucketed:
            return 0
        if mode != "replace":
            return self._current_writes(table)[0].buckets
        target_buckets = max(
            get_task_count(self.spark), math.ceil(self.size(table) / BUCKET_BYTES)
        )
        return min(
            target_buckets,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )

    def _combine(self, table: Table, writes: list[_TableWrite]) -> DataFrame:
        """Merge `writes` on read, dropping rows whose key is replaced by a later write.

        The base write is the largest, so it is only anti-joined with the keys changed by the deltas.
        """
        if not table.schema:
            return _read_parquet(self.spark, None, *(write.path for write in writes))
        base, *deltas = writes
        if not table.key or not any(write.replaces_keys for write in deltas):
            return self._newest(table, writes)
        changed_keys_df = self._replaced_keys(table, deltas)
        if sum(map(self._size_of, deltas)) < base.buckets * MAX_HASHED_BYTES:
            changed_keys_df = changed_keys_df.hint("shuffle_hash")
        unchanged_df = self._newest(
            table,
            [base],
            lambda rows: rows.join(changed_keys_df, list(table.key), "anti"),
        )
        return unchanged_df.union(self._newest(table, deltas))

    def _newest(
        self,
        table: Table,
        writes: list[_TableWrite],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Apply `filter_fn` to each write, union the results, and drop tombstones and rows replaced by later writes."""
        rows = union_all(filter_fn(self._rows_of(table, write)) for write in writes)
        if table.key and any(write.replaces_keys for write in writes[1:]):
            replaces_key = " AND ".join(
                f"{name} IS NOT NULL" for name in ("_removed", *table.key)
            )
            last_replaced_expr = f"max(IF({replaces_key}, _write, 0)) OVER (PARTITION BY {', '.join(table.key)}) AS _replaced"
            rows = rows.selectExpr("*", last_replaced_expr).filter(
                "_replaced <= _write"
            )
        if any(write.replaces_keys for write in writes):
            rows = rows.filter("_removed IS NOT TRUE")
        return rows.selectExpr(*table.columns)

    def _replaced_keys(self, table: Table, writes: list[_TableWrite]) -> DataFrame:
        """Return the keys that are upserted or deleted by any of `writes`."""
        changes_df = union_all(
            self._rows_of(table, write) for write in writes if write.replaces_keys
        )
        return changes_df.filter("_removed IS NOT NULL").selectExpr(*table.key)

    def _rows_of(self, table: Table, write: _TableWrite) -> DataFrame:
        """Read the rows and tombstones of a write. Writes are immutable, so the scan is reused until superseded."""
        scans = self._scans.get(table, {})
        if write not in scans:
            schema = f"{table.schema}, _removed boolean"
            path = filesystem.qualify_path(self.spark, write.path)
            if write.buckets:
                rows = buckets.read_bucketed(
                    self.spark, schema, path, table.key, write.buckets
                )
            else:
                rows = _read_parquet(self.spark, schema, path)
            scans = {
                old: scan
                for old, scan in scans.items()
                if not write.covers_from <= old.number < write.number
            }
            scans[write] = rows.withColumn("_write", lit(write.number))
            self._scans[table] = scans
        return scans[write]


# A table source: the path to a folder of input tables, or another warehouse.
Source = str | Warehouse

"""Cache of fitted models, keyed by a digest of all their inputs: training rows, seasons and settings.

A restarted job reuses the fits it already completed, as does a later run on unchanged history. Any change
to a row or a setting produces a different digest, so a cached fit is never stale.
"""

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnull

from touchline import __version__
from touchline.models import goals
from touchline.models.goals import GoalModelSettings
from touchline.models.trees import Booster
from touchline.session import materialize
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse

BOOSTERS = Table(
    "fits",
    "boosters",
    """features array<string>, classes array<string>, feature array<array<array<bigint>>>,
    cut array<array<array<double>>>, gain array<array<array<double>>>, leaf array<array<array<double>>>,
    digest string""",
)

# SQL aggregate that computes an order-independent checksum of a group of rows.
CHECKSUM_SQL = "sum(CAST(xxhash64(*) AS decimal(38, 0)))"


def compute_cache_key(*inputs: object) -> str:
    """Return a cache key derived from the `repr` of `inputs` and the library version."""
    return hashlib.sha256(repr((__version__, *inputs)).encode()).hexdigest()[:32]


class FitStore:
    """Thread-safe model cache in the output folder of `warehouse`. Caching is disabled if `warehouse` is None."""

    def __init__(self, warehouse: Warehouse | None):
        self._warehouse = warehouse
        self._locks: dict[Table, Lock] = {}

    def boosters(self, digests: Iterable[str]) -> dict[str, Booster]:
        """Return the cached booster with the most rounds for each of `digests`, omitting cache misses."""
        if self._warehouse is None or not self._warehouse.exists(BOOSTERS):
            return {}
        rows = (
            self._warehouse.read(BOOSTERS)
            .filter(col("digest").isin(list(digests)))
            .toArrow()
        )
        rows = rows.take(pc.sort_indices(pc.list_value_length(rows["leaf"])))
        keys = rows["digest"].to_pylist()
        models = rows.drop_columns("digest")
        return {
            key: Booster.from_table(models.slice(i, 1)) for i, key in enumerate(keys)
        }

    def add_boosters(self, boosters: Mapping[str, Booster]) -> None:
        """Append `boosters`, keyed by digest, to the cache, skipping any with zero rounds."""
        boosters = {key: booster for key, booster in boosters.items() if booster.rounds}
        if self._warehouse is None or not boosters:
            return
        rows = pa.concat_tables(b.to_table() for b in boosters.values()).append_column(
            "digest", [list(boosters)]
        )
        with self._locks.setdefault(BOOSTERS, Lock()):
            self._warehouse.append(
                BOOSTERS, self._warehouse.spark.createDataFrame(rows).coalesce(1)
            )

    def goal_models(
        self,
        matches: DataFrame,
        by: Sequence[str],
        candidates: Sequence[GoalModelSettings] = (GoalModelSettings(),),
        checkpoints: Sequence[int] | None = None,
    ) -> DataFrame:
        """Return the materialized result of `goals.fit`, reusing a cached fit for the same rows and arguments."""
        if self._warehouse is None:
            return materialize(goals.fit(matches, by, candidates, checkpoints))
        return self.table(
            "goal_models", goals.fit, matches, by, candidates, checkpoints
        )

    def table(
        self, name: str, fit_fn: Callable[..., DataFrame], df: DataFrame, *args: object
    ) -> DataFrame:
        """Return `fit_fn(df, *args)`, cached under `name` and a digest of the inputs.

        `fit_fn` must depend only on its arguments, and each of `args` must have a complete, untruncated `repr`.
        """
        if self._warehouse is None:
            return fit_fn(df, *args)
        # The hash skips nulls, so add a null mask to distinguish which columns are null.
        with_null_mask = df.select("*", array(*map(isnull, df.columns)).alias("_nulls"))
        (checksum,) = with_null_mask.selectExpr(CHECKSUM_SQL).first()
        table = Table("fits", f"{name}_{compute_cache_key(checksum, *args)}")
        with self._locks.setdefault(table, Lock()):
            if self._warehouse.exists(table):
                return self._warehouse.read(table)
            return self._warehouse.replace(table, fit_fn(df, *args))


NO_OP_STORE = FitStore(None)

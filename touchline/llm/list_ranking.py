"""Distributed list ranking: compute the position of each element of a linked list stored as a table.

Uses randomized list contraction (Anderson and Miller, 1990). A run is a contiguous sublist with a
boundary at each end. Each run is keyed by the boundary with the smaller hash, and two runs with the
same key are merged. Each step removes a third of the runs, so the total work is linear, whereas pointer
jumping would shuffle the whole list at every step. No shuffle key ever has more than two rows.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.stages import stage

# Runs are materialized after this many steps, when each holds at most 2 ** STEPS_PER_LEVEL elements.
STEPS_PER_LEVEL = 5
# The contracted list is ranked in a single task once it has at most this many runs.
MAX_RUNS_IN_TASK = 50_000


def rank(elements: DataFrame) -> DataFrame:
    """Return the zero-based `(id, position)` of each element of a linked list.

    `elements` must be materialized integer `(id, next)` rows that form a single, possibly empty, list.
    The last element has a null `next`.
    """
    return _compute_positions(
        elements.selectExpr("bigint(id) AS id", "bigint(next) AS next", "1L AS length"),
        0,
    )


def _compute_positions(elements: DataFrame, level: int) -> DataFrame:
    """Compute each element's position as the exclusive prefix sum of `length` in list order."""
    runs = elements.selectExpr(
        "*", "CAST(array() AS array<struct<id: bigint, offset: bigint>>) AS absorbed"
    )
    for step in range(STEPS_PER_LEVEL):
        runs = _contract_runs(runs, seed=level * STEPS_PER_LEVEL + step)
    runs = stage(runs)
    contracted_df = runs.drop("absorbed")
    if runs.count() > MAX_RUNS_IN_TASK:
        run_positions = _compute_positions(contracted_df, level + 1)
    else:
        run_positions = contracted_df.coalesce(1).mapInArrow(
            _rank_locally, "id long, position long"
        )
    members_expr = "inline(array_prepend(absorbed, struct(id, 0L AS offset)))"
    return (
        runs.join(run_positions, "id")
        .selectExpr("position", members_expr)
        .selectExpr("id", "position + offset AS position")
    )


def _contract_runs(runs: DataFrame, seed: int) -> DataFrame:
    """Apply one contraction step. A boundary (`joint`) is identified by the ID of the run that starts there."""
    boundary_expr = f"IF(next IS NOT NULL AND xxhash64({seed}, next) < xxhash64({seed}, id), next, id) AS joint"
    pair_window = "OVER (PARTITION BY joint ORDER BY is_behind)"
    paired_df = runs.selectExpr("*", boundary_expr).selectExpr(
        "*", "id = joint AS is_behind"
    )
    paired_df = paired_df.selectExpr(
        "*",
        f"lead(struct(next, length, absorbed)) {pair_window} AS behind",
        f"row_number() {pair_window} AS place",
    )
    shifted_expr = (
        "transform(behind.absorbed, a -> struct(a.id, a.offset + length AS offset))"
    )
    return paired_df.filter("place = 1").selectExpr(
        "id",
        "IF(behind IS NULL, next, behind.next) AS next",
        "length + coalesce(behind.length, 0) AS length",
        f"""IF(behind IS NULL, absorbed, concat(absorbed, array(struct(joint AS id, length AS offset)), {shifted_expr}))
            AS absorbed""",
    )


def _rank_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = {
        run_id: (next_id, length)
        for batch in batches
        for run_id, next_id, length in zip(*batch.to_pydict().values())
    }
    positions, position = {}, 0
    run_id = min(runs.keys() - {next_id for next_id, _ in runs.values()}, default=None)
    while run_id in runs:
        positions[run_id] = position
        run_id, length = runs.pop(run_id)
        position += length
    if runs:
        raise ValueError("the elements do not form a single list")
    yield pa.record_batch(
        [list(positions), list(positions.values())],
        pa.schema({"id": "int64", "position": "int64"}),
    )

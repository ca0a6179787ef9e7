"""Helpers for building small tables and comparing results."""

import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchline.sources import tables
from touchline.sources.tables import Table

INPUT_TABLES = (
    tables.MATCH_FEED,
    tables.NEWS_FEED,
    tables.RESULT_FILES,
    tables.TEAM_NAME_LOOKUP,
    tables.TEAM_ALIASES,
    tables.LABELLED_HEADLINES,
    tables.RAW_MATCHES,
    tables.RAW_NEWS_ARTICLES,
    tables.HISTORICAL_MATCHES,
    tables.SENTIMENT_SCORES,
    tables.SCORE_UPDATES,
    tables.FIXTURE_PREDICTIONS,
    tables.TITLE_FORECAST_RUNS,
)

# Columns required by the rating and goal models.
MATCHES_SCHEMA = """league string, id bigint, season bigint, matchday bigint, home_team string, away_team string,
    score_home bigint, score_away bigint"""

# Disable automatic broadcast joins and AQE so that small test tables get the same physical plan as large ones.
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_sample_folder(scale: str) -> str:
    """Return the folder containing the sample tables for a scale factor such as sf0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    """Parse a timezone-naive ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: Table | str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = [field.split() for field in getattr(schema, "schema", schema).split(",")]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_df(spark: SparkSession, schema: Table | str, rows) -> DataFrame:
    """Build a Spark DataFrame from tuples or dicts using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_inputs(folder: Path, **rows) -> str:
    """Write all input tables to `folder`. Omitted tables are written empty, and tables set to None are skipped."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        if (table_rows := rows.pop(table.name, [])) is not None:
            pq.write_table(
                make_arrow_table(table, table_rows), folder / f"{table.name}.parquet"
            )
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)


def read_input(folder: str, table: Table) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `folder` and return the result."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def steps(df: DataFrame) -> list:
    """Return the nodes of the physical plan in pre-order."""

    def traverse(node) -> list:
        return [
            node,
            *(
                descendant
                for i in range(node.children().size())
                for descendant in traverse(node.children().apply(i))
            ),
        ]

    return traverse(df._jdf.queryExecution().executedPlan())


def to_records(result) -> list[dict]:
    """Convert a DataFrame, Arrow table or list to a list of dicts, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def values(result, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    rows = sorted(
        (tuple(row[name] for name in columns) for row in to_records(result)),
        key=_row_sort_key,
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows in any order, comparing doubles within the relative `tolerance`."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert sorted(actual[0]) == sorted(
        expected[0]
    ), f"columns {sorted(actual[0])} instead of {sorted(expected[0])}"
    columns = sorted(
        actual[0], key=lambda name: any(isinstance(row[name], float) for row in actual)
    )
    sorted_rows = (
        sorted(([row[name] for name in columns] for row in rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        mismatches = {
            c: (a, b)
            for c, a, b in zip(columns, actual_row, expected_row)
            if not _is_close(a, b, tolerance)
        }
        assert not mismatches, f"{mismatches} in {dict(zip(columns, actual_row))}"


def _row_sort_key(row) -> list:
    return [
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
    return a == b

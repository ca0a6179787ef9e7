"""Every query with a SQL specification matches the DuckDB result and has a scalable physical plan."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import INPUT_TABLES, assert_same_rows, read_input, write_inputs
from touchline.queries import catalog, specifications

QUERIES = catalog.get_queries_by_name()
QUERIES_WITH_SPECS = [name for name in specifications.names() if name in QUERIES]

# Columns that each table's producer guarantees to be non-null, in addition to `league`.
NON_NULL_COLUMNS = {
    "raw_news_articles": "url ingested_at",
    "sentiment_scores": "article_url model_name scored_at sentiment_label sentiment_score",
    "score_updates": "article_url model_name scored_at sentiment_label sentiment_score",
    "labelled_headlines": "",
    "news_feed": "kind payload_id request_url run_at",
    "raw_matches": "id ingested_at season",
    "historical_matches": "id ingested_at season season_label status",
    "match_feed": "fetched_at payload_id season",
    "result_files": "file_path season",
    "team_name_lookup": "api_name canonical_name news_name",
    "team_aliases": "alias canonical_name",
    "fixture_predictions": "away_team_name home_team_name match_id model_version p_away p_draw p_home season",
    "title_forecast_runs": "matchweek model_version scored_at season team_name",
}
TABLES_ALLOWING_DUPLICATES = (
    "raw_news_articles",
    "raw_matches",
    "labelled_headlines",
    "team_name_lookup",
    "team_aliases",
)


@pytest.fixture(scope="module")
def folder(small, tiny, tmp_path_factory):
    """Write the small sample, plus the tiny sample as extra leagues with random nulls and duplicate rows."""
    rng, inputs = random.Random(7), {}
    for table in INPUT_TABLES:
        dirty_rows = {}
        for row in read_input(tiny, table):
            null_overrides = {
                name: None
                for name in row
                if name not in NON_NULL_COLUMNS[table.name].split()
                and rng.random() < 0.04
            }
            key_overrides = {"league": f"odd {row['league']}"} | (
                {"payload_id": ~row["payload_id"]} if "payload_id" in row else {}
            )
            dirty_rows[tuple(row.values())] = row | null_overrides | key_overrides
        duplicates = [
            row
            for row in dirty_rows.values()
            if table.name in TABLES_ALLOWING_DUPLICATES and rng.random() < 0.1
        ]
        inputs[table.name] = [
            *read_input(small, table),
            *dirty_rows.values(),
            *duplicates,
        ]
    return write_inputs(tmp_path_factory.mktemp("inputs"), **inputs)


@pytest.fixture(scope="module")
def outcomes(request, spark, folder):
    """Yield a future per selected query with its rows and the physical plans of its result and intermediate writes.

    Small queries spend most of their time waiting, so several run concurrently.
    """
    captured_dfs = ContextVar("computed")
    original_init = DataFrameWriter.__init__

    def capture_and_init(writer, df):
        captured_dfs.get([]).append(df)
        original_init(writer, df)

    def run_query(name):
        captured_dfs.set(dfs := [])
        dfs.append(QUERIES[name](spark, folder))
        return dfs[-1].toArrow(), "".join(
            df._jdf.queryExecution().executedPlan().toString() for df in dfs
        )

    selected_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(4) as pool:
        monkeypatch.setattr(DataFrameWriter, "__init__", capture_and_init)
        yield {
            name: pool.submit(run_query, name) for name in dict.fromkeys(selected_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_plan_has_no_cartesian_product_or_row_at_a_time_python_udf(name, outcomes):
    _, plan = outcomes[name].result()
    for node_name in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node_name not in plan


def test_assert_same_rows_detects_differences():
    rows = [{"club": "A", "mean": 0.5}, {"club": None, "mean": None}]
    assert_same_rows(rows, rows[::-1])
    for mismatched_rows in (
        rows[:1],
        [rows[0], rows[0]],
        [{"club": "A", "mean": 0.500001}, rows[1]],
    ):
        with pytest.raises(AssertionError):
            assert_same_rows(rows, mismatched_rows)

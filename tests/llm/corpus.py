"""Synthetic documents and helpers for the corpus tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, to_records

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [None, "", " \t\n", "?!", "x" * 200_000, "😀 ünï\x00code\u2028"]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """id size count key row block part order salt _salt _salts _record _key _result _part _order _count
    _before _place _source _law _first _hash _digest _findings""".split()


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words in which the shorter words repeat frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.choice([1, 2, 2, 3])))
        for _ in range(num_words)
    )


def make_document_rows(texts) -> list[dict]:
    """Build one document row per text, with sequential ids starting at 0."""
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
        }
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a DataFrame from `make_document_rows(texts)`."""
    return spark.createDataFrame(
        make_arrow_table(DOCUMENTS_SCHEMA, make_document_rows(texts))
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a constant column for each of `names` and `INTERNAL_COLUMN_NAMES` to test for name collisions."""
    return df.withColumns(
        {name: lit("extra") for name in (*INTERNAL_COLUMN_NAMES, *names)}
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    """Assert that the `INTERNAL_COLUMN_NAMES` columns added by `add_conflicting_columns` are unchanged."""
    assert rows
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"extra"}


def collect_sorted_by_id(result, id_column: str = "doc_id") -> list[dict]:
    """Collect the rows of `result` sorted by id, nulls last."""
    return sorted(
        to_records(result), key=lambda row: (row[id_column] is None, row[id_column])
    )


def write_tables(folder, **tables: pa.Table) -> str:
    """Write each table to `<folder>/<name>.parquet` and return the folder path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}

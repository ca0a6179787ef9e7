"""Tests for Wu-Manber decontamination against a brute-force n-gram search."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, explode, udf

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_arrow_table, make_df, values
from touchline.llm import decontamination, queries
from touchline.llm.decontamination import BenchmarkIndex, SearchSettings, WuManber

BENCHMARK_ITEMS = [
    (10, generate_text(1, 30)),
    (9, generate_text(1, 20)),
    (9, "Short one"),
    (2, "é"),
    (None, "no id"),
    (3, None),
    (4, "--"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        generate_text(1, 13).upper().replace(" ", ",\n"),
        generate_text(1, 12),
        generate_text(1, 30),
        generate_text(1, 30),
        "ends with short",
        "one",
    ),
    *(f"{generate_text(2, length)} short_one" for length in (38, 39, 40_000)),
    *("É é no id", f"{generate_text(1, 30)} {generate_text(1, 15)}"),
]


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower()
    )


def reference_search(texts, items, ngram_size: int = 13) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        for pos in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[pos : pos + ngram_size]), set()).add(
                item_id
            )
    results = []
    for words in map(words_of, texts):
        spans = [
            (pos, pos + n)
            for n in set(map(len, ngram_index))
            for pos in range(len(words) - n + 1)
        ]
        hit_spans = [
            (start, end)
            for start, end in spans
            if tuple(words[start:end]) in ngram_index
        ]
        item_ids = {
            str(item_id)
            for start, end in hit_spans
            for item_id in ngram_index[tuple(words[start:end])] - {None}
        }
        results.append(
            (
                len(words),
                {pos for span in hit_spans for pos in range(*span)},
                sorted(item_ids),
            )
        )
    return results


def summarize_hits(row: dict) -> tuple:
    return (
        row["n_words"],
        {pos for span in row["hit_spans"] for pos in range(*span.values())},
        row["item_ids"],
    )


@settings(deadline=None)
@given(
    *[st.lists(st.none() | st.text("aB  .", max_size=40), min_size=1, max_size=6)] * 2,
    st.integers(1, 7),
)
def test_index_matches_brute_force_search(texts, item_texts, ngram_size):
    items = [(str(i % 4), text) for i, text in enumerate(item_texts)]
    result = BenchmarkIndex(
        make_arrow_table("id string, text string", items), ngram_size
    ).search(pa.array(texts, pa.string()))
    assert [summarize_hits(row) for row in result.to_pylist()] == reference_search(
        texts, items, ngram_size
    )


def test_wu_manber_skips_most_positions_without_missing_matches():
    symbols = np.random.default_rng(0).integers(500, size=20_000)
    starts = np.arange(0, 19_988, 251)
    matcher = WuManber(symbols[starts[:, None] + np.arange(13)], starts)
    assert sorted(matcher.occurrences(symbols)[0]) == starts.tolist()
    assert len(matcher.unskipped(symbols)) < 2 * len(starts)


@pytest.mark.parametrize(
    "chosen",
    [SearchSettings(), SearchSettings(benchmark_bytes=90)],
    ids=["whole", "by join"],
)
def test_handles_edge_case_documents_and_benchmark_items(spark, chosen):
    docs = add_conflicting_columns(documents(spark, TEXTS), "n_hit")
    benchmark = make_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
    rows = collect_sorted_by_id(
        decontamination.find_benchmark_passages(docs, benchmark, chosen)
    )
    expected = reference_search(TEXTS, BENCHMARK_ITEMS)
    assert [summarize_hits(row) for row in rows] == expected
    assert [row["n_hit"] for row in rows] == [
        len(hit_positions) for _, hit_positions, _ in expected
    ]
    assert [row["doc_id"] for row in rows if row["contaminated"]] == [
        6,
        8,
        9,
        12,
        15,
        16,
    ]
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(
    "slots", [decontamination.MAX_SLOTS, 16], ids=["roomy", "full"]
)
def test_scans_corpus_once_regardless_of_benchmark_size(spark, monkeypatch, slots):
    monkeypatch.setattr(decontamination, "MAX_SLOTS", slots)
    texts = [
        f"{generate_text(-seed, 30)} {generate_text(seed, 5 + seed % 20)}"
        for seed in range(1, 61)
    ]
    items = [(seed, generate_text(seed, 8 + seed % 30)) for seed in range(20, 200)]
    scan_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda text: scan_count.add(1) or text)
    docs = documents(spark, texts).withColumn(
        "text", explode(array(counting_udf("text")))
    )
    benchmark = make_df(spark, "item_id bigint, text string", items)
    result_df = decontamination.find_benchmark_passages(
        docs, benchmark, SearchSettings(benchmark_bytes=100)
    )
    assert scan_count.value == len(texts)
    assert [
        summarize_hits(row) for row in collect_sorted_by_id(result_df)
    ] == reference_search(texts, items)


def test_handles_empty_benchmark_or_corpus(spark):
    docs = documents(spark, TEXTS)
    benchmark = make_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
    assert (
        len(
            values(
                decontamination.drop_contaminated(docs.union(docs), benchmark.limit(0)),
                "doc_id",
            )
        )
        == 34
    )
    assert decontamination.drop_contaminated(docs.limit(0), benchmark).collect() == []


def test_query_matches_reference_on_sample_data(spark, tiny):
    texts = (
        pq.read_table(f"{tiny}/documents.parquet").sort_by("doc_id")["text"].to_pylist()
    )
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{tiny}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            n,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            20 * len(hit_positions) >= n > 0,
        )
        for n, hit_positions, item_ids in reference_search(texts, items)
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(queries.benchmark_contamination(spark, tiny))
    ] == expected
    assert any(row[-1] for row in expected)

"""Tests for the helpers shared by the corpus operators."""

import random
import re
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from tests.llm.corpus import reference_connected_components
from tests.support import make_df, values
from touchline.llm import components, texts
from touchline.llm.columns import cumulative_sum
from touchline.llm.components import connected_components, merge_labels
from touchline.llm.stages import salted_join


@examples(deadline=None)
@given(
    st.lists(st.none() | st.text("aB é😀\t\x00.", max_size=12), min_size=1),
    st.integers(0, 2),
)
def test_split_words_matches_regex_tokenization(input_texts, offset):
    words = texts.split_words(
        pa.array(input_texts, pa.string())[offset:], texts.WHITESPACE
    )
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for text in input_texts[offset:]
    ]
    assert words.per_text.tolist() == [len(tokens) for tokens in expected]
    assert words.vocabulary.take(words.ids).to_pylist() == sum(expected, [])


def test_slice_by_bytes_covers_all_texts_in_small_slices(monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 10)
    batch = pa.array(["abcd", None, "efgh", "x" * 50, "", "ij"])
    assert [batch[rows].to_pylist() for rows in texts.slice_by_bytes(batch)] == [
        ["abcd", None, "efgh"],
        ["x" * 50, ""],
        ["ij"],
    ]


@examples(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_merge_labels_assigns_smallest_reachable_node(edges):
    labels = merge_labels(np.arange(20), *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(labels.tolist())) == reference_connected_components(
        range(20), edges
    )


def test_connected_components_handles_chain_and_star_graphs_across_tasks(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 50)
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 800)),
        (7000, 7000),
        (None, 5),
        (999, 500),
    ]
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = dict(
            values(
                connected_components(make_df(spark, "a bigint, b bigint", edges)),
                "id",
                "component",
            )
        )
    assert actual == dict.fromkeys(range(-99, 100), -100) | dict.fromkeys(
        [*range(501, 800), 999], 500
    )


def test_salted_join_distributes_hot_key_without_changing_results(spark, settings):
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 4000 THEN 0 WHEN id < 5000 THEN id END AS key"
    )
    lookup_df = spark.range(4500).selectExpr("id AS key", "id + 1 AS value")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(shuffle_join_conf):
        joined = (
            salted_join(skewed_df, lookup_df, "key", "id", "left")
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert values(joined, "id", "value") == [
        (n, 1 if n < 4000 else n + 1 if n < 4500 else None) for n in range(6000)
    ]
    assert np.bincount(joined["task"]).max() < 2500


def test_cumulative_sum_across_chunk_boundaries(spark):
    lengths_df = spark.range(1).selectExpr(
        "explode(array(0, 1, 255, 256, 257, 700)) AS n"
    )
    totals_df = lengths_df.select(
        "n", cumulative_sum(expr("slice(sequence(1, 700), 1, n)")).alias("totals")
    )
    assert all(
        row.totals == list(accumulate(range(1, row.n + 1)))
        for row in totals_df.collect()
    )

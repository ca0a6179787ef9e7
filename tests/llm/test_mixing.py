"""Tests that source mixing follows the Poisson distribution and matches the target weights."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support import make_df, to_pandas, to_records, get_sample_folder, values
from touchline.llm import mixing, queries

RATES_SCHEMA = "source string, rate double"


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = "CASE WHEN id < 16000 THEN 'large' WHEN id < 18000 THEN 'small' WHEN id < 19000 THEN 'unwanted' END"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', int(id % 7)) AS text", f"{source_expr} AS source"
    )


def test_mix_is_shuffled_and_matches_source_weights_with_poisson_counts(spark, corpus):
    weights = make_df(
        spark,
        "source string, weight int",
        [("large", 2), ("small", 1), (None, 1), ("absent", 9)],
    )
    rates = mixing.compute_sampling_rates(
        mixing.source_sizes(corpus, lit(1)), weights, epochs=2
    )
    assert dict(values(rates, "source", "rate")) == {
        "large": 1.25,
        "small": 5,
        None: 10,
    }

    mix = to_pandas(mixing.replicate(corpus, rates)).fillna("none")
    for subset in (mix, mix[:5000], mix[-5000:]):
        shares = subset.source.value_counts(normalize=True).to_dict()
        assert shares == pytest.approx(
            {"large": 0.5, "small": 0.25, "none": 0.25}, abs=0.025
        )
    empirical_pmf = (
        np.bincount(np.bincount(mix.doc_id, minlength=20_000)[:16_000])[:6] / 16_000
    )
    assert empirical_pmf == pytest.approx(
        [math.exp(-1.25) * 1.25**k / math.factorial(k) for k in range(6)], abs=0.012
    )
    assert mix.shuffle_key.is_monotonic_increasing
    assert (
        mix.groupby("doc_id")["copy"].max() + 1
        == mix.groupby("doc_id")["copy"].nunique()
    ).all()


def test_mix_depends_on_seed_but_not_partitioning_or_join_strategy(
    spark, corpus, monkeypatch
):
    rates = make_df(
        spark,
        RATES_SCHEMA,
        [("large", 0.2), (None, 2.0), ("small", 0.0), ("unwanted", None)],
    )
    baseline = to_records(mixing.replicate(corpus, rates))
    assert to_records(mixing.replicate(corpus, rates, seed=1)) != baseline
    monkeypatch.setattr(mixing, "MAX_BROADCAST_NUMBERS", 0)
    assert to_records(mixing.replicate(corpus.repartition(3), rates)) == baseline


def test_query_matches_inverse_poisson_cdf_and_target_byte_shares(spark):
    def inverse_poisson_cdf(rate: float, quantile: float) -> int:
        count, pmf = 0, math.exp(-rate)
        while quantile >= pmf:
            count, quantile, pmf = count + 1, quantile - pmf, pmf * rate / (count + 1)
        return count

    sample_dir = get_sample_folder("sf0.1")
    select_exprs = (
        "doc_id",
        "source",
        "octet_length(text) + 1 AS bytes",
        "xxhash64(xxhash64(0, doc_id, text)) AS hash",
    )
    docs = to_pandas(
        queries.read_table(spark, sample_dir, "documents").selectExpr(*select_exprs)
    )
    sizes = docs.groupby("source").bytes.sum()
    weights = sizes**0.5 * [
        (1, 2, 4)[zlib.crc32(source.encode()) % 3] for source in sizes.index
    ]
    rates = weights / weights.sum() * sizes.sum() / sizes
    docs["copies"] = [
        inverse_poisson_cdf(rates[row.source], (row.hash % 2**64 >> 11) / 2**53)
        for row in docs.itertuples()
    ]

    sampled_ids = values(
        queries.source_mixture(spark, sample_dir).select("doc_id"), "doc_id"
    )
    assert Counter(sampled_ids) == +Counter(dict(zip(docs.doc_id, docs.copies)))
    sampled_bytes = (docs.bytes * docs.copies).groupby(docs.source).sum()
    assert rates.max() > 3 * rates.min()
    assert (
        sampled_bytes / sampled_bytes.sum() - weights / weights.sum()
    ).abs().max() < 0.025


def test_duplicate_rows_are_sampled_and_shuffled_independently(spark):
    duplicates_df = spark.range(10_000).selectExpr(
        "1 AS doc_id", "'same' AS text", "'web' AS source"
    )
    rates = make_df(spark, RATES_SCHEMA, [("web", 1.0)])
    keys_by_seed = [
        values(mixing.replicate(duplicates_df, rates, seed=seed), "shuffle_key")
        for seed in range(2)
    ]
    assert [len(set(keys)) for keys in keys_by_seed] == pytest.approx(
        [10_000] * 2, abs=400
    )
    assert (
        keys_by_seed[1]
        != keys_by_seed[0]
        == values(mixing.replicate(duplicates_df.repartition(3), rates), "shuffle_key")
    )


def test_large_rate_does_not_underflow_or_drop_copies(spark):
    mix = mixing.replicate(
        documents(spark, ["rare"]), make_df(spark, RATES_SCHEMA, [("web", 25_000.0)])
    )
    copies = values(mix, "copy")
    assert copies == list(range(len(copies)))
    assert len(copies) == pytest.approx(25_000, abs=5 * 25_000**0.5)


def test_handles_edge_case_rows_duplicates_and_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "copy"
    ).withColumn("doc_id", expr("nullif(doc_id, 1)"))
    rows = to_records(
        mixing.replicate(
            docs.union(docs), make_df(spark, RATES_SCHEMA, [("web", 20.0)])
        )
    )
    first_copy_texts = [row["text"] for row in rows if row["copy"] == 0]
    assert [first_copy_texts.count(text) for text in EDGE_CASE_TEXTS] == [2] * len(
        EDGE_CASE_TEXTS
    )
    assert_conflicting_columns_preserved(rows)
    assert (
        mixing.replicate(
            docs.limit(0), queries.compute_mixing_rates(docs.limit(0))
        ).collect()
        == []
    )

"""Read and lookup costs on bucketed, partitioned and plain tables when broadcast joins are not possible."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests import league
from tests.support import (
    NO_BROADCAST_NO_AQE_CONF,
    at,
    make_df,
    steps,
    values,
    write_inputs,
)
from touchline.models.sentiment import LexiconScorer
from touchline.operators import bloom
from touchline.plans import forecasting
from touchline.queries import reports
from touchline.sources import tables
from touchline.sources import warehouse as storage
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse
from touchline.streaming import news

BODIES_TABLE = Table(
    "silver",
    "bodies",
    "league string, id bigint, body string",
    key=("league", "id"),
    bucketed=True,
)


def make_bodies_df(spark, ids: range, body: str):
    return spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "'L' AS league", "int(id) AS id", f"'{body}' AS body"
    )


@pytest.fixture
def upserted(spark, tiny, tmp_path):
    """Return a new Warehouse instance over a 20,000-row table that has had two upserts and an append."""
    writer = Warehouse(spark, tiny, tmp_path / "it's a folder")
    writer.replace(BODIES_TABLE, make_bodies_df(spark, range(20_000), "first"))
    writer.upsert(
        BODIES_TABLE,
        make_bodies_df(spark, range(0, 200, 2), "second"),
        clear=make_bodies_df(spark, range(7, 8), ""),
    )
    writer.append(BODIES_TABLE, make_bodies_df(spark, range(-3, 0), "added"))
    writer.upsert(BODIES_TABLE, make_bodies_df(spark, range(0, 200, 4), "third"))
    return Warehouse(spark, tiny, writer.output_dir)


@pytest.mark.parametrize("hashed_bytes", [storage.MAX_HASHED_BYTES, 0])
def test_read_after_upserts_does_not_shuffle_base_table(
    upserted, settings, shuffled_rows, monkeypatch, hashed_bytes
):
    monkeypatch.setattr(storage, "MAX_HASHED_BYTES", hashed_bytes)
    with settings(
        NO_BROADCAST_NO_AQE_CONF
        | {
            "spark.sql.shuffle.partitions": "37",
            "spark.sql.maxMetadataStringLength": "999",
        }
    ):
        stored_df = upserted.read(BODIES_TABLE)
        base_plan_nodes = {
            node.nodeName()
            for node in steps(stored_df)
            if "-replace" in node.toString()
        }
        assert "Exchange" not in base_plan_nodes and ("Sort" in base_plan_nodes) == (
            hashed_bytes == 0
        )
        assert shuffled_rows(stored_df.toArrow) < 400
        counts = values(
            stored_df.groupBy("league", "id", "body").count().groupBy("body").count(),
            "body",
            "count",
        )
    assert counts == [("added", 3), ("first", 19_899), ("second", 50), ("third", 50)]


def test_lookup_shuffles_only_keys_and_leaves_no_catalog_entry(
    spark, upserted, settings, shuffled_rows
):
    def run_lookup():
        matched_df = upserted.lookup(
            BODIES_TABLE, make_bodies_df(spark, range(4, 9), "").distinct()
        )
        assert values(matched_df, "id", "body") == [
            (4, "third"),
            (5, "first"),
            (6, "second"),
            (8, "third"),
        ]

    with settings({"spark.sql.shuffle.partitions": "37"}):
        assert shuffled_rows(run_lookup) < 50
    assert spark.sql("SHOW TABLES LIKE 'touchline*'").collect() == []


def test_rewrite_increases_bucket_count_after_table_grows(spark, upserted, monkeypatch):
    monkeypatch.setattr(storage, "BUCKET_BYTES", upserted.size(BODIES_TABLE) // 20 + 1)
    assert upserted.replace(BODIES_TABLE, upserted.read(BODIES_TABLE)).count() == 20_002
    upserted.upsert(BODIES_TABLE, make_bodies_df(spark, range(1), "fourth"))
    assert upserted.newest_folder(BODIES_TABLE).endswith("-upsert.20buckets")


def test_table_written_without_buckets_supports_upsert_and_lookup(spark, warehouse):
    warehouse.replace(
        replace(BODIES_TABLE, bucketed=False), make_bodies_df(spark, range(3), "first")
    )
    warehouse.upsert(BODIES_TABLE, make_bodies_df(spark, range(1), "second"))
    assert values(
        warehouse.lookup(BODIES_TABLE, make_bodies_df(spark, range(2), "")),
        "id",
        "body",
    ) == [(0, "second"), (1, "first")]


def test_bucketed_table_requires_key():
    with pytest.raises(ValueError, match="must have a key"):
        replace(BODIES_TABLE, key=())


def test_model_version_filter_prunes_other_partitions(spark, warehouse):
    forecasting.backfill_legacy_runs(warehouse)
    expected_count = reports.prediction_history(spark, warehouse, "blend_v3").count()
    other_files = [
        file
        for file in Path(warehouse.output_dir).rglob("*.parquet")
        if "=blend_v3" not in str(file)
    ]
    for file in other_files:
        # Corrupt the file so that the query fails if it is read.
        file.write_bytes(b"x" * file.stat().st_size)
    assert (
        other_files
        and reports.prediction_history(spark, warehouse, "blend_v3").count()
        == expected_count
        > 0
    )


@pytest.mark.parametrize(
    "words, most_candidates", [(bloom.MAX_WORDS, 1100), (64, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, words, most_candidates
):
    monkeypatch.setattr(bloom, "MAX_WORDS", words)
    df = spark.range(100_000).selectExpr(
        "id AS number", "IF(id = 0, NULL, concat('url ', id)) AS url"
    )
    keys_df = df.filter("number % 100 = 0").select("url")
    assert 1000 <= bloom.candidates(df, keys_df).count() < most_candidates
    assert values(bloom.semi_join(df, keys_df.union(keys_df)), "number") == list(
        range(100, 100_000, 100)
    )
    assert bloom.semi_join(df, keys_df.limit(0)).collect() == []


def test_scoring_small_batch_does_not_shuffle_score_table(
    spark, tmp_path, shuffled_rows
):
    scores = [league.score(f"story {i}", "POSITIVE", 0.5) for i in range(20_000)]
    warehouse = Warehouse(
        spark, write_inputs(tmp_path / "in", sentiment_scores=scores), tmp_path / "out"
    )

    def score_batch(*urls):
        batch_df = make_df(
            spark,
            tables.RAW_NEWS_ARTICLES,
            [league.make_article(url, "09-05 09:00", "A win") for url in urls],
        )
        news.score_new_articles(warehouse, batch_df, LexiconScorer(), at("2026-09-06"))

    input_scores_df = warehouse.lookup(
        tables.SENTIMENT_SCORES, make_df(spark, tables.SENTIMENT_SCORES, scores[:9])
    )
    assert shuffled_rows(input_scores_df.toArrow) < 100
    score_batch("story 1", "new")
    assert shuffled_rows(lambda: score_batch("story 2", "new", "newer")) < 100
    assert values(warehouse.read(tables.SENTIMENT_SCORES).dropna(), "article_url") == [
        "new",
        "newer",
    ]


def test_large_write_splits_each_bucket_across_tasks(
    spark, warehouse, settings, shuffled_rows
):
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        for write, num_rows, body in (
            (warehouse.append, 200_000, "first"),
            (warehouse.upsert, 100_000, "second"),
        ):
            write(
                BODIES_TABLE,
                make_bodies_df(spark, range(num_rows), body)
                .repartition(8)
                .localCheckpoint(),
            )
            folder = Path(warehouse.newest_folder(BODIES_TABLE))
            assert len(list(folder.glob("part-*"))) >= 2 * int(
                folder.suffix[1:].removesuffix("buckets")
            )
    counts = values(
        warehouse.read(BODIES_TABLE).groupBy("body").count(), "body", "count"
    )
    assert counts == [("first", 100_000), ("second", 100_000)]
    matched_df = warehouse.lookup(
        BODIES_TABLE, make_bodies_df(spark, range(99_999, 100_001), "")
    )
    assert shuffled_rows(matched_df.toArrow) < 50
    assert values(matched_df, "id", "body") == [(99_999, "second"), (100_000, "first")]


def test_initial_merge_shuffles_rows_once(spark, warehouse, settings, shuffled_rows):
    with settings(
        {"spark.sql.shuffle.partitions": str(2 * spark.sparkContext.defaultParallelism)}
    ):
        assert (
            shuffled_rows(
                lambda: warehouse.merge_latest(
                    BODIES_TABLE, make_bodies_df(spark, range(500), "first"), "body"
                )
            )
            == 500
        )
    assert (
        warehouse.lookup(
            BODIES_TABLE, make_bodies_df(spark, range(450, 550), "")
        ).count()
        == 50
    )

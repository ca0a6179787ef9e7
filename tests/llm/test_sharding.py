"""Test shard assignment against a sort-based reference, and shard balance under data skew."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, length, lit

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_document_rows,
    documents,
    generate_text,
    add_conflicting_columns,
    write_tables,
)
from tests.support import make_arrow_table, make_df, to_pandas, to_records, values
from touchline.llm import queries, sharding


def assert_contiguous_slots(pdf) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )


def reference_shard_assignment(
    points: list[tuple], start_shard: int, end_shard: int
) -> dict[int, int]:
    """Map the ID of each `(id, weight, x, y)` point to a shard by recursively sorting and splitting the widest axis."""
    if end_shard - start_shard == 1:
        return {point[0]: start_shard for point in points}
    axis = 2 + np.ptp(np.array(points)[:, 2:], axis=0).argmax()
    mid_shard = (start_shard + end_shard) // 2
    points = sorted(points, key=lambda point: point[axis])
    cum_weights = np.cumsum([0] + [point[1] for point in points])
    split = np.abs(
        cum_weights
        - cum_weights[-1] * (mid_shard - start_shard) / (end_shard - start_shard)
        - 1e-6
    ).argmin()
    return reference_shard_assignment(
        points[:split], start_shard, mid_shard
    ) | reference_shard_assignment(points[split:], mid_shard, end_shard)


def test_splits_at_weighted_median_of_widest_dimension(spark, tmp_path):
    rng = random.Random(1)
    points = [
        (doc_id, rng.randint(1, 99), rng.random(), rng.random() ** 3)
        for doc_id in range(400)
    ]
    points += [(400, 5, 0.0, 1.0), (401, 5, 1.0, 0.0)]
    df = add_conflicting_columns(
        make_df(spark, "doc_id bigint, bytes bigint, x double, y double", points),
        "shard",
        "text",
    )
    target_bytes = sum(point[1] for point in points) // 5 + 1
    sharded_df = sharding.assign_shards(
        df, ["x", "y"], col("bytes"), target_bytes=target_bytes
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written_table = spark.read.parquet(str(tmp_path / "shards")).toArrow()
    assert dict(values(written_table, "doc_id", "shard")) == reference_shard_assignment(
        points, 0, 5
    )
    files_by_shard = [
        sorted(folder.glob("*.parquet")) for folder in tmp_path.glob("shards/shard=*")
    ]
    assert len(files_by_shard) == 5 < sum(map(len, files_by_shard))
    for shard_files in files_by_shard:
        slots = [
            slot
            for file in shard_files
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
    assert_contiguous_slots(written_table.to_pandas())
    assert_conflicting_columns_preserved(to_records(written_table))


def test_splits_skewed_group_and_keeps_small_groups_together(spark, tmp_path):
    rows = make_document_rows(
        [generate_text(0, 20)] * 1200
        + [generate_text(1 + i // 3, 10 + i // 30) for i in range(900)]
    )
    rows += [
        {"doc_id": 5000, "text": "é" * 400},
        {"doc_id": 5001, "text": ""},
        {},
        {},
        rows[-1],
    ]
    result = to_pandas(
        queries.document_shards(
            spark,
            write_tables(tmp_path, documents=make_arrow_table(DOCUMENTS_SCHEMA, rows)),
        )
    )
    sizes = result.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(16))
    assert sizes.sum() == sum(len((row.get("text") or "").encode()) + 1 for row in rows)
    assert (sizes - sizes.mean()).abs().max() <= 801
    assert (
        result.query("1200 <= doc_id < 2097")
        .groupby("text_crc32")
        .shard.nunique()
        .max()
        == 1
    )
    assert_contiguous_slots(result)


def test_extreme_outlier_does_not_collapse_other_values(spark):
    df = spark.range(400).selectExpr(
        "id AS doc_id", "IF(id = 399, 1e300, id / 7) AS x", "'same' AS text"
    )
    actual = values(
        sharding.assign_shards(df, ["x"], lit(1), shards=4), "doc_id", "shard"
    )
    assert actual == [(doc_id, doc_id // 100) for doc_id in range(400)]


def test_many_identical_rows_are_sharded_evenly(spark):
    df = spark.range(12_000).selectExpr(
        "greatest(id, 9999) AS doc_id", "'same' AS text", "map('k', 1) AS extra"
    )
    result = to_pandas(sharding.assign_shards(df, ["doc_id"], lit(1), shards=8))
    assert result.groupby("shard").size().tolist() == pytest.approx(
        [1500] * 8, rel=0.01
    )
    assert (result.doc_id == 9999).sum() == 10_000 and list(result.columns) == [
        *df.columns,
        "shard",
        "slot",
    ]
    assert_contiguous_slots(result)


@pytest.mark.parametrize("texts", [[], [None], EDGE_CASE_TEXTS])
def test_fewer_rows_than_shards(spark, texts):
    docs_df = documents(spark, texts).withColumn(
        "odd", expr("array(double('nan'), double('inf'), NULL)[doc_id % 3]")
    )
    result = to_pandas(
        sharding.assign_shards(
            docs_df.union(docs_df), ["odd", "lang"], length("text"), shards=3
        )
    )
    assert len(result) == 2 * len(texts)
    assert result.shard.between(0, 2).all()
    assert_contiguous_slots(result)


def test_requires_either_shards_or_target_bytes(spark):
    with pytest.raises(ValueError, match="either shards or target_bytes"):
        sharding.assign_shards(documents(spark, []), ["lang"], lit(1))

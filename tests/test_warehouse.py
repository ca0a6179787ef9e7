"""Tests for the semantics and atomicity of each warehouse write mode."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import at, make_df, values
from touchline import session
from touchline.sources import tables
from touchline.sources import warehouse as storage
from touchline.sources.tables import Table
from touchline.sources.warehouse import TableNotFoundError, Warehouse

NOTES = Table(
    "silver",
    "notes",
    "league string, id bigint, note string, ingested_at timestamp",
    key=("league", "id"),
)


@pytest.fixture(
    params=[{}, {"bucketed": True}, {"partitioned_by": ("league",)}], ids=str
)
def any_layout(request, monkeypatch):
    monkeypatch.setitem(globals(), "NOTES", replace(NOTES, **request.param))


def notes(spark, *rows):
    return make_df(
        spark,
        NOTES,
        [("L", note_id, note, at(f"2026-09-{day:02d}")) for note_id, note, day in rows],
    )


def test_reading_missing_table_raises_unless_missing_ok(warehouse):
    with pytest.raises(TableNotFoundError, match="notes"):
        warehouse.read(NOTES)
    empty_df = warehouse.read(NOTES, missing_ok=True)
    assert (empty_df.columns, empty_df.count()) == (NOTES.columns, 0)


def test_writes_apply_in_order(spark, warehouse, any_layout):
    warehouse.append(
        NOTES, notes(spark, (1, "a", 1), (2, "b", 1), (2, "c", 1), (3, "d", 1))
    )
    snapshot_df = warehouse.upsert(
        NOTES, notes(spark, (2, "e", 1), (4, "f", 1)), clear=notes(spark, (3, "", 1))
    )
    warehouse.append(NOTES, notes(spark, (2, "g", 1)))
    assert values(warehouse.upsert(NOTES, notes(spark, (4, "h", 1))), "note") == [
        "a",
        "e",
        "g",
        "h",
    ]
    assert values(warehouse.replace(NOTES, notes(spark, (9, "z", 1))), "note") == ["z"]
    assert values(snapshot_df, "note") == ["a", "e", "f"]
    assert len(warehouse.superseded(NOTES)) == 4


def test_merge_keeps_latest_record_and_prefers_incoming_row_on_tie(
    spark, warehouse, any_layout
):
    warehouse.merge_latest(
        NOTES, notes(spark, (1, "kept", 5), (2, "tied", 5), (3, "outdated", 5))
    )
    merged_df = warehouse.merge_latest(
        NOTES,
        notes(spark, (1, "late", 4), (2, "resent", 5), (3, "fresh", 6), (4, "new", 1)),
    )
    assert values(merged_df, "id", "note") == [
        (1, "kept"),
        (2, "resent"),
        (3, "fresh"),
        (4, "new"),
    ]


def test_small_writes_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_PARTIAL_WRITES", 2)
    for i in range(5):
        stored_df = warehouse.upsert(NOTES, notes(spark, (i % 3, str(i), 1)))
    assert values(stored_df, "id", "note") == [(0, "3"), (1, "4"), (2, "2")]
    assert warehouse.superseded(NOTES)


def test_repeated_small_upserts_do_not_rewrite_large_table(spark, warehouse):
    large_df = spark.range(30_000).selectExpr(
        "'L' AS league", "id", "sha2(string(id), 512) AS note"
    )
    (base_folder,) = {
        Path(file).parent for file in warehouse.replace(NOTES, large_df).inputFiles()
    }
    for i in range(40):
        stored_df = warehouse.upsert(
            NOTES, notes(spark, (i % 25, str(i), 1)).coalesce(1)
        )
    folders = {Path(file).parent for file in stored_df.inputFiles()}
    assert base_folder in folders and len(folders) <= storage.MAX_PARTIAL_WRITES + 1
    file_sizes = [
        file.stat().st_size for file in Path(warehouse.output_dir).rglob("*.parquet")
    ]
    assert sum(file_sizes) < 1.1 * sum(size for size in file_sizes if size > 50_000)
    assert stored_df.count() == 30_000
    assert values(stored_df.dropna(), "id", "note") == sorted(
        (i % 25, str(i)) for i in range(15, 40)
    )


@pytest.mark.usefixtures("any_layout")
def test_compaction_preserves_deletes_and_appends_and_cleanup_skips_other_runs(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PARTIAL_WRITES", 2)
    monkeypatch.setattr(storage, "MERGE_RATIO", 0)
    earlier_run = Warehouse(spark, warehouse.output_dir, warehouse.output_dir)
    earlier_run.replace(NOTES, notes(spark, (1, "a", 1), (2, "b", 1), (3, "c", 1)))
    earlier_run.append(NOTES, notes(spark, (1, "d", 1)))
    warehouse.upsert(NOTES, notes(spark, (2, "e", 1)), clear=notes(spark, (3, "", 1)))
    for note in "fg":
        warehouse.append(NOTES, notes(spark, (2, note, 1)))
    warehouse.remove_superseded()
    assert values(warehouse.read(NOTES), "note") == list("adefg")
    assert [Path(folder).stem for folder in warehouse.superseded(NOTES)] == [
        "000000002-append"
    ]


@pytest.mark.parametrize(
    "write",
    [Warehouse.replace, Warehouse.append, Warehouse.upsert, Warehouse.merge_latest],
)
def test_failed_write_leaves_table_unchanged(spark, warehouse, any_layout, write):
    warehouse.replace(NOTES, notes(spark, (1, "a", 1)))
    failing_df = spark.range(1, 3, 1, 2).selectExpr(
        "'L' AS league",
        "id",
        "IF(id = 2, raise_error('disk gone'), 'b') AS note",
        "TIMESTAMP '2027-01-01' AS ingested_at",
    )
    with pytest.raises(Exception, match="disk gone"):
        write(warehouse, NOTES, failing_df)
    assert values(warehouse.read(NOTES), "note") == ["a"]
    assert "c" in values(write(warehouse, NOTES, notes(spark, (1, "c", 2))), "note")


def test_write_without_success_marker_is_ignored(spark, warehouse):
    warehouse.replace(NOTES, notes(spark, (1, "a", 1)))
    uncommitted_writer = notes(spark, (1, "half", 1)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{warehouse.output_dir}/silver/notes/000000002-replace")
    assert values(warehouse.read(NOTES), "note") == ["a"]


def test_upsert_into_input_table_keeps_its_rows_and_leaves_source_file_unchanged(
    spark, tiny, warehouse
):
    source_path = Path(tiny, "historical_matches.parquet")
    original_bytes = source_path.read_bytes()
    row_count = warehouse.read(tables.HISTORICAL_MATCHES).count()
    new_match_df = make_df(
        spark, tables.HISTORICAL_MATCHES, [{"league": "new", "id": 1}]
    )
    assert (
        warehouse.upsert(tables.HISTORICAL_MATCHES, new_match_df).count()
        == row_count + 1
    )
    assert source_path.read_bytes() == original_bytes


def test_warehouse_can_be_read_only_source_for_another(spark, warehouse, tmp_path):
    warehouse.replace(NOTES, notes(spark, (1, "a", 1)))
    derived_warehouse = Warehouse(spark, warehouse, tmp_path / "trial")
    assert values(
        derived_warehouse.upsert(NOTES, notes(spark, (2, "b", 1))), "note"
    ) == ["a", "b"]
    assert derived_warehouse.exists(tables.RAW_MATCHES)
    assert values(warehouse.read(NOTES), "note") == ["a"]


def test_reads_manually_maintained_table_from_csv(spark, tmp_path):
    (tmp_path / "team_name_lookup.csv").write_text(
        'league,search_order,api_name,remark\nL,2,"Ash, FC",x\nL,,Elm,y\n'
    )
    lookup_df = Warehouse(spark, tmp_path).read(tables.TEAM_NAME_LOOKUP)
    assert lookup_df.columns == tables.TEAM_NAME_LOOKUP.columns
    assert values(lookup_df, "api_name", "search_order", "csv_name") == [
        ("Ash, FC", 2, None),
        ("Elm", None, None),
    ]


def test_materialize_writes_to_shared_folder(spark):
    (path,) = session.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert session.get_shared_folder(spark).removeprefix("file:") in path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(cluster_session)


def test_partial_compaction_keeps_all_rows_of_table_without_key(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PARTIAL_WRITES", 2)
    log_table = Table("silver", "log", "id bigint")
    warehouse.replace(log_table, spark.range(50_000, numPartitions=1))
    for _ in range(4):
        stored_df = warehouse.append(log_table, spark.range(1, numPartitions=1))
    assert any("merge" in Path(file).parent.name for file in stored_df.inputFiles())
    assert (stored_df.count(), stored_df.filter("id = 0").count()) == (50_004, 5)

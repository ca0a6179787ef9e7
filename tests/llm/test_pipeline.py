"""Test each pipeline stage on a synthetic corpus with known toxic, duplicate and contaminated documents."""

import random

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    add_conflicting_columns,
    write_tables,
)
from tests.support import make_arrow_table, make_df, to_pandas, values
from touchline.llm.stages import stage

LABELS = "doc_id bigint, toxic int"
BENCHMARK = "item_id bigint, text string"


def insulting(seed: int) -> str:
    """Generate text containing a made-up toxic word."""
    words = [*generate_text(seed, 100).split(), *["zorblat"] * 3]
    return " ".join(random.Random(seed).sample(words, len(words)))


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = [generate_text(seed, 100) for seed in range(200)] + EDGE_CASE_TEXTS
    duplicates = [clean[0], f"{clean[1]} more", clean[2].upper()]
    contaminated = [f"{generate_text(300, 100)} {generate_text(301, 20)}"]
    rows = make_document_rows(
        [*clean, *contaminated, *duplicates, *map(insulting, range(400, 430))]
    )
    labels = [(doc_id, int(doc_id >= 210)) for doc_id in range(len(rows)) if doc_id % 3]
    benchmark = make_arrow_table(BENCHMARK, [(1, generate_text(301, 20))])
    folder = write_tables(
        tmp_path, labels=make_arrow_table(LABELS, labels), benchmark=benchmark
    )
    docs_df = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[5], {}]),
        "score",
        "n_hit",
        "copy",
        "shuffle_key",
        "shard",
    )

    columns, ids_by_stage = docs_df.columns, {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        assert set(
            values(
                docs_df.selectExpr("concat(score, n_hit, copy, shuffle_key) AS kept"),
                "kept",
            )
        ) == {"extra" * 4}
        docs_df = stage(transform(spark, docs_df, folder))
        ids_by_stage[name] = values(docs_df.select("doc_id"), "doc_id")
    assert ids_by_stage["toxicity"] == [*sorted([*range(210), 5]), None]
    assert ids_by_stage["near_duplicates"] == [*range(207), None]
    assert ids_by_stage["decontamination"] == [*range(206), None]
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
    assert len(set(ids_by_stage["mixing"])) < len(ids_by_stage["mixing"])
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in to_pandas(docs_df).groupby("shard").slot
    )


def test_handles_empty_corpus_and_skips_completed_stages(spark, tmp_path, monkeypatch):
    schemas = {"documents": DOCUMENTS_SCHEMA, "labels": LABELS, "benchmark": BENCHMARK}
    folder = write_tables(
        tmp_path,
        **{name: make_arrow_table(schema, []) for name, schema in schemas.items()},
    )
    corpus_pipeline.run(spark, folder, f"{folder}/out")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    result = corpus_pipeline.run(spark, folder, f"{folder}/out")
    assert (result.columns, result.count()) == (
        ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"],
        0,
    )

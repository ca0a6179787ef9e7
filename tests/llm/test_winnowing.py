"""Test winnowing fingerprints against a reference implementation and verify the algorithm's guarantees."""

import random

import pytest
import regex
import xxhash
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import values
from touchline.llm import winnowing
from touchline.llm.winnowing import WinnowingSettings

DEFAULT_SETTINGS = WinnowingSettings()
CHARACTER_SETTINGS = WinnowingSettings(12, 23, winnowing.CHARACTER_PATTERN)


def reference_fingerprints(
    text: str | None, settings: WinnowingSettings = DEFAULT_SETTINGS
) -> list[tuple[int, int]]:
    """Hash each k-gram independently and select the rightmost minimum hash in each window."""
    pattern = (
        r"[\pL\pN\pM]"
        if settings.token == winnowing.CHARACTER_PATTERN
        else r"\p{Han}|[\pL\pN\pM]+"
    )
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), 42)
        for token in regex.findall(pattern, (text or "").lower())
    ]
    hashes = []
    for start in range(max(len(token_hashes) - settings.gram + 1, bool(token_hashes))):
        gram_hash = 0
        for token_hash in token_hashes[start : start + settings.gram]:
            gram_hash = (gram_hash << 1 | gram_hash >> 63) % 2**64 ^ token_hash
        hashes.append(gram_hash - 2**64 * (gram_hash >> 63))
    starts = range(max(len(hashes) - settings.window + 1, bool(hashes)))
    windows = (
        range(start, min(start + settings.window, len(hashes))) for start in starts
    )
    return [
        (hashes[pos], pos)
        for pos in sorted(
            {min(reversed(window), key=hashes.__getitem__) for window in windows}
        )
    ]


def collect_fingerprints(
    spark, texts, settings: WinnowingSettings = DEFAULT_SETTINGS
) -> list[list[tuple[int, int]]]:
    rows = collect_sorted_by_id(
        winnowing.with_fingerprints(documents(spark, texts), settings)
    )
    return [
        [(entry["hash"], entry["position"]) for entry in row["fingerprint"]]
        for row in rows
    ]


@pytest.mark.parametrize(
    "chosen",
    [
        DEFAULT_SETTINGS,
        WinnowingSettings(1, 1),
        WinnowingSettings(2, 5),
        CHARACTER_SETTINGS,
    ],
)
def test_fingerprints_match_reference(spark, chosen):
    texts = [generate_text(n_words, n_words) for n_words in range(45)] + [
        generate_text(seed, 200, "a") for seed in range(5)
    ]
    texts += [text and text[:2000] for text in EDGE_CASE_TEXTS] + [
        "la " * 40,
        "足球比赛今天晚上 8pm开始了吗",
    ]
    assert collect_fingerprints(spark, texts, chosen) == [
        reference_fingerprints(text, chosen) for text in texts
    ]


def test_ties_select_rightmost_kgram(spark):
    (fingerprints,) = collect_fingerprints(spark, ["la " * 14])
    assert [position for _, position in fingerprints] == [7, 8, 9]


def test_long_text_is_fully_fingerprinted_at_expected_density(spark):
    text = generate_text(1, 150_000)
    (fingerprints,) = collect_fingerprints(spark, [text])
    assert fingerprints == reference_fingerprints(text)
    assert len(fingerprints) / 150_000 == pytest.approx(
        2 / (DEFAULT_SETTINGS.window + 1), rel=0.03
    )


def test_detects_overlap_at_guarantee_threshold_but_not_below_kgram_size(spark):
    rng = random.Random(0)
    source = [f"w{i}" for i in range(300)]
    lengths = [DEFAULT_SETTINGS.guarantee, DEFAULT_SETTINGS.gram - 1] * 40
    overlaps = [(rng.randrange(280), length, rng.randrange(30)) for length in lengths]
    texts = [
        f"{generate_text(start, prefix_len)} {' '.join(source[start : start + length])} end"
        for start, length, prefix_len in overlaps
    ]
    fingerprinted_df = winnowing.with_fingerprints(
        documents(spark, [" ".join(source).upper(), *texts])
    )
    matches_df = winnowing.find_earlier_matches(fingerprinted_df).filter(
        "source_id = 0"
    )
    offsets = set(
        values(
            matches_df.withColumn("shift", expr("source_position - position")),
            "doc_id",
            "shift",
        )
    )
    assert offsets == {
        (doc_id, start - prefix_len)
        for doc_id, (start, length, prefix_len) in enumerate(overlaps, 1)
        if length > DEFAULT_SETTINGS.gram
    }


def test_each_copied_span_yields_one_passage_with_bounds_within_one_window(spark):
    rng = random.Random(1)
    sources = [[f"s{source_id}w{i}" for i in range(400)] for source_id in range(2)]
    texts = [" ".join(words) for words in sources]
    expected = []
    for doc_id in range(2, 30):
        words = []
        for source_id in (0, 1, 0):
            words += [
                f"d{doc_id}w{len(words) + i}" for i in range(rng.randrange(1, 20))
            ]
            copy_start = rng.randrange(250)
            length = rng.randrange(DEFAULT_SETTINGS.guarantee, 150)
            expected.append(
                (
                    doc_id,
                    len(words),
                    len(words) + length,
                    source_id,
                    copy_start - len(words),
                )
            )
            words += sources[source_id][copy_start : copy_start + length]
        texts.append(" ".join(words))

    matches_df = winnowing.find_earlier_matches(
        winnowing.with_fingerprints(documents(spark, texts))
    )
    passages_df = winnowing.find_shared_passages(matches_df).filter("source_id < 2")
    actual = values(passages_df, "doc_id", "start", "end", "source_id", "source_start")
    for (doc_id, start, end, source_id, source_start), (
        expected_id,
        expected_start,
        expected_end,
        *expected_source,
    ) in zip(actual, expected, strict=True):
        assert [doc_id, source_id, source_start - start] == [
            expected_id,
            *expected_source,
        ]
        assert (
            0 <= start - expected_start < DEFAULT_SETTINGS.window
            and 0 <= expected_end - end < DEFAULT_SETTINGS.window
        )


def test_passages_split_on_gap_or_offset_change_and_deduplicate_matches(spark):
    rows = [(9, pos, 1, pos + 100) for pos in (0, 8, 8, 16, 25, 25)] + [
        (9, 20, 1, 3),
        (9, 4, 2, 104),
    ]
    matches_df = spark.createDataFrame(
        rows, "page long, position int, source_id long, source_position int"
    )
    passages_df = winnowing.find_shared_passages(
        add_conflicting_columns(matches_df, "shift", "step"), id_column="page"
    )
    expected = [
        (9, 0, 21, 1, 100, 3),
        (9, 4, 9, 2, 104, 1),
        (9, 20, 25, 1, 3, 1),
        (9, 25, 30, 1, 125, 1),
    ]
    assert (
        values(
            passages_df, "page", "start", "end", "source_id", "source_start", "n_marks"
        )
        == expected
    )
    assert (
        winnowing.find_shared_passages(matches_df.limit(0), id_column="page").collect()
        == []
    )


def test_duplicates_match_only_first_occurrence(spark):
    docs_df = documents(spark, [generate_text(3, 60)] * 400)
    null_id_df = docs_df.limit(1).withColumn("doc_id", lit(None).cast("long"))
    matches_df = winnowing.find_earlier_matches(
        winnowing.with_fingerprints(
            add_conflicting_columns(docs_df.union(null_id_df), "hash", "source")
        )
    )
    assert values(matches_df, "source_id") == [0] * 399 * len(
        reference_fingerprints(generate_text(3, 60))
    )


def test_similarity_is_jaccard_index_of_hashes(spark):
    text_a = generate_text(1, 300)
    text_b = f"{generate_text(1, 200)} {generate_text(2, 100)}"
    hashes_a, hashes_b = (
        {gram_hash for gram_hash, _ in reference_fingerprints(text)}
        for text in (text_a, text_b)
    )
    pairs = [
        (text_a, text_b),
        (text_a, f"{text_a.upper()}!"),
        (text_a, None),
        ("", "?"),
    ]
    fingerprint_cols = (winnowing.fingerprint(name) for name in "ab")
    rows = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(winnowing.jaccard_similarity(*fingerprint_cols))
        .collect()
    )
    assert [similarity for (similarity,) in rows] == [
        len(hashes_a & hashes_b) / len(hashes_a | hashes_b),
        1,
        0,
        1,
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        documents(spark, ["a b", None]), "fingerprint", "hash", "position"
    )
    rows = collect_sorted_by_id(winnowing.with_fingerprints(docs_df.union(docs_df)))
    assert [len(row["fingerprint"]) for row in rows] == [1, 1, 0, 0]
    assert_conflicting_columns_preserved(rows)
    assert (
        winnowing.find_earlier_matches(
            winnowing.with_fingerprints(docs_df.limit(0))
        ).collect()
        == []
    )


def test_fingerprint_plan_has_no_python_udfs_or_shuffle(spark, tiny):
    fingerprinted_df = winnowing.with_fingerprints(
        spark.read.parquet(f"{tiny}/documents.parquet")
    )
    plan = fingerprinted_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_rejects_invalid_settings():
    for gram, window in ((0, 4), (64, 4), (5, 0)):
        with pytest.raises(ValueError, match="must be"):
            WinnowingSettings(gram, window)

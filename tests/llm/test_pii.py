"""Test PII detection against plain regular expressions. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    make_document_rows,
    documents,
    add_conflicting_columns,
    write_tables,
)
from tests.support import make_arrow_table
from touchline.llm import pii, queries


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[str]:
    spans = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RECOGNIZERS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [serialized for *_, serialized in sorted(spans)]


def extract_spans(row: dict) -> list[tuple]:
    return [
        (span["kind"], row["text"][span["start"] : span["end"]], span["score"])
        for span in row["pii_spans"]
    ]


def test_base_spans_match_reference_on_random_text(spark, tmp_path):
    rng = random.Random(0)
    fragments = [*"@.. -+_(😀é\n", "a", "x@y.z", "1", "007", "255", "256", "1.2.3.4"]
    fragments += ["4111 1111 1111 1111", "+1 555 0100"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "+4111111111119",
        "4111111111111111@a.b",
        "😀 u@v.w, " * 3000,
    ]
    folder = write_tables(
        tmp_path,
        documents=make_arrow_table(DOCUMENTS_SCHEMA, make_document_rows(texts)),
    )
    for row, text in zip(
        collect_sorted_by_id(queries.personal_data(spark, folder)), texts, strict=True
    ):
        expected = reference_spans(text)
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in REFERENCE_RECOGNIZERS
        ] == expected, text
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_RECOGNIZERS
        )


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32, not GB83WEST12345698765432": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "Visa 4111111111111111": [("card", "4111111111111111", 1.0)],
        "4111111111111111 is the order, 4111111111111112 nothing": [
            ("card", "4111111111111111", 0.4)
        ],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.3)],
        "SSN 123-45-6789 or SSN 666-45-6789": [("ssn", "123-45-6789", 0.7)],
        "part 123-45-6789 of (212) 555-0100 or 046 454 286": [],
        "call (212) 555-0100": [("local_phone", "(212) 555-0100", 0.6)],
        "call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100", 1.0)],
        "social insurance 046 454 286; social insurance 046 454 287": [
            ("sin", "046 454 286", 0.6)
        ],
    }
    rows = collect_sorted_by_id(
        pii.detect_pii(add_conflicting_columns(documents(spark, cases), "pii_spans"))
    )
    assert [extract_spans(row) for row in rows] == list(cases.values())
    assert_conflicting_columns_preserved(rows)


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "+1" + "(" * 300_000,
    ]
    texts.append("a@b" + ".c" * 99_999)
    rows = collect_sorted_by_id(pii.detect_pii(documents(spark, texts)))
    assert [extract_spans(row) for row in rows] == [[]] * (len(texts) - 1) + [
        [("email", texts[-1], 0.8)]
    ]
    assert pii.detect_pii(documents(spark, [])).collect() == []


def test_redaction(spark):
    detected_df = pii.detect_pii(
        documents(
            spark, ["😀 a@b.c, +4111111111119 or 1.2.3.4!", "a@b.c", "plain", None]
        )
    )
    redacted = collect_sorted_by_id(
        detected_df.withColumn("text", pii.redact(col("text"), col("pii_spans")))
    )
    assert [row["text"] for row in redacted] == [
        "😀 [EMAIL], [PHONE] or [IP]!",
        "[EMAIL]",
        "plain",
        None,
    ]


def test_iban_span_ends_at_country_specific_length(spark):
    spanish = "ES91 2100 0418 4502 0005 1332"
    belgian = "BE68539007547034"
    unlisted = "DZ58 0002 1000 0111 3000 0005 70"
    cases = {
        f"{spanish} BIC EXAMESBB": [spanish],
        f"{belgian} 250 EUR": [belgian],
        f"{spanish} {belgian}": [spanish, belgian],
        f"{unlisted}.": [unlisted],
        f"{spanish[:-1]}3 BIC": [],
    }
    rows = collect_sorted_by_id(pii.detect_pii(documents(spark, cases)))
    assert [
        [match for kind, match, _ in extract_spans(row) if kind == "iban"]
        for row in rows
    ] == list(cases.values())


def test_duplicate_rows_are_preserved_with_identical_spans(spark):
    # Synthetic email address.
    docs_df = documents(spark, ["Write to nobody@example.test today", None])
    rows = collect_sorted_by_id(pii.detect_pii(docs_df.union(docs_df)))
    actual = [
        [(span["kind"], span["start"]) for span in row["pii_spans"]] for row in rows
    ]
    assert actual == [[("email", 9)]] * 2 + [[]] * 2

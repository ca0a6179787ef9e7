"""PII detection and redaction using regex matching, validation checks and context-based scoring.

Each PII type is matched independently, leftmost first and without overlap. A match that fails validation
is dropped without trying a shorter one. Spans of different types may overlap. Offsets are zero-based
code point positions, and span ends are exclusive. A null text has no spans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    format_string,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
)

from touchline.llm.columns import let, cumulative_sum

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.3

_SPANS_SCHEMA = (
    "array<struct<start: long, rank: int, end: long, kind: string, score: double>>"
)
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
# The part after the check digits. Country-specific lengths are tried first so that a following word is not consumed.
_IBAN_ACCOUNT_PATTERN = "|".join(
    [
        *(
            f"(?<=(?:{countries})..)(?: ?[A-Z0-9]){{{length - 4}}}"
            for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
        ),
        "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    ]
)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _split_characters(value: Column) -> Column:
    return regexp_extract_all(value, lit("."), 0)


def luhn(match: Column) -> Column:
    """Return whether the digits of `match` pass the Luhn check."""

    def weight_digit(character: Column, index: Column) -> Column:
        digit = character.cast("int")
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    values = transform(_split_characters(reverse(_extract_digits(match))), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def mod_97(match: Column) -> Column:
    """Return whether `match` has a valid IBAN length and valid ISO 7064 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(translate(match, " ", ""), "^(.{4})(.*)$", "$2$1")
    return F.length(rotated).between(15, 34) & (
        aggregate(_split_characters(rotated), lit(0), update_remainder) == 1
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    Matches of the Java regex `pattern` must contain a digit or `@`, and are kept if they pass `check`. The base
    `score` is raised by `CONTEXT_BONUS` near a `supporting` word and lowered by the same amount near an
    `opposing` word. If `certain` is set, valid matches are reported regardless of their score.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    supporting: str
    opposing: str = "order|invoice|serial|tracking|isbn|version"
    certain: bool = False


# The possessive quantifiers and lookbehinds do not change the matches. They keep matching time linear
# and avoid stack overflows on very long runs of characters.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        check=isnotnull,
        score=0.8,
        supporting="e-?mail|mail|contact|write",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        check=lambda match: match.rlike(
            rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"
        ),
        score=0.6,
        supporting="ip|ipv4|address|host|server|client",
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        check=lambda match: when(
            F.length(_extract_digits(match)).between(12, 19), luhn(match)
        ),
        score=0.7,
        supporting="card|visa|mastercard|amex|credit|debit|cvv",
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda match: F.length(_extract_digits(match)).between(9, 15),
        score=0.7,
        supporting="phone|telephone|tel|call|mobile|cell|fax",
        certain=True,
    ),
    Recognizer(
        "iban",
        rf"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{{2}}(?:{_IBAN_ACCOUNT_PATTERN})(?![A-Za-z0-9])",
        check=mod_97,
        score=0.8,
        supporting="iban|account|bank|transfer",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        check=lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
        score=0.4,
        supporting="ssn|social security",
    ),
    Recognizer(
        "sin",
        r"[0-9](?<![0-9-].)[0-9]{2}[ -][0-9]{3}[ -][0-9]{3}(?![0-9-])",
        check=luhn,
        score=0.3,
        supporting="sin|social insurance",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(2-9])(?<![0-9+][ .-]?)(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        check=isnotnull,
        score=0.3,
        supporting="phone|telephone|tel|call|mobile|cell|fax",
    ),
)


def detect_pii(
    docs: DataFrame,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `pii_spans` to `docs`: an array of `(kind, start, end, score)` sorted by start, then recognizer order."""
    text = col(text_column)
    empty_spans = array().cast(_SPANS_SCHEMA)
    spans = concat(
        *(
            _find_spans(text, rank, recognizer, min_score)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    sorted_spans = when(text.rlike("[0-9@]"), sort_array(spans)).otherwise(empty_spans)
    fields = ("kind", "start", "end", "score")
    return docs.withColumn(
        "pii_spans",
        transform(sorted_spans, lambda s: struct(*(s[n].alias(n) for n in fields))),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a `[KIND]` placeholder. Overlapping spans share the first span's placeholder."""

    def replace_span(characters: Column, state: Column, span: Column) -> Column:
        gap = F.slice(characters, state["at"] + 1, span["start"] - state["at"])
        with_placeholder = concat(
            state["done"],
            array_join(gap, ""),
            format_string("[%s]", upper(span["kind"])),
        )
        redacted = when(span["start"] >= state["at"], with_placeholder).otherwise(
            state["done"]
        )
        return struct(
            redacted.alias("done"), greatest(state["at"], span["end"]).alias("at")
        )

    def replace_all(characters: Column) -> Column:
        return aggregate(
            spans,
            expr("struct('' AS done, 0L AS at)"),
            lambda state, span: replace_span(characters, state, span),
            lambda state: concat(state["done"], substr(text, state["at"] + 1)),
        )

    return when(size(spans) > 0, let(split(text, ""), replace_all)).otherwise(text)


def _find_spans(
    text: Column, rank: int, recognizer: Recognizer, min_score: float
) -> Column:
    """Return the scored spans for one recognizer.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column, end_offsets: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            context_size = lit(CONTEXT_CHARACTERS)
            score = _score_match(
                recognizer,
                concat_ws(
                    " ", right(gaps[i], context_size), left(gaps[i + 1], context_size)
                ),
            )
            fields = (
                end_offsets[i] - F.length(match),
                lit(rank),
                end_offsets[i],
                lit(recognizer.kind),
            )
            return struct(*fields, when(recognizer.check(match), score))

        threshold = 0.0 if recognizer.certain else min_score
        return F.filter(
            transform(matches, build_span).cast(_SPANS_SCHEMA),
            lambda span: span["score"] >= threshold,
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        end_offsets = cumulative_sum(
            transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
        )
        return let(end_offsets, lambda offsets: build_spans(matches, gaps, offsets))

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_SCHEMA))

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def context_contains(keywords: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{keywords})\b").cast("int")

    score = recognizer.score + CONTEXT_BONUS * (
        context_contains(recognizer.supporting) - context_contains(recognizer.opposing)
    )
    return F.round(least(greatest(score, lit(0.0)), lit(1.0)), 6)

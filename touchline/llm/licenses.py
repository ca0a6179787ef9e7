"""Sentence-based license detection (German, Manabe and Inoue, 2010).

Each text is split into sentences, and those containing a legal term are normalized and mapped to the
IDs of known license sentences. Rules then match sequences of IDs to licenses. Rules apply in order and
consume the sentences they match, so a license must be listed before any license it extends. Any other
sentence breaks a sequence, so a license with an added condition is not mistaken for the standard one. A full
license text matches as one sequence from title to end, even if it mentions other licenses. A sentence or
SPDX expression that grants several licenses counts as one sentence per license, and negated grants are ignored.
Each text is scanned within its own row, in time linear in its length.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from touchline.llm.columns import let

# Ordered from least to most restrictive.
CATEGORIES = (
    "none",
    "public-domain",
    "permissive",
    "unknown",
    "copyleft",
    "restricted",
    "proprietary",
)
UNKNOWN = "unknown"
# Sentence ID for one or more sentences with no legal term. Fragments shorter than three words are ignored.
PROSE = "prose"
_THREE_WORDS_PATTERN = r"\p{L}\P{L}++\p{L}++\P{L}++\p{L}"

# Prefilter: only sentences containing one of these terms are classified.
_LEGAL_TERMS = (
    *(
        "licen",
        "copyright",
        "©",
        "rights",
        "permission",
        "redistribut",
        "warrant",
        "liable",
        "advertising",
    ),
    *(
        "public domain",
        "creative commons",
        "cc by",
        "cc-by",
        "cc0",
        "gpl",
        "commercial",
        "end of terms",
    ),
)
_SENTENCE_END = r"(?<=[.!?])(?<!\b(?:v|ver|inc|ltd|co|corp|no)\.)\s+|(?<=conditions:|met:)\s+|\n[ \t\r/*#;-]*+\n"
_GRANT_VERBS = (
    "(?:licensed|released|distributed|available|published|provided|modify it)"
)
_NEGATION = r"(?:\b(?:not|cannot|never|neither|no longer)|n t)"
_NEGATED_GRANT = (
    rf"{_NEGATION}(?: (?!only)\w+){{0,2}}? {_GRANT_VERBS}(?: n?or {_GRANT_VERBS})*+"
)
# Regex replacements that reduce text to space-separated words and numbers and standardize "license" and versions.
_NORMALIZATION_RULES = (
    ("©", " copyright "),
    (r"(?<=[0-9])\+", " or later "),
    (r"[^\p{L}\p{N}]++", " "),
    ("licenc", "licens"),
    (r"(?:\b(?:version|ver|v) ?|(?<=gpl)v?)(?=[0-9])", " "),
    (" +", " "),
    (_NEGATED_GRANT, "denied"),
)
_LICENSED_UNDER = rf"(?:\b{_GRANT_VERBS}\b.{{0,40}}\bunder|governed by)"
_TITLE_PREFIX = "(?:the terms of )?(?:either (?:of )?)?(?:the |an? )?"
_GRANT = rf"(?<!not )(?:{_LICENSED_UNDER}|subject to|^license|spdx license identifier) {_TITLE_PREFIX}"
# Context required after an ambiguous license name, and the suffix allowed after a license title in a heading.
_LICENSE_CONTEXT_LOOKAHEAD = r"(?=$| (?:licens\w+|or|and|at your|style|open source|terms|see|copyright|https?)\b)"
_TITLE_SUFFIX = r"(?: (?:license|mit|universal|international|[0-9]+|\w+ (?:19|20)[0-9][0-9]))*+(?:$| https? )"
# Matches one license in an SPDX expression, including the preceding tag or operator and any trailing exception.
_SPDX_TERM = r"(?:spdx-license-identifier:|\G(?!\A) ++(?:or|and) )[ \t(]*+([\w.+-]++(?: [0-9.+]++)?)(?: with [\w.-]++)?\)*+"


class Rule(NamedTuple):
    """Maps a sequence of consecutive sentence IDs to a license, identified by its SPDX name.

    `a|b` matches either ID, `a?` is optional, and `...` greedily matches any non-title sentences.
    """

    license: str
    category: str
    sentences: str


def _named_licenses() -> list[tuple[str, str, str]]:
    """Return `(SPDX name, category, pattern)` for licenses that one sentence can grant by name, most specific first."""
    entries = []
    gnu_variants = {
        "AGPL": ("affero ", ["3.0"]),
        "LGPL": ("(?:lesser|library) ", ["2.1", "2.0", "3.0"]),
    }
    for family, (variant, versions) in (
        gnu_variants | {"GPL": ("", ["1.0", "2.0", "3.0"])}
    ).items():
        title = f"(?:gnu )?(?:{variant}general public license|{family.lower()})"
        for version in versions:
            versioned_title = rf"{title}\b[^0-9]{{0,80}} {version.replace('.0', '(?: 0)?').replace('.', ' ')}"
            entries.append(
                (
                    f"{family}-{version}-or-later",
                    "copyleft",
                    rf"{versioned_title}\b.{{0,60}} later",
                )
            )
            entries.append((f"{family}-{version}-only", "copyleft", versioned_title))
        entries.append((f"LicenseRef-{family}", "copyleft", title))

    cc_terms = {
        "BY": "attribution",
        "NC": "non ?commercial",
        "SA": "share ?alike",
        "ND": "no ?deriv(?:ative)?s",
    }
    for variant in ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-ND", "BY-SA", "BY"):
        title = "(?:cc|creative commons)" + "".join(
            f" (?:{t.lower()}|{cc_terms[t]})" for t in variant.split("-")
        )
        category = (
            "restricted"
            if "N" in variant
            else "copyleft" if "SA" in variant else "permissive"
        )
        entries += [
            (f"CC-{variant}-{v}", category, f"{title} {v.replace('.', ' ')}")
            for v in ("2.0", "3.0", "4.0")
        ]
        entries.append((f"LicenseRef-CC-{variant}", category, title))

    return [
        *entries,
        ("CC0-1.0", "public-domain", "(?:cc0|creative commons (?:cc0|zero))"),
        ("Unlicense", "public-domain", "unlicense"),
        ("Apache-2.0", "permissive", "apache (?:software )?(?:license )?2"),
        ("MIT", "permissive", f"mit{_LICENSE_CONTEXT_LOOKAHEAD}"),
        ("ISC", "permissive", f"isc{_LICENSE_CONTEXT_LOOKAHEAD}"),
        (
            "BSD-3-Clause",
            "permissive",
            "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        ),
        ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
        ("BSL-1.0", "permissive", "(?:boost software license|bsl 1 0)"),
        ("Zlib", "permissive", f"zlib{_LICENSE_CONTEXT_LOOKAHEAD}"),
        ("Artistic-2.0", "permissive", "artistic (?:license )?2"),
        ("Artistic-1.0", "permissive", "artistic (?:license|1)"),
        ("MPL-1.1", "copyleft", "(?:mozilla public license|mpl) 1 1"),
        ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl) 2"),
        ("EPL-1.0", "copyleft", "(?:eclipse public license|epl) 1"),
        ("EPL-2.0", "copyleft", "(?:eclipse public license|epl) 2"),
        ("ODbL-1.0", "copyleft", "(?:open database license|odbl)"),
        *(
            (
                f"GFDL-1.{minor}",
                "copyleft",
                f"(?:gnu free documentation license|gfdl) 1 {minor}",
            )
            for minor in (1, 2, 3)
        ),
        ("LicenseRef-GFDL", "copyleft", "(?:gnu free documentation license|gfdl)"),
        ("BUSL-1.1", "restricted", "(?:business source license|busl)"),
        ("SSPL-1.0", "restricted", "(?:server side public license|sspl)"),
    ]


_TITLES = "|".join(pattern for _, _, pattern in _named_licenses())
# Matches a grant up to the "or" or "and" that introduces another license title.
_ADDITIONAL_GRANT_PREFIX = (
    rf"((?:{_GRANT}|\G(?!\A)).{{1,200}}?) (?:and or|or|and) (?:at your option )?(?:under )?{_TITLE_PREFIX}"
    rf"(?=(?:{_TITLES})\b)"
)

# Maps each known sentence ID to a pattern for the normalized sentence. The first match wins.
SENTENCE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "mit-warranty": "the software is provided as is without warranty of any kind",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc-warranty": "the software is provided as is and .{1,60} disclaims all warranties",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "bsd-warranty": "this software is provided by .{1,120} as is and any express(?:ed)? or implied warranties",
    "no-liability": "in no event shall .{1,120} be liable for any",
    "apache-use": "^you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-warranty": "distributed under the license is distributed on an as is basis",
    "apache-terms": "see the license for the specific language governing permissions",
    "gnu-warranty": "is distributed in the hope that it will be useful but without any warranty",
    "gnu-details": "see the gnu .{0,10}general public license for more details",
    "gnu-copy": "you should have received a copy of the gnu .{0,10}general public license",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "end-of-terms": "^end of terms and conditions$",
    "lgpl-end": "permanent authorization for you to choose that version for the library",
    "gfdl-end": "we recommend releasing these examples in parallel under your choice of free software license",
    "mpl-end": "version of this file under either the mpl or|incompatible with secondary licenses as defined by",
    **{
        f"title-{name.lower()}": rf"^(?:the )?{pattern}{_TITLE_SUFFIX}"
        for name, _, pattern in _named_licenses()
    },
    **{
        f"under-{name.lower()}": rf"{_GRANT}{pattern}\b| (?:is|are) {pattern}(?: 0)? licensed\b"
        for name, _, pattern in _named_licenses()
    },
    "under-other": rf"(?<!not ){_LICENSED_UNDER} .{{0,80}}\blicense\b|spdx license identifier",
    "public-domain": r"(?<!not )\b(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    "not-commercial": "not (?:be used )?for commercial (?:use|purposes)|non ?commercial (?:use|purposes) only",
    "rights-reserved": r"\ball rights reserved\b",
    "copyright": r"\bcopyright (?:c |copyright )?[0-9]{4}\b",
}

_RIGHTS_RESERVED = f"rights-reserved? {PROSE}?"
_HEADING = f"title-mit|title-isc|title-bsd-2-clause|title-bsd-3-clause? copyright? {_RIGHTS_RESERVED}"
_BSD = f"{_HEADING} bsd-grant bsd-source bsd-binary"
# Sentence IDs that end the full text, or its appendix, for each license family.
_CLOSING_SENTENCES = {
    "Apache": "end-of-terms|apache-terms",
    "AGPL": "end-of-terms|gnu-copy",
    "GPL": "end-of-terms|gnu-copy",
    "LGPL": "end-of-terms|gnu-copy|lgpl-end",
    "GFDL": "gfdl-end",
    "MPL": "mpl-end",
}
RULES = (
    *(
        Rule(name, category, f"title-{name.lower()} ... {last}")
        for name, category, _ in _named_licenses()
        if (last := _CLOSING_SENTENCES.get(name.partition("-")[0]))
    ),
    Rule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} bsd-advertising bsd-endorsement bsd-warranty",
    ),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} bsd-endorsement bsd-warranty"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD} bsd-warranty"),
    Rule("MIT", "permissive", f"{_HEADING} mit-grant mit-notice mit-warranty"),
    Rule("ISC", "permissive", f"{_HEADING} isc-grant isc-warranty"),
    Rule("Unlicense", "public-domain", "unlicense-grant"),
    *(
        Rule("LicenseRef-Unknown", UNKNOWN, f"{_HEADING} {family}-grant")
        for family in ("bsd", "mit", "isc")
    ),
    *(
        Rule(
            name,
            category,
            f"{_RIGHTS_RESERVED} under-{name.lower()}|title-{name.lower()}",
        )
        for name, category, _ in _named_licenses()
    ),
    Rule("LicenseRef-Public-Domain", "public-domain", "public-domain"),
    Rule("LicenseRef-Unknown", UNKNOWN, f"{_RIGHTS_RESERVED} under-other"),
    Rule("LicenseRef-Non-Commercial", "restricted", "not-commercial"),
    Rule("LicenseRef-All-Rights-Reserved", "proprietary", "rights-reserved"),
)


def scan_licenses(
    docs: DataFrame,
    text_column: str = "text",
    sentence_patterns: dict[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add `license_sentences`, `licenses` and `license_category` columns to `docs`.

    They hold the IDs of the legal sentences, the distinct licenses in order of appearance, and the most
    restrictive of their `CATEGORIES`. Null texts and texts without a license get the category "none".
    """
    classified_df = docs.withColumn(
        "license_sentences",
        let(
            lower(text_column),
            lambda lower_text: _classify_sentences(lower_text, sentence_patterns),
        ),
    )
    sentence_ids = col("license_sentences")
    license_names = when(
        size(sentence_ids) > 0, _apply_rules(rules, sentence_ids)
    ).otherwise(sentence_ids)
    licenses_df = classified_df.withColumns(
        {
            "license_sentences": array_remove(sentence_ids, PROSE),
            "licenses": license_names,
        }
    )

    def category_if_present(category: str) -> Column:
        names = " ".join(rule.license for rule in rules if rule.category == category)
        return when(arrays_overlap("licenses", split(lit(names), " ")), category)

    return licenses_df.withColumn(
        "license_category",
        coalesce(*map(category_if_present, CATEGORIES[:0:-1]), lit("none")),
    )


def _contains_legal_terms(lower_text: Column) -> Column:
    return exists(lit(list(_LEGAL_TERMS)), lambda term: lower_text.contains(term))


def _classify_sentences(
    lower_text: Column, sentence_patterns: dict[str, str]
) -> Column:
    def match_sentence(sentence: Column) -> Column:
        return coalesce(
            *(
                when(sentence.rlike(pattern), name)
                for name, pattern in sentence_patterns.items()
            ),
            lit(UNKNOWN),
        )

    def normalize(sentence: Column) -> Column:
        return trim(
            reduce(
                lambda acc, rule: regexp_replace(acc, *rule),
                _NORMALIZATION_RULES,
                sentence,
            )
        )

    def split_grants(sentence: Column) -> Column:
        return split(
            regexp_replace(
                normalize(sentence), _ADDITIONAL_GRANT_PREFIX, "$1\nlicensed under "
            ),
            "\n",
        )

    def get_sentence_ids(sentence: Column) -> Column:
        prose_ids = array_repeat(
            lit(PROSE), sentence.rlike(_THREE_WORDS_PATTERN).cast("int")
        )
        return when(
            _contains_legal_terms(sentence),
            transform(split_grants(sentence), match_sentence),
        ).otherwise(prose_ids)

    spdx_expanded = regexp_replace(
        lower_text, _SPDX_TERM, "\n\nspdx-license-identifier: $1\n\n"
    )
    sentence_ids = flatten(
        transform(split(spdx_expanded, _SENTENCE_END), get_sentence_ids)
    )
    return when(_contains_legal_terms(lower_text), sentence_ids).otherwise(
        array().cast("array<string>")
    )


def _apply_rules(rules: Sequence[Rule], sentence_ids: Column) -> Column:
    """Serialize the IDs as `<a><b>`, replace each rule's matches with `[license]`, and extract the licenses."""

    def token_to_regex(token: str) -> str:
        alternatives = "|".join(rf"\Q{name}\E" for name in token.rstrip("?").split("|"))
        return (
            r"(?:(?!<title-)[^\[])*"
            if token == "..."
            else f"(?:<(?:{alternatives})>){'?' * token.endswith('?')}"
        )

    def apply_rule(sequence: Column, rule: Rule) -> Column:
        return regexp_replace(
            sequence,
            "".join(map(token_to_regex, rule.sentences.split())),
            f"[{rule.license}]",
        )

    serialized = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    collapsed = regexp_replace(serialized, f"(?:<{PROSE}>)++", f"<{PROSE}>")
    rewritten = let(collapsed, lambda sequence: reduce(apply_rule, rules, sequence))
    return array_distinct(regexp_extract_all(rewritten, lit(r"\[([^\]]+)\]"), 1))

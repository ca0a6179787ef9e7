"""Date parsing and formatting for feeds and result files, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_YEAR_PATTERN = r"(?!0000)\d{4}"

_FULL_ISO_PATTERN = (
    rf"\A{_YEAR_PATTERN}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_PATTERN = (
    rf"\A{_PADDING_PATTERN}({_YEAR_PATTERN}-\d\d-\d\d)"
    rf"(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?{_PADDING_PATTERN}\z"
)
_COMPACT_ISO_PATTERN = rf"\A{_PADDING_PATTERN}({_YEAR_PATTERN})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z{_PADDING_PATTERN}\z"
_RFC_822_PATTERN = (
    rf"\A{_PADDING_PATTERN}(?:[A-Za-z]+, *)?(\d\d? [A-Za-z]{{3}} {_YEAR_PATTERN}) +(\d\d:\d\d)(:\d\d)?"
    rf"(?: +(?:([+-]\d{{4}})|([A-Za-z]+)))?{_PADDING_PATTERN}\z"
)
_DAY_FIRST_PATTERN = rf"\A(\d\d?)/(\d\d?)/(\d\d|{_YEAR_PATTERN})\z"

# North American time zone abbreviations defined by RFC 822. Any other name is treated as UTC.
ZONE_OFFSETS = {
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = 69


def _extract_group(text: str, pattern: str, index: int) -> str:
    return f"regexp_extract({text}, r'{pattern}', {index})"


def _default_if_empty(value: str, default: str) -> str:
    return f"regexp_replace({value}, '^$', '{default}')"


def parse_publication_time(text: str) -> Column:
    """Parse an ISO-8601, compact ISO or RFC-822 string as a timestamp; return null for any other format.

    Spark's cast is too lenient: it accepts a bare year or time and interprets BST as Bangladesh
    Standard Time. The format is therefore validated first and normalised to full ISO with an explicit zone.
    """
    zone_entries = ", ".join(
        f"'{name}', '{offset}'" for name, offset in ZONE_OFFSETS.items()
    )
    normalised_iso = f"""concat(
        {_extract_group(text, _ISO_PATTERN, 1)}, 'T', {_default_if_empty(_extract_group(text, _ISO_PATTERN, 2), "00:00")},
        {_default_if_empty(_extract_group(text, _ISO_PATTERN, 3), ":00")}, {_default_if_empty(_extract_group(text, _ISO_PATTERN, 4), "Z")})"""
    named_zone_offset = f"coalesce(try_element_at(map({zone_entries}), {_extract_group(text, _RFC_822_PATTERN, 5)}), '')"
    normalised_rfc_822 = f"""concat(
        CAST(try_to_date({_extract_group(text, _RFC_822_PATTERN, 1)}, 'd MMM yyyy') AS string), 'T',
        {_extract_group(text, _RFC_822_PATTERN, 2)}, {_default_if_empty(_extract_group(text, _RFC_822_PATTERN, 3), ":00")},
        {_default_if_empty(f"concat({_extract_group(text, _RFC_822_PATTERN, 4)}, {named_zone_offset})", "Z")})"""
    return expr(f"""try_cast(CASE
        WHEN {text} RLIKE r'{_FULL_ISO_PATTERN}' THEN {text}
        WHEN {text} RLIKE r'{_COMPACT_ISO_PATTERN}' THEN regexp_replace({text}, r'{_COMPACT_ISO_PATTERN}', '$1-$2-$3T$4:$5:$6Z')
        WHEN {text} RLIKE r'{_ISO_PATTERN}' THEN {normalised_iso}
        WHEN {text} RLIKE r'{_RFC_822_PATTERN}' THEN {normalised_rfc_822}
    END AS timestamp)""")


def parse_day_first_date(text: str) -> Column:
    """Parse a day/month/year date with a two- or four-digit year as midnight UTC; return null if invalid."""
    day, month, year = (
        _extract_group(text, _DAY_FIRST_PATTERN, index) for index in (1, 2, 3)
    )
    century = f"CASE WHEN length({year}) <> 2 THEN '' WHEN {year} >= '{CENTURY_PIVOT}' THEN '19' ELSE '20' END"
    return expr(
        f"try_cast(concat({century}, {year}, '-', {month}, '-', {day}, 'T00:00:00Z') AS timestamp)"
    )


def format_utc_timestamp(timestamp: str) -> Column:
    """Format `timestamp` like 2026-09-05T19:08:30+00:00, including microseconds only when non-zero."""
    micros = f"unix_micros({timestamp})"
    utc_string = f"CAST(timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00') AS string)"
    padded = f"rpad({utc_string}, IF({micros} % 1000000 = 0, 19, 26), '0')"
    return expr(f"concat(replace({padded}, ' ', 'T'), '+00:00')")

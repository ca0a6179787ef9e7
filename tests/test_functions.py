"""Tests for the date, text, loss and p-value column functions."""

import math
import re
from datetime import UTC, datetime, timedelta, timezone
from email.utils import format_datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests.support import at, make_df, to_records
from touchline.functions import dates, forecasts, statistics, text


def evaluate_column(spark, column, inputs, data_type="string"):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row["y"] for row in to_records(df.select(column.alias("y")))]


def test_parses_supported_publication_time_formats(spark):
    cases = {
        "20260815T113000Z": "2026-08-15 11:30",
        "2026-09-05": "2026-09-05 00:00",
        "2026-09-05 19:08": "2026-09-05 19:08",
        "2026-09-05T19:08+01:00": "2026-09-05 18:08",
        "2026-09-05T20:08:30+01:00": "2026-09-05 19:08:30",
        "\t2026-09-05T19:08:30.25Z\xa0\n": "2026-09-05 19:08:30.250",
        "2026-09-05T19:08:30.123456789-05:30": "2026-09-06 00:38:30.123456",
        "2026-03-08T02:30:00": "2026-03-08 02:30",
        "Sat, 05 Sep 2026 19:08:30 GMT": "2026-09-05 19:08:30",
        "Mon, 5 Sep 2026 19:08 +0130": "2026-09-05 17:38",
        "05 Sep 2026 19:08:30 EST": "2026-09-06 00:08:30",
        "05 Dec 2026 19:08:30 PDT": "2026-12-06 02:08:30",
        "05 Sep 2026 19:08:30 BST": "2026-09-05 19:08:30",
        "Sat, 05 Sep 2026 19:08:30": "2026-09-05 19:08:30",
    }
    assert evaluate_column(spark, dates.parse_publication_time("x"), cases) == [
        at(expected) for expected in cases.values()
    ]


def test_invalid_publication_times_parse_to_null(spark):
    invalid = [
        None,
        "",
        "2026",
        "2026-09",
        "19:45",
        "yesterday",
        "now",
        "2026-11-31T08:00:00Z",
        "2026-09-05T24:00",
    ]
    invalid += [
        "31 Feb 2026 10:00 GMT",
        "05 Foo 2026 10:00",
        "05 Sep 2026",
        "20261315T113000Z",
        "0000-01-01",
        "2026-9-5",
    ]
    assert evaluate_column(spark, dates.parse_publication_time("x"), invalid) == [
        None
    ] * len(invalid)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1971, 1, 1), datetime(2200, 1, 1)),
            st.integers(-14 * 60, 14 * 60),
        ),
        min_size=40,
    )
)
def test_timestamps_round_trip_through_format_and_parse(spark, cases):
    timestamps = [
        naive_dt.replace(tzinfo=timezone(timedelta(minutes=offset)))
        for naive_dt, offset in cases
    ]
    formatted = [ts.isoformat() for ts in timestamps] + [
        format_datetime(ts) for ts in timestamps
    ]
    assert evaluate_column(
        spark, dates.parse_publication_time("x"), formatted
    ) == timestamps + [ts.replace(microsecond=0) for ts in timestamps]
    assert evaluate_column(
        spark, dates.format_utc_timestamp("x"), timestamps, "timestamp"
    ) == [ts.astimezone(UTC).isoformat() for ts in timestamps]


def test_parses_day_first_dates(spark):
    cases = {
        "08/08/15": "2015-08-08",
        "8/9/2015": "2015-09-08",
        "31/12/68": "2068-12-31",
        "01/01/69": "1969-01-01",
    }
    invalid = ["31/02/15", "12/13/15", "2015-08-08", "1/1/201", "", None]
    assert evaluate_column(
        spark, dates.parse_day_first_date("x"), [*cases, *invalid]
    ) == [*map(at, cases.values()), *[None] * len(invalid)]


def test_strip_trims_unicode_whitespace(spark):
    assert evaluate_column(
        spark, text.strip("x"), [" \t a\xa0b \r\n\N{IDEOGRAPHIC SPACE}", "\x85", None]
    ) == ["a\xa0b", "", None]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text("aé1_ .&⚽", max_size=9),
            st.text("aé1_ .&⚽", min_size=1, max_size=2),
        ),
        min_size=150,
    )
)
def test_contains_phrase_matches_whole_word_regex(spark, pairs):
    result_df = make_df(spark, "body string, phrase string", pairs).select(
        expr(text.contains_phrase("body", "phrase"))
    )
    expected = [
        bool(re.search(rf"(?<!\w){re.escape(phrase)}(?!\w)", body))
        for body, phrase in pairs
    ]
    assert [is_match for (is_match,) in result_df.collect()] == expected


def test_computes_forecast_losses(spark):
    rows = [
        (0.5, 0.3, 0.2, 0),
        (0.6, 0.3, 0.1, 0),
        (1.0, 0.0, 0.0, 2),
        (0.4, 0.4, 0.2, 1),
        (0.1, 0.45, 0.45, 1),
    ]
    losses = to_records(
        make_df(
            spark, "p_home double, p_draw double, p_away double, outcome int", rows
        ).withColumns(forecasts.loss_columns())
    )
    assert losses[0]["rps"] == pytest.approx(0.145)
    assert (losses[1]["brier"], losses[1]["log_loss"]) == pytest.approx(
        (0.26, -math.log(0.6))
    )
    assert (
        losses[2]["log_loss"],
        losses[2]["rps"],
        losses[2]["brier"],
    ) == pytest.approx((-math.log(1e-15), 1, 2))
    assert [row["is_hit"] for row in losses] == [True, True, False, False, True]


def test_p_values_match_numerical_integration(spark):
    def two_tailed_p_value(rho, n):
        angles = np.linspace(math.asin(abs(rho)), math.pi / 2, 400_001)
        scale = (
            2
            * math.exp(math.lgamma((n - 1) / 2) - math.lgamma(n / 2 - 1))
            / math.sqrt(math.pi)
        )
        return scale * np.trapezoid(np.cos(angles) ** (n - 3), angles)

    cases = [
        (0.0, 8),
        (0.3, 9),
        (-0.7, 20),
        (0.05, 500),
        (0.6, 400),
        (0.002, 1_000_000),
    ]
    df = make_df(
        spark, "rho double, n bigint", [*cases, (1.0, 10), (-1.0, 10), (None, 3)]
    )
    actual = [
        p for (p,) in df.select(statistics.correlation_p_value("rho", "n")).collect()
    ]
    assert actual[: len(cases)] == pytest.approx(
        [two_tailed_p_value(*case) for case in cases], rel=1e-4, abs=0
    )
    assert actual[len(cases) :] == [0, 0, None]

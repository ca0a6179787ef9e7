"""Test URL rules on hand-written cases and the classifier on held-out URLs. All URLs are synthetic."""

import random
from urllib.parse import urlsplit

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    add_conflicting_columns,
)
from tests.support import make_df, to_records, values
from touchline.llm import queries, url_filter
from touchline.llm.url_filter import UrlRule

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seeds: range) -> list[tuple[str, bool]]:
    def make_url(seed: int) -> str:
        name, filler = (
            "".join(random.Random(2 * seed + offset).choices("abcdefghijkl", k=6))
            for offset in range(2)
        )
        return f"https://{name}-{'casino' if seed % 6 == 0 else filler}.test/{'pills' if seed % 6 == 3 else filler}"

    return [(make_url(seed), seed % 3 == 0) for seed in seeds]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_urls(range(300)) * 2,
        (None, True),
        ("no scheme", False),
        ("http://a.test/", None),
    ]
    return url_filter.fit(
        add_conflicting_columns(
            make_df(spark, LABELLED_URLS_SCHEMA, rows), "label", "features"
        )
    )


def test_classifies_held_out_urls_without_python_udfs_or_shuffle(spark, model):
    classified_df = url_filter.classify_urls(
        add_conflicting_columns(
            make_df(spark, LABELLED_URLS_SCHEMA, make_labelled_urls(range(300, 500))),
            "host",
        ),
        model,
    )
    rows = to_records(classified_df)
    assert all((row["verdict"] == "block") == row["blocked"] for row in rows)
    assert_conflicting_columns_preserved(rows)
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_scores_match_reference_and_weights_minimise_regularised_loss(spark):
    def extract_ngrams(url: str) -> set[tuple[str, str]]:
        fields = {
            "host": f"^{urlsplit(url).netloc}$",
            "path": f"^{urlsplit(url).path}$",
        }.items()
        return {
            (name, text[i : i + n])
            for name, text in fields
            for n in (3, 4, 5)
            for i in range(len(text) - n + 1)
        }

    examples = sorted(make_labelled_urls(range(90)))
    labelled_df = make_df(spark, LABELLED_URLS_SCHEMA, examples)
    fitted_model = url_filter.fit(labelled_df)
    vocabulary = set().union(*(extract_ngrams(url) for url, _ in examples))
    hashed_df = make_df(spark, "field string, ngram string", vocabulary).selectExpr(
        "*", "pmod(hash(field, ngram), 65536) bucket"
    )
    buckets = {(row.field, row.ngram): row.bucket for row in hashed_df.collect()}
    features = np.zeros((90, 65536))
    for row, (url, _) in zip(features, examples):
        row[[buckets[ngram] for ngram in extract_ngrams(url)]] = 1

    expected_probs = 1 / (
        1 + np.exp(-features @ fitted_model.weights - fitted_model.intercept)
    )
    predictions = values(
        url_filter.classify_urls(labelled_df, fitted_model), "url", "block_probability"
    )
    assert [prob for _, prob in predictions] == pytest.approx(expected_probs.tolist())
    errors = expected_probs - [blocked for _, blocked in examples]
    assert (
        np.abs(
            [
                errors.mean(),
                *(errors @ features / 90 + 0.001 * np.array(fitted_model.weights)),
            ]
        ).max()
        < 1e-5
    )


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = {
        "http://Blog.EXAMPLE.org/es/A?q=/x#y": (
            "blog.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://casino.example.org/en/27": (
            "casino.example.org",
            "/en/27",
            "org/",
            "allow",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://com/de/#://a.org/": ("com", "/de/", "com/de/", "block"),
        "http://É.com/DE/\n": ("É.com", "/DE/\n", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://a.org:80/": ("a.org:80", "/", None, "allow"),
        "http://a.net/" + "z" * 200_000: ("a.net", "/" + "z" * 200_000, None, "allow"),
        **dict.fromkeys([None, "", "example.org/es/", "://"], ("", "", None, "allow")),
    }
    pages_df = make_df(spark, "page_id bigint, url string", enumerate(cases))
    rows = collect_sorted_by_id(
        url_filter.classify_urls(pages_df, model, queries.URL_RULES), "page_id"
    )
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(cases.values())


def test_block_rule_wins_ties_and_unknown_actions_are_rejected(spark, model):
    pages_df = make_df(spark, "url string", [("http://a.test/",)] * 2)
    tied_rules = [UrlRule("block", "test", "/"), UrlRule("allow", "test", "/")]
    assert (
        values(url_filter.classify_urls(pages_df, model, tied_rules), "verdict")
        == ["block"] * 2
    )
    with pytest.raises(ValueError, match="allow or block"):
        url_filter.classify_urls(pages_df, model, [UrlRule("deny", "test", "/")])


@pytest.mark.parametrize(
    "examples, verdict", [([], "allow"), ([("http://a.test/", True)], "block")]
)
def test_model_is_constant_with_fewer_than_two_classes(spark, examples, verdict):
    pages_df = make_df(spark, "page_id bigint, url string", [(None, "http://b.test/")])
    labelled_df = make_df(spark, LABELLED_URLS_SCHEMA, examples)
    assert values(queries.url_verdicts(pages_df, labelled_df), "verdict") == [verdict]
    assert queries.url_verdicts(pages_df.limit(0), labelled_df).collect() == []

"""Classify URLs as allowed or blocked using rules, falling back to logistic regression on hashed character n-grams.

The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased, and the
path from there to the next `?` or `#`. Both are empty for a null URL or one without `://`, which
is then scored by the model's intercept alone.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from touchline.llm.columns import array_literal, sigmoid, with_struct_fields
from touchline.llm.stages import stage

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_CERTAIN = 10.0


class UrlRule(NamedTuple):
    """A rule that applies `verdict` (allow or block) to `host` and its subdomains when the path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlSettings:
    """Model settings. N-grams are hashed into `buckets` features, and training uses at most `max_labelled` URLs."""

    ngram_lengths: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 16
    l2: float = 0.001
    max_labelled: int = 100_000


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket. A positive margin predicts blocking."""

    weights: Sequence[float]
    intercept: float
    settings: UrlSettings


def fit(
    labelled_df: DataFrame,
    settings: UrlSettings = UrlSettings(),
    url: str = "url",
    label: str = "blocked",
) -> UrlModel:
    """Fit a model on URLs labelled true or 1 for block, and false or 0 for allow.

    Rows with a null in either column are dropped, and the rest are deduplicated. If only one class is
    present the model always predicts it, and with no training rows it allows everything.
    """
    train_df = labelled_df.select(
        col(url).alias("url"), col(label).cast("boolean").cast("double").alias("label")
    )
    train_df = (
        train_df.dropna()
        .distinct()
        .orderBy(xxhash64("url"), "url", "label")
        .limit(settings.max_labelled)
    )
    train_df = with_struct_fields(train_df, _parse_host_and_path(col("url")))
    train_df = stage(
        train_df.select(
            "label", _ngram_buckets(settings).cast("array<string>").alias("buckets")
        )
    )

    weights = [0.0] * settings.buckets
    min_label, max_label, max_features = train_df.agg(
        F.min("label"), F.max("label"), F.max(size("buckets"))
    ).first()
    if min_label == max_label or not max_features:
        return UrlModel(weights, _CERTAIN if min_label else -_CERTAIN, settings)
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=settings.buckets
    ).fit(train_df)
    lr_model = LogisticRegression(regParam=settings.l2, standardization=False).fit(
        vectorizer.transform(train_df)
    )
    for bucket, weight in zip(
        vectorizer.vocabulary, lr_model.coefficients.toArray().tolist()
    ):
        weights[int(bucket)] = weight
    return UrlModel(weights, lr_model.intercept, settings)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = (), url: str = "url"
) -> DataFrame:
    """Add `host`, `path`, `block_probability`, the matching `rule` (if any) and the `verdict` to `pages`.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches, a URL is
    blocked when its probability is at least 0.5.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"verdicts must be allow or block, not {sorted(invalid_verdicts)}"
        )
    weights = array_literal(model.weights, "double")
    margin = aggregate(
        _ngram_buckets(model.settings),
        lit(model.intercept),
        lambda acc, i: acc + weights[i],
    )
    scored_df = with_struct_fields(pages, _parse_host_and_path(col(url))).withColumn(
        "block_probability", sigmoid(margin)
    )

    def build_result(rule: Column, verdict: Column) -> Column:
        return struct(rule.alias("rule"), verdict.alias("verdict"))

    def apply_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match, build_result(lit(rule.host + rule.path), lit(rule.verdict))
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    model_verdict = when(col("block_probability") >= 0.5, "block").otherwise("allow")
    return with_struct_fields(
        scored_df,
        coalesce(
            *map(apply_rule, sorted_rules),
            build_result(lit(None).cast("string"), model_verdict),
        ),
    )


def _parse_host_and_path(url: Column) -> Column:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return struct(
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    )


def _ngram_buckets(settings: UrlSettings) -> Column:
    """Return the distinct n-gram buckets of `host` and `path`, using boundary markers and salting hashes by field."""

    def hash_ngrams(field: str, length: int) -> Column:
        padded = concat(lit("^"), lower(field), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(field), ngram), lit(settings.buckets))
        )

    bucket_arrays = (
        hash_ngrams(field, length)
        for field in ("host", "path")
        for length in settings.ngram_lengths
    )
    return array_distinct(concat(*bucket_arrays))

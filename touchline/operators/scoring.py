"""The table work around a sentiment scorer: what to score, and what its labels mean."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, coalesce, col, expr, left, lit, upper, when

from touchline.functions.expressions import exprs
from touchline.functions.text import headline_text, strip
from touchline.models.sentiment import LABELS, LabelMap, Scorer

# The input length of a scorer, in code points.
MAX_SCORING_TEXT_LENGTH = 500

# Pretrained classifiers number their classes. Without a label map, only models named like this have a neutral one.
THREE_CLASS_PREFIX = "tone3"
THREE_CLASS_LABEL_MAP = {
    "LABEL_0": "NEGATIVE",
    "LABEL_1": "NEUTRAL",
    "LABEL_2": "POSITIVE",
}
TWO_CLASS_LABEL_MAP = {"LABEL_0": "NEGATIVE", "LABEL_1": "POSITIVE"}


def normalize_label(
    label: str = "sentiment_label",
    label_maps: Mapping[str, LabelMap | None] | None = None,
) -> Column:
    """What a label means by the map of the row's `model_name`; a label outside that map in upper case."""

    def decode(codes: LabelMap) -> Column:
        return coalesce(
            *(when(col(label) == code, name) for code, name in codes.items()),
            upper(label),
        )

    model = col("model_name")
    own = (
        when(model == name, decode(codes))
        for name, codes in (label_maps or {}).items()
        if codes is not None
    )
    three_classes = when(
        model.startswith(THREE_CLASS_PREFIX), decode(THREE_CLASS_LABEL_MAP)
    )
    return coalesce(*own, three_classes, decode(TWO_CLASS_LABEL_MAP))


def with_validation_status(
    output: DataFrame, label_maps: Mapping[str, LabelMap | None]
) -> DataFrame:
    """Add to scorers' output the `sentiment_label` of its `raw_label`, and a `status`: whether it may be stored."""
    status = f"""CASE WHEN (sentiment_label IN {LABELS}) IS NOT TRUE THEN 'bad_label'
        WHEN (sentiment_score BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_confidence' ELSE 'ok' END"""
    labelled = output.withColumn(
        "sentiment_label", normalize_label("raw_label", label_maps)
    )
    return labelled.withColumn("status", expr(status))


def with_scoring_text(articles: DataFrame) -> DataFrame:
    """Add the `scoring_text` that a scorer sees, and drop articles that have none."""
    return articles.withColumn(
        "scoring_text", left(strip(headline_text()), lit(MAX_SCORING_TEXT_LENGTH))
    ).filter("scoring_text <> ''")


def filter_unscored(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Articles that were never scored. Neither an edit nor a new model makes one due again."""
    # An anti join would be pushed below the choice of an article's latest load, where one
    # url may still have very many rows.
    scored = scores.selectExpr("league", "article_url", "true AS is_scored")
    due = articles.join(scored, ["league", "article_url"], "left").filter(
        "is_scored IS NULL"
    )
    return due.drop("is_scored")


def score_and_validate(texts: DataFrame, scorer: Scorer) -> DataFrame:
    """Add the scorer's `model_name`, `sentiment_label` and `sentiment_score`. Invalid output fails the job."""
    output = scorer.score(texts).withColumns(
        {"model_name": lit(scorer.name), "sentiment_score": col("confidence")}
    )
    complaint = "format_string('%s from scorer %s: %s with confidence %s', status, model_name, raw_label, confidence)"
    label = expr(f"IF(status = 'ok', sentiment_label, raise_error({complaint}))")
    judged = with_validation_status(output, {scorer.name: scorer.label_map})
    return judged.withColumn("sentiment_label", label).drop(
        "raw_label", "confidence", "status"
    )


def score(texts: DataFrame, scorer: Scorer, clock: datetime) -> DataFrame:
    """Add the label, confidence, scorer name and time with which `scoring_text` is stored."""
    stamps = {"sentiment_score": bround("sentiment_score", 4), "scored_at": lit(clock)}
    return score_and_validate(texts, scorer).withColumns(stamps)


def summarize_scoring_runs(scores: DataFrame) -> DataFrame:
    """Articles per label and mean confidence of every scoring run, which show drift or a fallback model."""
    counts = {label.lower(): f"count_if(label = '{label}')" for label in LABELS}
    return (
        scores.withColumn("label", normalize_label())
        .groupBy("league", "scored_at", "model_name")
        .agg(
            *exprs(
                "count(*) AS articles",
                *(f"{count} AS {name}" for name, count in counts.items()),
                f"count(*) - ({' + '.join(counts.values())}) AS other_labels",
                "avg(sentiment_score) AS avg_confidence",
            )
        )
    )


def clean_labels(labelled: DataFrame) -> DataFrame:
    """Hand-labelled rows that have a text and a label, with `scoring_text` and the label in one spelling."""
    tidy = labelled.filter("text <> ''").withColumns(
        {
            "label": upper(strip("label")),
            "scoring_text": left("text", lit(MAX_SCORING_TEXT_LENGTH)),
        }
    )
    return tidy.filter("label <> ''")


def filter_valid_labels(labelled: DataFrame) -> DataFrame:
    """The `tidy_labels` rows whose label is one of the three."""
    return clean_labels(labelled).filter(col("label").isin(*LABELS))


def sample_for_labelling(articles: DataFrame, size: int, seed: int) -> DataFrame:
    """A uniform sample of headlines with an empty `label`.

    The sample is the articles with the least hashes of seed and key, so it does not depend on
    partitioning, and each task forwards only its own `size` best.
    """
    texts = articles.withColumn("text", strip(headline_text())).filter("text <> ''")
    drawn = texts.orderBy(
        expr(f"xxhash64({int(seed)}L, league, article_url)"), "league", "article_url"
    )
    return drawn.limit(size).selectExpr(
        "league", "article_url", "team_name", "text", "'' AS label"
    )

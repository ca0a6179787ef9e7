"""Pluggable sentiment scorers. All of them score rows within their partitions, without a shuffle."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Protocol

import pandas as pd
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_position,
    col,
    count_if,
    expr,
    lit,
    pandas_udf,
    size,
)

from touchline.functions.text import distinct_words

LABELS = ("NEGATIVE", "NEUTRAL", "POSITIVE")

# Takes texts and returns a label and a confidence for each.
Classifier = Callable[[list[str]], Sequence[tuple[str, float]]]
# Maps a scorer's raw labels to standard labels, such as {"LABEL_0": "NEGATIVE"}.
LabelMap = Mapping[str, str]


class Scorer(Protocol):
    """Interface for sentiment scorers. `name` is stored with each score."""

    name: str
    label_map: LabelMap | None

    def score(self, texts: DataFrame) -> DataFrame:
        """Add `raw_label` and `confidence`, computed only from `scoring_text`."""


@dataclass(frozen=True)
class BatchScorer:
    """Runs a Python classifier, such as a pretrained transformer, on batches of texts.

    `load` is called once per task, on the executor, so the model itself is never pickled.
    """

    name: str
    load: Callable[[], Classifier]
    batch_size: int = 16
    label_map: LabelMap | None = None

    def score(self, texts: DataFrame) -> DataFrame:
        load, batch_size = self.load, self.batch_size

        @pandas_udf("raw_label string, confidence double")
        def classify(chunks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            classifier = load()
            for chunk in chunks:
                predictions = []
                for batch in batched(chunk, batch_size):
                    if len(batch_predictions := list(classifier(list(batch)))) != len(
                        batch
                    ):
                        raise ValueError(
                            f"the classifier gave {len(batch_predictions)} verdicts for {len(batch)} texts"
                        )
                    predictions += batch_predictions
                yield pd.DataFrame(predictions, columns=["raw_label", "confidence"])

        return texts.withColumn("verdict", classify("scoring_text")).selectExpr(
            *texts.columns, "verdict.*"
        )


@dataclass(frozen=True)
class NaiveBayesScorer:
    """Naive Bayes on hashed word features, trained on hand-labelled headlines. The model size is fixed."""

    model: NaiveBayesModel
    labels: tuple[str, ...]
    name: str = "naive-bayes-headlines"
    label_map: LabelMap | None = None

    HASHED_WORDS = 2**16

    @classmethod
    def learn(cls, labelled_df: DataFrame, labels: Sequence[str]) -> "NaiveBayesScorer":
        """Fit on `scoring_text` and `label`. `labels` must list the distinct labels in `labelled_df`."""
        label_index = array_position(lit(list(labels)), col("label")) - 1
        train_df = cls._with_features(labelled_df).select(
            "features", label_index.cast("double").alias("label")
        )
        return cls(NaiveBayes(smoothing=0.1).fit(train_df), tuple(labels))

    def score(self, texts: DataFrame) -> DataFrame:
        return self.model.transform(self._with_features(texts)).select(
            *texts.columns,
            lit(list(self.labels))[col("prediction").cast("int")].alias("raw_label"),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )

    @classmethod
    def _with_features(cls, texts: DataFrame) -> DataFrame:
        tokenized = texts.withColumn(
            "words", expr(distinct_words("lower(scoring_text)"))
        )
        return HashingTF(
            numFeatures=cls.HASHED_WORDS, inputCol="words", outputCol="features"
        ).transform(tokenized)


@dataclass(frozen=True)
class LexiconScorer:
    """Compares positive and negative word counts. Used as a fallback when there is no training data."""

    name: str = "word-list-fallback"
    label_map: LabelMap | None = None
    positive: tuple[str, ...] = tuple(
        """boost brilliant celebrate confident delighted dominant excellent hail impressive praise praised
        proud stunning superb thrilled triumph unbeaten victory win wins""".split()
    )
    negative: tuple[str, ...] = tuple(
        """awful blow collapse crisis defeat disappointing dismal fear injury lose loses loss poor sacked
        slammed slump struggle woeful worry worst""".split()
    )

    def score(self, texts: DataFrame) -> DataFrame:
        words = expr(distinct_words("lower(scoring_text)"))
        pos, neg = (
            size(array_intersect(words, lit(list(terms))))
            for terms in (self.positive, self.negative)
        )
        return texts.withColumn("lead", pos - neg).selectExpr(
            *texts.columns,
            "CASE WHEN lead > 0 THEN 'POSITIVE' WHEN lead < 0 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS raw_label",
            "(abs(lead) + 1) / (abs(lead) + 2) AS confidence",
        )


def train_scorer(labelled_df: DataFrame) -> Scorer:
    """Train a Naive Bayes scorer on `scoring_text` and `label`, or fall back to the lexicon if no row is labelled."""
    counts = labelled_df.agg(
        *(count_if(col("label") == label) for label in LABELS)
    ).first()
    present_labels = [label for label, count in zip(LABELS, counts) if count]
    return (
        NaiveBayesScorer.learn(labelled_df, present_labels)
        if present_labels
        else LexiconScorer()
    )

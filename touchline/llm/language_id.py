"""Language identification with a bidirectional recurrent network over UTF-8 bytes.

Each text is split into consecutive windows, which the network processes in batches. It outputs
language probabilities for every byte, and these are mean-pooled over the text to give the prediction.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    ceil,
    col,
    explode,
    length,
    lit,
    sequence,
    when,
    xxhash64,
)

from touchline.llm import byte_gru, texts
from touchline.llm.columns import uniform, with_struct_fields
from touchline.llm.stages import stage

UNDETERMINED = "und"
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageSettings:
    """Network and training hyperparameters. Training uses at most `max_windows` windows, hash-sampled from full texts.

    The defaults suit a handful of languages; more need more `hidden` units and `steps`. Fitting fails above
    `max_languages`, because the languages are broadcast and such a high cardinality suggests the wrong label column.
    """

    window_bytes: int = 64
    hidden: int = 16
    max_windows: int = 30_000
    steps: int = 400
    batch: int = 64
    learning_rate: float = 0.02
    seed: int = 0
    max_languages: int = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the sorted language labels and the network, which is None if there are no labels."""

    languages: tuple[str, ...]
    network: byte_gru.ByteGru | None
    window_bytes: int

    def predict(self, batch: pa.Array) -> pa.StructArray:
        """Return each text's most likely language (the first on ties) and pooled probability, or `und` and 0 if empty."""
        data, offsets = texts.to_utf8_buffer(batch)
        pooled = np.zeros((len(batch), 1 + len(self.languages)))
        if self.network:
            windows, text_indices = _split_into_windows(
                data, offsets, self.window_bytes
            )
            for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
                window_slice = slice(start, start + _WINDOWS_PER_BATCH)
                inputs = np.ascontiguousarray(windows[window_slice].T, np.intp)
                byte_probs = self.network.probabilities(inputs) * (
                    inputs != byte_gru.PAD
                )
                np.add.at(
                    pooled[:, 1:], text_indices[window_slice], byte_probs.sum(axis=1).T
                )
        return texts.to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                pooled.argmax(axis=1)
            ),
            score=pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 0.5),
        )


def fit(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Fit a model on the distinct labelled texts that contain a letter, using a sample roughly balanced by language."""
    width = settings.window_bytes
    labelled = docs.select(
        col(language).cast("string").alias("lang"),
        _null_if_no_letters(text).cast("binary").alias("bytes"),
    )
    labelled = labelled.dropna().withColumn(
        "hash", xxhash64(lit(settings.seed), "bytes")
    )
    distinct_windows = approx_count_distinct("hash") * avg(
        ceil(length("bytes") / width)
    )
    window_counts = stage(
        labelled.groupBy("lang").agg(distinct_windows.alias("windows"))
    )
    if (num_languages := window_counts.count()) > settings.max_languages:
        raise ValueError(
            f"{num_languages} languages are more than max_languages, {settings.max_languages}"
        )

    # `turn` is a window's expected rank within its language, so taking the lowest values balances the sample.
    with_counts = labelled.join(broadcast(window_counts), "lang")
    window_starts = with_counts.withColumn(
        "start", explode(sequence(lit(1), length("bytes"), lit(width)))
    )
    ranked = window_starts.withColumn("turn", uniform("hash", "start") * col("windows"))
    candidates = ranked.filter(col("turn") < settings.max_windows)
    candidate_windows = candidates.selectExpr(
        "turn", "lang", f"substring(bytes, start, {width}) AS window"
    ).distinct()
    sample = stage(
        candidate_windows.orderBy("turn", "lang").limit(settings.max_windows)
    ).toArrow()
    sample = sample.sort_by([("turn", "ascending"), ("lang", "ascending")])
    if not len(sample):
        return LanguageModel((), None, width)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, _ = _split_into_windows(*texts.to_utf8_buffer(sample["window"]), width)
    hyperparameters = (
        settings.hidden,
        settings.steps,
        settings.batch,
        settings.learning_rate,
        settings.seed,
    )
    return LanguageModel(
        tuple(languages), byte_gru.train(windows.T, labels, *hyperparameters), width
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language, `lang_pred`, and its probability, `score`. Ties go to the first language in sort order.

    The result is `und` and 0 if the text is null or has no letters, or if the model has no languages.
    """
    return with_struct_fields(
        docs,
        texts.make_text_udf(model.predict, "lang_pred string, score double")(
            _null_if_no_letters(text)
        ),
    )


def _null_if_no_letters(text: str) -> Column:
    return when(col(text).rlike(r"\p{L}"), col(text))


def _split_into_windows(
    data: bytes, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per window, padding each text's last window, and the text index of each row."""
    lengths = np.diff(offsets)
    pad_positions = np.repeat(offsets[1:], -lengths % width)
    padded = np.insert(
        np.frombuffer(data, np.uint8).astype(np.int16), pad_positions, byte_gru.PAD
    )
    return padded.reshape(-1, width), np.repeat(
        np.arange(len(lengths)), -(-lengths // width)
    )

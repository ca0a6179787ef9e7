"""Toxicity classification with two class-conditional Kneser-Ney language models, for toxic and ordinary text.

Each class counts a bigram once per distinct preceding token (its continuation count), so duplicates and boilerplate
weigh no more than one document. A fixed discount is subtracted from every count and passed down to the next level:
bigrams back off to the class's unigrams, then to counts shared by both classes, and finally to the uniform
distribution. Frequent expressions are therefore scored by the per-class counts, and rare ones by the shared counts.
The shared counts have the same weight in both classes; otherwise every rare word would favor the smaller class.

Most tokens in a toxic text are ordinary, and the few toxic examples also differ in incidental ways, such as language.
The toxic model is therefore a mixture that draws a fraction of its tokens from the toxic counts and the rest from the
ordinary model. The score is a logistic function of the per-token log-likelihood ratio between the two models.

Words are lowercased runs of letters and digits, and tokens are subwords of a few characters, so that words with the
same stem share counts. Tokens are identified by a 32-bit hash. A text that is null or has no words scores 0.
Very long texts are scored without truncation, using about 40 times their size in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from touchline.functions.expressions import exprs
from touchline.llm import texts
from touchline.llm.columns import sigmoid, unique_column_name
from touchline.llm.stages import salted_join, stage
from touchline.operators.relational import first_per_key, lookup_join

CLASSES = ("ordinary", "toxic")
# Models with up to this many rows (24 to 36 bytes each) are broadcast. Larger ones are joined to the texts' bigrams.
MAX_BROADCAST_ROWS = 2_000_000

_SUMS_SCHEMA = "ordinary double, toxic double, tokens long"
_TOKEN = "int(shiftright(shiftleft(pair, 32), 32))"
_PREVIOUS = "int(shiftright(pair, 32))"


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for training and scoring.

    Training samples at most `max_ordinary` and `max_toxic` labelled ids by hash and uses all of their counts. The
    ordinary sample should be several times larger, or harmless bigrams seen only in toxic text cause false positives.

    Tokens have up to `piece` characters. `discount` applies to per-class counts and `shared_discount` to shared counts.
    `toxic_share` is the mixture weight of the toxic counts. A text is toxic if its log-likelihood ratio reaches
    `handicap` nats plus `margin` per token, and `sharpness` scales the per-token excess into the score's log-odds.
    """

    max_ordinary: int = 24_000
    max_toxic: int = 3_000
    piece: int = 4
    discount: float = 3.0
    shared_discount: float = 0.75
    toxic_share: float = 0.015
    handicap: float = 0.5
    margin: float = 0.0125
    sharpness: float = 200.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, stored as materialized tables with one column per class.

    P(token | previous) is the bigram's probability in `pairs`, plus the previous token's backoff weight times the
    token's unigram probability in `tokens`. A missing bigram contributes 0. An out-of-vocabulary token has backoff
    weight 1 and probability `unknown`.
    """

    pairs: DataFrame
    tokens: DataFrame
    unknown: dict[str, float]
    has_both_classes: bool
    settings: ToxicitySettings


def fit(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the `docs` labelled 1 (toxic) or 0 (ordinary) in `labels`.

    Other labels and null ids are ignored, and an id with both labels is treated as toxic. If either class
    has no words, the model classifies every text as ordinary.
    """
    labels_df = labels.select(
        col(id_column).alias("id"), col(label).cast("int").alias("toxic")
    )
    labels_df = (
        labels_df.where("id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("id")
        .agg(expr("max(toxic) = 1 AS toxic"))
    )
    sample_order = (xxhash64("id", lit(settings.seed)), "id")
    class_limits = {"toxic": settings.max_toxic, "NOT toxic": settings.max_ordinary}
    toxic_df, ordinary_df = (
        labels_df.where(condition).orderBy(*sample_order).limit(limit)
        for condition, limit in class_limits.items()
    )
    training_df = docs.select(col(id_column).alias("id"), col(text).alias("text"))
    training_df = training_df.join(
        broadcast(stage(toxic_df.union(ordinary_df))), "id"
    ).drop("id")

    trigrams_df = training_df.mapInArrow(
        partial(_emit_trigrams, settings.piece),
        "is_toxic boolean, before int, pair long",
    )
    count_aggs = exprs(
        "count_if(NOT is_toxic) AS ordinary", "count_if(is_toxic) AS toxic"
    )
    return _estimate_model(
        stage(trigrams_df.distinct().groupBy("pair").agg(*count_aggs)), settings
    )


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add each class's per-token log-likelihood (null without tokens), a `score`, and `predicted` (1 if score >= 0.5)."""
    settings = model.settings
    sums_col = unique_column_name(docs, "sums")
    can_broadcast = model.pairs.count() + model.tokens.count() <= MAX_BROADCAST_ROWS
    scored_df = (_score_by_broadcast if can_broadcast else _score_by_join)(
        docs, model, text, sums_col
    )
    sums = col(sums_col)
    adjusted_log_ratio = (
        try_divide(sums["toxic"] - sums["ordinary"] - settings.handicap, sums["tokens"])
        - settings.margin
    )
    probability = coalesce(
        when(
            lit(model.has_both_classes),
            sigmoid(settings.sharpness * adjusted_log_ratio),
        ),
        lit(0.0),
    )
    log_likelihoods = {
        f"{label}_log_likelihood": try_divide(sums[label], sums["tokens"])
        for label in CLASSES
    }
    return scored_df.withColumns(
        log_likelihoods
        | {"score": probability, "predicted": (probability >= 0.5).cast("int")}
    ).drop(sums_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Return the rows of `docs` that `model` classifies as ordinary, with their columns unchanged."""
    nested_df = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return score(nested_df, model).where("predicted = 0").select("row.*")


def _expand_per_class(*templates: str) -> list[str]:
    """Expand each SQL template once per class, replacing `$` with the class name."""
    return [template.replace("$", label) for template in templates for label in CLASSES]


def _estimate_model(counts_df: DataFrame, settings: ToxicitySettings) -> ToxicityModel:
    """Estimate smoothed probabilities from the per-class bigram counts."""
    class_discount = f"{settings.discount}D"
    shared_discount = f"{settings.shared_discount}D"
    token_counts_df = counts_df.selectExpr(
        f"{_TOKEN} AS token", *_expand_per_class(f"least($, {class_discount}) AS $")
    )
    context_counts_df = counts_df.selectExpr(
        f"{_PREVIOUS} AS token",
        *_expand_per_class("$ AS after_$", f"least($, {class_discount}) AS freed_$"),
    )
    combined_df = token_counts_df.unionByName(
        context_counts_df, allowMissingColumns=True
    )
    tokens_df = stage(
        combined_df.groupBy("token").agg(
            *exprs(*(f"nvl(sum({name}), 0) {name}" for name in combined_df.columns[1:]))
        )
    )
    tokens_df = tokens_df.withColumn(
        "shared", expr(" + ".join(_expand_per_class(f"least($, {class_discount})")))
    )

    total_exprs = _expand_per_class(
        "sum($) AS $", f"sum(least($, {class_discount})) AS freed_$"
    )
    total_exprs += [
        "sum(shared) AS shared",
        f"sum(least(shared, {shared_discount})) AS freed_shared",
        "count_if(shared > 0) AS known",
    ]
    totals = tokens_df.selectExpr(*total_exprs).fillna(0).first()
    pooled_weight = totals["shared"] / max(sum(totals[label] for label in CLASSES), 1)
    uniform_prob = 1 / (totals["known"] + 1)
    backoff_weights = {
        label: pooled_weight if totals[label] > totals[f"freed_{label}"] else 1.0
        for label in CLASSES
    }
    backoff_weights["shared"] = (
        totals["freed_shared"] / totals["shared"] if totals["shared"] else 1.0
    )

    def build_probability_sql(level: str, discount: str, lower_order_prob: str) -> str:
        prob_per_count = (1 - backoff_weights[level]) / (
            totals[level] - totals[f"freed_{level}"] or 1
        )
        return f"(greatest({level} - {discount}, 0) * {prob_per_count}D + {backoff_weights[level]}D * {lower_order_prob})"

    shared_prob = build_probability_sql("shared", shared_discount, f"{uniform_prob}D")
    unigram_exprs = [
        f"{build_probability_sql(label, class_discount, shared_prob)} AS {label}"
        for label in CLASSES
    ]
    unigram_exprs += _expand_per_class(
        "nvl(try_divide(freed_$, after_$), 1) AS backoff_$"
    )
    # Prune bigrams whose discounted count is zero in both classes.
    frequent_df = counts_df.where(
        " OR ".join(_expand_per_class(f"$ > {class_discount}"))
    ).selectExpr("*", f"{_PREVIOUS} AS token")
    bigrams_df = lookup_join(
        frequent_df,
        tokens_df.selectExpr("token", *_expand_per_class("after_$")),
        ["token"],
    )
    return ToxicityModel(
        pairs=stage(
            bigrams_df.selectExpr(
                "pair",
                *_expand_per_class(
                    f"greatest($ - {class_discount}, 0) / greatest(after_$, 1) AS $"
                ),
            )
        ),
        tokens=stage(tokens_df.selectExpr("token", *unigram_exprs)),
        unknown={
            label: backoff_weights[label] * backoff_weights["shared"] * uniform_prob
            for label in CLASSES
        },
        has_both_classes=all(totals[label] for label in CLASSES),
        settings=settings,
    )


def _score_by_broadcast(
    docs: DataFrame, model: ToxicityModel, text: str, name: str
) -> DataFrame:
    """Add a struct column `name` with both log-likelihoods and the token count, without a shuffle."""
    bigrams_pdf, tokens_pdf = (
        table.toArrow().to_pandas().set_index(table.columns[0])
        for table in (model.pairs, model.tokens)
    )
    unknown_probs = model.unknown
    piece = model.settings.piece
    toxic_share = model.settings.toxic_share

    def sum_log_likelihoods(batch: pa.Array) -> pa.StructArray:
        token_hashes, token_counts = _hash_tokens(batch, piece)
        bigram_codes, unique_bigrams = pd.factorize(
            _bigram_keys(token_hashes, token_counts)
        )
        bigram_indices = bigrams_pdf.index.get_indexer(unique_bigrams)
        previous_indices, token_indices = (
            tokens_pdf.index.get_indexer(hashes.astype(np.int32))
            for hashes in (unique_bigrams >> 32, unique_bigrams)
        )
        ordinary_probs, toxic_probs = (
            np.append(bigrams_pdf[label], 0)[bigram_indices]
            + np.append(tokens_pdf[f"backoff_{label}"], 1)[previous_indices]
            * np.append(tokens_pdf[label], unknown_probs[label])[token_indices]
            for label in CLASSES
        )
        log_probs = np.log(
            [
                ordinary_probs,
                toxic_share * toxic_probs + (1 - toxic_share) * ordinary_probs,
            ]
        )
        text_indices = np.arange(len(batch)).repeat(token_counts)
        log_likelihoods = {
            label: np.bincount(
                text_indices, class_log_probs[bigram_codes], len(batch)
            ).astype(float)
            for label, class_log_probs in zip(CLASSES, log_probs)
        }
        return texts.to_struct_array(**log_likelihoods, tokens=token_counts)

    return docs.withColumn(
        name, texts.make_text_udf(sum_log_likelihoods, _SUMS_SCHEMA)(text)
    )


def _score_by_join(
    docs: DataFrame, model: ToxicityModel, text: str, name: str
) -> DataFrame:
    """Like `_score_by_broadcast`, for any model size: split distinct texts into bigrams and look them up in salted joins."""
    digest_col = unique_column_name(docs, "digest")
    toxic_share = model.settings.toxic_share
    keyed_df = docs.withColumn(digest_col, unhex(sha2(coalesce(text, lit("")), 256)))
    deduplicated_df = first_per_key(
        keyed_df.select(digest_col, col(text).alias("text")), [digest_col], digest_col
    )
    occurrences_df = deduplicated_df.mapInArrow(
        partial(_emit_bigram_occurrences, model.settings.piece),
        f"{digest_col} binary, pair long, uses long",
    )
    occurrences_df = stage(occurrences_df)

    bigrams_df = (
        occurrences_df.select("pair").distinct().join(model.pairs, "pair", "left")
    )
    bigrams_df = bigrams_df.selectExpr(
        "pair",
        f"{_TOKEN} token",
        f"{_PREVIOUS} previous",
        *_expand_per_class("nvl($, 0) AS own_$"),
    )
    bigrams_df = lookup_join(
        bigrams_df, model.tokens.select("token", *CLASSES), ["token"]
    ).fillna(model.unknown)
    bigrams_df = lookup_join(
        bigrams_df, model.tokens.drop(*CLASSES), {"previous": "token"}
    )
    probabilities_df = bigrams_df.selectExpr(
        "pair", *_expand_per_class("own_$ + nvl(backoff_$, 1) * $ AS $")
    )
    sums_sql = f"""struct(sum(uses * ln(ordinary)) AS ordinary,
        sum(uses * ln({toxic_share}D * toxic + {1 - toxic_share}D * ordinary)) AS toxic, sum(uses) AS tokens) AS {name}"""
    sums_df = (
        salted_join(occurrences_df, probabilities_df, "pair", digest_col)
        .groupBy(digest_col)
        .agg(expr(sums_sql))
    )
    return lookup_join(keyed_df, stage(sums_df), [digest_col]).drop(digest_col)


def _hash_tokens(batch: pa.Array, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the token count per text. Continuation subwords are prefixed with "+"."""
    words = texts.split_words(batch, texts.ASCII_NON_ALPHANUMERIC)
    decoded = pa.array(
        [word.decode(errors="replace") for word in words.vocabulary.to_numpy(False)],
        pa.string(),
    )
    normalized = pc.replace_substring_regex(pc.utf8_lower(decoded), r"[^\pL\pN\pM]", "")
    delimited = pc.utf8_rtrim(
        pc.replace_substring_regex(normalized, f".{{{piece}}}", r"\0 +"), " +"
    )
    subwords = pc.split_pattern(
        pc.if_else(pc.equal(delimited, ""), None, delimited), " "
    )
    encoded = subwords.flatten().cast(pa.binary()).dictionary_encode()
    offsets = subwords.offsets.to_numpy()
    hashes = texts.hash_words(encoded.dictionary).astype(np.int32)[encoded.indices]
    tokens_per_word = np.diff(offsets)[words.ids]
    token_counts = np.bincount(
        words.text_numbers(), tokens_per_word, len(batch)
    ).astype(np.int64)
    return (
        hashes[texts.concat_ranges(offsets[words.ids], tokens_per_word)],
        token_counts,
    )


def _lag_within_text(values: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Return the previous value within each text, or 0 for a text's first position."""
    lagged = np.roll(values, 1)
    lagged[(token_counts.cumsum() - token_counts)[token_counts > 0]] = 0
    return lagged


def _bigram_keys(token_hashes: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    return _lag_within_text(token_hashes, token_counts).astype(
        np.int64
    ) << 32 | token_hashes.view(np.uint32)


def _emit_trigrams(
    piece: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in texts.slice_by_bytes(batch["text"]):
            token_hashes, token_counts = _hash_tokens(batch["text"][row_slice], piece)
            is_toxic = np.repeat(batch["toxic"][row_slice], token_counts)
            context_hashes = _lag_within_text(
                _lag_within_text(token_hashes, token_counts), token_counts
            )
            yield pa.record_batch(
                {
                    "is_toxic": is_toxic,
                    "before": context_hashes,
                    "pair": _bigram_keys(token_hashes, token_counts),
                }
            )


def _emit_bigram_occurrences(
    piece: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in texts.slice_by_bytes(batch["text"]):
            token_hashes, token_counts = _hash_tokens(batch["text"][row_slice], piece)
            occurrences = pa.table(
                {
                    "text": np.arange(len(token_counts)).repeat(token_counts),
                    "pair": _bigram_keys(token_hashes, token_counts),
                }
            )
            for bigram_counts in (
                occurrences.group_by(occurrences.column_names)
                .aggregate([([], "count_all")])
                .to_batches()
            ):
                columns = [
                    batch[0][row_slice].take(bigram_counts["text"]),
                    bigram_counts["pair"],
                    bigram_counts["count_all"],
                ]
                yield pa.record_batch(columns, [batch.schema.names[0], "pair", "uses"])

"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in SQL functions alone.

A rolling hash runs over the k-grams of a text's tokens. Of every window of consecutive hashes the least
is kept with its position, the rightmost on a tie. So two texts that share a run of `guarantee` tokens
share a mark inside that run, and runs of fewer than k tokens leave none.

A fingerprint is a list of marks `(hash, position)` by ascending position, which counts tokens from 0.
A null text or one without tokens has no marks, a text of fewer than k tokens is one k-gram, and one of
fewer k-grams than a window is one window. A text is fingerprinted within its row, without a shuffle,
in time and memory proportional to its length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from touchline.llm.columns import let
from touchline.llm.stages import salted_join, stage

# Thai to Myanmar, Khmer, kana and ideographs are written without spaces, so each character counts as a word.
WORD_PATTERN = r"[\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]|[\p{L}\p{N}\p{M}]+"
CHARACTER_PATTERN = r"[\p{L}\p{N}\p{M}]"

# A fold copies its result at every step, so the rolling hash starts anew after this many k-grams.
_ROLLING_HASH_CHUNK_SIZE = 16


@dataclass(frozen=True)
class WinnowingSettings:
    """k-grams of `gram` matches of `token` in the lower-cased text, and windows of `window` k-grams.

    About 2 in `window + 1` k-grams become marks.
    """

    gram: int = 5
    window: int = 8
    token: str = WORD_PATTERN

    def __post_init__(self):
        if not (0 < self.gram < 64 and self.window > 0):
            raise ValueError("gram must be from 1 to 63, and window at least 1")

    @property
    def guarantee(self) -> int:
        """Every shared run of at least this many tokens is found."""
        return self.gram + self.window - 1


def fingerprint(
    text: Column | str, settings: WinnowingSettings = WinnowingSettings()
) -> Column:
    """The marks of `text`. Equal texts have equal marks."""

    def marks(hashes: Column) -> Column:
        chosen = _window_minima(hashes, settings.window)
        return transform(
            chosen, lambda at: struct(hashes[at].alias("hash"), at.alias("position"))
        )

    tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(settings.token), 0)
    values = transform(tokens, lambda token: xxhash64(token))
    return let(let(values, lambda bound: _rolling_hashes(bound, settings.gram)), marks)


def with_fingerprints(
    docs: DataFrame,
    settings: WinnowingSettings = WinnowingSettings(),
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """`docs` with the `fingerprint` of their text in the column `name`."""
    return docs.withColumn(name, fingerprint(text, settings))


def jaccard_similarity(first: Column, second: Column) -> Column:
    """The share of the distinct hashes of two fingerprints that both hold; 1 if neither has any."""
    shared, either = (
        size(combine(first["hash"], second["hash"]))
        for combine in (array_intersect, array_union)
    )
    return coalesce(try_divide(shared, either), lit(1.0))


def format_fingerprint(marks: Column) -> Column:
    """A fingerprint as `hash@position`, with hexadecimal hashes, joined by commas."""
    return array_join(
        transform(
            marks, lambda mark: concat_ws("@", F.hex(mark["hash"]), mark["position"])
        ),
        ",",
    )


def find_earlier_matches(
    fingerprinted: DataFrame, id_column: str = "doc_id", name: str = "fingerprint"
) -> DataFrame:
    """`(id, position, source_id, source_position)` for each mark that a document of a smaller id holds too.

    The source is the mark's first occurrence, by id and then position, so the result grows with the marks and not
    with the pairs of copies. Rows without an id are ignored, and a repeated row repeats its matches.
    """
    identified = fingerprinted.select(col(id_column).alias("id"), inline(name)).filter(
        "id IS NOT NULL"
    )
    marks = stage(identified)
    sources = marks.groupBy("hash").agg(F.min(struct("id", "position")).alias("source"))
    matched = salted_join(marks, sources, "hash", struct("id", "position")).filter(
        "source.id < id"
    )
    return matched.selectExpr("id", "position", "source.*").toDF(
        id_column, "position", "source_id", "source_position"
    )


def find_shared_passages(
    matches: DataFrame,
    settings: WinnowingSettings = WinnowingSettings(),
    id_column: str = "doc_id",
) -> DataFrame:
    """Chain `earlier_matches` into passages `(id, start, end, source_id, source_start, n_marks)`, in tokens.

    Inside a shared run the marks are at most a window apart, and all are equally far from their places in the source.
    So a run whose k-grams first occur there is one passage, which lacks less than a window at either end. A part that
    some other place had first is a passage of that source. `end` is exclusive, and is the length of a k-gram for
    a text that is shorter. Repeated matches count once, and no task needs more than the marks of one document.
    """
    shift = expr("source_position - position AS shift")
    shifted = matches.select(col(id_column).alias("id"), "position", "source_id", shift)
    diagonal = Window.partitionBy("id", "source_id", "shift").orderBy("position")
    stepped = shifted.withColumn(
        "step", col("position") - lag("position").over(diagonal)
    )
    chained = stepped.withColumn(
        "passage", count_if(col("step") > settings.window).over(diagonal)
    )
    passages = chained.groupBy("id", "source_id", "shift", "passage").agg(
        F.min("position").alias("start"),
        (F.max("position") + settings.gram).alias("end"),
        expr("count_if(step IS DISTINCT FROM 0) AS n_marks"),
    )
    located = passages.selectExpr(
        "id", "start", "end", "source_id", "start + shift AS source_start", "n_marks"
    )
    return located.withColumnRenamed("id", id_column)


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def _rolling_hashes(values: Column, gram: int) -> Column:
    """The cyclic polynomial hash of every k-gram: rotate the last one, take out a token and add the next."""
    count = least(size(values), greatest(size(values) - gram + 1, lit(1)))

    def afresh(start: Column) -> Column:
        tokens = F.slice(values, start + 1, gram)
        return aggregate(
            tokens,
            lit(0).cast("long"),
            lambda total, token: _rotate_left(total, 1).bitwiseXOR(token),
        )

    def roll(hashes: Column, change: Column) -> Column:
        return array_prepend(hashes, _rotate_left(hashes[0], 1).bitwiseXOR(change))

    def in_runs(changes: Column) -> Column:
        def run_from(start: Column) -> Column:
            own = F.slice(
                changes,
                start + 1,
                least(count - start, lit(_ROLLING_HASH_CHUNK_SIZE)) - 1,
            )
            return aggregate(
                own, array(afresh(start)), roll, lambda hashes: reverse(hashes)
            )

        starts = F.filter(
            sequence(lit(0), count, lit(_ROLLING_HASH_CHUNK_SIZE)),
            lambda start: start < count,
        )
        return flatten(transform(starts, run_from))

    entering = F.slice(values, gram + 1, size(values))
    return let(
        zip_with(
            values, entering, lambda old, new: _rotate_left(old, gram).bitwiseXOR(new)
        ),
        in_runs,
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """The distinct positions of the windows' rightmost minima. Each step merges two windows into a wider one."""

    def widened(minima: Column, shift: int) -> Column:
        later = F.slice(minima, shift + 1, size(minima))
        return zip_with(
            minima, later, lambda a, b: when(hashes[b] <= hashes[a], b).otherwise(a)
        )

    minima, width = transform(hashes, lambda _, at: at), 1
    while width < window:
        shift = min(width, window - width)
        minima, width = (
            let(minima, lambda bound, shift=shift: widened(bound, shift)),
            width + shift,
        )
    return array_distinct(
        F.slice(minima, 1, greatest(size(hashes) - window + 1, lit(1)))
    )

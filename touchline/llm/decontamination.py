"""Detect benchmark contamination in documents using word-level Wu-Manber search (1994).

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The
search patterns are all 13-word sliding windows of each benchmark item; a shorter item is a single
window. Null text has no words, and an item with no words matches nothing. Items that share an ID
count as one item. An item with a null ID still produces matches but is omitted from `item_ids`.
Long texts are not chunked, so searching one takes about ten times its size in memory.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    lit,
    sha2,
    struct,
    unhex,
)

from touchline.llm import texts
from touchline.llm.columns import flatten_struct, unique_column_name, with_struct_fields
from touchline.llm.stages import salted_join, stage
from touchline.operators.relational import lookup_join

# Maximum shift table size for large benchmarks. A saturated table skips fewer windows but never misses a match.
MAX_SLOTS = 1 << 24
# Each batch is scanned by many cursors in a vectorized loop; each cursor covers this many words.
_WORDS_PER_CURSOR = 256
_HITS_SCHEMA = "n_words long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the benchmark contamination search.

    A document is contaminated if matching windows of `window_words` words cover at least one word and at
    least `percent` percent of its words.

    Benchmarks with up to about `benchmark_bytes` of item text are broadcast to the tasks. For larger ones,
    tasks receive only the prefilter, and candidate windows are joined to the patterns, with the same result.
    """

    window_words: int = 13
    percent: int = 5
    benchmark_bytes: int = 8 << 20


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return `docs` with `n_words`, `hit_spans`, `item_ids`, `n_hit` and `contaminated` columns added.

    `hit_spans` holds the zero-based, end-exclusive ranges of matched word positions. Spans overlap only
    if the benchmark was too large to broadcast. `item_ids` holds the matched item IDs as sorted strings.
    """
    items = benchmark.select(
        col(item_id).cast("string").alias("id"), col(item_text).alias("text")
    )
    (size_bytes,) = items.selectExpr(
        "coalesce(sum(octet_length(concat_ws('', id, text)) + 16), 1)"
    ).first()
    hits_df = (
        _search_by_broadcast
        if size_bytes <= settings.benchmark_bytes
        else _search_by_join
    )(docs, items, settings, text)
    n_hit = col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= settings.percent * col("n_words"))
    return hits_df.withColumn(
        "n_hit", _count_covered_positions(col("hit_spans"))
    ).withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
    text: str = "text",
) -> DataFrame:
    """Return the rows of `docs` that are not contaminated by `benchmark`, with their original columns."""
    nested_df = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return (
        find_benchmark_passages(nested_df, benchmark, settings)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _search_by_broadcast(
    docs: DataFrame, items: DataFrame, settings: SearchSettings, text: str
) -> DataFrame:
    index = BenchmarkIndex(items.toArrow(), settings.window_words)
    return with_struct_fields(
        docs, texts.make_text_udf(index.search, _HITS_SCHEMA)(text)
    )


def _search_by_join(
    docs: DataFrame, items: DataFrame, settings: SearchSettings, text: str
) -> DataFrame:
    """Scan the texts once, regardless of benchmark size, and join the results back on the text digest.

    A window is a candidate if its shift is zero and its hash bucket is not empty. Candidates are verified
    by joining them to the patterns on the exact words.
    """
    schema = "id string, length long, words binary, slots array<long>, bucket long"
    patterns_df = stage(
        items.distinct().mapInArrow(
            partial(_build_patterns, settings.window_words), schema
        )
    )
    find_candidates = partial(_find_candidate_windows, *_build_prefilter(patterns_df))
    digest_col = unique_column_name(docs, "digest")
    result_col = unique_column_name(docs, "findings")
    keyed_df = docs.withColumn(digest_col, unhex(sha2(coalesce(text, lit("")), 256)))
    texts_df = keyed_df.select(col(digest_col).alias("digest"), col(text).alias("text"))
    candidates_df = stage(
        texts_df.mapInArrow(
            find_candidates, "digest binary, start long, words binary"
        ).distinct()
    )

    distinct_patterns_df = patterns_df.select("words", "length", "id").distinct()
    hits_df = salted_join(
        candidates_df.filter("words IS NOT NULL"),
        distinct_patterns_df,
        "words",
        "digest",
    )
    hits_df = hits_df.selectExpr(
        "digest", "id", "struct(start, start + length AS end) AS span"
    )
    word_counts_df = candidates_df.filter("words IS NULL").selectExpr(
        "digest", "start AS n_words"
    )
    result_expr = """struct(max(n_words) AS n_words, sort_array(collect_set(span)) AS hit_spans,
        sort_array(collect_set(id)) AS item_ids)"""
    results_df = (
        hits_df.unionByName(word_counts_df, allowMissingColumns=True)
        .groupBy("digest")
        .agg(expr(result_expr).alias(result_col))
    )
    return flatten_struct(
        lookup_join(keyed_df, results_df, {digest_col: "digest"}).drop(digest_col),
        result_col,
    )


def _build_patterns(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every item window with the shift table slots of its blocks (last block first) and its hash bucket."""
    for batch in batches:
        for rows in texts.slice_by_bytes(batch["text"]):
            words = texts.split_words(batch["text"][rows], texts.ASCII_NON_ALPHANUMERIC)
            symbols = texts.hash_words(words.vocabulary)[words.ids]
            for length, item_indices, starts in _iter_windows(words, window_words):
                offsets = np.arange(length - _words_per_block(length), -1, -1)
                slots = _shift_table_slots(
                    symbols, (starts[:, None] + offsets).ravel(), length, MAX_SLOTS
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "id": batch["id"][rows].take(item_indices),
                        "length": np.full(len(starts), length),
                        "words": _join_window_words(words, starts, length),
                        "slots": texts.to_list_array(
                            slots, np.full(len(starts), len(offsets))
                        ),
                        "bucket": (
                            texts.hash_ngrams(symbols, starts, length) % (8 * MAX_SLOTS)
                        ).astype(np.int64),
                    }
                )


def _build_prefilter(
    patterns_df: DataFrame,
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the distinct pattern lengths, the shift table, and a bitmap of non-empty buckets (eight per slot)."""
    pattern_count, lengths = patterns_df.agg(count("*"), collect_set("length")).first()
    size = min(1 << (16 * pattern_count).bit_length(), MAX_SLOTS)
    shifts_df = patterns_df.selectExpr("posexplode(slots)").selectExpr(
        f"col % {size} AS slot", "pos AS shift", "0 AS bits"
    )
    bucket_bits_df = patterns_df.selectExpr(
        f"bucket div 8 % {size}", "127", "shiftleft(1, int(bucket % 8))"
    )
    by_slot = shifts_df.union(bucket_bits_df).groupBy(expr("int(slot)"))
    slots, *values = by_slot.agg(
        expr("tinyint(least(min(shift), 127))"), expr("smallint(bit_or(bits))")
    ).toArrow()
    shift = np.full(size, 127, np.uint8)
    occupied = np.zeros(size, np.uint8)
    shift[slots.to_numpy()], occupied[slots.to_numpy()] = (
        column.to_numpy() for column in values
    )
    return lengths, shift, occupied


def _find_candidate_windows(
    lengths: list[int],
    shift: np.ndarray,
    occupied: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that pass the prefilter, plus one sentinel row per text.

    The sentinel row has null `words` and holds the text's word count in `start`.
    """
    for batch in batches:
        for rows in texts.slice_by_bytes(batch["text"]):
            words = texts.split_words(batch["text"][rows], texts.ASCII_NON_ALPHANUMERIC)
            digests = batch["digest"][rows]
            symbols = texts.hash_words(words.vocabulary)[words.ids]
            text_indices = words.text_numbers()
            outputs = [[digests, words.per_text, pa.nulls(len(digests), pa.binary())]]
            for length in lengths:
                starts = _find_candidate_starts(shift, symbols, length)
                slot, bit = np.divmod(
                    texts.hash_ngrams(symbols, starts, length) % (8 * len(occupied)), 8
                )
                starts = starts[
                    (occupied[slot] >> bit & 1 == 1)
                    & (text_indices[starts] == text_indices[starts + length - 1])
                ]
                window_text_indices = text_indices[starts]
                outputs.append(
                    [
                        digests.take(window_text_indices),
                        starts - words.firsts()[window_text_indices],
                        _join_window_words(words, starts, length),
                    ]
                )
            yield from (
                pa.record_batch(columns, ["digest", "start", "words"])
                for columns in outputs
            )


def _join_window_words(
    words: texts.TokenizedBatch, starts: np.ndarray, length: int
) -> pa.Array:
    lengths = np.full(len(starts), length)
    windows = words.vocabulary.cast(pa.binary()).take(
        words.ids[texts.concat_ranges(starts, lengths)]
    )
    return pc.binary_join(texts.to_list_array(windows, lengths), b" ")


def _iter_windows(
    words: texts.TokenizedBatch, window_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct window length with the item indices and start positions of its windows."""
    lengths = np.minimum(words.per_text, window_words)
    for length in np.unique(lengths[lengths > 0]).tolist():
        window_counts = np.where(lengths == length, words.per_text - length + 1, 0)
        yield length, np.arange(len(window_counts)).repeat(
            window_counts
        ), texts.concat_ranges(words.firsts(), window_counts)


def _words_per_block(length: int) -> int:
    return min(3, (length + 1) // 2)


def _shift_table_slots(
    symbols: np.ndarray, starts: np.ndarray, length: int, size: int
) -> np.ndarray:
    """Hash the blocks at `starts` to shift table slots for patterns of `length`. `size` must be a power of two."""
    return texts.hash_ngrams(symbols, starts, _words_per_block(length)) + np.uint64(
        length
    ) & np.uint64(size - 1)


def _find_candidate_starts(
    shift: np.ndarray, symbols: np.ndarray, length: int
) -> np.ndarray:
    """Return the starts of windows whose last block may be a pattern suffix, using `shift` to skip the rest."""
    window_count = max(len(symbols) - length + 1, 0)
    suffix_offset = length - _words_per_block(length)
    cursors = np.arange(0, window_count, _WORDS_PER_CURSOR)
    ends = np.minimum(cursors + _WORDS_PER_CURSOR, window_count)
    candidates = [cursors[:0]]
    while len(cursors):
        steps = shift[
            _shift_table_slots(symbols, cursors + suffix_offset, length, len(shift))
        ].astype(int)
        candidates.append(cursors[steps == 0])
        cursors = cursors + steps.clip(1, suffix_offset + 1)
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    return np.concatenate(candidates)


def _count_covered_positions(spans: Column) -> Column:
    """Count the distinct positions covered by `spans`, which must be sorted by start."""

    def add_span(acc: Column, span: Column) -> Column:
        newly_covered = greatest(span["end"] - greatest(span["start"], acc[1]), lit(0))
        return array(acc[0] + newly_covered, greatest(acc[1], span["end"]))

    return aggregate(spans, expr("array(0L, 0L)"), add_span)[0]


class BenchmarkIndex:
    """Search index over the windows of a table of `(id, text)` items, with one matcher per window length.

    The shortest pattern limits the Wu-Manber shift, so short items must not share a shift table with longer ones.
    """

    def __init__(self, items: pa.Table, window_words: int):
        words = texts.split_words(items["text"], texts.ASCII_NON_ALPHANUMERIC)
        self.vocabulary = words.vocabulary
        self.item_ids = items["id"].unique().drop_null().sort()
        item_codes = pc.index_in(items["id"], self.item_ids).fill_null(-1).to_numpy()
        self.matchers = [
            WuManber(
                words.ids[starts[:, None] + np.arange(length)], item_codes[item_indices]
            )
            for length, item_indices, starts in _iter_windows(words, window_words)
        ]

    def search(self, batch: pa.Array) -> pa.StructArray:
        """Return the word count, merged hit spans and matched item IDs for each text."""
        words = texts.split_words(batch, texts.ASCII_NON_ALPHANUMERIC)
        symbols = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        # Insert an out-of-vocabulary sentinel after each text so matches and spans cannot cross text boundaries.
        symbols = np.insert(symbols, np.cumsum(words.per_text), -1)
        text_offsets = words.firsts() + np.arange(len(batch))

        hit_mask = np.zeros(len(symbols), bool)
        items_by_text = defaultdict(set)
        for matcher in self.matchers:
            starts, patterns = matcher.occurrences(symbols)
            for offset in range(matcher.length):
                hit_mask[starts + offset] = True
            text_indices = np.searchsorted(text_offsets, starts, "right") - 1
            for text_index, pattern in set(
                zip(text_indices.tolist(), patterns.tolist())
            ):
                items_by_text[text_index].update(matcher.tags_of(pattern))

        start, end = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
        text_indices = np.searchsorted(text_offsets, start, "right") - 1
        spans = texts.to_struct_array(
            start=start - text_offsets[text_indices],
            end=end - text_offsets[text_indices],
        )
        item_codes = pa.array(
            [
                sorted(items_by_text[text_index] - {-1})
                for text_index in range(len(batch))
            ],
            pa.list_(pa.int32()),
        )
        return texts.to_struct_array(
            n_words=words.per_text,
            hit_spans=texts.to_list_array(
                spans, np.bincount(text_indices, minlength=len(batch))
            ),
            item_ids=pa.ListArray.from_arrays(
                item_codes.offsets, self.item_ids.take(item_codes.values)
            ),
        )


class WuManber:
    """Multi-pattern matcher for the rows of a symbol matrix. Each row has a tag; duplicate rows share one pattern."""

    def __init__(self, rows: np.ndarray, tags: np.ndarray):
        self.length = rows.shape[1]
        self.block = _words_per_block(self.length)
        patterns, row_to_pattern = np.unique(rows, axis=0, return_inverse=True)
        self.symbols, starts = patterns.ravel(), np.arange(len(patterns)) * self.length
        self.tags = tags[np.argsort(row_to_pattern)]
        self.tag_bounds = np.append(0, np.cumsum(np.bincount(row_to_pattern)))

        # A window can safely shift until its suffix block aligns with that block's rightmost occurrence in any pattern.
        suffix_offset = self.length - self.block
        self.shift = np.full(
            1 << (16 * len(patterns) + 4096).bit_length(),
            min(suffix_offset + 1, 255),
            np.uint8,
        )
        for offset in range(suffix_offset + 1):
            self.shift[self._block_hash(self.symbols, starts + offset)] = min(
                suffix_offset - offset, 255
            )

        keys = self._bucket_key(self.symbols, starts)
        self.by_bucket = np.argsort(keys)
        self.bucket_keys = keys[self.by_bucket]

    def tags_of(self, pattern: int) -> list[int]:
        """Return the tags of all rows equal to this pattern."""
        return self.tags[
            self.tag_bounds[pattern] : self.tag_bounds[pattern + 1]
        ].tolist()

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        starts = self.unskipped(symbols)
        keys = self._bucket_key(symbols, starts)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        bucket_sizes = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        starts = np.repeat(starts, bucket_sizes)
        patterns = self.by_bucket[texts.concat_ranges(bucket_starts, bucket_sizes)]
        for offset in range(self.length):
            is_match = (
                symbols[starts + offset]
                == self.symbols[patterns * self.length + offset]
            )
            starts = starts[is_match]
            patterns = patterns[is_match]
        return starts, patterns

    def unskipped(self, symbols: np.ndarray) -> np.ndarray:
        """Return the start positions of the candidate windows, i.e. those with a shift of zero."""
        return _find_candidate_starts(self.shift, symbols, self.length)

    def _block_hash(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _shift_table_slots(symbols, starts, self.length, len(self.shift))

    def _bucket_key(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine the suffix block hash with a prefix hash, which distinguishes patterns that share a suffix."""
        suffix_offset = self.length - self.block
        return (
            self._block_hash(symbols, starts + suffix_offset) << 32
            | texts.hash_ngrams(symbols, starts, suffix_offset) >> 32
        )

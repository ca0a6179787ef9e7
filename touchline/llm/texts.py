"""Batches of texts as NumPy arrays, for operators that work inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 4 << 20
WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class TokenizedBatch(NamedTuple):
    """The words of a batch of texts, one text after the other."""

    vocabulary: pa.Array
    ids: np.ndarray
    per_text: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def firsts(self) -> np.ndarray:
        """For each text, the position of its first word."""
        return np.cumsum(self.per_text) - self.per_text


def make_text_udf(
    function: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column | str], Column]:
    """`function` as a function of a text column. It is given a few megabytes of whole texts at a time."""

    def in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows]) for rows in slice_by_bytes(texts)]
        )

    return arrow_udf(in_slices, returns)


def slice_by_bytes(texts: pa.Array, most_bytes: int | None = None) -> Iterator[slice]:
    """Consecutive ranges of `texts`, each with at most `most_bytes`, or else `SLICE_BYTES`, plus one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = (
        np.flatnonzero(
            np.diff(np.cumsum(lengths, dtype=np.int64) // (most_bytes or SLICE_BYTES))
        )
        + 1
    )
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    )


def to_utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """The bytes of all `texts` in a row, and the offsets between them. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> TokenizedBatch:
    """The runs of bytes between the ASCII `separators`, with A to Z in lower case."""
    data, offsets = to_utf8_buffer(texts)
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    after_gap = np.concatenate([[True], ~in_word])
    after_gap[offsets] = True
    begins = in_word & after_gap[:-1]

    letters = np.frombuffer(data.lower().translate(None, separators), np.uint8)
    bounds = np.append(np.flatnonzero(begins[in_word]), len(letters))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(letters)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ).dictionary_encode()
    return TokenizedBatch(
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(np.searchsorted(np.flatnonzero(begins), offsets)),
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)),
        np.uint64,
        len(vocabulary),
    )


def hash_ngrams(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the `length` values from each of `starts` on, which depends on their order."""
    state = np.zeros(len(starts), np.uint64)
    for step in range(length):
        state += values[starts + step].astype(np.uint64, copy=False)
        state *= np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(32)
    return state


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of whole numbers with these starts and lengths, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """`values` cut into consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_struct_array(**fields) -> pa.StructArray:
    """Arrays of equal length as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

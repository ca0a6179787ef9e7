"""Exact BM25 top-k search, term at a time with a limited set of accumulators (Moffat and Zobel, 1996).

The corpus is read once and indexed in shards of bounded size. Only the postings of query terms are shuffled.
Each combination of shard and query block is then scored within one task, using corpus-wide statistics.
Query terms are processed rarest first. Once the remaining terms together cannot raise a new document to the k-th
best partial score, no new accumulators are created; those that can still reach it are updated exactly, by
lookups in the long posting lists of the common terms. The per-shard results are merged in two stages.

A single shard's k-th score is far below that of a large corpus. So a pilot pass first searches about sqrt(shards)
shards, and each query's k-th score there becomes its initial threshold in all other shards. No document below it can
be in the result, and a query yields about k * sqrt(shards) rows instead of k per shard.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Scores are
integers, so they do not depend on summation order. A text larger than the shard size gets its own shard,
and needs about ten times its size in memory.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from touchline.llm import texts
from touchline.llm.stages import stage
from touchline.operators.relational import lookup_join
from touchline.session import get_task_count

SHARD_BYTES = 16 << 20
QUERIES_PER_BLOCK = 2_000
# The results of this many shards, at most k rows each, are merged in one task before the final merge.
SHARDS_PER_MERGE = 1_000

INDEX_SCHEMA = (
    "shard long, term binary, documents array<int>, counts array<int>, ids array<long>"
)
_IS_SHARD_METADATA = "length(term) = 0"


@dataclass(frozen=True)
class SearchSettings:
    """Search settings: the number of results per query (`top`), and BM25's k1 in tenths and b in percent."""

    top: int = 50
    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "top must be at least 1, k1_tenths at least 0, and b_percent from 0 to 100"
            )


class Postings(NamedTuple):
    """A term's posting list in one shard: ascending document indices, their score contributions, and the maximum of those."""

    documents: np.ndarray
    impacts: np.ndarray
    bound: int


def build_inverted_index(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Build an inverted index with one row per shard and term: shard-local `documents` and term frequencies (`counts`).

    Each shard also has a metadata row, keyed by the empty term, with its document `ids` and document lengths.
    Ids are integers; rows with a null id are ignored, and a duplicate row is indexed as a separate document. Persist
    the index to search it repeatedly, or pass it directly to `search`.
    """
    valid_docs = docs.select(
        col(id_column).cast("long").alias("id"), col(text).alias("text")
    ).dropna()
    return valid_docs.mapInArrow(
        partial(_build_shard_indexes, SHARD_BYTES), INDEX_SCHEMA
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return `(<id_column>, rank, doc_id, score)` for each query's top documents scoring above 0, ties broken by ascending id.

    N is the number of documents with terms and L their total length. A term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2df + 1))). With b and k1 as in the settings, a document of n terms has length norm
    m = 100 - b + bnN div L, and a term with frequency tf contributes its weight times 10^9 tf div (1000 tf + k1 m).
    Each distinct query term counts once. Rows with the same id form one query; one with no id or terms returns no rows.
    """
    valid_queries = queries.select(
        col(id_column).alias("query"), col(text).alias("text")
    ).dropna()
    num_blocks = math.ceil(valid_queries.count() / QUERIES_PER_BLOCK)
    num_tasks = get_task_count(index.sparkSession)
    terms = array_append(
        texts.make_text_udf(_tokenize, "array<binary>")("text"), lit(b"")
    )
    block_id = _hash_bucket("query", num_blocks).alias("block")
    query_terms = valid_queries.select("query", block_id, explode(terms).alias("term"))
    query_terms = stage(
        query_terms.groupBy("term", "block").agg(collect_set("query").alias("queries"))
    )

    matched_postings = stage(
        lookup_join(index, query_terms.select("term").distinct(), ["term"], "inner")
    )
    shard_stats = matched_postings.filter(_IS_SHARD_METADATA).selectExpr(
        "size(ids) AS n", "aggregate(counts, 0L, (a, b) -> a + b) AS terms"
    )
    num_shards, num_docs, corpus_length = (
        shard_stats.agg(F.count("*"), F.sum("n"), F.sum("terms")).fillna(0).first()
    )
    idf_weights = matched_postings.groupBy("term").agg(
        expr("sum(size(documents)) AS df")
    )
    idf_weights = idf_weights.selectExpr(
        "*", f"floor(1000 * ln({2 * num_docs + 2}D / (2 * df + 1))) AS weight"
    )
    weighted_terms = stage(query_terms.join(idf_weights, "term"))
    schema = f"query {valid_queries.schema['query'].dataType.simpleString()}, shard long, doc_id long, score long"

    def search_shards(postings: DataFrame, search_terms: DataFrame) -> DataFrame:
        joined = lookup_join(postings, search_terms, ["term"], "inner").repartition(
            num_tasks, "shard", "block"
        )
        grouped = joined.groupBy("shard", "block")
        hits = grouped.applyInArrow(
            lambda rows: _search_shard(rows, num_docs, corpus_length, settings), schema
        )
        return _top_k_hits(
            hits,
            settings.top,
            "query",
            _hash_bucket("shard", math.ceil(num_shards / SHARDS_PER_MERGE)),
        )

    is_pilot = _hash_bucket("shard", math.isqrt(num_shards)) == 0
    pilot_hits = stage(
        _top_k_hits(
            search_shards(matched_postings.filter(is_pilot), weighted_terms),
            settings.top,
            "query",
        )
    )
    min_scores = pilot_hits.filter(col("rank") == settings.top).groupBy(
        lit(b"").alias("term"), block_id
    )
    min_scores = min_scores.agg(
        expr("map_from_entries(collect_list(struct(query, score))) AS floors")
    )
    remaining_hits = search_shards(
        matched_postings.filter(~is_pilot),
        stage(weighted_terms.join(min_scores, ["term", "block"], "left")),
    )
    top_hits = _top_k_hits(
        pilot_hits.unionByName(remaining_hits), settings.top, "query"
    )
    return top_hits.select(col("query").alias(id_column), "rank", "doc_id", "score")


def accumulate_scores(
    posting_lists: Sequence[Postings], top_k: int, min_score: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate documents and their exact scores over `posting_lists`, including the `top_k` best and all ties.

    Documents that score below `min_score` are excluded.
    """
    documents = np.empty(0, np.int32)
    scores = np.empty(0, np.int64)
    remaining_bound = sum(postings.bound for postings in posting_lists)
    threshold = min_score
    for postings in posting_lists:
        if remaining_bound >= threshold:
            documents = np.append(documents, postings.documents)
            scores = np.append(scores, postings.impacts)
            order = documents.argsort(kind="stable")
            group_starts = np.flatnonzero(np.diff(documents[order], prepend=-1))
            documents = documents[order[group_starts]]
            scores = np.add.reduceat(scores[order], group_starts)
        else:
            can_reach_threshold = scores + remaining_bound >= threshold
            documents = documents[can_reach_threshold]
            scores = scores[can_reach_threshold]
            if not len(documents):
                break
            positions = postings.documents.searchsorted(documents).clip(
                max=len(postings.documents) - 1
            )
            scores += postings.impacts[positions] * (
                postings.documents[positions] == documents
            )
        remaining_bound -= postings.bound
        if len(scores) >= top_k:
            threshold = max(np.partition(scores, -top_k)[-top_k], min_score)
    return documents[scores >= min_score], scores[scores >= min_score]


def _hash_bucket(column_name: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column_name), max(num_buckets, 1))


def _top_k_hits(
    hits: DataFrame, top_k: int, *partition_keys: Column | str
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*partition_keys).orderBy(desc("score"), "doc_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= top_k)


def _tokenize(batch: pa.Array) -> pa.ListArray:
    words = texts.split_words(batch, texts.ASCII_NON_ALPHANUMERIC)
    return texts.to_list_array(
        words.vocabulary.cast(pa.binary()).take(words.ids), words.per_text
    )


def _build_shard_indexes(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for rows in texts.slice_by_bytes(batch["text"], shard_bytes):
            words = texts.split_words(batch["text"][rows], texts.ASCII_NON_ALPHANUMERIC)
            doc_lengths = words.per_text[words.per_text > 0]
            ids = batch["id"][rows].filter(words.per_text > 0)
            if not len(ids):
                continue
            doc_indices = np.arange(len(ids))
            term_doc_pairs, term_frequencies = np.unique(
                words.ids.astype(np.int64) << 32 | doc_indices.repeat(doc_lengths),
                return_counts=True,
            )
            list_sizes = np.append(len(ids), np.bincount(term_doc_pairs >> 32))
            yield pa.record_batch(
                {
                    "shard": np.full(len(list_sizes), next(shard_ids)),
                    "term": pa.concat_arrays(
                        [pa.array([b""]), words.vocabulary.cast(pa.binary())]
                    ),
                    "documents": texts.to_list_array(
                        np.append(doc_indices, term_doc_pairs).astype(np.int32),
                        list_sizes,
                    ),
                    "counts": texts.to_list_array(
                        np.append(doc_lengths, term_frequencies).astype(np.int32),
                        list_sizes,
                    ),
                    "ids": texts.to_list_array(
                        ids, list_sizes * (np.arange(len(list_sizes)) == 0)
                    ),
                }
            )


def _search_shard(
    rows: pa.Table, num_docs: int, corpus_length: int, settings: SearchSettings
) -> pa.Table:
    """Return one shard's top documents for one query block. Any minimum scores (`floors`) are on the metadata row."""
    is_metadata = pc.equal(pc.binary_length(rows["term"]), 0)
    (metadata,), terms = rows.filter(is_metadata).to_pylist(), rows.filter(
        pc.invert(is_metadata)
    ).sort_by("df")
    ids = np.array(metadata["ids"])
    b = settings.b_percent
    length_norms = np.array(
        [
            100 - b + b * doc_length * num_docs // corpus_length
            for doc_length in metadata["counts"]
        ]
    )

    documents, tf = (
        pc.list_flatten(terms[name]).to_numpy() for name in ("documents", "counts")
    )
    tf = tf.astype(np.int64)
    list_sizes = pc.list_value_length(terms["documents"]).to_numpy()
    saturated_tf = (
        10**9 * tf // (1000 * tf + settings.k1_tenths * length_norms[documents])
    )
    impacts = terms["weight"].to_numpy().repeat(list_sizes) * saturated_tf
    ends = list_sizes.cumsum()
    postings_by_query = {}
    for start, end, query_ids in zip(
        ends - list_sizes, ends, terms["queries"].to_pylist()
    ):
        postings = Postings(
            documents[start:end], impacts[start:end], int(impacts[start:end].max())
        )
        for query_id in query_ids:
            postings_by_query.setdefault(query_id, []).append(postings)

    hits = {"query": [], "doc_id": [], "score": []}
    min_scores = dict(metadata.get("floors") or ())
    for query_id, posting_lists in postings_by_query.items():
        doc_indices, scores = accumulate_scores(
            posting_lists, settings.top, min_scores.get(query_id, 0)
        )
        top_indices = np.lexsort([ids[doc_indices], -scores])[
            : min(settings.top, np.count_nonzero(scores))
        ]
        hits["query"] += [query_id] * len(top_indices)
        hits["doc_id"] += ids[doc_indices[top_indices]].tolist()
        hits["score"] += scores[top_indices].tolist()
    column_types = {"query": rows["queries"].type.value_type} | dict.fromkeys(
        ("shard", "doc_id", "score"), pa.int64()
    )
    return pa.table(
        hits | {"shard": [metadata["shard"]] * len(hits["query"])},
        pa.schema(column_types),
    )

"""Exact Jaccard self-join on word shingles, with adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted by ascending document frequency over the whole table. Two sets with an overlap
of `o` shingles share at least `m` among the first `size - o + m` of each. A longer prefix therefore
has more matches to count, but can require more of them and leaves fewer pairs to verify. Each
document uses the `m` with the lowest estimated cost.

Sets are bucketed by the prefix shingles they share. A bucket is keyed by its anchor, the set with the
lowest `rarity` among those with that prefix shingle, so a cluster of near-duplicates needs few buckets for all
its shingles. Buckets are split into bounded tiles, which receive only the prefix, size and parity bitmap of each set
(Sandes, Teodoro and Melo, 2020). Full sets are fetched for the candidates that pass these filters, and verified in
bounded batches. Candidate pairs are never shuffled.

Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a shingle
yields a single shingle of all its words; a null or blank text yields none and matches nothing.
Shingles are compared by 64-bit hashes. Ids are integers. A row with a null id matches nothing,
and rows that share an id are treated as one document with several texts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from touchline.llm import texts
from touchline.llm.columns import unique_column_name
from touchline.llm.components import connected_components, merge_labels
from touchline.llm.stages import salted_join, stage
from touchline.session import get_task_count

# Approximate per-shingle cost of verifying a pair, relative to counting one prefix match.
_VERIFY_COST = 0.1
# Each set counts as at least this many shingles toward the tile size, which bounds the pairs per tile.
_MIN_WEIGHT = 1000
_MIN_PREFIX_WEIGHT = 160
_BITMAP_BYTES = 128
_SHINGLES_PER_CHUNK = 4096
_PROFILE_SCHEMA = "id long, size long, digest binary, matches long, rarity double, shared array<long>, bitmap binary"


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Sets of `shingle_words`-word shingles match if their Jaccard similarity is at least `percent`%.

    The other settings affect performance but never the result: the maximum number of required prefix
    matches, the bytes of text that a task shingles at once, and the shingles on each side of a tile.
    """

    shingle_words: int = 5
    percent: int = 80
    max_matches: int = 8
    block_bytes: int = 6 << 20
    tile_shingles: int = 250_000

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.max_matches, self.tile_shingles) < 1
        ):
            raise ValueError("percent must be 1 to 100, and all counts at least 1")

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that a set of `size` must share with another set to match it."""
        return (size * self.percent + 99) // 100


def find_duplicate_components(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, and `component_id`, the smallest id in its connected component.

    Each sub-partition of a bucket is first joined with itself and the anchor, which connects a large
    cluster of near-duplicates in linear work. A second pass joins different sub-partitions, skipping
    pairs that are already in the same component.
    """
    profiles = _build_profiles(docs, settings, id_column, text)
    sets, duplicates = _deduplicate_sets(profiles, settings)
    members = _assign_buckets(sets, settings)
    num_parts = _num_parts(greatest("size", lit(_MIN_WEIGHT)), settings)
    oversized_buckets = stage(
        members.groupBy("bucket").agg(num_parts.alias("parts")).filter("parts > 1")
    )

    def find_spanning_edges(tiles: DataFrame) -> DataFrame:
        return _find_edges(
            _screened(tiles, sets, settings), sets, settings, spanning=True
        )

    part_expr = "explode(if(number = bucket, sequence(0, parts - 1), array(pmod(xxhash64(number), parts)))) AS part"
    with_part_counts = salted_join(
        members, oversized_buckets, "bucket", "number", "left"
    ).fillna({"parts": 1})
    diagonal_tiles = with_part_counts.selectExpr(
        "number", "id AS component", "bucket", part_expr
    ).withColumn("partner", col("part"))
    components = connected_components(
        find_spanning_edges(diagonal_tiles).union(duplicates)
    )
    if not oversized_buckets.isEmpty():
        labelled = salted_join(members, oversized_buckets, "bucket", "number").join(
            components, "id", "left"
        )
        tiles = _build_cross_component_tiles(
            labelled.withColumn("component", coalesce("component", "id")), settings
        )
        components = connected_components(find_spanning_edges(tiles).union(components))
    return profiles.join(components, "id", "left").select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        coalesce("component", "id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return `(left, right, jaccard)` for all matching distinct sets, and `(id, representative)` for exact duplicates.

    A set is represented by its smallest document id, and `left` is the smaller id of a pair. A cluster of
    near-duplicates has quadratically many pairs; `find_duplicate_components` avoids enumerating them.
    """
    sets, duplicates = _deduplicate_sets(
        _build_profiles(docs, settings, id_column, text), settings
    )
    tiles = _build_cross_component_tiles(
        _assign_buckets(sets, settings).withColumn("component", col("id")), settings
    )
    return (
        _find_edges(
            _screened(tiles, sets, settings), sets, settings, spanning=False
        ).distinct(),
        duplicates,
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the rows with the smallest id in their component, deduplicated by id and text, and all rows with a null id."""
    duplicates = find_duplicate_components(docs, settings, id_column, text).filter(
        col(id_column) != col("component_id")
    )
    row_number_column = unique_column_name(docs, "place")
    has_id = col(id_column).isNotNull()
    dedup_window = Window.partitionBy(id_column, xxhash64(text)).orderBy(
        xxhash64(to_json(struct("*")))
    )
    representatives = docs.filter(has_id).join(
        duplicates.select(id_column), id_column, "left_anti"
    )
    deduplicated = (
        representatives.withColumn(row_number_column, row_number().over(dedup_window))
        .filter(col(row_number_column) == 1)
        .drop(row_number_column)
    )
    return docs.filter(~has_id).unionByName(deduplicated)


def _build_profiles(
    docs: DataFrame, settings: JoinSettings, id_column: str, text: str
) -> DataFrame:
    """Return each row's set size and, if it shares enough shingles to allow a match, those shingles, rarest first.

    Document frequencies are global. Each block of documents pre-aggregates one count per distinct
    shingle, shuffles it to that shingle's bucket and receives the totals back. This limits skew: even
    a shingle that occurs in every document contributes at most one count per block.
    """
    rows = docs.select(col(id_column).cast("long").alias("id"), col(text).alias("text"))
    num_tasks = get_task_count(docs.sparkSession)
    (total_bytes,) = rows.selectExpr(
        "coalesce(sum(coalesce(octet_length(text), 0) + 16), 0)"
    ).first()
    num_blocks = num_tasks * math.ceil(
        max(total_bytes, 1) / settings.block_bytes / num_tasks
    )
    block_id = pmod(xxhash64("id", "text"), lit(num_blocks)).cast("int")
    by_block = rows.withColumn("block", block_id).repartitionById(num_tasks, "block")

    def count_shingles(table: pa.Table) -> pa.Table:
        return _count_block_shingles(table, settings, num_blocks)

    def profile_block(table: pa.Table, block_totals: pa.Table) -> pa.Table:
        return _build_block_profiles(
            table,
            pc.list_flatten(block_totals.sort_by("bucket")["totals"]).to_numpy(),
            settings,
        )

    counts = by_block.groupBy("block").applyInArrow(
        count_shingles, "bucket int, block int, keys array<int>, counts array<int>"
    )
    by_bucket = counts.repartitionById(num_tasks, "bucket").groupBy("bucket")
    totals = by_bucket.applyInArrow(
        _sum_bucket_counts, "bucket int, asker int, totals array<float>"
    )
    totals_by_block = totals.repartitionById(num_tasks, "asker").groupBy("asker")
    return stage(
        by_block.groupBy("block")
        .cogroup(totals_by_block)
        .applyInArrow(profile_block, _PROFILE_SCHEMA)
    )


def _build_shingle_sets(
    column: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes, and the distinct (text index, shingle index) pairs as two arrays."""
    words = texts.split_words(column, texts.WHITESPACE)
    lengths = words.per_text
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    starts = np.cumsum(padded_lengths) - padded_lengths
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[texts.concat_ranges(starts, lengths)] = texts.hash_words(words.vocabulary)[
        words.ids
    ]

    shingle_counts = np.maximum(padded_lengths - width + 1, 0)
    shingles, shingle_indices = np.unique(
        texts.hash_ngrams(padded, texts.concat_ranges(starts, shingle_counts), width),
        return_inverse=True,
    )
    pairs = np.sort(
        np.repeat(np.arange(len(lengths)), shingle_counts) << 32 | shingle_indices
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return shingles, pairs >> 32, pairs & 0xFFFFFFFF


def _count_block_shingles(
    block: pa.Table, settings: JoinSettings, num_buckets: int
) -> pa.Table:
    """Count the document frequency of each shingle in a block, grouped by hash bucket.

    The upper 32 bits of a hash select the bucket and the lower 32 are the key; a collision only sums two counts.
    """
    shingles, _, shingle_indices = _build_shingle_sets(
        block["text"], settings.shingle_words
    )
    bucket_ids, lengths = np.unique(
        (shingles >> 32) * num_buckets >> 32, return_counts=True
    )
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int32),
            "block": pa.repeat(block["block"][0], len(bucket_ids)),
            "keys": texts.to_list_array(shingles.astype(np.int32), lengths),
            "counts": texts.to_list_array(
                np.bincount(shingle_indices).astype(np.int32), lengths
            ),
        }
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    _, key_indices = np.unique(pc.list_flatten(bucket["keys"]), return_inverse=True)
    totals = np.bincount(key_indices, pc.list_flatten(bucket["counts"])).astype(
        np.float32
    )
    block_totals = texts.to_list_array(
        totals[key_indices], pc.list_value_length(bucket["keys"]).to_numpy()
    )
    return pa.table(
        {"bucket": bucket["bucket"], "asker": bucket["block"], "totals": block_totals}
    )


def _build_block_profiles(
    block: pa.Table, totals: np.ndarray, settings: JoinSettings
) -> pa.Table:
    shingles, row_indices, shingle_indices = _build_shingle_sets(
        block["text"], settings.shingle_words
    )
    hashes = shingles[shingle_indices].view(np.int64)
    frequency = totals[shingle_indices]
    size = np.bincount(row_indices, minlength=len(block))
    num_unshared = np.bincount(row_indices[frequency == 1], minlength=len(block))
    min_overlap = settings.least_overlap(size)
    is_eligible = (
        (size > 0)
        & (size - num_unshared >= min_overlap)
        & block["id"].is_valid().to_numpy()
    )
    sets = np.split(hashes, np.cumsum(size)[:-1])

    shared_indices = np.flatnonzero(is_eligible[row_indices] & (frequency > 1))
    shared_indices = shared_indices[
        np.lexsort((frequency[shared_indices], row_indices[shared_indices]))
    ]
    num_shared = np.where(is_eligible, size - num_unshared, 0)
    starts = np.cumsum(num_shared) - num_shared
    slack = num_shared - min_overlap
    required_matches = np.zeros(len(block), np.int64)
    eligible_stats = (
        values[is_eligible] for values in (starts, slack, min_overlap, size)
    )
    required_matches[is_eligible] = _choose_prefix_match_counts(
        frequency[shared_indices], *eligible_stats, settings.max_matches
    )
    digests = [
        xxhash.xxh3_128_digest(shingle_set) if eligible else None
        for shingle_set, eligible in zip(sets, is_eligible)
    ]
    return pa.table(
        {
            "id": block["id"],
            "size": size,
            "digest": pa.array(digests, pa.binary()),
            "matches": required_matches,
            "rarity": np.bincount(row_indices, 1 / frequency, len(block))
            / np.maximum(size, 1),
            "shared": texts.to_list_array(hashes[shared_indices], num_shared),
            "bitmap": _build_parity_bitmaps(hashes[shared_indices], num_shared),
        }
    )


def _build_parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an XOR bitmap for each non-empty set.

    Each shingle flips one bit, so the Hamming distance of two bitmaps is a lower bound on the number of differing shingles.
    """
    non_empty = sizes > 0
    bitmaps = np.zeros((non_empty.sum(), _BITMAP_BYTES), np.uint8)
    byte_indices = (
        np.repeat(np.arange(len(bitmaps)), sizes[non_empty]),
        (hashes >> 3) % _BITMAP_BYTES,
    )
    np.bitwise_xor.at(bitmaps, byte_indices, (1 << (hashes & 7)).astype(np.uint8))
    return pa.array(map(bytes, bitmaps), pa.binary()).take(
        pa.array(np.cumsum(non_empty) - 1, mask=~non_empty)
    )


def _choose_prefix_match_counts(
    frequency: np.ndarray,
    starts: np.ndarray,
    slack: np.ndarray,
    min_overlap: np.ndarray,
    size: np.ndarray,
    max_matches: int,
) -> np.ndarray:
    """Return the number of required prefix matches that minimizes each document's estimated cost.

    The prefix for `m` matches has `slack + m` shingles. Their occurrences in other documents bound the
    number of matches to count, and at most one in `m` of those matches yields a candidate.
    """
    cumulative_hits = np.append(0, np.cumsum(frequency - 1, dtype=np.float64))
    match_counts = np.minimum(np.arange(1, max_matches + 1), min_overlap[:, None])
    hits = (
        cumulative_hits[(starts + slack)[:, None] + match_counts]
        - cumulative_hits[starts, None]
    )
    cost = hits + hits / match_counts * _VERIFY_COST * size[:, None]
    return cost.argmin(axis=1) + 1


def _deduplicate_sets(
    profiles: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets that can match, and `(id, representative)` for their exact duplicates.

    Each distinct set gets a surrogate key, `number`, and its shortest `prefix`.
    """
    eligible = profiles.filter("digest IS NOT NULL")
    by_set = eligible.groupBy("digest", "size", "matches", "rarity", "shared", "bitmap")
    sets = stage(
        by_set.agg(F.min("id").alias("id"), count("*").alias("copies")).selectExpr(
            "*",
            "monotonically_increasing_id() AS number",
            f"slice(shared, 1, size(shared) - (size * {settings.percent} + 99) div 100 + 1) AS prefix",
        )
    )
    representatives = sets.filter("copies > 1").selectExpr(
        "digest", "id AS representative"
    )
    duplicates = salted_join(
        eligible.select("id", "digest"), representatives, "digest", "id"
    )
    return sets, duplicates.select("id", "representative").filter(
        "id <> representative"
    )


def _assign_buckets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one `(bucket, number, id, size)` row for each bucket that a set belongs to.

    The first shingle that two matching sets share is in the shortest prefix of both. In the smaller set
    it also passes the positional filter: it leaves room for the overlap that a set of equal size would need.
    """
    positional_filter = f"{100 + settings.percent} * (remaining - offset) >= {2 * settings.percent} * size"
    remaining_expr = (
        f"size(prefix) + (size * {settings.percent} + 99) div 100 - 1 AS remaining"
    )
    postings = sets.selectExpr(
        "number",
        "id",
        "size",
        "rarity",
        remaining_expr,
        "posexplode(prefix) AS (offset, shingle)",
    )
    anchors = postings.groupBy("shingle").agg(
        expr(f"count(*) > 1 AND any({positional_filter}) AS may_link"),
        expr("min(struct(rarity, number)).number AS bucket"),
    )
    bucketed = salted_join(postings, anchors.filter("may_link"), "shingle", "number")
    return stage(bucketed.select("bucket", "number", "id", "size").distinct())


def _num_parts(weight: Column, settings: JoinSettings) -> Column:
    """Return the number of sub-partitions a group needs, where each set adds `weight` shingles to a tile."""
    return ceil(F.sum(weight) / settings.tile_shingles)


def _build_cross_component_tiles(
    members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign each member a sub-partition, `part`, and replicate it for each `partner` sub-partition to compare with.

    The sub-partitions of a bucket's largest component are numbered last and never compared with each other.
    """
    members = stage(members)
    component_sizes = members.groupBy("bucket", "component").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        expr("max(struct(count, component)).component AS main")
    )
    flagged = stage(
        salted_join(members, largest_components, "bucket", "number").selectExpr(
            "*", "component = main AS inside"
        )
    )
    prefix_weight = f"greatest(size * {100 - settings.percent} div 100 + {settings.max_matches}, {_MIN_PREFIX_WEIGHT})"
    num_main_parts, num_other_parts = (
        _num_parts(expr(f"if({condition}, {prefix_weight}, 0)"), settings)
        for condition in ("inside", "NOT inside")
    )
    part_counts = flagged.groupBy("bucket").agg(
        num_main_parts.alias("own"), num_other_parts.alias("others")
    )
    return salted_join(
        flagged, part_counts.filter("others > 0"), "bucket", "number"
    ).selectExpr(
        "number",
        "component",
        "bucket",
        "if(inside, others, 0) + pmod(xxhash64(number), if(inside, own, others)) AS part",
        "explode(sequence(0, others + if(inside, 0, own) - 1)) AS partner",
    )


def _group_by_tile(members: DataFrame) -> GroupedData:
    """Group members by tile key: `bucket`, and the lesser (`low`) and greater (`high`) of `part` and `partner`."""
    keyed = members.withColumns(
        {"low": least("part", "partner"), "high": greatest("part", "partner")}
    )
    tile_key = ["bucket", "low", "high"]
    return (
        keyed.drop("partner")
        .repartition(get_task_count(members.sparkSession), *tile_key)
        .groupBy(*tile_key)
    )


def _screened(tiles: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Keep the sets that are in a candidate pair, and regroup them into tiles small enough to hold full sets."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        rows, part, partner = _assign_batches(
            tile["n_shared"].to_numpy(),
            *_find_candidate_pairs(tile, settings),
            settings,
        )
        members = tile.select(["number", "bucket", "low", "high"]).take(rows)
        return members.append_column("part", [part]).append_column("partner", [partner])

    longest_prefix_expr = (
        f"slice(shared, 1, size(prefix) + {settings.max_matches - 1}) AS prefix"
    )
    sketches = sets.selectExpr(
        "number",
        "size",
        "matches",
        "bitmap",
        "bigint(size(shared)) AS n_shared",
        longest_prefix_expr,
    )
    schema = "number long, bucket long, low long, high long, part long, partner long"
    batches = _group_by_tile(tiles.join(sketches, "number")).applyInArrow(
        filter_tile, schema
    )
    return batches.selectExpr(
        "number", "struct(bucket, low, high) AS bucket", "part", "partner"
    )


def _split_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two sides, and a mask of the pairs to compare."""
    part = tile["part"].to_numpy()
    left, right = (
        np.flatnonzero(part == tile[side][0].as_py()) for side in ("low", "high")
    )
    return left, right, (left[:, None] < right) | (part[left, None] != part[right])


def _find_candidate_pairs(
    tile: pa.Table, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs from different components that pass the size, bitmap and prefix filters.

    The adaptive prefixes of the left side are probed against the longest prefixes of the right side.
    """
    size, num_shared, required_matches, component = (
        tile[name].to_numpy() for name in ("size", "n_shared", "matches", "component")
    )
    left, right, is_candidate = _split_tile_sides(tile)
    bits = np.unpackbits(
        np.frombuffer(texts.to_utf8_buffer(tile["bitmap"])[0], np.uint8)
    ).reshape(len(tile), -1)
    signs = 1 - 2 * bits.astype(np.float32)
    hamming_distance = (bits.shape[1] - signs[left] @ signs[right].T).astype(
        np.int32
    ) // 2
    max_overlap = (
        num_shared[left, None]
        + num_shared[right]
        - np.maximum(hamming_distance, abs(num_shared[left, None] - num_shared[right]))
    ) // 2
    is_candidate &= (100 + settings.percent) * max_overlap >= settings.percent * (
        size[left, None] + size[right]
    )
    is_candidate &= component[left, None] != component[right]
    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    is_candidate = is_candidate[left_mask][:, right_mask]

    prefix_lengths = num_shared - settings.least_overlap(size) + required_matches
    prefix_overlap = _intersection_sizes(
        _take_prefixes(tile["prefix"], left, prefix_lengths),
        _take_prefixes(tile["prefix"], right),
    )
    left_indices, right_indices = np.nonzero(
        is_candidate & (prefix_overlap >= required_matches[left, None])
    )
    return left[left_indices], right[right_indices]


def _assign_batches(
    sizes: np.ndarray, left: np.ndarray, right: np.ndarray, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `(row, batch, partner batch)` arrays, with one entry per row and batch that holds one of its candidates.

    Rows are ordered by connected component before batching, so connected rows land in the same or nearby batches.
    """
    labels = merge_labels(np.arange(len(sizes)), left, right)
    order = np.argsort(labels)
    weights = np.where(
        np.bincount(labels)[labels] > 1, np.maximum(sizes, _MIN_WEIGHT), 0
    )[order]
    batch = ((np.cumsum(weights) - weights) // (2 * settings.tile_shingles))[
        np.argsort(order)
    ]
    has_candidate = np.zeros((len(sizes), batch.max() + 1), bool)
    has_candidate[left, batch[right]] = has_candidate[right, batch[left]] = True
    rows, partner = np.nonzero(has_candidate)
    return rows, batch[rows], partner


def _find_edges(
    tiles: DataFrame, sets: DataFrame, settings: JoinSettings, spanning: bool
) -> DataFrame:
    """Return the matching pairs in all tiles or, if `spanning`, only a spanning forest of each tile's components."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        ids, (left, right, jaccard) = tile["id"].to_numpy(), _verify_tile(
            tile, settings
        )
        if spanning:
            return pa.table(
                {
                    "left": ids[merge_labels(np.arange(len(ids)), left, right)],
                    "right": ids,
                }
            )
        left, right = np.sort([ids[left], ids[right]], axis=0)
        return pa.table({"left": left, "right": right, "jaccard": jaccard})

    with_shingles = tiles.join(sets.select("number", "id", "size", "shared"), "number")
    schema = (
        "left long, right long" if spanning else "left long, right long, jaccard double"
    )
    return (
        _group_by_tile(with_shingles)
        .applyInArrow(find_tile_edges, schema)
        .filter("left <> right")
    )


def _verify_tile(
    tile: pa.Table, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs that meet the threshold, with their exact Jaccard similarity."""
    size, (left, right, pair_mask) = tile["size"].to_numpy(), _split_tile_sides(tile)
    intersection = _intersection_sizes(
        _take_prefixes(tile["shared"], left), _take_prefixes(tile["shared"], right)
    )
    union = size[left, None] + size[right] - intersection
    matched = np.nonzero(pair_mask & (100 * intersection >= settings.percent * union))
    return left[matched[0]], right[matched[1]], intersection[matched] / union[matched]


def _take_prefixes(
    sets: pa.ChunkedArray, rows: np.ndarray, lengths: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first `lengths` elements (default: all) of the given `rows` of `sets`, flattened, and the count per row."""
    full_lengths = pc.list_value_length(sets).to_numpy()
    prefix_lengths = (full_lengths if lengths is None else lengths)[rows]
    return (
        pc.list_flatten(sets).to_numpy()[
            texts.concat_ranges(
                (np.cumsum(full_lengths) - full_lengths)[rows], prefix_lengths
            )
        ],
        prefix_lengths,
    )


def _intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the pairwise intersection sizes of `left` and `right`, each given as (flattened elements, set sizes)."""
    _, shingle_indices = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    sides = np.split(shingle_indices, [len(left[0])])
    in_both = np.logical_and(
        *(np.bincount(side, minlength=len(shingle_indices)) for side in sides)
    )
    chunk_ids, column_indices = np.divmod(
        np.where(in_both, np.cumsum(in_both) - 1, -1), _SHINGLES_PER_CHUNK
    )

    def build_incidence_matrix(
        elements: np.ndarray, sizes: np.ndarray, chunk_id: int
    ) -> np.ndarray:
        matrix = np.zeros(
            (len(sizes), min(in_both.sum(), _SHINGLES_PER_CHUNK)), np.float32
        )
        in_chunk = chunk_ids[elements] == chunk_id
        matrix[
            np.repeat(np.arange(len(sizes)), sizes)[in_chunk],
            column_indices[elements[in_chunk]],
        ] = 1
        return matrix

    counts = np.zeros((len(left[1]), len(right[1])))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        counts += (
            build_incidence_matrix(sides[0], left[1], chunk_id)
            @ build_incidence_matrix(sides[1], right[1], chunk_id).T
        )
    return counts

"""Entry points that run each corpus operator with its production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from touchline.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_id,
    lexical_search,
    licenses,
    mixing,
    pii,
    sharding,
    toxicity,
    url_filter,
)

URL_RULES = (
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
)
MIX_TEMPERATURE = 2.0
# No input table provides target weights, so each source gets one of these priorities from the CRC32 of its name.
MIX_PRIORITIES = (1, 2, 4)
SHARDS = 16
# Source is excluded so that every shard has the same source distribution.
SHARD_DIMENSIONS = ("n_chars", "lang")

# DuckDB equivalent of `benchmark_search`. Scores every document that shares a term with a benchmark item.
BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark),
terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL),
corpus AS (SELECT count(*) AS documents, sum(n) AS length FROM lengths),
norms AS (SELECT doc_id, 50 + 50 * n * documents // length AS m FROM lengths, corpus),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, documents),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item)
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was `held_out` from training."""
    docs = read_table(spark, folder, "documents")
    scored_df = toxicity.score(
        docs, train_toxicity_model(docs, read_table(spark, folder, "labels"))
    )
    likelihood_columns = ("toxic_log_likelihood", "ordinary_log_likelihood")
    return scored_df.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        "predicted",
        *likelihood_columns,
    )


def url_verdicts(pages: DataFrame, labeled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a model trained on the `(url, blocked)` examples."""
    classified_df = url_filter.classify_urls(
        pages, url_filter.fit(labeled_urls), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 3-word shingle Jaccard similarity >= 0.9."""
    settings = jaccard_join.JoinSettings(shingle_words=3, percent=90)
    return jaccard_join.find_duplicate_components(
        read_table(spark, folder, "documents"), settings
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses, their most restrictive category, and the IDs of its license sentences."""
    licenses_df = licenses.scan_licenses(read_table(spark, folder, "documents"))
    return licenses_df.select(
        "doc_id", "licenses", "license_category", "license_sentences"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by bytes, and include its size and checksum."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = read_table(spark, folder, "documents").withColumns(
        {"size": _stored_bytes(), "text_crc32": checksum}
    )
    sharded_df = shard_documents(docs).withColumns(
        {"law": lit("bytes"), "grown_shard": lit(None).cast("int")}
    )
    return sharded_df.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word overlap with benchmark passages, and the count and digest of the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it was `held_out` from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = language_id.identify_languages(
        docs, language_id.fit(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the documents to the target weights of their sources and return them in shuffled order."""
    docs = read_table(spark, folder, "documents")
    return mixing.replicate(docs, compute_mixing_rates(docs))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and connected component, linking same-label pairs with cosine similarity >= 0.98."""
    components = embedding_dedup.near_duplicates(
        read_table(spark, folder, "embeddings"), within=["label"]
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its email, IP, card and phone spans."""
    base_kinds = [
        recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.detect_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
        array_join(col("pii_spans.score").cast("array<string>"), ",").alias("scores"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return lexical_search.search(lexical_search.build_inverted_index(docs), benchmark)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the production toxicity model, holding out a fifth of the labels for evaluation."""
    return toxicity.fit(docs, labels.filter(~_in_fold(0, of=5)))


def compute_mixing_rates(docs: DataFrame) -> DataFrame:
    """Compute sampling rates for a mixture the size of `docs`, weighting each source by priority * sqrt(bytes)."""
    sizes = mixing.source_sizes(docs, _stored_bytes())
    priority_index = crc32(coalesce("source", lit("")).cast("binary")) % len(
        MIX_PRIORITIES
    )
    weight = col("weight") * lit(list(MIX_PRIORITIES))[priority_index.cast("int")]
    return mixing.compute_sampling_rates(
        sizes,
        mixing.temperature_scaled_weights(sizes, MIX_TEMPERATURE).withColumn(
            "weight", weight
        ),
    )


def shard_documents(docs: DataFrame) -> DataFrame:
    """Assign each document a shard and slot, partitioning by length and language."""
    return sharding.assign_shards(
        docs, SHARD_DIMENSIONS, _stored_bytes(), shards=SHARDS
    )


def _stored_bytes() -> Column:
    """Return the text size in bytes, plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)

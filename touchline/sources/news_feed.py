"""Parse landed responses from the three kinds of news source into a common article schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from touchline.functions.dates import parse_publication_time
from touchline.sources.payloads import explode_entries, json_array_sql

FEED_KINDS = ("fulltext", "headline", "rss")

FULLTEXT_SCHEMA = """response struct<results: array<struct<
    webUrl: string, webTitle: string, webPublicationDate: string,
    fields: struct<trailText: string, bodyText: string, byline: string, thumbnail: string>>>>"""
HEADLINE_SCHEMA = """articles array<struct<
    url: string, title: string, seendate: string, domain: string, socialimage: string>>"""
RSS_SCHEMA = """channel array<struct<item: array<struct<
    link: array<string>, title: array<string>, description: array<string>, pubDate: array<string>>>>>,
    _corrupt_record string"""

# Maximum length of the raw article table's `content` column, in code points.
MAX_CONTENT_LENGTH = 5000

# The common article schema. Missing text columns default to an empty string, missing metadata columns to null.
_TEXT_COLUMNS = ("url", "title", "description", "content", "source_name")
_METADATA_COLUMNS = ("source_id", "author", "published_at", "url_to_image")

# Content allowed after the root element of a well-formed document. `from_xml` does not read past the root element.
_TRAILING_MISC_PATTERN = r"(?s)</rss\s*>(?:\s++|<!--.*?-->|<\?.*?\?>)*+"
_XML_END_PATTERN = rf"{_TRAILING_MISC_PATTERN}\z"
_SECOND_DOCUMENT_PATTERN = (
    rf"{_TRAILING_MISC_PATTERN}\x{{FEFF}}?<(?:rss|!DOCTYPE|\?xml)[\s>]"
)


@dataclass(frozen=True)
class Publishers:
    """Publisher names stored for each source. RSS feeds are identified by a substring of their URL."""

    fulltext_name: str = "The Ombrel"
    fulltext_id: str = "the-ombrel"
    rss_names: tuple[tuple[str, str], ...] = (
        ("orvelsport", "Orvel Sport"),
        ("tessarysports", "Tessary Sports"),
    )


def parse(
    feed: DataFrame,
    kinds: Sequence[str] = FEED_KINDS,
    publishers: Publishers = Publishers(),
) -> DataFrame:
    """Parse payloads of the given `kinds` into one row per entry, plus one rejected row per unparseable payload."""
    rss_name_cases = [
        when(col("request_url").contains(url_part), name)
        for url_part, name in publishers.rss_names
    ]
    payloads_df = feed.filter(col("kind").isin(*kinds)).withColumns(
        {
            "fulltext_name": lit(publishers.fulltext_name),
            "fulltext_id": lit(publishers.fulltext_id),
            "rss_name": coalesce(*rss_name_cases, lit("Unknown")),
        }
    )
    sql_by_kind = {
        "fulltext": _fulltext_articles_sql(),
        "headline": _headline_articles_sql(),
        "rss": _rss_articles_sql(),
    }
    articles_sql = f"""CASE kind {" ".join(f"WHEN '{kind}' THEN {sql_by_kind[kind]}" for kind in kinds)} END"""
    reject_reason_sql = "IF(kind = 'rss', 'not a well-formed RSS feed', 'not JSON with a list of results')"
    entries_df = explode_entries(
        payloads_df, articles_sql, reject_reason_sql
    ).selectExpr(
        "payload_id",
        "position",
        "league",
        "run_at",
        "kind",
        "team_query",
        "entry.*",
        "reject_reason",
    )
    return entries_df.withColumn("published_at", parse_publication_time("published_at"))


def _to_articles_sql(entries_sql: str, **column_exprs: str) -> str:
    """Build SQL that maps an array of entries to the article schema. `column_exprs` refer to each entry as `e`."""
    text_fields = (
        f"coalesce({column_exprs.get(name, 'NULL')}, '') AS {name}"
        for name in _TEXT_COLUMNS
    )
    metadata_fields = (
        f"CAST({column_exprs.get(name, 'NULL')} AS string) AS {name}"
        for name in _METADATA_COLUMNS
    )
    return f"transform({entries_sql}, e -> struct({', '.join((*text_fields, *metadata_fields))}))"


def _fulltext_articles_sql() -> str:
    return _to_articles_sql(
        json_array_sql(FULLTEXT_SCHEMA, "response.results"),
        url="e.webUrl",
        title="e.webTitle",
        description="e.fields.trailText",
        content=f"left(e.fields.bodyText, {MAX_CONTENT_LENGTH})",
        source_name="fulltext_name",
        source_id="fulltext_id",
        author="e.fields.byline",
        published_at="e.webPublicationDate",
        url_to_image="e.fields.thumbnail",
    )


def _headline_articles_sql() -> str:
    return _to_articles_sql(
        json_array_sql(HEADLINE_SCHEMA, "articles"),
        url="e.url",
        title="e.title",
        source_name="e.domain",
        published_at="e.seendate",
        url_to_image="e.socialimage",
    )


def _rss_articles_sql() -> str:
    options = """map('ignoreSurroundingSpaces', 'false', 'excludeAttribute', 'true',
        'columnNameOfCorruptRecord', '_corrupt_record')"""
    items_sql = f"""CASE WHEN body RLIKE r'{_XML_END_PATTERN}' AND body NOT RLIKE r'{_SECOND_DOCUMENT_PATTERN}' THEN transform(
        array(from_xml(body, '{RSS_SCHEMA}', {options})),
        feed -> IF(feed._corrupt_record IS NULL, flatten(array_compact(feed.channel.item)), NULL))[0] END"""
    return _to_articles_sql(
        items_sql,
        url="get(e.link, 0)",
        title="get(e.title, 0)",
        description="get(e.description, 0)",
        content="get(e.description, 0)",
        source_name="rss_name",
        published_at="get(e.pubDate, 0)",
    )

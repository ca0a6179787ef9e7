"""Read a landing folder of raw JSON and RSS responses from the providers.

    <folder>/bodies/...      one file per response, with any name and in any subfolder
    <folder>/manifest/...    JSON Lines, one record per response, matching `MANIFEST_SCHEMA`

Responses carry no request parameters or fetch time, so the fetcher records those in the manifest. `file` is the path
relative to `bodies`, `feed` is match or news, and timestamps are ISO-8601 strings. The manifest also exposes empty
files, which Spark's readers silently skip.

Bodies are read as whole text and use the same parsers as payloads landed in a table. Spark's JSON and XML file sources
would keep the leading records of a truncated file, and would accept trailing text after the document.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    substring_index,
    xxhash64,
)

from touchline.functions.dates import parse_publication_time
from touchline.session import get_task_count
from touchline.sources import filesystem

MANIFEST_SCHEMA = """file string, feed string, payload_id bigint, league string, season bigint, matchday bigint,
    fetched_at string, run_at string, kind string, team_query string, request_url string"""

# Up to this many file names, the listing is pruned with an IN filter. Above that, a bitmap of name hashes is used.
MAX_FILE_NAME_FILTER_SIZE = 20_000
# The bitmap has one 32-bit word per file, from 4 KiB up to 16 MiB. More files only raise its false positive rate.
MIN_NAME_WORDS, MAX_NAME_WORDS = 1 << 10, 1 << 22

_HAS_REQUIRED_FIELDS = """payload_id IS NOT NULL AND league IS NOT NULL AND CASE feed
    WHEN 'match' THEN season IS NOT NULL AND fetched_at IS NOT NULL
    WHEN 'news' THEN run_at IS NOT NULL AND kind IS NOT NULL ELSE false END"""

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_')"
_IS_JSON_OBJECT = rf"""body RLIKE r'\A\s*\{{' AND json_array_length(concat('[', body, ', 0]')) = 2
    AND from_json(body, '_ string', {_STRICT_JSON_OPTIONS})._ IS NULL"""

# Content allowed before and after the XML root element. `from_xml` validates only the element itself.
_XML_MISC_PATTERN = r"(?:\s++|<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^>]*+>)*+"
_SINGLE_ROOT_PATTERN = rf"(?s)\A\x{{FEFF}}?{_XML_MISC_PATTERN}<([^\s/>]++)(?>[^>]*/>|.*?</\1\s*>){_XML_MISC_PATTERN}\z"
_IS_XML_DOCUMENT = f"""body RLIKE r'{_SINGLE_ROOT_PATTERN}'
    AND from_xml(body, '_ string', map('columnNameOfCorruptRecord', '_'))._ IS NULL"""

# SQL predicate: the body is a single XML document or JSON object, depending on its kind. Its schema is not checked.
IS_WELL_FORMED = (
    f"coalesce(IF(kind = 'rss', {_IS_XML_DOCUMENT}, {_IS_JSON_OBJECT}), false)"
)


def read_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in the manifest or in `bodies`, with its `file_path`, `body` and `is_listed` flag.

    A file is listed if its manifest record has all fields its feed requires. `body` is null for empty or missing files.
    """
    manifest_path = filesystem.qualify_path(spark, f"{folder}/manifest")
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).json(
        manifest_path, recursiveFileLookup=True
    )
    return _join_file_bodies(manifest_df, folder, lit(True), "full")


def read_manifest_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream manifest records as new manifest files arrive."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(MANIFEST_SCHEMA)
        .options(**rate_limit_options)
        .json(f"{folder}/manifest", recursiveFileLookup=True)
    )


def read_listed_files(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Like `read_payload_files`, but only for the records in `manifest_df`, which is evaluated several times.

    Files with other names are not opened, apart from about 1 in 32 false positives when the bitmap filter is used.
    """
    file_names_df = (
        manifest_df.select(substring_index("file", "/", -1).alias("name"))
        .dropna()
        .distinct()
    )
    name_rows = file_names_df.take(MAX_FILE_NAME_FILTER_SIZE + 1)
    file_name = expr(_url_decode_sql("_metadata.file_name"))
    file_filter = (
        file_name.isin([row.name for row in name_rows])
        if len(name_rows) <= MAX_FILE_NAME_FILTER_SIZE
        else _build_bitmap_filter(file_name, file_names_df)
    )
    return _join_file_bodies(manifest_df, folder, file_filter, "left")


def _build_bitmap_filter(file_name: Column, file_names_df: DataFrame) -> Column:
    """Build a single-hash Bloom filter on file names. The bitmap is a literal, so Spark applies it during file listing."""
    bitmap = np.zeros(
        np.clip(file_names_df.count(), MIN_NAME_WORDS, MAX_NAME_WORDS), ">u4"
    )

    def hash_to_bit_position(value: Column) -> tuple[Column, Column]:
        bit_index = pmod(xxhash64(value), 32 * len(bitmap)).cast("int")
        return shiftright(bit_index, 5), bit_index % 32

    positions_df = file_names_df.select(*hash_to_bit_position(col("name"))).toDF(
        "word", "bit"
    )
    words_df = positions_df.groupBy("word").agg(expr("bit_or(shiftleft(1L, bit))"))
    word_indices, bitmasks = map(np.asarray, words_df.toArrow().columns)
    bitmap[word_indices] = bitmasks
    word_index, bit_offset = hash_to_bit_position(file_name)
    word_value = conv(
        F.hex(substring(lit(bitmap.tobytes()), 4 * word_index + 1, 4)), 16, 10
    ).cast("bigint")
    return getbit(word_value, bit_offset) == 1


def _url_decode_sql(path_sql: str) -> str:
    """Build SQL that decodes a percent-encoded path, preserving plus signs."""
    return f"url_decode(replace({path_sql}, '+', '%2B'))"


def _join_file_bodies(
    manifest_df: DataFrame, folder: str, file_filter: Column, how: str
) -> DataFrame:
    spark = manifest_df.sparkSession
    bodies_path = filesystem.qualify_path(spark, f"{folder}/bodies")
    files_df = spark.read.text(
        bodies_path, wholetext=True, recursiveFileLookup=True
    ).filter(file_filter)
    path_sql = _url_decode_sql("parse_url(_metadata.file_path, 'PATH')")
    relative_path_sql = f"array_join(slice(split({path_sql}, '/'), {filesystem.depth(spark, bodies_path) + 2}, 1000), '/') AS file"
    listed_df = manifest_df.filter("file IS NOT NULL").distinct()
    listed_df = listed_df.withColumns(
        {name: parse_publication_time(name) for name in ("fetched_at", "run_at")}
    )

    # Repartition explicitly: payloads compress so well that AQE would coalesce minutes of parsing into one task.
    join_inputs = (
        df.repartition(get_task_count(spark), "file")
        for df in (listed_df, files_df.selectExpr(relative_path_sql, "value AS body"))
    )
    joined_df = DataFrame.join(*join_inputs, "file", how).selectExpr(
        "*", f"{_HAS_REQUIRED_FIELDS} AS is_listed"
    )
    return joined_df.withColumn(
        "file_path", concat(lit(f"{bodies_path}/"), "file")
    ).drop("file")

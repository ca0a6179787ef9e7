"""Shared helpers for payload parsers.

A parser returns valid and rejected rows in one DataFrame, so that bodies are parsed only once. Rejected rows have
a `reject_reason`; use `get_accepted_rows` and `get_rejected_rows` to split them.
"""

from pyspark.sql import DataFrame


def json_array_sql(schema: str, path: str) -> str:
    """Build SQL that extracts the array at `path` from the JSON `body`, or null if the body is invalid or lacks it.

    `from_json` alone accepts text after the closing brace, hence the separate check.
    """
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    is_single_value = "json_array_length(concat('[', body, ']')) = 1"
    return f"CASE WHEN {is_single_value} THEN from_json(body, '{schema}', {options}).{path} END"


def explode_entries(
    payloads_df: DataFrame, entries_sql: str, reject_reason_sql: str
) -> DataFrame:
    """Explode the array `entries_sql` into `position` and `entry` columns. A null array yields one rejected row.

    `reject_reason_sql` gives the reject reason when the body is not empty but the array is null.
    """
    parsed_df = payloads_df.selectExpr(
        "* EXCEPT (body)",
        f"{entries_sql} AS entries",
        f"IF(body IS NULL OR trim(body) = '', 'empty body', {reject_reason_sql}) AS problem",
    )
    # Emit `reject_reason` from a generator to block predicate pushdown, which would make
    # Spark parse each body a second time.
    validated_df = parsed_df.selectExpr(
        "* EXCEPT (entries, problem)",
        "inline(array(struct(coalesce(entries, array(NULL)), IF(entries IS NULL, problem, NULL))))"
        " AS (readable, reject_reason)",
    )
    return validated_df.selectExpr(
        "* EXCEPT (readable)", "posexplode(readable) AS (position, entry)"
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows of a parser's output."""
    return parsed_df.filter("reject_reason IS NULL").drop("reject_reason")


def get_rejected_rows(parsed_df: DataFrame, *id_columns: str) -> DataFrame:
    """Return the rejected rows of a parser's output, with their `id_columns` and `reason`."""
    return parsed_df.filter("reject_reason IS NOT NULL").selectExpr(
        *id_columns, "reject_reason AS reason"
    )

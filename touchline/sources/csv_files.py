"""Read and write manually edited CSV files: lookup tables and headlines to label."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.tables import Table

# The RFC 4180 dialect used by spreadsheets. Quotes, line breaks and surrounding whitespace are preserved.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write `df` as CSV. Fails if `folder` already exists, so that manual labels are never overwritten."""
    df.write.options(**_CSV_OPTIONS, quoteAll="true").csv(folder)


def read_csv(spark: SparkSession, path: str, required: tuple[str, ...]) -> DataFrame:
    """Read all columns of a CSV file as strings. Raises `ValueError` if a `required` column is missing."""
    df = spark.read.options(**_CSV_OPTIONS, multiLine="true").csv(str(path))
    if missing := [name for name in required if name not in df.columns]:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file and cast it to the schema of `table`. Column order is ignored and missing columns are null."""
    df = read_csv(spark, path, required=("league",))
    return df.selectExpr(
        *(
            f"CAST({name if name in df.columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in table.types.items()
        )
    )

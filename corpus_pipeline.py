"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full
output of the previous stage. All stages but the last preserve the input columns, including extra columns of
any name. No stage truncates long texts, and empty input produces empty output.

    python corpus_pipeline.py <input folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import decontamination, jaccard_join, mixing, queries, toxicity
from touchline.llm.columns import unique_column_name
from touchline.session import build_session, get_shared_folder
from touchline.sources.filesystem import create_scratch_folder, scratch_scope
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`. Texts with no words are kept."""
    return toxicity.drop_toxic(
        docs,
        queries.train_toxicity_model(docs, queries.read_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id in each cluster.

    Rows with no words or a null id are kept.
    """
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.JoinSettings(shingle_words=5, percent=80)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in `benchmark` passages. Texts with no words are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights, then shuffle them.

    Null is treated as its own source. Copies keep their id, and duplicate rows are sampled independently.
    """
    temp_columns = unique_column_name(docs, "copy"), unique_column_name(
        docs, "shuffle_key"
    )
    return mixing.replicate(
        docs, queries.compute_mixing_rates(docs), names=temp_columns
    ).drop(*temp_columns)


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` (one of 16, balanced by byte size) and a `slot` within that shard.

    Existing columns with those names are overwritten. Duplicate rows stay together unless that would skew a shard.
    """
    return queries.shard_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, checkpointing each stage's output as Parquet.

    Output goes to `<output_dir>/corpus/<stage>`, or to a scratch folder by default. Completed stages are
    skipped so that an interrupted run can resume; new input therefore requires a new `output_dir`.
    """
    output_dir = output_dir or create_scratch_folder(spark, get_shared_folder(spark))
    warehouse = Warehouse(spark, output_dir, output_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        table = Table("corpus", stage_name)
        if not warehouse.exists(table):
            with scratch_scope(spark):
                warehouse.replace(table, transform(spark, docs, sf_dir))
        docs = warehouse.read(table)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the row count per shard."""
    parser = argparse.ArgumentParser(
        description="From raw documents to shuffled training shards."
    )
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.input, args.output).groupBy("shard").count().orderBy(
        "shard"
    ).show()


if __name__ == "__main__":
    main()

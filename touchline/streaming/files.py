"""Streaming ingestion of provider JSON and RSS files into the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.plans import landing
from touchline.seasons import LIVE_SEASON, Season
from touchline.sources import payload_files
from touchline.sources.warehouse import Warehouse
from touchline.streaming import runner


def start_file_stream(
    warehouse: Warehouse,
    folder: str,
    season: Season = LIVE_SEASON,
    every: str | None = None,
    manifests_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that loads each payload file in `folder` when its manifest entry arrives.

    This is the streaming equivalent of `landing.load_files`; see `payload_files` for the folder layout.

    The manifest marks a delivery as complete, so write it after the payload files, and list a league's daily run in a
    single manifest file. Unlisted files are ignored. To reload a corrected file, list it again in a new
    manifest file. Each micro-batch lists the folder but opens only the files named in its manifest entries.
    """

    def process_batch(manifest_batch_df: DataFrame) -> None:
        landing.merge_files(
            warehouse,
            payload_files.read_listed_files(manifest_batch_df, folder),
            season,
        )

    manifest_stream = payload_files.read_manifest_stream(
        warehouse.spark, folder, manifests_per_batch
    )
    return runner.start(
        warehouse, "payload_files", manifest_stream, process_batch, every
    )
